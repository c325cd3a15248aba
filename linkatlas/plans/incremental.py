"""Incremental updates to the silver and gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkatlas import schemas
from linkatlas.operators.gold import (
    join_filtered_profiles,
    build_host_profiles,
    filter_lookups_by_hosts,
    find_relocated_hosts,
)
from linkatlas.operators.hosts import count_by_host
from linkatlas.operators.stored_urls import rows_with_new_ids, silver_rows
from linkatlas.sources.files import read_parquet
from linkatlas.sources.gold_table import gold_table
from linkatlas.sources.lookups import Lookups
from linkatlas.sources.scratch import Scratch, keep
from linkatlas.sources.storage import (
    list_entry_names,
    make_folder,
    require_path,
    unique_name,
)


def append_silver(urls: DataFrame, path: str) -> None:
    """Append URL rows missing from the table to a new 'run_no=<n>' partition, without rewriting existing rows.

    Late-arriving rows can have IDs below those already loaded, so compare all IDs instead of using a high-water mark.
    """
    spark = urls.sparkSession
    entry_names = list_entry_names(spark, path)
    if not all(name.startswith("run_no=") for name in entry_names):
        raise ValueError(
            f"{path} holds a silver table that is rebuilt as a whole; append to a folder of its own"
        )
    run_no = (
        max((int(name.removeprefix("run_no=")) for name in entry_names), default=0) + 1
    )
    with Scratch(spark):
        new_rows = silver_rows(
            rows_with_new_ids(urls, read_parquet(spark, path, "id bigint"))
            if entry_names
            else urls
        )
        new_rows.withColumn("run_no", F.lit(run_no)).write.parquet(
            path, mode="append", partitionBy="run_no"
        )
    # Reserve the run number even if there were no new rows.
    make_folder(spark, f"{path}/run_no={run_no}")


def read_appended_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read a silver table written by ``append_silver``, including each row's ``run_no``."""
    return spark.read.schema(f"{schemas.SILVER}, run_no int").parquet(path)


def merge_delivery(
    urls: DataFrame,
    lookups: Lookups,
    gold_path: str,
    batch_id: str,
    profiles: DataFrame | None = None,
) -> None:
    """Upsert a batch of URL rows into the gold table, creating it if needed. Idempotent per ``batch_id``.

    Existing hosts have their frequency incremented, and only new hosts are enriched. Historical URL rows are not read.
    Gold and the lookups are filtered to the batch's hosts during the scan, if those are few enough to broadcast. When
    merging many batches, materialize the output of ``build_host_profiles`` once and pass it as ``profiles``.
    """
    table = gold_table(urls.sparkSession, gold_path)
    table.prepare()
    if table.is_applied(batch_id):
        return
    with Scratch(urls.sparkSession):
        host_counts = keep(count_by_host(urls).toDF("host", "added"))
        join_condition = F.col("host").eqNullSafe(F.col("primary_link"))
        updates = (
            table.read()
            .join(host_counts, join_condition)
            .withColumn("frequency", F.col("frequency") + F.col("added"))
        )
        updates = keep(updates.drop("host", "added"))
        new_hosts = keep(
            host_counts.join(updates, join_condition, "left_anti").toDF(
                "primary_link", "frequency"
            )
        )
        if profiles is None:
            profiles = build_host_profiles(filter_lookups_by_hosts(new_hosts, lookups))
        table.change(
            batch_id,
            put=updates.unionByName(
                join_filtered_profiles(new_hosts, profiles, lookups.tld_map)
            ),
        )


def refresh_countries(
    spark: SparkSession, lookups: Lookups, gold_path: str
) -> DataFrame:
    """Update and return hosts whose country changed in the lookups. Unaffected country partitions are not rewritten."""
    require_path(spark, gold_path, "gold table")
    table = gold_table(spark, gold_path)
    table.prepare()
    relocated = keep(find_relocated_hosts(table.read(), lookups))
    table.change(
        unique_name("refresh"),
        put=relocated,
        remove=relocated.withColumn("country", F.col("old_country")),
    )
    return relocated.select(
        "primary_link",
        "old_country",
        F.col("country").alias("new_country"),
        "frequency",
    )
