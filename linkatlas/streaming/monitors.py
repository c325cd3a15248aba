"""Streaming ad link monitors that accept arbitrarily late data.

A watermark could never evict their state, so the output table serves as the state store. Each batch is pre-aggregated
by host and time window to avoid skew from high-volume hosts, then joined to the ad hosts and merged with the existing
rows it can affect. Only day partitions with changed rows are rewritten.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkatlas import schemas
from linkatlas.functions.utc import utc_date, utc_hour
from linkatlas.operators.gold import build_host_labels
from linkatlas.operators.stored_urls import silver_rows
from linkatlas.sources.keyed_table import KeyedTable
from linkatlas.sources.lookups import Lookups
from linkatlas.sources.scratch import keep
from linkatlas.streaming.run import start_foreach_batch


def hourly_ad_share_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of ``hourly_ad_share``, partitioned by each hour's UTC ``day``."""
    return KeyedTable(spark, path, schemas.HOURLY_AD_SHARE, "day", ("hour_start",))


def ad_host_sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of ``ad_host_spells``, partitioned by the UTC ``day`` of each session's ``last_seen``."""
    return KeyedTable(
        spark, path, schemas.AD_HOST_SESSIONS, "day", ("primary_link", "first_seen")
    )


def _day(timestamp: Column | str) -> Column:
    return utc_date(timestamp).cast("string")


def _start_monitor(
    urls: DataFrame,
    lookups: Lookups,
    table: KeyedTable,
    update: Callable,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Apply the upserts and deletes returned by ``update(silver rows, ad hosts, stored rows)`` once per batch."""
    ad_hosts = keep(
        build_host_labels(lookups.directory, lookups.ad_lines)
        .filter("is_ad")
        .drop("category")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.prepare()
        if not table.is_applied(change_id := f"batch-{batch_id}"):
            silver_df = silver_rows(batch_df.filter(F.col("crawled_at").isNotNull()))
            table.change(change_id, *update(silver_df, ad_hosts, table.read()))

    return start_foreach_batch(urls, upsert_batch, table.path, checkpoint, every)


def _update_hourly_totals(
    rows: DataFrame, ad_hosts: DataFrame, stored: DataFrame
) -> tuple[DataFrame, None]:
    count_columns = ["url_count", "homepage_count", "ad_count"]

    def sum_by_hour(df: DataFrame) -> DataFrame:
        totals = df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        return totals.withColumn("day", _day("hour_start"))

    host_counts = rows.groupBy(
        utc_hour("crawled_at").alias("hour_start"), "primary_link"
    ).agg(
        F.count("*").alias("url_count"),
        F.count_if("is_homepage").alias("homepage_count"),
    )
    with_ad_counts = host_counts.join(ad_hosts, "primary_link", "left").withColumn(
        "ad_count", F.expr("IF(is_ad, url_count, 0)")
    )
    batch_totals = keep(sum_by_hour(with_ad_counts))
    affected_days = [day for (day,) in batch_totals.select("day").distinct().collect()]
    existing_totals = (
        stored.filter(F.col("day").isin(affected_days))
        .join(batch_totals, "hour_start", "left_semi")
        .select(batch_totals.columns)
    )
    return (
        sum_by_hour(batch_totals.union(existing_totals)).withColumn(
            "ad_percentage", F.expr("ad_count / url_count * 100")
        ),
        None,
    )


def hourly_ad_share(
    urls: DataFrame,
    lookups: Lookups,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of all links, homepage links and ad host links per UTC hour of insertion."""
    return _start_monitor(
        urls,
        lookups,
        hourly_ad_share_table(urls.sparkSession, output),
        _update_hourly_totals,
        checkpoint,
        every,
    )


def _merge_sessions(
    partial_sessions: DataFrame, session_key: Column | str
) -> DataFrame:
    bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    merged = partial_sessions.groupBy("primary_link", session_key).agg(
        *bounds, F.sum("url_count").alias("url_count")
    )
    return merged.select(
        "primary_link",
        "first_seen",
        "last_seen",
        "url_count",
        _day("last_seen").alias("day"),
    )


def ad_host_spells(
    urls: DataFrame,
    lookups: Lookups,
    output: str,
    checkpoint: str,
    every: str | None = None,
    gap: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Sessionize the links to each ad host, starting a new session after more than ``gap`` of inactivity."""
    gap_micros = gap // timedelta(microseconds=1)
    start = F.unix_micros("first_seen")
    end = F.unix_micros("last_seen")

    def update_sessions(
        rows: DataFrame, ad_hosts: DataFrame, stored: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        events = rows.selectExpr(
            "primary_link",
            "crawled_at AS first_seen",
            "crawled_at AS last_seen",
            "1 AS url_count",
        )
        # Pre-aggregate into gap-sized tumbling windows: a host's events in one window always share a session.
        partial_sessions = _merge_sessions(
            events, start - F.pmod(start, F.lit(gap_micros))
        )
        partial_sessions = keep(
            partial_sessions.join(ad_hosts, "primary_link").drop("is_ad")
        )
        min_day = partial_sessions.agg(
            _day(F.timestamp_micros(F.min(start) - gap_micros))
        ).first()[0]
        existing_sessions = keep(
            stored.filter(F.col("day") >= F.lit(min_day)).join(
                partial_sessions, "primary_link", "left_semi"
            )
        )

        host_window = Window.partitionBy("primary_link").orderBy("first_seen")
        prev_max_end = F.max(end).over(
            host_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals = partial_sessions.unionByName(existing_sessions).withColumn(
            "after_gap", start - prev_max_end > gap_micros
        )
        return (
            _merge_sessions(
                intervals.withColumn(
                    "spell", F.count_if("after_gap").over(host_window)
                ),
                "spell",
            ),
            existing_sessions,
        )

    return _start_monitor(
        urls,
        lookups,
        ad_host_sessions_table(urls.sparkSession, output),
        update_sessions,
        checkpoint,
        every,
    )
