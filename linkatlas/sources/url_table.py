"""The URL table and the ingest ledger. Both use one directory per batch, which makes batch writes idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkatlas import schemas
from linkatlas.session import get_parallelism, clone_session
from linkatlas.sources.files import empty_dataframe, read_lines, read_parquet
from linkatlas.sources.storage import (
    list_entry_names,
    exists,
    read_first_bytes,
    is_complete,
    move,
    overwrite_writer,
    write_small_file,
)

# These settings let Spark compute max(id) from Parquet footer statistics without scanning rows.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_ROW_IN_TASK_MASK = (1 << 33) - 1
# Directory moves are not atomic on object stores, so this file records a moved batch's expected data file count.
_FILE_COUNT = "_FILE_COUNT"


def read_urls(spark: SparkSession, path: str) -> DataFrame:
    """Read the URL table, or return an empty DataFrame if it doesn't exist yet."""
    return read_parquet(spark, path, schemas.URLS)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger into a ``path`` column, or return an empty DataFrame if it doesn't exist yet."""
    return (
        read_lines(spark, path, "path")
        if exists(spark, path)
        else empty_dataframe(spark, "path string")
    )


def get_max_id(spark: SparkSession, path: str) -> int:
    """Return the maximum ID in the URL table, or 0 if the table is missing or empty."""
    if not exists(spark, path):
        return 0
    return (
        read_urls(clone_session(spark, _AGGREGATE_PUSHDOWN_SETTINGS), path)
        .agg(F.max("id"))
        .first()[0]
        or 0
    )


def add_id_and_timestamp(links: DataFrame, last_id: int) -> DataFrame:
    """Add a unique ``id`` greater than ``last_id`` and an insert timestamp to each row, without a shuffle."""
    # Partition p of n uses offsets p, p + n, p + 2n, ..., so IDs are unique without a sort or cross-task coordination.
    num_partitions = get_parallelism(links.sparkSession)
    offset = (
        F.monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK) * num_partitions
        + F.spark_partition_id()
    )
    new_id = offset + (last_id + 1)
    return links.coalesce(num_partitions).select(
        new_id.alias("id"), "*", F.current_timestamp().alias("crawled_at")
    )


def append_urls(links: DataFrame, path: str, batch: str) -> None:
    """Append each ``url`` with a new ID and an insert timestamp. Skip the batch if it is already complete.

    Other columns in ``links`` are retained for provenance. Concurrent writers are not supported.
    """
    spark = links.sparkSession
    batch_path = f"{path}/batch={batch}"
    if not is_complete(spark, batch_path):
        overwrite_writer(add_id_and_timestamp(links, get_max_id(spark, path))).parquet(
            batch_path
        )


def commit_batch(
    spark: SparkSession, staging_path: str, batch_path: str, schema: str
) -> None:
    """Move a staged batch into the table, or copy it if an interrupted run left partial output there."""
    if exists(spark, batch_path):
        overwrite_writer(read_parquet(spark, staging_path, schema)).parquet(batch_path)
    else:
        write_small_file(
            spark,
            f"{staging_path}/{_FILE_COUNT}",
            str(len(list_entry_names(spark, staging_path))),
        )
        move(spark, staging_path, batch_path)


def is_batch_complete(spark: SparkSession, batch_path: str) -> bool:
    """Return whether a batch directory was fully written or moved."""
    file_count_path = f"{batch_path}/{_FILE_COUNT}"
    if exists(spark, file_count_path):
        return int(read_first_bytes(spark, file_count_path)) == len(
            list_entry_names(spark, batch_path)
        )
    return is_complete(spark, batch_path)
