"""Helpers for streaming from a landing directory and starting queries."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkatlas import schemas
from linkatlas.sources.scratch import Scratch
from linkatlas.sources.storage import (
    list_entry_names,
    exists,
    read_first_bytes,
    make_folder,
    touch,
)

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` recursively, reading up to ``max_files`` per batch."""
    make_folder(spark, path)
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path, recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)


def url_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream URL rows from incoming Parquet files. The URL table itself can be the landing directory."""
    return read_parquet_stream(spark, path, schemas.URLS, max_files=max_files)


def record_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream archive records from incoming Parquet files."""
    return read_parquet_stream(
        spark, path, schemas.ARCHIVE_RECORDS, max_files=max_files
    )


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or an available-now trigger if ``every`` is not set."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_foreach_batch(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    output: str,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write(batch_df, batch_id)``, for a sink that tracks batches by ID.

    Batch IDs restart at 0 with a new checkpoint, so new batches would be mistaken for replays. To prevent this, the
    owning query's ID is recorded in the output and any other query is rejected.
    """
    spark = stream.sparkSession
    owner_dir = f"{output}/_query"
    metadata_path = f"{checkpoint}/metadata"

    def read_query_id() -> str | None:
        return (
            json.loads(read_first_bytes(spark, metadata_path))["id"]
            if exists(spark, metadata_path)
            else None
        )

    if list_entry_names(spark, owner_dir) not in ([], [read_query_id()]):
        raise ValueError(
            f"{output} was not written from the checkpoint {checkpoint}; restore that or use a new output"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        touch(spark, f"{owner_dir}/{read_query_id()}")
        with Scratch(spark):
            write(batch_df, batch_id)

    return start(stream.writeStream.foreachBatch(write_batch), checkpoint, every)
