"""Streaming ingestion of newly arrived archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkatlas.operators.fetching import unprocessed_paths
from linkatlas.plans.ingest import ingest
from linkatlas.sources.folder import DataFolder
from linkatlas.sources.storage import make_folder
from linkatlas.streaming.run import start


def start_archive_ingest(
    spark: SparkSession,
    folder: DataFolder,
    checkpoint: str,
    every: str | None = None,
    chunks: int = 1,
) -> StreamingQuery:
    """Watch new and existing segment directories and ingest each archive once. Archives must be moved in atomically.

    Spark's file source skips some file names and tracks every seen path in driver memory, so the stream is used only
    for triggers. On each trigger, the executors list the directories as in batch ingest, and the ledger determines
    which files are new. This keeps ingestion idempotent even if a batch is replayed or the checkpoint is lost.
    """
    make_folder(spark, folder.archives)
    triggers = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )

    def ingest_new_archives(batch_df: DataFrame, _: int) -> None:
        ingest(batch_df.sparkSession, folder, chunks=chunks, pending=unprocessed_paths)

    return start(
        triggers.writeStream.foreachBatch(ingest_new_archives), checkpoint, every
    )
