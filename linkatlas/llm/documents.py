"""The common document schema used by the operators, and helpers for their intermediate tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkatlas.session import configured
from linkatlas.sources.scratch import keep

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: each is held in both the JVM and the Python worker, which processes small blocks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def to_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` (never null) and the original row as a ``document`` struct."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.struct("*").alias("document"),
    )


def to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Apply ``to_documents`` and add a unique sort ``key``, equal to ``doc_id`` if all ids are unique and non-null."""
    df = to_documents(docs)
    if df.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return df.withColumn("key", F.col("doc_id"))
    sorted_df = df.orderBy(
        F.asc_nulls_last("doc_id"),
        F.xxhash64(F.col("document").cast("string")),
        F.rand(0),
    )
    return materialize_to_scratch(
        sorted_df.withColumn("key", F.monotonically_increasing_id())
    )


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and immediately clean up its upstream shuffle files."""
    with configured(df.sparkSession, _MATERIALIZE_CONF):
        return keep(df)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
