"""Broadcast and partitioning heuristics based on input size. They use file sizes, so they trigger no Spark jobs."""

from pyspark.sql import DataFrame

from linkatlas.session import get_parallelism

# Spark's minimum input split size is 4 MB, so half of the cores stay idle below this many input bytes per core.
_IDLE_CORE_BYTES = 2 << 20
# On-disk bytes per task: the minimum that justifies another core, and the target maximum.
_SMALL_TASK_BYTES = 128 << 10
_LARGE_TASK_BYTES = 16 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total on-disk size of the DataFrame's sources. A source of unknown size counts as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a lookup table's total input size is within the session's broadcast join threshold."""
    threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(lookup_df) <= threshold


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's input is so small that Spark would leave most cores idle."""
    return (
        estimate_input_bytes(df)
        < df.sparkSession.sparkContext.defaultParallelism * _IDLE_CORE_BYTES
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a stored table's task count: scale up to the core count first, then add tasks for larger inputs."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    min_tasks = min(
        input_bytes // _SMALL_TASK_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    return max(min_tasks, min(input_bytes // _LARGE_TASK_BYTES, get_parallelism(spark)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work. Return larger inputs unchanged."""
    num_partitions = estimate_task_count(df)
    return df.repartition(num_partitions) if num_partitions > 1 and is_small(df) else df
