"""Message passing for iterative graph algorithms that reuse the same edges."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkatlas.operators.skew import Salting
from linkatlas.session import configured
from linkatlas.sizing import fits_broadcast, estimate_task_count

SendFn = Callable[[DataFrame], DataFrame]

# Lets identical stages within a query share one generated class, so the JVM compiles it only once.
_CODEGEN_REUSE_CONF = {"spark.sql.codegen.useIdInClassName": "false"}


def forward_channels(edges: DataFrame) -> DataFrame:
    """Return a message channel from each edge's source site to its target site."""
    return edges.selectExpr("source_site AS sender", "target_site AS receiver")


def reverse_channels(edges: DataFrame) -> DataFrame:
    """Return a message channel from each edge's target site to its source site."""
    return edges.selectExpr("target_site AS sender", "source_site AS receiver")


def bidirectional_channels(edges: DataFrame) -> DataFrame:
    """Return distinct message channels in both directions for each edge."""
    both_directions = F.stack(
        F.lit(2), "source_site", "target_site", "target_site", "source_site"
    )
    return edges.select(both_directions.alias("sender", "receiver")).distinct()


@contextmanager
def _cached_sender(channels: DataFrame) -> Iterator[SendFn]:
    salting = Salting.of(channels, ["sender"])
    num_partitions = estimate_task_count(channels)
    join_keys = salting.join_keys
    cached_channels = (
        salting.scatter(channels)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def send(values: DataFrame) -> DataFrame:
        return salting.join(
            cached_channels.hint("merge"),
            salting.replicate(values).repartition(num_partitions, *join_keys),
            "inner",
        )

    try:
        # Materialize the cache, because the planner only knows its partitioning once it is populated.
        cached_channels.write.format("noop").mode("append").save()
        yield send
    finally:
        cached_channels.unpersist()


@contextmanager
def messenger(channels: DataFrame) -> Iterator[SendFn]:
    """Yield a function that joins values (one row per ``site``) to materialized ``sender`` -> ``receiver`` channels.

    The channels are salted, partitioned, sorted and cached once, so each call shuffles only the values. A high-degree
    sender's channels span many partitions, and a lost partition is recomputed from the materialized table. A table
    too small to use all cores is broadcast instead.
    """
    spark = channels.sparkSession
    if estimate_task_count(
        channels
    ) < spark.sparkContext.defaultParallelism and fits_broadcast(channels):
        sender_context = nullcontext(
            lambda values: F.broadcast(channels).join(values, "sender")
        )
    else:
        sender_context = _cached_sender(channels)
    with configured(spark, _CODEGEN_REUSE_CONF), sender_context as send:
        yield lambda values: send(values.withColumnRenamed("site", "sender"))
