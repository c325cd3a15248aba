"""Propagate values from seed sites using multi-source breadth-first search.

A site's value is final once it is first visited. Every few steps, visited sites are checkpointed and their incoming
channels pruned, so later steps only process unvisited sites. Each step of the longest path costs one shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkatlas.operators.ads import get_blocklisted_sites
from linkatlas.operators.categories import get_host_categories
from linkatlas.operators.graph.edges import get_sites
from linkatlas.operators.graph.messages import (
    SendFn,
    reverse_channels,
    bidirectional_channels,
    messenger,
)
from linkatlas.operators.joins import lookup_join
from linkatlas.sources.scratch import current_scratch, keep, keeps_only_result

STEPS_PER_CHECKPOINT = 4

_VISITED_SCHEMA = "site string, value string, step int, is_new boolean"

# An aggregate that selects one of the values a site receives in a step.
AggregateFn = Callable[[str], Column]


def commonest(value: str) -> Column:
    """Return the most frequent value, breaking ties by the smallest."""
    return F.mode(value, deterministic=True)


def _propagate_step(visited: DataFrame, send: SendFn, choice: AggregateFn) -> DataFrame:
    """Run one BFS step. Visited sites retain their values via self-loops; only the frontier sends to neighbours."""
    is_self_loop = F.col("sender") == F.col("receiver")
    return (
        send(visited)
        .filter(is_self_loop | F.col("is_new"))
        .groupBy(F.col("receiver").alias("site"))
        .agg(
            F.coalesce(
                F.max(F.when(is_self_loop, F.col("value"))), choice("value")
            ).alias("value"),
            F.coalesce(
                F.max(F.when(is_self_loop, F.col("step"))), F.max("step") + 1
            ).alias("step"),
            (~F.bool_or(is_self_loop)).alias("is_new"),
        )
    )


@keeps_only_result
def spread(
    edges: DataFrame, channels: DataFrame, seeds: DataFrame, choice: AggregateFn
) -> DataFrame:
    """Return every ``site`` with the ``value`` propagated to it over the channels and the ``step`` that reached it.

    ``edges`` must be materialized. ``seeds`` holds distinct rows of ``site`` and a non-null ``value``. Propagation
    stops when a step visits no new sites.
    """
    spark = edges.sparkSession
    scratch = current_scratch(spark)
    reader = spark.read.schema(_VISITED_SCHEMA)
    checkpoint_paths = [
        scratch.write(seeds.withColumns({"step": F.lit(0), "is_new": F.lit(True)}))
    ]
    channels = channels.unionByName(
        channels.select("receiver").distinct().withColumn("sender", F.col("receiver"))
    )
    while (
        not (visited := reader.parquet(checkpoint_paths[-1])).filter("is_new").isEmpty()
    ):
        channels = keep(
            lookup_join(
                channels,
                visited.selectExpr("site AS receiver"),
                "receiver",
                "left_anti",
                stored=True,
            )
        )
        with messenger(channels) as send:
            for _ in range(STEPS_PER_CHECKPOINT):
                visited = _propagate_step(visited, send, choice)
            checkpoint_paths.append(scratch.write(visited))
    return (
        get_sites(edges)
        .join(reader.parquet(*checkpoint_paths), "site", "left")
        .drop("is_new")
    )


def compute_ad_distances(edges: DataFrame, ad_lines: DataFrame) -> DataFrame:
    """Return each site's nearest ad site (ties broken by name) and its distance in hops; null if none is reachable."""
    seeds = get_blocklisted_sites(ad_lines).withColumn("value", F.col("site"))
    return spread(edges, reverse_channels(edges), seeds, F.min).selectExpr(
        "site", "step AS hops", "value AS nearest_ad_site"
    )


def propagate_categories(edges: DataFrame, directory: DataFrame) -> DataFrame:
    """Assign each site its directory category, falling back to the mode among its nearest categorised neighbours."""
    seeds = get_host_categories(directory).toDF("site", "value")
    return spread(edges, bidirectional_channels(edges), seeds, commonest).selectExpr(
        "site", "value AS category", "step AS round_no"
    )
