"""PageRank over the site graph.

Most linked sites were never crawled, so they have no outgoing edges. Until the last iteration, these dangling nodes
are merged into one node that links to every site (Ipsen and Selee, "PageRank computation, with special attention to
dangling nodes", 2007). This is exact, shrinks the graph, and reduces each iteration to one join and one aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkatlas.operators.graph.messages import forward_channels, messenger
from linkatlas.operators.joins import lookup_join
from linkatlas.sources.scratch import keep, keeps_only_result

ITERATIONS_PER_CHECKPOINT = 5

# Safe as a sentinel because site names are never empty.
_DANGLING_NODE_KEY = ""


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("source_site", "target_site")).alias("end", "site")
    )
    return endpoints.groupBy("site").agg(
        F.count_if(F.col("end") == 1).alias("in_degree"),
        F.count_if(F.col("end") == 0).alias("out_degree"),
    )


def _merge_dangling_nodes(
    channels: DataFrame, degrees: DataFrame, size: int
) -> DataFrame:
    """Merge dangling nodes into one receiver, adding each channel's ``links`` count and receiver ``out_degree``."""
    non_dangling = degrees.filter(F.col("out_degree") > 0).selectExpr(
        "site AS receiver", "out_degree"
    )
    return (
        lookup_join(channels, non_dangling, "receiver", stored=True)
        .groupBy(
            "sender",
            F.when(F.col("out_degree").isNull(), _DANGLING_NODE_KEY)
            .otherwise(F.col("receiver"))
            .alias("receiver"),
            F.coalesce("out_degree", F.lit(size)).alias("out_degree"),
        )
        .agg(F.count("receiver").alias("links"))
    )


@keeps_only_result
def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each site's degrees and its PageRank after a fixed number of iterations. The ranks sum to 1.

    ``edges`` must be materialized, distinct and unweighted. Dangling nodes distribute their rank across all sites.
    """
    degrees = keep(_compute_degrees(edges))
    num_sites = max(degrees.count(), 1)
    dangling_node = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(_DANGLING_NODE_KEY).alias("sender")
    )
    dangling_channels = degrees.select(
        F.lit(_DANGLING_NODE_KEY).alias("sender"), F.col("site").alias("receiver")
    )
    # The merged node also handles teleportation, so a null-receiver channel retains it when no site is dangling.
    channels = (
        forward_channels(edges)
        .unionByName(dangling_channels)
        .unionByName(dangling_node, allowMissingColumns=True)
    )

    teleport_mass = F.when(
        F.col("receiver") == _DANGLING_NODE_KEY, 1 - damping
    ).otherwise(0)
    contribution = (
        damping * F.sum(F.col("links") * F.col("share")) + teleport_mass
    ) / F.max("out_degree")
    # The first send initializes every site's rank, and the join after the loop is the last iteration.
    contributions = dangling_node.toDF("site").withColumn("share", F.lit(1 / num_sites))
    with messenger(keep(_merge_dangling_nodes(channels, degrees, num_sites))) as send:
        for remaining in reversed(range(iterations)):
            contributions = (
                send(contributions)
                .groupBy("receiver")
                .agg(contribution)
                .toDF("site", "share")
            )
            if remaining % ITERATIONS_PER_CHECKPOINT == 0:
                contributions = keep(contributions)

    messages = lookup_join(
        channels, contributions.toDF("sender", "share"), "sender", "inner", stored=True
    )
    return degrees.join(
        messages.groupBy("receiver").agg(F.sum("share")).toDF("site", "pagerank"),
        "site",
    )
