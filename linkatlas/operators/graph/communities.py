"""Detect communities of densely interlinked sites by multilevel modularity optimization.

Implements the Louvain method of Blondel, Guillaume, Lambiotte and Lefebvre ("Fast unfolding of communities in large
networks", 2008), with parallel node moves as in Lu, Halappanavar and Kalyanaraman ("Parallel heuristics for scalable
community detection", 2015). Unlike plain label propagation, it keeps a few high-degree hubs from collapsing the graph
into one community. Node IDs are 64-bit hashes of the sites, which makes every join and aggregation cheaper.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkatlas.operators.graph.contraction import flatten_levels, relabel_endpoints
from linkatlas.operators.graph.edges import get_sites
from linkatlas.operators.graph.messages import SendFn, bidirectional_channels, messenger
from linkatlas.operators.joins import lookup_join
from linkatlas.sources.scratch import keep, keeps_only_result

_TIE_TOLERANCE = 1e-6
# Parallel moves can oscillate forever. Stop if the move rate exceeds this fraction of the rate two sweeps earlier.
_OSCILLATION_THRESHOLD = 0.75


def _is_self_loop() -> Column:
    return F.col("sender") == F.col("receiver")


def _run_sweep(
    nodes: DataFrame, send: SendFn, total_degree: int, seed: Column
) -> DataFrame:
    """Move each node to the neighbouring group with the highest modularity gain. Ties favour the current group."""
    groups = nodes.groupBy("group").agg(
        F.sum("degree").alias("volume"), F.count("*").alias("members")
    )
    messages = send(
        lookup_join(nodes.select("site", "group"), groups, "group", stored=True)
    )
    candidates = messages.groupBy(
        "receiver", "degree", "group", "volume", "members"
    ).agg(F.sum("weight").alias("weight"), F.bool_or(_is_self_loop()).alias("is_own"))
    is_own, group = F.col("is_own"), F.col("group")
    volume_without_node = F.col("volume") - F.when(is_own, F.col("degree")).otherwise(0)
    gain = (
        F.col("weight")
        - F.col("degree") * (volume_without_node / total_degree)
        + _TIE_TOLERANCE * F.when(is_own, 1).otherwise(group / 2.0**64)
    )
    best_moves = candidates.groupBy(F.col("receiver").alias("site"), "degree").agg(
        F.max(F.when(is_own, group)).alias("current"),
        F.max_by("group", gain).alias("best"),
        (
            F.max(F.when(is_own, F.col("members"))) + F.max_by("members", gain) == 2
        ).alias("both_alone"),
    )
    # Two singletons that select each other would just swap groups, so only one of them may move.
    skip_move = F.col("both_alone") & (F.hash(seed, "best") < F.hash(seed, "current"))
    new_group = F.when(skip_move, F.col("current")).otherwise(F.col("best"))
    return best_moves.select(
        "site",
        "degree",
        new_group.alias("group"),
        (new_group != F.col("current")).alias("moved"),
    )


def _move_nodes(
    weighted_edges: DataFrame, nodes: DataFrame, total_degree: int, settled_share: float
) -> DataFrame:
    """Run sweeps until they converge or oscillate. Return materialized rows of ``site``, ``degree`` and ``group``."""
    # Zero-weight self-loops ensure that each node receives a message about its own group.
    self_loops = nodes.selectExpr(
        "site AS sender", "site AS receiver", "0L AS weight", "degree"
    )
    neighbour_edges = lookup_join(
        weighted_edges.filter(~_is_self_loop()),
        self_loops.select("receiver", "degree"),
        "receiver",
        stored=True,
    )
    with messenger(keep(neighbour_edges.unionByName(self_loops))) as send:
        move_rates = []
        while True:
            nodes = keep(
                _run_sweep(nodes, send, total_degree, F.lit(f"sweep {len(move_rates)}"))
            )
            move_rates.append(
                nodes.agg(F.avg(F.col("moved").cast("int"))).first()[0] or 0.0
            )
            if move_rates[-1] <= settled_share or (
                len(move_rates) > 2
                and move_rates[-1] > _OSCILLATION_THRESHOLD * move_rates[-3]
            ):
                return nodes.drop("moved")


def _init_singleton_communities(weighted_edges: DataFrame) -> DataFrame:
    """Assign each node to its own ``group``, and compute its ``degree`` and self-loop weight (``inside``)."""
    return keep(
        weighted_edges.groupBy(F.col("sender").alias("site")).agg(
            F.sum("weight").alias("degree"),
            F.sum(F.when(_is_self_loop(), F.col("weight")).otherwise(0)).alias(
                "inside"
            ),
        )
    ).withColumn("group", F.col("site"))


def _aggregate_graph(weighted_edges: DataFrame, level: DataFrame) -> DataFrame:
    relabelled = relabel_endpoints(weighted_edges, level, ("sender", "receiver"))
    return keep(
        relabelled.groupBy("sender", "receiver").agg(F.sum("weight").alias("weight"))
    )


def _compute_modularity(singletons: DataFrame, total_degree: int) -> float:
    terms = F.col("inside") / total_degree - (F.col("degree") / total_degree) ** 2
    return round(singletons.agg(F.sum(terms)).first()[0] or 0.0, 9)


@keeps_only_result
def communities(
    edges: DataFrame, settled_share: float = 0.05, min_gain: float = 0.01
) -> DataFrame:
    """Return each site's ``community``, identified by its minimum site, with its size and ``inside_share``.

    ``edges`` must be materialized. ``inside_share`` is the fraction of the members' total degree that comes from
    internal edges; a link farm scores near 1. Each level sweeps until at most ``settled_share`` of its nodes move or
    the move rate plateaus, then contracts each group into a single node. Levels are added while modularity improves by
    at least ``min_gain``. A final refinement pass lets individual sites leave the community an early merge assigned.
    """
    hashed_edges = edges.withColumns(
        {endpoint: F.xxhash64(endpoint) for endpoint in ("source_site", "target_site")}
    )
    weighted_edges = site_edges = keep(
        bidirectional_channels(hashed_edges).withColumn(
            "weight", F.lit(1).cast("bigint")
        )
    )
    nodes = site_nodes = _init_singleton_communities(weighted_edges)
    total_degree = weighted_edges.count()

    levels, modularity, gain = [], -1.0, min_gain
    while gain >= min_gain:
        level = _move_nodes(weighted_edges, nodes, total_degree, settled_share)
        weighted_edges = _aggregate_graph(weighted_edges, level)
        nodes = _init_singleton_communities(weighted_edges)
        gain = _compute_modularity(nodes, total_degree) - modularity
        if gain > 0:
            levels = [*levels, level]
            modularity = modularity + gain

    assignments = keep(
        site_nodes.select("site", "degree").join(flatten_levels(levels), "site")
    )
    refined = _move_nodes(site_edges, assignments, total_degree, settled_share)
    inside_shares = _init_singleton_communities(
        _aggregate_graph(site_edges, refined)
    ).selectExpr("group", "inside / degree AS inside_share")
    site_names = get_sites(edges).select(
        F.xxhash64("site").alias("site"), F.col("site").alias("name")
    )
    members = keep(site_names.join(refined, "site").selectExpr("name AS site", "group"))
    community_stats = members.groupBy("group").agg(
        F.min("site").alias("community"), F.count("*").alias("community_size")
    )
    return lookup_join(
        members, community_stats.join(inside_shares, "group"), "group", stored=True
    ).drop("group")
