"""Connected components by iterative graph contraction.

Each node is merged into the node with the lowest pseudo-random priority that it is known to be connected to. Using only
direct neighbours would shrink any graph, even a long chain, by an expected constant factor per level (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020). Here each task first finds the components of its own
partition, much like a partial aggregation, which greatly reduces both the shuffle size and the number of levels.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkatlas.operators.graph.contraction import flatten_levels, relabel_endpoints
from linkatlas.operators.joins import lookup_join
from linkatlas.sources.scratch import keep, keeps_only_result

PAIRS_AT_ONCE = 500_000


def _find_component_roots(pairs: pa.Table) -> pa.RecordBatch:
    """Map each node in ``pairs`` to its root, the lowest-priority node in its component, using union-find."""
    node_ids, priorities = (
        pa.concat_arrays(pairs[col_index].chunks + pairs[col_index + 1].chunks)
        for col_index in (0, 2)
    )
    priority_order = np.argsort(priorities.to_numpy())
    nodes = node_ids.take(priority_order).dictionary_encode()
    endpoints = np.empty_like(priority_order)
    endpoints[priority_order] = nodes.indices.to_numpy()

    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes.dictionary))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch(
        {"site": nodes.dictionary, "root": nodes.dictionary.take(root)}
    )


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= PAIRS_AT_ONCE:
            yield _find_component_roots(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _find_component_roots(pa.Table.from_batches(buffer))


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each site's ``component`` (its minimum site) and ``component_size``. Sites may be strings or numbers."""
    endpoint_cols = ("site", "root")
    node_type = edges.schema["source_site"].dataType.simpleString()
    pairs, levels = edges.select("source_site", "target_site"), []
    while not levels or not pairs.isEmpty():
        seed = F.lit(f"level {len(levels)}")
        with_priorities = pairs.select(
            "*", *(F.xxhash64(seed, endpoint) for endpoint in pairs.columns)
        )
        local_roots = keep(
            with_priorities.mapInArrow(
                _find_partition_components, f"site {node_type}, root {node_type}"
            )
        )
        levels.append(
            keep(
                local_roots.groupBy("site").agg(
                    F.min_by("root", F.xxhash64(seed, "root")).alias("group")
                )
            )
        )
        cross_group_edges = relabel_endpoints(
            local_roots, levels[-1], endpoint_cols
        ).filter(F.col("site") != F.col("root"))
        pairs = keep(
            cross_group_edges.select(
                F.least(*endpoint_cols), F.greatest(*endpoint_cols)
            )
            .toDF(*endpoint_cols)
            .distinct()
        )

    members = keep(flatten_levels(levels))
    components = members.groupBy("group").agg(
        F.min("site").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(members, components, "group", stored=True).drop("group")
