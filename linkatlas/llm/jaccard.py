"""Exact n-gram Jaccard similarity join using recursive Voronoi partitioning.

The join starts from the regions built by ``neighbourhoods`` and partitions them as described in ``voronoi``. Each level
is one Spark job. A region that fits in a task is fully processed there. A larger one is split into slices that share
the same pivots, and the resulting subregions form the next level.

Grouping only looks for links between separate components. A document is pruned from a region once it is connected to
all of its candidates, and documents with the most unresolved pairs become pivots. A group of n near-duplicates thus
takes about n comparisons per outlier instead of n squared, and produces about n links. ``count_links`` does not prune
connected pairs, and its tasks emit one count per document.
"""

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkatlas.llm.copies import mark_exact_duplicates
from linkatlas.llm.documents import to_keyed_documents, materialize_to_scratch
from linkatlas.llm.neighbourhoods import build_initial_regions
from linkatlas.llm.voronoi import (
    NUM_PIVOTS,
    ShingledDocuments,
    LinkCounter,
    iter_subregions,
)
from linkatlas.operators.graph.components import connected_components
from linkatlas.operators.joins import lookup_join
from linkatlas.operators.ordered import top_n_per_group
from linkatlas.sources.scratch import keeps_only_result

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75
TASK_BYTES = 4 << 20

_BITMAP_WORDS = 1 << 20
# Tasks emit three row types: links (partner is set), next-level region members (side is set), and link counts.
_JOIN_RESULT_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in (
            "key",
            "partner",
            "origin",
            "region",
            "subregion",
            "side",
            "n_bytes",
            "n_links",
        )
    }
    | {"similarity": pa.float64()}
)


def _build_result_table(**columns: np.ndarray) -> pa.Table:
    num_rows = len(columns["key"])
    return pa.table(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _JOIN_RESULT_SCHEMA
        ],
        schema=_JOIN_RESULT_SCHEMA,
    )


def _join_slice(rows: pa.Table, size: int, threshold: Fraction) -> pa.Table:
    # Cells are numbered by pivot index, so the pivot order must be the same in every slice.
    rows = rows.sort_by("key")
    keys, sides, labels, n_bytes = (
        rows[name].to_numpy() for name in ("key", "side", "label", "n_bytes")
    )
    key_hashes = rows["draw"].to_numpy().view(np.uint64)
    pivots = np.flatnonzero(rows["is_pivot"].to_numpy())
    link_counter = LinkCounter(rows) if "copies" in rows.column_names else None
    documents = ShingledDocuments(
        rows["text"].combine_chunks(), labels, size, threshold, link_counter
    )
    results = []
    if len(pivots):
        distances = documents.compare(np.arange(len(keys)), sides, pivots)
        non_pivots = np.flatnonzero(~np.isin(keys, keys[pivots]))
        # Split cells in half so that regions shrink even if all documents have the same nearest pivot.
        subregions = iter_subregions(
            distances[non_pivots],
            sides[non_pivots],
            key_hashes[non_pivots],
            documents.radius,
            parts=2,
        )
        for subregion_id, indices, member_sides in subregions:
            region_cols = {
                name: np.full(len(indices), rows[name][0].as_py())
                for name in ("origin", "region")
            }
            region_cols["subregion"] = np.full(len(indices), subregion_id)
            results.append(
                _build_result_table(
                    key=keys[non_pivots[indices]],
                    side=member_sides,
                    n_bytes=n_bytes[non_pivots[indices]],
                    **region_cols
                )
            )
    else:
        documents.join(sides, key_hashes)
    if link_counter:
        results.append(
            _build_result_table(
                key=keys[link_counter.counts > 0],
                n_links=link_counter.counts[link_counter.counts > 0],
            )
        )
    links = np.array(
        documents.links, [("member", "i8"), ("pivot", "i8"), ("similarity", "f8")]
    )
    endpoints = {"key": keys[links["member"]], "partner": keys[links["pivot"]]}
    return pa.concat_tables(
        [
            *results,
            _build_result_table(similarity=links["similarity"].copy(), **endpoints),
        ]
    )


def _get_pending_members(members: DataFrame, task_bytes: int) -> DataFrame:
    """Return members that still have ``open_pairs``, with the number of ``slices`` their region needs."""
    side_counts = F.array(
        *(F.count_if(F.col("side") == side) for side in (1, 0, -1))
    ).alias("opposite")
    region_stats = members.groupBy("region").agg(
        side_counts, F.ceil(F.sum("n_bytes") / task_bytes).alias("slices")
    )
    label_counts = members.groupBy(
        "region", (-F.col("side")).alias("side"), "label"
    ).agg(F.count("*").alias("connected"))
    # Spark only splits a skewed region's partition if both sides of the join come directly from a shuffle.
    joined = members.join(
        materialize_to_scratch(label_counts), ["region", "side", "label"], "left"
    ).join(materialize_to_scratch(region_stats), "region")
    open_pairs = F.expr("opposite[side + 1] - coalesce(connected, 0)").alias(
        "open_pairs"
    )
    return joined.select(*members.columns, "slices", open_pairs).where("open_pairs > 0")


def _join_level(
    members: DataFrame, texts: DataFrame, level: int, size: int, threshold: Fraction
) -> DataFrame:
    members = members.withColumn("draw", F.xxhash64("key", F.lit(level)))
    pivots = top_n_per_group(
        members.where("slices > 1"),
        ["region"],
        [F.desc("open_pairs"), "draw", "key"],
        NUM_PIVOTS,
    )
    pivots = pivots.drop("place").selectExpr(
        "*", "explode(sequence(0, slices - 1)) AS slice", "true AS is_pivot"
    )
    salted_members = members.selectExpr(
        "*", "pmod(xxhash64(draw), slices) AS slice", "false AS is_pivot"
    )
    slices = (
        salted_members.unionByName(pivots)
        .drop("slices", "open_pairs")
        .join(texts, "key")
        .groupBy("region", "slice")
    )
    return slices.applyInArrow(
        lambda rows: _join_slice(rows, size, threshold),
        from_arrow_schema(_JOIN_RESULT_SCHEMA),
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Filter ``texts`` to the keys in ``members``, prefiltering with a fixed-size bitmap before the shuffle."""
    word_index = F.pmod(F.xxhash64("key"), F.lit(_BITMAP_WORDS)).alias("word")
    bit_mask = F.expr("shiftleft(1L, hash(key))")
    bitmap = materialize_to_scratch(
        members.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    probed = texts.select("*", word_index).join(F.broadcast(bitmap), "word")
    candidates = probed.where(bit_mask.bitwiseAND(F.col("bits")) != 0).select(
        *texts.columns
    )
    # Use an inner join because Spark would push a semi-join below the bitmap filter.
    return candidates.join(members.select("key").distinct(), "key")


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``label`` column holding the smallest ``key`` in each row's connected component."""
    joined = rows.join(
        components.selectExpr("site AS key", "component AS label"), "key", "left"
    )
    return joined.withColumn("label", F.coalesce("label", "key"))


def _run_similarity_join(
    rows: DataFrame,
    size: int,
    threshold: float,
    task_bytes: int,
    counting: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the join results from all levels, and the ``n_shingles`` and ``label`` of every ``key``.

    If ``counting`` is set, ``rows`` must have a ``copies`` column with the number of occurrences of each text.
    """
    if size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    members, shingle_counts = build_initial_regions(rows, size, exact_threshold)
    members = materialize_to_scratch(members).selectExpr(
        "*", "region AS origin", "0L AS side", "key AS label"
    )
    members = materialize_to_scratch(_get_pending_members(members, task_bytes))
    texts, results = rows.select("key", "text"), None
    if counting:
        regions_by_key = members.groupBy("key").agg(
            F.collect_list("region").alias("regions")
        )
        texts = _get_member_texts(members, rows.select("key", "text", "copies")).join(
            regions_by_key, "key"
        )
    for level in count():
        texts = materialize_to_scratch(_get_member_texts(members, texts))
        level_results = materialize_to_scratch(
            _join_level(members, texts, level, size, exact_threshold)
        )
        results = level_results if results is None else results.union(level_results)
        links = results.where("partner IS NOT NULL")
        components = connected_components(
            links.selectExpr("key AS source_site", "partner AS target_site")
        )

        region = F.xxhash64("region", "subregion").alias("region")
        members = level_results.where("side IS NOT NULL").select(
            region, "origin", "side", "key", "n_bytes"
        )
        if not members.isEmpty():
            labelled = (
                members.withColumn("label", F.col("key"))
                if counting
                else materialize_to_scratch(_with_component_labels(members, components))
            )
            members = materialize_to_scratch(_get_pending_members(labelled, task_bytes))
        if members.isEmpty():
            return results, _with_component_labels(shingle_counts, components)


@keeps_only_result
def similarity_links(
    docs: DataFrame,
    size: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return enough links (``doc_id``, the later ``other_id``, ``similarity``) to span every connected component.

    These links explain the groups from ``group_near_copies``. See that function for the arguments.
    """
    keyed_docs = to_keyed_documents(docs)
    links = _run_similarity_join(keyed_docs, size, threshold, task_bytes)[0].where(
        "partner IS NOT NULL"
    )
    pairs = links.selectExpr(
        "least(key, partner) AS key", "greatest(key, partner) AS partner", "similarity"
    ).distinct()
    pairs_with_ids = pairs.join(keyed_docs.select("key", "doc_id"), "key")
    pairs_with_ids = pairs_with_ids.join(
        keyed_docs.selectExpr("key AS partner", "doc_id AS other_id"), "partner"
    )
    return pairs_with_ids.select("doc_id", "other_id", "similarity")


@keeps_only_result
def _find_near_duplicate_groups(
    rows: DataFrame, size: int, threshold: float, task_bytes: int
) -> DataFrame:
    _, labelled = _run_similarity_join(rows, size, threshold, task_bytes)
    return labelled.join(
        rows.selectExpr("key AS label", "doc_id AS component_id"), "label"
    )


def group_near_copies(
    docs: DataFrame,
    size: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Group near-duplicates into connected components, linking documents with Jaccard similarity >= ``threshold``.

    Each document is a set of 64-bit hashes of its ``size``-word shingles, with ASCII letters lowercased. A text with
    fewer words is a single shingle. A text that is null or has no words has an empty set and is never linked.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the id of the group's first row), ``kept`` (true for that
    row) and ``document`` for every row. Identical rows are linked like any other duplicates, and null ids sort last.
    ``task_bytes`` is the approximate amount of text a task holds at once and does not affect the result.
    """
    keyed_docs = to_keyed_documents(docs)
    grouped = keyed_docs.join(
        _find_near_duplicate_groups(keyed_docs, size, threshold, task_bytes), "key"
    )
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "key = label AS kept", "document"
    )


@keeps_only_result
def count_links(
    docs: DataFrame,
    size: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Run the full join and return each row's ``doc_id``, ``n_shingles``, ``component_id`` and exact ``n_links``.

    ``n_links`` counts links to other rows; a text without words has none. See ``group_near_copies`` for arguments and
    edge cases. Exact duplicates are joined as one weighted row. Distinct near-duplicates are compared pairwise in tasks
    of bounded size, so a group of n takes n squared comparisons. Pairs are counted within each task, not shuffled.
    """
    keyed_docs = to_keyed_documents(docs)
    marked = mark_exact_duplicates(
        keyed_docs.selectExpr("key AS doc_id", "text", "doc_id AS own_id")
    )
    deduplicated = materialize_to_scratch(
        marked.where("kept").selectExpr(
            "doc_id AS key", "document.text", "group_size AS copies"
        )
    )
    results, labelled = _run_similarity_join(
        deduplicated, size, threshold, task_bytes, counting=True
    )

    link_counts = (
        results.where("n_links > 0")
        .groupBy("key")
        .agg(F.sum("n_links").alias("to_other_texts"))
    )
    component_ids = keyed_docs.selectExpr("key AS label", "doc_id AS component_id")
    text_stats = materialize_to_scratch(
        lookup_join(labelled.join(link_counts, "key", "left"), component_ids, "label")
    )
    doc_stats = lookup_join(
        marked.selectExpr("doc_id", "document.own_id", "keep_id AS key", "group_size"),
        text_stats,
        "key",
    )
    return doc_stats.selectExpr(
        "own_id AS doc_id",
        "n_shingles",
        "if(n_shingles > 0, component_id, own_id) AS component_id",
        "if(n_shingles > 0, group_size - 1 + coalesce(to_other_texts, 0), 0) AS n_links",
    )
