import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linkatlas.llm import jaccard, voronoi
from linkatlas.llm.arrays import splitmix64
from linkatlas.llm.jaccard import count_links, group_near_copies, similarity_links
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_by_id,
    random_text,
    with_clashing_columns,
    words_of,
)
from tests.support import to_multiset, get_executed_plan


def patchwork(seed):
    """Concatenate a sample of 12 shared lines, so Jaccard distances vary widely and no document has unique shingles."""
    return " ".join(
        random_text(line, 25)
        for line in sorted(random.Random(seed).sample(range(12), 3 + seed % 4))
    )


CHAIN = random_text(20, 400).split()
TEXTS = [
    *(" ".join(CHAIN[start : start + 100]) for start in range(0, 300, 10)),
    *(apply_random_edits(random_text(21, 120), seed, seed % 7) for seed in range(60)),
    *map(patchwork, range(70)),
    # Boundary cases: sharing 3 of 4 shingles exactly meets the 0.75 threshold; 2 of 3 is below it.
    *("a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"),
    *(
        "two words",
        "Ünï",
        "ünï",
        random_text(22, 40_000),
        apply_random_edits(random_text(22, 40_000), 1, 300),
    ),
    *EDGE_CASE_TEXTS * 2,
]
ROWS = [((i * 37) % 211 - 50, text) for i, text in enumerate(TEXTS)]


def shingle_set(text, size=5):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def component_labels(shingles, threshold):
    labels = list(range(len(shingles)))
    for left, right in combinations(range(len(shingles)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force(rows, size=5, threshold=0.75):
    ids, texts = zip(*sort_by_id(rows))
    shingles = [shingle_set(text, size) for text in texts]
    labels = component_labels(shingles, Fraction(str(threshold)))
    return Counter(
        (ids[row], len(shingles[row]), ids[label], row == label)
        for row, label in enumerate(labels)
    )


def link_counts(shingles, threshold=0.75):
    counts = [0] * len(shingles)
    for left, right in combinations(range(len(shingles)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            counts[left] += 1
            counts[right] += 1
    return counts


def brute_force_link_counts(rows):
    ids, texts = zip(*sort_by_id(rows))
    shingles = [shingle_set(text) for text in texts]
    canonical_ids = [ids[label] for label in component_labels(shingles, Fraction(3, 4))]
    return Counter(zip(ids, map(len, shingles), canonical_ids, link_counts(shingles)))


@pytest.mark.parametrize("size, threshold", [(5, 0.75), (2, 0.9)])
def test_near_duplicate_groups_match_brute_force(spark, size, threshold):
    groups_df = group_near_copies(make_documents_df(spark, ROWS), size, threshold)
    assert to_multiset(groups_df.drop("document")) == brute_force(ROWS, size, threshold)


def test_oversized_regions_are_split_across_tasks(spark, as_if_large):
    assert to_multiset(
        group_near_copies(make_documents_df(spark, ROWS), task_bytes=6000).drop(
            "document"
        )
    ) == brute_force(ROWS)


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(9, 10)])
def test_recursion_within_a_task_preserves_connected_components(monkeypatch, threshold):
    monkeypatch.setattr(voronoi, "SMALL_REGION_PAIRS", 0)
    texts = [
        *map(patchwork, range(250)),
        *(
            apply_random_edits(random_text(1, 150), seed, 1 + seed % 6)
            for seed in range(150)
        ),
    ]
    indices = np.arange(len(texts))
    shingled_docs = voronoi.ShingledDocuments(pa.array(texts), indices, 5, threshold)
    shingled_docs.join(np.zeros_like(indices), splitmix64(indices))
    expected = component_labels([shingle_set(text) for text in texts], threshold)
    assert (
        len(set(zip(shingled_docs.classes, expected)))
        == len(set(shingled_docs.classes))
        == len(set(expected))
    )
    assert len(shingled_docs.links) == len(texts) - len(set(expected))


def test_link_counts_match_brute_force_with_duplicate_rows_null_ids_and_clashing_columns(
    spark,
):
    rows = [*ROWS, *ROWS[20:50] * 2, (None, TEXTS[30]), (None, None)]
    assert to_multiset(
        count_links(with_clashing_columns(make_documents_df(spark, rows)))
    ) == brute_force_link_counts(rows)


def test_links_are_counted_once_across_tasks_and_levels(spark, as_if_large):
    rows = list(enumerate([*TEXTS[:160], *[TEXTS[31]] * 80]))
    assert to_multiset(
        count_links(make_documents_df(spark, rows), task_bytes=15_000)
    ) == brute_force_link_counts(rows)


def test_recursion_within_a_task_counts_every_link_once(monkeypatch):
    monkeypatch.setattr(voronoi, "SMALL_REGION_PAIRS", 0)
    texts = [
        *map(patchwork, range(150)),
        *(
            apply_random_edits(random_text(1, 150), seed, 1 + seed % 6)
            for seed in range(150)
        ),
    ]
    indices = np.arange(len(texts))
    common_fields = {"copies": 1, "is_pivot": False, "origin": 0, "regions": [0]}
    link_counter = voronoi.LinkCounter(
        pa.Table.from_pylist([common_fields | {"key": i} for i in indices])
    )
    voronoi.ShingledDocuments(
        pa.array(texts), indices, 5, Fraction(3, 4), link_counter
    ).join(0 * indices, splitmix64(indices))
    assert link_counter.counts.tolist() == link_counts(
        [shingle_set(text) for text in texts]
    )


@pytest.mark.parametrize("sides", [[0], [1, -1]])
def test_each_close_pair_is_assigned_to_exactly_one_subregion(sides):
    points, sides = np.random.default_rng(0).integers(0, 100, 120) / 100, np.resize(
        sides, 120
    )
    distances = np.abs(points[:, None] - np.array([0.1, 0.3, 0.3, 0.8]))
    pair_counts = Counter()
    for _, members, new_sides in voronoi.iter_subregions(
        distances, sides, splitmix64(np.arange(120)), 0.05, parts=2
    ):
        pair_counts.update(
            (a, b)
            for (a, side_a), (b, side_b) in combinations(zip(members, new_sides), 2)
            if side_a == -side_b
        )
    candidate_pairs = [
        (a, b) for a, b in combinations(range(120), 2) if sides[a] == -sides[b]
    ]
    assert all(
        pair_counts[a, b] == 1
        for a, b in candidate_pairs
        if abs(points[a] - points[b]) <= 0.05
    )
    assert pair_counts.total() < 0.6 * len(candidate_pairs)


def test_slice_regions_are_independent_of_row_order():
    indices = np.arange(40)
    columns = dict.fromkeys(
        ("key", "label", "draw", "n_bytes"), indices
    ) | dict.fromkeys(("side", "region"), [0] * 40)
    table = pa.table(
        columns
        | {
            "origin": [0] * 40,
            "is_pivot": indices < 8,
            "text": list(map(patchwork, range(40))),
        }
    )
    forward_result, reversed_result = (
        jaccard._join_slice(table.take(indices[::step]), 5, Fraction(3, 4))
        for step in (1, -1)
    )
    assert to_multiset(forward_result) == to_multiset(reversed_result)


def test_texts_are_filtered_before_shuffle(spark, as_if_large):
    texts_df = spark.range(1000).selectExpr("id AS key", "string(id) AS text")
    member_texts_df = jaccard._get_member_texts(
        spark.range(20).selectExpr("id div 2 AS key"), texts_df
    )
    assert to_multiset(member_texts_df) == to_multiset(
        (key, str(key)) for key in range(10)
    )
    assert (
        "Exchange hashpartitioning"
        in get_executed_plan(member_texts_df).partition("BroadcastHashJoin")[0]
    )


def test_large_group_yields_a_linear_number_of_valid_links(spark):
    rows = [
        (seed, apply_random_edits(random_text(1, 120), seed, seed % 3))
        for seed in range(900)
    ]
    shingles = [shingle_set(text) for _, text in rows]
    links = similarity_links(
        make_documents_df(spark, rows), task_bytes=100_000
    ).collect()
    assert len(rows) - 1 <= len(links) < 5 * len(rows)
    for left, right, similarity in links:
        assert (
            left < right
            and similarity
            == len(shingles[left] & shingles[right])
            / len(shingles[left] | shingles[right])
            >= 0.75
        )


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    rows = [
        (None, "a b c"),
        (3, "a b c"),
        (3, "a b c"),
        (5, "d"),
        (5, "e"),
        (None, None),
        (None, "f"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    groups_df = group_near_copies(docs_df)
    assert to_multiset(groups_df.drop("document")) == brute_force(rows)
    assert to_multiset(groups_df.select("document.*")) == to_multiset(docs_df)


@pytest.mark.parametrize("join", [group_near_copies, count_links])
def test_empty_input(spark, join):
    assert join(make_documents_df(spark, [])).collect() == []
