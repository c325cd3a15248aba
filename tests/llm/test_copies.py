import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkatlas.llm.copies import heavy_winners, mark_exact_duplicates, misra_gries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_by_id,
    sha256,
    with_clashing_columns,
)
from tests.support import to_multiset

TEXTS = [
    *["hot  text", "hot\r\ntext"] * 60,
    *(f"text {i // 2}" for i in range(200)),
    "hot text ",
    *EDGE_CASE_TEXTS,
]
ROWS = [((i * 37) % 401 - 50, text) for i, text in enumerate(TEXTS)]


def brute_force(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in sort_by_id(rows):
        ids_by_digest[sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""))].append(
            doc_id
        )
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, digest)
        for digest, ids in ids_by_digest.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("counters", [1, 4, 1000])
def test_duplicate_groups_match_brute_force_for_any_heavy_hitter_threshold(
    spark, as_if_large, counters
):
    assert to_multiset(
        mark_exact_duplicates(make_documents_df(spark, ROWS), counters).drop("document")
    ) == brute_force(ROWS)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from("aaaabbcdefgh"), min_size=1), min_size=1),
    st.integers(1, 5),
)
def test_misra_gries_summary_is_bounded_and_contains_all_heavy_hitters(
    batches, counters
):
    summaries = misra_gries(
        (pd.DataFrame({"text_sha256": batch}) for batch in batches), counters
    )
    candidates = [digest for summary in summaries for digest in summary["text_sha256"]]
    counts = Counter(sum(batches, []))
    assert len(candidates) <= counters
    assert {
        digest
        for digest, count in counts.items()
        if count > counts.total() / (counters + 1)
    } <= set(candidates)


def test_selects_canonical_rows_only_for_verified_heavy_hitters(spark):
    digest_expr = "IF(id % 3 = 1, 'hot', string(id)) AS text_sha256"
    digests_df = spark.range(300).selectExpr("id AS key", "id AS doc_id", digest_expr)
    assert to_multiset(heavy_winners(digests_df, 50)) == to_multiset(
        [("hot", 1, 1, 100)]
    )


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    rows = [
        *[(7, "hot")] * 9,
        (None, "hot"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (None, "c"),
        (None, None),
        (9, ""),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    marked_df = mark_exact_duplicates(docs_df, counters=2)
    assert to_multiset(marked_df.drop("document")) == brute_force(rows)
    assert to_multiset(marked_df.select("document.*")) == to_multiset(docs_df)


def test_empty_input(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).collect() == []
