from collections import Counter

import pytest

from linkatlas.llm import exchange
from linkatlas.llm.documents import to_keyed_documents
from linkatlas.llm.substrings import (
    find_nonbranching_paths,
    remove_repeated_spans,
    find_repeated_edges,
    find_repeated_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_by_id,
    random_text,
    with_clashing_columns,
    words_of,
)

PASSAGE = random_text(0, 60)
TEXTS = [
    f"{random_text(1, 30)} {PASSAGE} {random_text(2, 30)}",
    f"{PASSAGE}\n\n{random_text(3, 5)}\t{PASSAGE}",
    f"{random_text(4, 7)} {' '.join(PASSAGE.split()[:19])} end",
    f"{random_text(5, 7)} {' '.join(PASSAGE.split()[10:30])} end",
    PASSAGE.upper(),
    *(apply_random_edits(random_text(6, 200), seed, 4) for seed in range(12)),
    *(random_text(seed, 300, vocabulary=2) for seed in range(30)),
    f"{random_text(7, 60_000)} {PASSAGE}",
    *EDGE_CASE_TEXTS,
]
ROWS = [((i * 37) % 101 - 50, text) for i, text in enumerate(TEXTS)]


def brute_force(rows, window):
    seen, result = set(), Counter()
    for doc_id, text in sort_by_id(rows):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), retained_words] += 1
    return result


def collect_results(df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words_of(row.text)))
        for row in df.collect()
    )


@pytest.mark.parametrize("window", [20, 8, 1])
def test_span_removal_matches_brute_force(spark, window):
    assert collect_results(
        remove_repeated_spans(make_documents_df(spark, ROWS), window)
    ) == brute_force(ROWS, window)


def test_hash_collisions_do_not_affect_results(spark):
    assert collect_results(
        remove_repeated_spans(make_documents_df(spark, ROWS[:40]), 8, hash_bits=9)
    ) == brute_force(ROWS[:40], 8)


def test_multi_stage_shuffle_matches_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(exchange, "TEXT_BYTES_PER_SLOT", 20_000)
    monkeypatch.setattr(exchange, "MAX_PACKETS_PER_BLOCK", 4)
    assert collect_results(
        remove_repeated_spans(make_documents_df(spark, ROWS))
    ) == brute_force(ROWS, 20)


def test_paths_end_at_merge_and_branch_points(spark):
    keyed_df = to_keyed_documents(
        make_documents_df(
            spark, [(1, "a b c d e f g h"), (2, "x a b c d e f g y"), (3, "d e f g z")]
        )
    )
    paths_df = find_nonbranching_paths(find_repeated_edges(keyed_df.coalesce(1), 3), 3)
    assert sorted(map(tuple, paths_df.collect())) == [(1, 0, 5), (1, 3, 4)]


def test_spans_reference_an_earlier_occurrence_of_the_same_words(spark):
    words = {doc_id: words_of(text) for doc_id, text in ROWS}
    spans = find_repeated_spans(make_documents_df(spark, ROWS)).collect()
    assert max(span.n_words for span in spans) > 20
    for doc_id, start, length, source_id, source_start in spans:
        assert (source_id, source_start) < (doc_id, start)
        assert (
            words[doc_id][start : start + length]
            == words[source_id][source_start : source_start + length]
        )


def test_preserves_whitespace_in_retained_text_and_original_row(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [(1, " a b c\n"), (2, "x\ny  a b\tc\nz\n\nw a b c "), (3, None)]
        )
    )
    rows = sorted(remove_repeated_spans(docs_df, window=3).collect())
    assert [row.text for row in rows] == [" a b c\n", "x\ny  z\n\nw", ""]
    assert [row.document for row in rows] == docs_df.collect()


def test_duplicate_rows_and_null_ids_are_treated_as_later_occurrences(spark):
    rows = [
        (None, PASSAGE),
        (4, PASSAGE),
        (4, PASSAGE),
        (4, random_text(9, 25)),
        (None, None),
    ]
    assert collect_results(
        remove_repeated_spans(make_documents_df(spark, rows))
    ) == brute_force(rows, 20)


def test_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
