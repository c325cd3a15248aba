import pytest
import xxhash

from linkatlas.llm.syncmers import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    K,
    S,
    compute_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_clashing_columns,
    words_of,
)

PAIRS = "doc_id long, text string, other string"


def spark_hash(tokens):
    digest = 42
    for token in tokens:
        digest = xxhash.xxh64_intdigest(token.encode(), digest)
    return digest - (digest >> 63 << 64)


def brute_force(tokens, k, s):
    def is_closed_syncmer(start):
        smer_hashes = [
            spark_hash(tokens[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        return min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])

    return list(filter(is_closed_syncmer, range(len(tokens) - k + 1))) or [0]


def first_positions(fingerprint):
    pairs = (anchor.split(":") for anchor in reversed(fingerprint.split()))
    return {digest: int(position) for position, digest in pairs}


@pytest.mark.parametrize(
    "k, s, unit, split",
    [(K, S, WORD_PATTERN, words_of), (12, 4, CHARACTER_PATTERN, list)],
)
def test_anchors_are_the_closed_syncmers(spark, k, s, unit, split):
    texts = [
        *(random_text(seed, seed) for seed in range(25)),
        random_text(1, 900, vocabulary=3),
        random_text(2, 4000),
    ]
    for row in compute_fingerprints(
        make_documents_df(spark, enumerate(texts)), k=k, s=s, unit=unit
    ).collect():
        positions = [anchor.position for anchor in row.anchors]
        assert positions == brute_force(split(texts[row.doc_id]), k, s)
        assert all(
            current - previous <= k - s
            for previous, current in zip(positions, positions[1:])
        )


def test_anchors_are_preserved_when_passage_is_embedded_in_longer_text(spark):
    rows = [
        (
            1,
            random_text(1, 200),
            f"{random_text(2, 37)}\n{random_text(1, 200)} {random_text(3, 50_000)}",
        )
    ]
    row = compute_fingerprints(make_documents_df(spark, rows, PAIRS), ["other"]).first()
    assert row.versus.other.shared == [
        (anchor.position, anchor.position + 37) for anchor in row.anchors
    ]


def test_shared_anchors_and_similarity_are_consistent_with_fingerprints(spark):
    rows = [
        (edits, random_text(1, 300), apply_random_edits(random_text(1, 300), 1, edits))
        for edits in (0, 3, 30, 300)
    ]
    rows.append(
        (400, random_text(1, 500, vocabulary=2), random_text(2, 500, vocabulary=2))
    )
    results = compute_fingerprints(
        make_documents_df(spark, rows, PAIRS), ["other"]
    ).collect()
    for row in results:
        left, right = first_positions(row.fingerprint), first_positions(
            row.versus.other.fingerprint
        )
        assert row.versus.other.shared == sorted(
            (left[digest], right[digest]) for digest in left.keys() & right
        )
        assert row.versus.other.likeness == len(left.keys() & right) / len(left | right)
    identical, lightly_edited, heavily_edited, unrelated, _ = (
        row.versus.other.likeness for row in results
    )
    assert 1 == identical > lightly_edited > heavily_edited > unrelated == 0


def test_short_and_unspaced_texts_use_character_level_matching(spark):
    short = random_text(1, 5)
    unspaced = random_text(2, 300).replace(" ", "")
    rows = [
        (1, f"{short} {random_text(3, 5)}", f"{short} {random_text(4, 5)}"),
        (2, unspaced, f"{unspaced[:900]} {random_text(5, 200)}"),
        (3, f"{short} {random_text(6, 200)}", short),
        (4, short, short.replace(" ", " \n")),
        (5, short, random_text(7, 5)),
    ]
    results = compute_fingerprints(
        make_documents_df(spark, rows, PAIRS), ["other"]
    ).collect()
    *partial_matches, whitespace_variant, unrelated = (
        row.versus.other for row in results
    )
    assert all(0 < pair.likeness < 1 for pair in partial_matches)
    assert all(
        {left - right for left, right in pair.shared_fine} == {0}
        for pair in partial_matches
    )
    assert (whitespace_variant.likeness, unrelated.likeness) == (1, 0)
    assert (
        partial_matches[2].fingerprint == results[3].fingerprint
        and "/" not in results[2].fingerprint
    )


def test_nested_document_fields_can_be_selected_with_similarity(spark):
    result_df = compute_fingerprints(
        make_documents_df(spark, [(1, "one", "one")], PAIRS), ["other"]
    )
    assert result_df.select(
        "document.text", "document.other", "versus.other.likeness"
    ).collect() == [("one", "one", 1)]


def test_handles_edge_case_and_duplicate_rows_without_python_udfs(spark):
    rows = [(None, text, text) for text in EDGE_CASE_TEXTS] * 2
    result_df = compute_fingerprints(
        with_clashing_columns(make_documents_df(spark, rows, PAIRS)), ["other"]
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    results = result_df.collect()
    assert (
        len(results) == len(rows)
        and results[0].fingerprint == results[1].fingerprint != results[3].fingerprint
    )
    assert all(
        row.versus.other.likeness == 1
        and row.versus.other.fingerprint == row.fingerprint
        for row in results
    )


def test_empty_input(spark):
    assert compute_fingerprints(make_documents_df(spark, [])).collect() == []
