from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkatlas.llm.mixture import WeightedRoundRobin
from linkatlas.llm.packing import pack_documents, assemble_sequences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    (
        doc_id,
        random_text(doc_id, doc_id % 40),
        ("web", "web", "books", "code")[doc_id % 4],
    )
    for doc_id in range(240)
]


def reference_schedule(sizes, window):
    """Yield per-queue token counts for each window by simulating the deficit counters from the start."""
    deficits, remaining = [0] * len(sizes), sum(sizes)
    while remaining:
        capacity, allocations = min(window, remaining), []
        remaining -= capacity
        for queue, size in enumerate(sizes):
            n_tokens, deficits[queue] = divmod(
                deficits[queue] + capacity * size, sum(sizes[queue:]) or 1
            )
            allocations.append(n_tokens)
            capacity -= n_tokens
        yield allocations


def get_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def check_and_count_window_tokens(pieces, window):
    """Assert that the pieces are contiguous and return per-source token counts for all but the last window."""
    windows = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset == windows[piece.sequence_id].total()
            and piece.length == len(get_token_ids(piece)) > 0
        )
        windows[piece.sequence_id][piece.source] += piece.length
    assert list(windows) == list(range(len(windows)))
    *full_windows, last_window = windows.values()
    assert (
        all(counts.total() == window for counts in full_windows)
        and last_window.total() <= window
    )
    return full_windows


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=6).filter(any),
    st.integers(1, 50),
)
def test_schedule_matches_sequential_deficit_scheduler_at_every_window(sizes, window):
    expected = np.array(list(reference_schedule(sizes, window)))
    schedule = WeightedRoundRobin(sizes, [0] * len(sizes))
    boundaries = np.arange(len(expected) + 1) * window
    for queue in range(len(sizes)):
        assert (
            np.diff(schedule.sent(queue, boundaries)[0]).tolist()
            == expected[:, queue].tolist()
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 40) | st.integers(0, 10**14),
            st.sampled_from([0, 0.01, 1, 3]),
        ),
        min_size=1,
    )
)
def test_positions_invert_the_schedule_at_any_size(queues):
    schedule = WeightedRoundRobin(*zip(*queues))
    for queue, (size, _) in enumerate(queues):
        token_indices = np.array([0, size // 3, size - 1] if size else [], np.int64)
        positions = schedule.position(queue, token_indices)
        assert (schedule.sent(queue, positions)[0] == token_indices).all()
        assert (schedule.sent(queue, positions + 1)[0] == token_indices + 1).all()


def test_windows_match_source_proportions_and_every_token_is_packed_once(
    spark, as_if_large, vocabulary, library_ids
):
    pieces = pack_documents(
        make_documents_df(spark, ROWS, SCHEMA), vocabulary, window=100
    ).collect()
    tokens_by_doc = defaultdict(list)
    sizes = Counter()
    for piece in sorted(pieces):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += get_token_ids(piece)
        sizes[piece.source] += piece.length
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text, _ in ROWS
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    for counts in check_and_count_window_tokens(pieces, 100):
        assert counts == pytest.approx(
            {source: 100 * size / sizes.total() for source, size in sizes.items()},
            abs=2,
        )


def test_weights_apply_until_a_source_is_exhausted(spark, vocabulary):
    pieces = pack_documents(
        make_documents_df(spark, ROWS, SCHEMA),
        vocabulary,
        {"books": 3, "web": 1, "absent": 9},
        window=100,
    ).collect()
    windows = check_and_count_window_tokens(pieces, 100)
    mixed_windows = [counts for counts in windows if counts["books"]]
    assert all(
        counts == pytest.approx({"books": 75, "web": 25}, abs=1)
        for counts in mixed_windows[:-1]
    )
    assert (windows[len(mixed_windows)], windows[-1]) == ({"web": 100}, {"code": 100})


@pytest.mark.parametrize(
    "window, weights", [(1024, {}), (50, {}), (1024, {"site7": 1})]
)
def test_preserves_proportions_across_hundreds_of_sources(
    spark, as_if_large, vocabulary, library_ids, window, weights
):
    sources = [None, *(f"site{i}" for i in range(1, 300))]
    rows = [(i, random_text(i, i // 3 % 30), sources[i // 3]) for i in range(900)]
    pieces = pack_documents(
        make_documents_df(spark, rows, SCHEMA), vocabulary, weights, window
    ).collect()
    tokens_by_doc = defaultdict(list)
    sizes = Counter()
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += get_token_ids(piece)
        sizes[piece.source] += 0 if piece.source in weights else piece.length
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text, _ in rows
    }
    for counts in check_and_count_window_tokens(pieces, window):
        packed_counts.update(
            {source: count for source, count in counts.items() if source not in weights}
        )
        progress = packed_counts.total() / sizes.total()
        assert (
            max(
                abs(packed_counts[source] - size * progress)
                for source, size in sizes.items()
            )
            < 3
        )


def test_handles_edge_case_rows_and_more_sources_than_queues(
    spark, vocabulary, library_ids
):
    rows = [
        (doc_id, text, [None, "a", "b", "c"][doc_id % 4])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(3, "one", "c"), (None, "no id", None)]
    docs_df = with_clashing_columns(make_documents_df(spark, rows, SCHEMA))
    pieces = pack_documents(
        docs_df, vocabulary, separator=70_000, max_queues=2
    ).collect()
    check_and_count_window_tokens(pieces, 1024)
    packed = Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(get_token_ids(piece), piece.start)
    )
    assert packed == Counter(
        (row[0], *token)
        for row in rows
        for token in enumerate([*library_ids(row[1]), 70_000])
    )


@pytest.mark.parametrize("words, padding", [(12, 3), (11, 0)])
def test_sequence_is_padded_unless_length_is_a_power_of_two(
    spark, vocabulary, library_ids, words, padding
):
    text = " the" * words
    rows = sorted(
        assemble_sequences(
            pack_documents(
                make_documents_df(spark, [(1, text, "a")], SCHEMA), vocabulary, window=8
            ),
            8,
            7,
        ).collect()
    )
    assert [token_id for row in rows for token_id in get_token_ids(row)] == [
        *library_ids(text),
        0,
        *[7] * padding,
    ]


def test_empty_input(spark, vocabulary):
    assert (
        pack_documents(make_documents_df(spark, [], SCHEMA), vocabulary).collect() == []
    )
