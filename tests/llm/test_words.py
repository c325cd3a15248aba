import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkatlas.llm.arrays import iter_block_slices, lengths_to_offsets
from linkatlas.llm.words import Words
from tests.llm.support import words_of

PARTS = [" ", "\n", "\x0b", "a", "b", "\x00", "é", " ", "abcdefgh", "abcdefghabcdefg"]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=14).map("".join), min_size=1, max_size=8
)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_window_hashes_are_equal_iff_words_are_equal(texts, size, short_texts):
    hashes, rows, positions = Words.of(pa.array(["cut off", *texts])[1:]).windows(
        size, short_texts
    )
    expected = {
        (row, position): tuple(words[position : position + size])
        for row, words in enumerate(map(words_of, texts))
        for position in range(max(len(words) - size + 1, short_texts and bool(words)))
    }
    assert list(zip(rows, positions)) == list(expected)
    assert (
        len(set(hashes))
        == len(set(expected.values()))
        == len(set(zip(hashes, expected.values())))
    )


def test_blocks_cover_all_rows_and_isolate_oversized_rows():
    blocks = iter_block_slices(lengths_to_offsets(np.array([2, 2, 9, 0, 3, 2])), 4)
    assert [(block.start, block.stop) for block in blocks] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
