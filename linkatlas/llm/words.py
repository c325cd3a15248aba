"""Tokenize a batch of texts and hash the words. A word is a contiguous run of non-separator bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linkatlas.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    get_element_indices,
    find_run_offsets,
    splitmix64,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
# Odd multiplier for the polynomial hash of a word sequence.
_SEQUENCE_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds each text's word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split texts into words. ``texts`` must not contain nulls."""
        data, text_offsets = get_bytes_and_offsets(texts)
        in_word = np.frombuffer(
            data.tobytes().translate(
                bytes(byte not in separators for byte in range(256))
            ),
            bool,
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        lengths = self.ends - self.starts
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            return splitmix64(
                (uint64_view[starts] << excess_bits)
                + remaining.astype(np.uint64) * _SEQUENCE_HASH_MULTIPLIER
            )

        hashes = hash_chunks(self.starts, lengths)
        long_word_ids = np.flatnonzero(lengths > 8)
        rows, chunk_indices = get_element_indices((lengths[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[rows]
        byte_offsets = 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(
                self.starts[word_ids] + byte_offsets, lengths[word_ids] - byte_offsets
            ),
        )
        return hashes

    def windows(
        self, size: int, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and starting word position of every n-gram of ``size`` words.

        With ``short_texts``, a text with at least one but fewer than ``size`` words yields one window of all its words.
        """
        counts = self.counts
        word_hashes = np.concatenate((self.hashes(), np.zeros(size, np.uint64)))
        window_counts = np.maximum(counts - size + 1, (counts > 0) & short_texts)
        hashes = np.zeros(len(self.starts), np.uint64)
        for offset in range(size):
            finished_starts = self.bounds[:-1][(counts > 0) & (counts <= offset)]
            finished_hashes = hashes[finished_starts]
            hashes *= _SEQUENCE_HASH_MULTIPLIER
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes[finished_starts] = finished_hashes
        text_ids, positions = get_element_indices(window_counts)
        return (
            splitmix64(hashes[self.bounds[text_ids] + positions]),
            text_ids,
            positions,
        )


def distinct_per_text(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (hash, text index) pairs and sort them by hash, then text. ``text_ids`` must already be sorted."""
    order = np.argsort(hashes, kind="stable")
    hashes, text_ids = hashes[order], text_ids[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return hashes[is_first], text_ids[is_first]


def dictionary_encode_sets(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode each text's set of hashes. Return the dictionary, the indices and the per-text offsets."""
    dictionary, indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(text_ids << 32 | indices)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return (
        dictionary,
        pairs & 0xFFFFFFFF,
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=num_texts)),
    )
