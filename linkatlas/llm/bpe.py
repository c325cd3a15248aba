"""Byte-pair encoding (BPE) using an index of pair occurrences, and decoding.

Rather than merging one word at a time, each task concatenates the distinct words of its partition, block by block, and
maps each mergeable pair to all of its positions. Merges are then applied in ascending rank order, each to all of its
positions at once, and only the pairs adjacent to a merge are reindexed. Ranks that never occur add no cost.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from linkatlas.llm.arrays import (
    to_binary_array,
    iter_block_slices,
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
    map_texts,
    find_run_offsets,
)
from linkatlas.llm.documents import to_documents
from linkatlas.llm.vocabulary import (
    BYTE_LEVEL_PATTERN,
    NO_RANK,
    Vocabulary,
    encode_pairs,
)

REMEMBERED_BYTES = 32 << 20

_DELETED = -1
_JUST_MERGED = -2
# Regex libraries disagree on the categories of characters added in recent Unicode versions.
_UNKNOWN_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"
# Chunks matching this pattern can be concatenated without a word spanning a chunk boundary.
_INNER_CHUNK_PATTERN = r"(?s)^[ \t-\r].*[\pL\pN\pP\pS]$"


class PairIndex:
    """Stores words as linked lists of token ids and maps each active rank to the start positions of its pair.

    The position past the end is a sentinel for "no neighbour". Position lists may contain stale entries.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, self._bounds = get_bytes_and_offsets(words)
        self._vocabulary, end = vocabulary, len(data)
        first_positions = self._bounds[:-1]
        last_positions = self._bounds[1:] - 1
        self._ids = np.append(vocabulary.inner_ids[data], np.int32(_DELETED))
        self._ids[last_positions] = vocabulary.final_ids[data[last_positions]]
        self._before = np.arange(-1, end)
        self._after = np.arange(1, end + 2)
        self._before[first_positions] = self._after[last_positions] = self._after[
            end
        ] = end
        self._rank_at = np.full(end + 1, NO_RANK, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(np.arange(end))

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs that currently start at the given positions."""
        pair_codes = encode_pairs(
            self._ids[positions], self._ids[self._after[positions]]
        )
        order = np.argsort(pair_codes)
        positions = positions[order]
        offsets = find_run_offsets(pair_codes[order])
        ranks = self._vocabulary.ranks(pair_codes[order[offsets[:-1]]])
        self._rank_at[positions] = np.repeat(ranks, offsets[1:] - offsets[:-1])
        runs = np.flatnonzero(ranks != NO_RANK)
        for rank, start, stop in zip(
            ranks[runs].tolist(), offsets[runs].tolist(), offsets[runs + 1].tolist()
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated id, keeping every other pair from the left."""
        positions, indices = np.sort(positions), np.arange(len(positions))
        is_run_start = np.append(True, self._before[positions[1:]] != positions[:-1])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def merge_all(self) -> pa.ListArray:
        """Apply all merges in rank order and return the token ids of each word."""
        while self._active:
            rank = heapq.heappop(self._active)
            left_pos = np.concatenate(self._positions.pop(rank))
            left_pos = left_pos[self._rank_at[left_pos] == rank]
            if not len(left_pos):
                continue
            left_id, right_id, merged_id = self._vocabulary.merges[rank].tolist()
            if left_id == right_id:
                left_pos = self._without_overlaps(left_pos)
            right_pos = self._after[left_pos]
            self._ids[left_pos], self._ids[right_pos] = merged_id, _DELETED
            self._rank_at[left_pos], self._rank_at[right_pos] = _JUST_MERGED, NO_RANK
            self._after[left_pos] = next_pos = self._after[right_pos]
            self._before[next_pos] = left_pos
            prev_pos = self._before[left_pos]
            self._file(
                np.concatenate(
                    (left_pos, prev_pos[self._rank_at[prev_pos] != _JUST_MERGED])
                )
            )
        keep_mask = self._ids != _DELETED
        return to_list_array(
            self._ids[keep_mask], lengths_to_offsets(keep_mask)[self._bounds]
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where ASCII whitespace follows a known non-whitespace character. No word spans such a split."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] - np.uint8(0x09) < 5)) & (
        data[:-1] > 0x20
    )
    # Non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _concat_lists(parts: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists into one list per range in ``offsets``."""
    return to_list_array(
        parts.flatten(), lengths_to_offsets(parts.value_lengths().to_numpy())[offsets]
    )


class BpeCodec:
    """Encodes and decodes blocks of texts within a task, caching the token ids of recent chunks up to a size limit."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._word = regex.compile(vocabulary.word_pattern)
        self._exact_word = Split(Regex(vocabulary.word_pattern), "removed", invert=True)
        self._forget()

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _normalized(self, text: str) -> str:
        return (
            self.vocabulary.normalizer.normalize_str(text)
            if self.vocabulary.normalizer
            else text
        )

    def _unusual_words(self, text: str) -> Iterator[str]:
        """Yield the words and special tokens of a text using the slower ``tokenizers`` regex engine."""
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                yield part
            else:
                yield from (
                    word
                    for word, _ in self._exact_word.pre_tokenize_str(
                        self._normalized(part)
                    )
                )

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each chunk into words and special tokens."""
        fallback_mask = pc.match_substring_regex(
            chunks, _UNKNOWN_CHAR_PATTERN
        ).to_numpy(zero_copy_only=False)
        for special_token in self.vocabulary.special_ids:
            fallback_mask |= pc.match_substring(chunks, special_token).to_numpy(
                zero_copy_only=False
            )
        # If pre-tokenization preserves every byte, split most chunks in one call and regroup the words by byte offset.
        bulk_mask = np.zeros(len(chunks), bool)
        if (
            self.vocabulary.word_pattern == BYTE_LEVEL_PATTERN
            and not self.vocabulary.normalizer
        ):
            bulk_mask = (
                pc.match_substring_regex(chunks, _INNER_CHUNK_PATTERN).to_numpy(
                    zero_copy_only=False
                )
                & ~fallback_mask
            )
        data, byte_offsets = get_bytes_and_offsets(chunks.filter(bulk_mask))
        words = pa.array(self._word.findall(data.tobytes().decode()), pa.large_string())
        bulk_words = to_list_array(
            words, np.searchsorted(get_bytes_and_offsets(words)[1], byte_offsets)
        )

        words, offsets = [], [0]
        for chunk, use_fallback in zip(
            chunks.filter(~bulk_mask).to_numpy(zero_copy_only=False),
            fallback_mask[~bulk_mask],
        ):
            words += (
                self._unusual_words(chunk)
                if use_fallback
                else self._word.findall(self._normalized(chunk))
            )
            offsets.append(len(words))
        remaining_words = to_list_array(
            pa.array(words, pa.large_string()), np.array(offsets)
        )
        indices = (
            np.where(
                bulk_mask, np.cumsum(bulk_mask), len(bulk_words) + np.cumsum(~bulk_mask)
            )
            - 1
        )
        return pa.concat_arrays([bulk_words, remaining_words]).take(indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = self._words(chunks.cast(pa.large_string()))
        special_ids = self.vocabulary.special_ids
        dict_encoded = pa.concat_arrays(
            [pa.array(list(special_ids), pa.large_string()), words.flatten()]
        ).dictionary_encode()
        merged = PairIndex(
            self.vocabulary, dict_encoded.dictionary[len(special_ids) :]
        ).merge_all()
        ids = pa.concat_arrays(
            [
                pa.array(
                    [[token_id] for token_id in special_ids.values()], merged.type
                ),
                merged,
            ]
        )
        return _concat_lists(
            ids.take(dict_encoded.indices[len(special_ids) :]), words.offsets.to_numpy()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. The input must not contain nulls."""
        if self._known.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        chunks, offsets = _split_into_chunks(texts)
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_chunks(dict_encoded.dictionary[num_cached:])]
        )
        self._known = dict_encoded.dictionary
        return _concat_lists(
            self._known_ids.take(dict_encoded.indices[num_cached:]), offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(_DELETED).to_numpy()
        token_bytes = self.vocabulary.spellings
        valid = (flat_ids >= 0) & (flat_ids < len(token_bytes))
        offsets = lengths_to_offsets(valid)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            to_list_array(token_bytes.take(flat_ids[valid]), offsets),
            pa.scalar(self.vocabulary.joiner),
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids, matching the ``tokenizers`` library without added special tokens.

    Null or empty text returns an empty array. A special token's string within the text is encoded as that token.
    """
    return map_texts(text, BpeCodec(vocabulary).encode, "array<int>")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids, including special tokens. A null array returns an empty string."""
    codec = BpeCodec(vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                codec.decode(batch[block])
                for block in iter_block_slices(batch.offsets.to_numpy(), 1 << 20)
            )

    return F.arrow_udf(decode_batches, "string")(ids)


def round_trip_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each row in one Python pass, returning ``doc_id``, ``ids``, ``decoded`` and ``document``.

    Shows how a lossy vocabulary alters the text. Rows are processed independently, regardless of their ids.
    """
    codec = BpeCodec(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    round_trip_df = to_documents(docs).withColumn(
        "coded", map_texts("text", encode_and_decode, "ids array<int>, decoded string")
    )
    return round_trip_df.select("doc_id", "coded.*", "document")
