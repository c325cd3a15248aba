"""Substring deduplication by compacting the corpus's De Bruijn graph.

Every window of k words is an *edge* from the node of its first k - 1 words to the node of its last k - 1, and every
document is a walk through that graph. Words are split on ASCII whitespace and are not normalized.

1. Edges are grouped by hash. Repeated occurrences are kept and identified by their *source*: the document and
   position of an earlier occurrence.
2. A node is non-branching if all walks that enter it by one edge leave it by the same outgoing edge. Joining incoming
   edges to outgoing edges compacts each non-branching chain into one path, which every walk traverses in full.
3. The words of each occurrence of a path are verified against those at the path's source, so collisions in the short
   edge hashes cannot affect correctness.

An edge that occurs several times within one block of texts is split into parallel edges: later occurrences use the
block's first as their source, and only the first is shuffled. This keeps common passages from becoming hot keys.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkatlas.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_run_offsets,
    iter_text_blocks,
)
from linkatlas.llm.documents import to_keyed_documents, materialize_to_scratch
from linkatlas.llm.exchange import Exchange, to_records, run_exchange
from linkatlas.llm.words import Words
from linkatlas.sources.scratch import keeps_only_result

WINDOW_WORDS = 20

_EDGE_DTYPE = np.dtype([("hash", "u8"), ("key", "i8"), ("start", "i4")])
_REPEAT_DTYPE = np.dtype(
    [("key", "i8"), ("start", "i4"), ("source_key", "i8"), ("source_start", "i4")]
)
_SOURCE_COLUMNS = ["source_key", "source_start"]
_SPAN_COLUMNS = ["key", "start", "n_words", *_SOURCE_COLUMNS]


def _split_first_and_repeats(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split edges into first occurrences and repeats, with each repeat referencing the first as its source."""
    order = np.argsort(edges["hash"])
    counts = np.diff(find_run_offsets(edges["hash"][order]))
    duplicate_indices = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    keys = edges["key"][duplicate_indices]
    starts = edges["start"][duplicate_indices]
    group_offsets = np.cumsum(counts) - counts

    source_keys = np.repeat(np.minimum.reduceat(keys, group_offsets), counts)
    candidate_starts = np.where(keys == source_keys, starts, np.iinfo(np.int32).max)
    source_starts = np.repeat(
        np.minimum.reduceat(candidate_starts, group_offsets), counts
    )
    is_repeat = candidate_starts != source_starts
    is_first = np.ones(len(edges), bool)
    is_first[duplicate_indices[is_repeat]] = False
    return edges.compress(is_first), to_records(
        _REPEAT_DTYPE, keys, starts, source_keys, source_starts
    ).compress(is_repeat)


def _extract_block_edges(
    keys: np.ndarray, texts: pa.Array, window: int, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, row_indices, starts = Words.of(texts).windows(window)
    return _split_first_and_repeats(
        to_records(
            _EDGE_DTYPE, hashes >> np.uint64(64 - hash_bits), keys[row_indices], starts
        )
    )


def find_repeated_edges(rows: DataFrame, window: int, hash_bits: int = 64) -> DataFrame:
    """Return ``key``, ``start``, ``source_key`` and ``source_start`` for each repeated occurrence of an edge."""
    scatter = partial(_extract_block_edges, window=window, hash_bits=hash_bits)
    exchange = Exchange(
        scatter,
        lambda edges: _split_first_and_repeats(edges)[1],
        _EDGE_DTYPE,
        _REPEAT_DTYPE,
        _REPEAT_DTYPE,
    )
    within_blocks, across_blocks = run_exchange(exchange, rows)
    return within_blocks.unionByName(across_blocks)


def find_nonbranching_paths(repeats: DataFrame, window: int) -> DataFrame:
    """Return the source and ``n_words`` of each maximal non-branching path of repeated edges."""
    # Two consecutive edges belong to the same walks if their occurrences have the same offsets from their sources.
    walk_hash = F.xxhash64("key", F.col("start") - F.col("source_start"))
    edges = materialize_to_scratch(
        repeats.groupBy(*_SOURCE_COLUMNS).agg(F.bit_xor(walk_hash).alias("walks"))
    )
    outgoing = edges.selectExpr(
        "source_key", "source_start AS node", "walks", "true AS leaves"
    )
    incoming = edges.selectExpr(
        "source_key", "source_start + 1 AS node", "walks", "true AS enters"
    )
    endpoints = outgoing.join(incoming, ["source_key", "node", "walks"], "full").filter(
        "leaves IS NULL OR enters IS NULL"
    )

    # A path is contiguous in its source document, so its last node is the next endpoint after its first.
    last_node = F.lead("node").over(
        Window.partitionBy("source_key", "walks").orderBy("node")
    )
    paths = endpoints.withColumn(
        "n_words", last_node - F.col("node") + window - 1
    ).filter("leaves")
    return paths.select("source_key", F.col("node").alias("source_start"), "n_words")


def _span_digests(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
    def hash_spans(
        text: pa.Scalar, starts: pa.Scalar, lengths: pa.Scalar
    ) -> list[bytes]:
        words = text.as_py().split()
        spans = zip(
            starts.values.to_numpy().tolist(), lengths.values.to_numpy().tolist()
        )
        return [
            hashlib.sha256(b" ".join(words[start : start + length])).digest()
            for start, length in spans
        ]

    return pa.array(
        map(hash_spans, texts.cast(pa.large_binary()), starts, lengths),
        pa.list_(pa.binary()),
    )


def _with_digests(spans: DataFrame, rows: DataFrame) -> DataFrame:
    """Add a ``digest`` column with the SHA-256 hash of each span's words."""
    spans_by_doc = spans.groupBy("key").agg(
        F.collect_list(F.struct(*spans.columns)).alias("span")
    )
    digests = F.arrow_udf(_span_digests, "array<binary>")(
        "text", "span.start", "span.n_words"
    )
    hashed_spans = spans_by_doc.join(rows.select("key", "text"), "key").withColumn(
        "digest", digests
    )
    return materialize_to_scratch(
        hashed_spans.select(F.inline(F.arrays_zip("span", "digest"))).select(
            "span.*", "digest"
        )
    )


def _resolve_hash_collisions(
    mismatched: DataFrame, rows: DataFrame, window: int
) -> DataFrame:
    """Split mismatched spans and their sources into windows, and find the true duplicates by content digest."""
    offsets = mismatched.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("n_words") - window))
    )
    repeat_positions = offsets.selectExpr("key", "start + offset AS start")
    positions = repeat_positions.union(
        offsets.selectExpr("source_key", "source_start + offset")
    ).distinct()
    windows = _with_digests(positions.withColumn("n_words", F.lit(window)), rows)
    first_occurrences = windows.groupBy("digest").agg(
        F.min(F.struct("key", "start")).alias("first")
    )
    repeats = windows.join(materialize_to_scratch(first_occurrences), "digest").filter(
        F.struct("key", "start") != F.col("first")
    )
    return repeats.select("key", "start", "n_words", "first.*").toDF(*_SPAN_COLUMNS)


@keeps_only_result
def _find_verified_spans(rows: DataFrame, window: int, hash_bits: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word")
    repeats = find_repeated_edges(rows, window, hash_bits)
    paths = materialize_to_scratch(find_nonbranching_paths(repeats, window))
    candidates = repeats.join(paths, _SOURCE_COLUMNS).select(_SPAN_COLUMNS)
    hashed_spans = _with_digests(
        candidates.union(paths.select(*_SOURCE_COLUMNS, "n_words", *_SOURCE_COLUMNS)),
        rows,
    )

    is_source = (F.col("key") == F.col("source_key")) & (
        F.col("start") == F.col("source_start")
    )
    sources = hashed_spans.filter(is_source).select(
        *_SOURCE_COLUMNS, F.col("digest").alias("source_digest")
    )
    is_match = (F.col("digest") == F.col("source_digest")).alias("same")
    compared = materialize_to_scratch(
        hashed_spans.filter(~is_source)
        .join(sources, _SOURCE_COLUMNS)
        .select(*_SPAN_COLUMNS, is_match)
    )
    verified = compared.filter("same").select(_SPAN_COLUMNS)
    mismatched = compared.filter("NOT same")
    return (
        verified
        if mismatched.isEmpty()
        else verified.union(_resolve_hash_collisions(mismatched, rows, window))
    )


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, hash_bits: int = 64
) -> DataFrame:
    """Find spans of at least ``window`` words that also occur earlier in the same document or in a preceding one.

    Each row has ``doc_id``, ``start`` (a zero-based word offset) and ``n_words``, plus the ``source_id`` and
    ``source_start`` of an earlier occurrence. Every repeated window is contained in one span, and spans can overlap.
    Lowering ``hash_bits`` shrinks the shuffle and causes more rechecks, but never changes which words are covered.
    """
    rows = to_keyed_documents(docs)
    spans = _find_verified_spans(rows, window, hash_bits).join(
        rows.select("key", "doc_id"), "key"
    )
    spans = spans.join(
        rows.selectExpr("key AS source_key", "doc_id AS source_id"), "source_key"
    )
    return spans.select("doc_id", "start", "n_words", "source_id", "source_start")


def _remove_spans_from_block(
    texts: pa.Array, starts: pa.ListArray, lengths: pa.ListArray
) -> pa.Array:
    """Remove the words covered by the spans, along with each word's trailing whitespace."""
    words = Words.of(texts)
    text_offsets = get_bytes_and_offsets(texts)[1]
    span_starts = (
        np.repeat(words.bounds[:-1], starts.value_lengths().fill_null(0))
        + starts.flatten().to_numpy()
    )
    span_ends = span_starts + lengths.flatten().to_numpy()
    num_bins = len(words.starts) + 1
    covered = (
        np.cumsum(
            np.bincount(span_starts, minlength=num_bins)
            - np.bincount(span_ends, minlength=num_bins)
        )[:-1]
        > 0
    )

    # Each text has one segment for its leading whitespace (possibly empty), followed by one segment per word.
    segment_sizes = np.diff(np.insert(words.starts, words.bounds, text_offsets))
    keep_mask = np.insert(~covered, words.bounds[:-1], True)
    cleaned_offsets = lengths_to_offsets(segment_sizes * keep_mask)[
        words.bounds + np.arange(len(words.bounds))
    ]
    cleaned = to_binary_array(
        words.data[np.repeat(keep_mask, segment_sizes)], cleaned_offsets
    ).cast(pa.string())
    last_word_removed = np.append(False, covered)[words.bounds[1:]] & (words.counts > 0)
    cleaned = pc.if_else(last_word_removed, pc.ascii_rtrim_whitespace(cleaned), cleaned)
    removed_counts = np.diff(lengths_to_offsets(covered)[words.bounds])
    return pa.StructArray.from_arrays(
        [cleaned, words.counts, removed_counts], ["text", "n_words", "n_removed"]
    )


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for columns in batches:
        yield from (
            _remove_spans_from_block(*(column[block] for column in columns))
            for block in iter_text_blocks(columns[0])
        )


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, hash_bits: int = 64
) -> DataFrame:
    """Remove every word in a repeated sequence of ``window`` words, keeping the first occurrence.

    Returns ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed`` and ``document`` for every row.
    Duplicates are detected on the input, before any removal. Whitespace between retained words is preserved, texts
    shorter than a window are unchanged, and null texts become empty. Among identical rows, one is kept intact. Rows
    with a null id are ordered last.
    """
    rows = to_keyed_documents(docs)
    spans = F.collect_list(F.struct("start", "n_words")).alias("spans")
    spans_by_doc = (
        _find_verified_spans(rows, window, hash_bits).groupBy("key").agg(spans)
    )
    cleaned = F.arrow_udf(
        _remove_spans_from_batches, "text string, n_words long, n_removed long"
    )("text", "spans.start", "spans.n_words")
    return (
        rows.join(spans_by_doc, "key", "left")
        .withColumn("cut", cleaned)
        .select("doc_id", "cut.*", "document")
    )
