"""Initial candidate regions for the Jaccard similarity join, built by prefix filtering.

Unrelated documents are all at distance 1 from each other and from any pivot, so the triangle inequality cannot prune
them. Prefix filtering separates them instead. Sort all shingles by ascending frequency. If two sets have similarity at
least t, then at least a fraction t of each set lies at or after their first shared shingle. Each shingle maps to one
region, identified by the first document that contains it, and a document is assigned only to the regions of shingles
that could be its first shared one. Two similar documents therefore always share a region, while a document whose
fraction of unique shingles exceeds 1 - t (a quarter at t = 0.75) is assigned to none.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkatlas.llm.arrays import (
    get_bytes_and_offsets,
    get_element_indices,
    find_run_offsets,
    splitmix64,
)
from linkatlas.llm.exchange import Exchange, to_records, run_exchange
from linkatlas.llm.words import Words, distinct_per_text

# A shingle's posting list holds the documents in a block that contain it. The list is identified by its smallest key
# (``first``) and a hash of the remaining keys (``others``); ``holders`` is its length.
_SHINGLE_DTYPE = np.dtype(
    [("hash", "u8"), ("first", "i8"), ("others", "i8"), ("holders", "i4")]
)
_POSTING_DTYPE = np.dtype(
    [
        ("first", "i8"),
        ("others", "i8"),
        ("key", "i8"),
        ("n_shingles", "i8"),
        ("n_bytes", "i8"),
    ]
)
_SHARED_SHINGLE_DTYPE = np.dtype(
    [
        ("first", "i8"),
        ("others", "i8"),
        ("frequency", "i8"),
        ("region", "i8"),
        ("shingles", "i4"),
    ]
)


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every ``size``-word shingle, after ASCII lowercasing.

    A text with fewer than ``size`` words forms a single shingle.
    """
    return Words.of(pc.ascii_lower(texts)).windows(size, short_texts=True)[:2]


def _distinct_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative row index and the row count for each distinct combination of values."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = splitmix64(hashes + column.astype(np.uint64))
    order = np.argsort(hashes)
    offsets = find_run_offsets(hashes[order])
    return order[offsets[:-1]], np.diff(offsets)


def _extract_block_shingles(
    keys: np.ndarray, texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct shingles and their postings. Every document also gets a singleton posting list."""
    hashes, text_indices = distinct_per_text(*hash_shingles(texts, size))
    offsets = find_run_offsets(hashes)
    starts, counts = offsets[:-1], np.diff(offsets)
    first_key = np.minimum.reduceat(keys[text_indices], starts)
    others_hash = (
        np.add.reduceat(splitmix64(keys)[text_indices], starts) - splitmix64(first_key)
    ).view(np.int64)

    shared_indices = np.flatnonzero(counts > 1)
    shared_indices = shared_indices[
        _distinct_rows(first_key[shared_indices], others_hash[shared_indices])[0]
    ]
    list_indices, positions = get_element_indices(counts[shared_indices])
    doc_indices = np.concatenate(
        (
            np.arange(len(keys)),
            text_indices[starts[shared_indices][list_indices] + positions],
        )
    )
    postings = to_records(
        _POSTING_DTYPE,
        np.concatenate((keys, first_key[shared_indices][list_indices])),
        np.concatenate(
            (np.zeros_like(keys), others_hash[shared_indices][list_indices])
        ),
        keys[doc_indices],
        np.bincount(text_indices, minlength=len(keys))[doc_indices],
        np.diff(get_bytes_and_offsets(texts)[1])[doc_indices],
    )
    return (
        to_records(_SHINGLE_DTYPE, hashes[starts], first_key, others_hash, counts),
        postings,
    )


def _count_shared_shingles(records: np.ndarray) -> np.ndarray:
    """Count shingles with document frequency above 1, grouped by posting list, frequency and region."""
    order = np.argsort(records["hash"])
    offsets = find_run_offsets(records["hash"][order])
    starts, counts = offsets[:-1], np.diff(offsets)
    frequency = np.repeat(
        np.add.reduceat(records["holders"][order], starts, dtype=np.int64), counts
    )
    region = np.repeat(np.minimum.reduceat(records["first"][order], starts), counts)
    shared_indices = np.flatnonzero(frequency > 1)
    columns = (
        records["first"][order[shared_indices]],
        records["others"][order[shared_indices]],
        frequency[shared_indices],
        region[shared_indices],
    )
    row_indices, shingle_counts = _distinct_rows(*columns)
    return to_records(
        _SHARED_SHINGLE_DTYPE,
        *(column[row_indices] for column in columns),
        shingle_counts
    )


def build_initial_regions(
    docs: DataFrame, size: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return region members (``region``, ``key``, ``n_bytes``) and all document sizes (``key``, ``n_shingles``)."""
    exchange = Exchange(
        partial(_extract_block_shingles, size=size),
        _count_shared_shingles,
        _SHINGLE_DTYPE,
        _POSTING_DTYPE,
        _SHARED_SHINGLE_DTYPE,
    )
    postings, shared_shingles = run_exchange(exchange, docs)
    shingle_counts = shared_shingles.groupBy(
        "first", "others", "frequency", "region"
    ).agg(F.sum("shingles").alias("shingles"))
    suffix_size = F.sum("shingles").over(
        Window.partitionBy("key").orderBy(F.desc("frequency"), F.desc("region"))
    )
    in_prefix = (
        suffix_size * threshold.denominator >= F.col("n_shingles") * threshold.numerator
    )
    members = (
        shingle_counts.join(postings, ["first", "others"])
        .withColumn("enough", in_prefix)
        .filter("enough")
    )
    doc_sizes = postings.filter("others = 0").select("key", "n_shingles")
    return members.select("region", "key", "n_bytes").distinct(), doc_sizes
