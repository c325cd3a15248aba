"""Pack documents into training sequences that each follow the target mixture of sources.

Each source is a token queue made of its documents in order. Running totals give each document's token range in the
queue, and the round-robin schedule in ``mixture`` maps that range to windows. Each task can therefore split its own
documents, and no source is ever collected into a single partition.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkatlas.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    map_texts,
    get_element_indices,
    iter_text_blocks,
)
from linkatlas.llm.bpe import BpeCodec
from linkatlas.llm.documents import to_keyed_documents, materialize_to_scratch
from linkatlas.llm.mixture import SourceTreeSchedule, WeightedRoundRobin
from linkatlas.llm.vocabulary import Vocabulary
from linkatlas.operators.joins import lookup_join
from linkatlas.operators.ordered import add_row_numbers, add_running_aggregates, total
from linkatlas.session import configured

WINDOW_TOKENS = 1024
MAX_QUEUES = 64

_TOKENIZE_BLOCK_SIZE = 8 << 20
# Keep blocks small: each token of a rare source can become a separate piece.
_SPLIT_BLOCK_SIZE = 512 << 10
_FORK_FIELDS = ["first", "whole", "in_second"]
_FORKS_SCHEMA = (
    "array<struct<level: int, first: long, whole: long, in_second: boolean>>"
)
_PIECE_LONG_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
]
_PIECE_SCHEMA = (
    ", ".join(f"{name} long" for name in _PIECE_LONG_COLUMNS)
    + ", source string, ids binary"
)


def _tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, separator: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize documents and materialize their ``key``, ``doc_id``, ``source``, ``doc_tokens`` and ``ids``."""
    codec = BpeCodec(vocabulary)

    def tokenize(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(
            ids.values.to_numpy().astype(id_type), offsets[1:], separator
        )
        return to_binary_array(terminated_ids, offsets + np.arange(len(offsets))).cast(
            pa.binary()
        )

    source = F.col("document.source").cast("string").alias("source")
    ids = map_texts("text", tokenize, "binary", _TOKENIZE_BLOCK_SIZE).alias("ids")
    tokenized = to_keyed_documents(docs).select("key", "doc_id", source, ids)
    with configured(docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}):
        return materialize_to_scratch(
            tokenized.withColumn(
                "doc_tokens", F.expr(f"octet_length(ids) div {id_type.itemsize}")
            )
        )


def _build_source_tree(source_sizes: DataFrame, n_sources: int) -> DataFrame:
    """Build a binary tree of sources (``name``, ``size``) and return each name's root-to-leaf path as ``forks``."""
    levels = F.lit(list(range((n_sources - 1).bit_length())))
    path_nodes = add_row_numbers(
        source_sizes, [F.desc("size"), "name"], "place"
    ).withColumn("level", F.explode(levels))
    child_index = F.expr("shiftright(place - 1, level)")
    path_nodes = path_nodes.withColumns(
        {"fork": F.shiftright(child_index, 1), "in_second": child_index % 2 == 1}
    )
    first_size = F.sum(F.when(~F.col("in_second"), F.col("size"))).alias("first")
    node_sizes = materialize_to_scratch(
        path_nodes.groupBy("level", "fork").agg(
            first_size, F.sum("size").alias("whole")
        )
    )
    path = F.sort_array(F.collect_list(F.struct("level", *_FORK_FIELDS)), asc=False)
    return materialize_to_scratch(
        lookup_join(path_nodes, node_sizes, ["level", "fork"])
        .groupBy("name")
        .agg(path.alias("forks"))
    )


def _assign_queues(
    tokenized: DataFrame, weights: Mapping[str, float], max_queues: int
) -> tuple[DataFrame, WeightedRoundRobin]:
    """Return the queue assignments (``key``, ``source_end``, ``queue``, ``forks``) and the schedule.

    Sources without a dedicated queue share the last queue through a binary tree.
    """
    source_sizes = tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
    has_weight = F.coalesce(F.col("source").isin(list(weights)), F.lit(False))
    dedicated_sizes = dict(
        source_sizes.orderBy(has_weight.desc(), F.desc("size"), "source").take(
            max(max_queues, len(weights))
        )
    )
    n_sources, n_tokens = source_sizes.agg(F.count("*"), F.sum("size")).first()
    overflow_size = (n_tokens or 0) - sum(dedicated_sizes.values())

    queue = F.when(F.lit(False), 0)
    for queue_index, source in enumerate(dedicated_sizes):
        queue = queue.when(F.col("source").eqNullSafe(source), queue_index)
    queue = queue.otherwise(len(dedicated_sizes))
    schedule = WeightedRoundRobin(
        [*dedicated_sizes.values(), overflow_size],
        [*(weights.get(source, 0) for source in dedicated_sizes), 0],
    )

    doc_lengths = tokenized.select("key", "source", "doc_tokens")
    assignments = add_running_aggregates(
        doc_lengths,
        ["source"],
        ["key"],
        hot=F.lit(True),
        source_end=total(F.col("doc_tokens")),
    )
    if (n_overflow_sources := n_sources - len(dedicated_sizes)) > 1:
        # The null source needs a non-null join key that cannot collide with any other source.
        join_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name")
        paths = _build_source_tree(
            source_sizes.filter(queue == len(dedicated_sizes)).select(join_key, "size"),
            n_overflow_sources,
        )
        assignments = lookup_join(assignments.select("*", join_key), paths, "name")
    else:
        assignments = assignments.withColumn("forks", F.lit(None).cast(_FORKS_SCHEMA))
    return (
        assignments.select("key", "source_end", queue.alias("queue"), "forks"),
        schedule,
    )


def _find_candidate_windows(
    tree_schedule: SourceTreeSchedule, starts: np.ndarray, ends: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each document with the windows that may contain its tokens. There are never more pairs than tokens."""
    first_window, last_window = (
        tree_schedule.position(np.arange(len(starts)), np.stack((starts, ends - 1)))
        // window
    )
    n_windows = last_window - first_window + 1
    n_tokens = ends - starts
    doc_indices, offsets = get_element_indices(np.minimum(n_windows, n_tokens))
    windows = first_window[doc_indices] + offsets
    # A rare source skips most windows, so look up the window of each token instead.
    is_sparse = (n_tokens < n_windows)[doc_indices]
    windows[is_sparse] = (
        tree_schedule.position(
            doc_indices[is_sparse], starts[doc_indices[is_sparse]] + offsets[is_sparse]
        )
        // window
    )
    is_new = (offsets == 0) | (windows != np.roll(windows, 1))
    return doc_indices[is_new], windows[is_new]


def _split_documents(
    rows: pa.RecordBatch,
    queue: int,
    schedule: WeightedRoundRobin,
    window: int,
    id_type: np.dtype,
) -> pa.RecordBatch:
    """Split a batch of documents from one queue into per-window pieces."""
    n_tokens = rows["doc_tokens"].to_numpy()
    ends = rows["source_end"].to_numpy()
    path_nodes = rows["forks"].flatten()
    starts = ends - n_tokens
    tree_schedule = SourceTreeSchedule(
        schedule,
        queue,
        *(
            np.asarray(path_nodes.field(name)).reshape(len(rows), -1).T
            for name in _FORK_FIELDS
        ),
    )
    doc_indices, windows = _find_candidate_windows(tree_schedule, starts, ends, window)
    (slot_starts, slot_ends), preceding = tree_schedule.sent(
        doc_indices, np.stack((windows, windows + 1)) * window
    )

    piece_starts = np.maximum(slot_starts, starts[doc_indices])
    lengths, offsets = (
        np.minimum(slot_ends, ends[doc_indices]) - piece_starts,
        preceding[1] - preceding[0] + piece_starts - slot_starts,
    )
    doc_indices, piece_starts, lengths, windows, offsets = (
        array[lengths > 0]
        for array in (doc_indices, piece_starts, lengths, windows, offsets)
    )
    ids = to_binary_array(
        get_bytes_and_offsets(rows["ids"])[0].view(id_type).astype("<u4"),
        lengths_to_offsets(lengths),
    ).cast(pa.binary())
    long_columns = [
        rows["doc_id"].take(doc_indices),
        piece_starts - starts[doc_indices],
        lengths,
        n_tokens[doc_indices],
        windows,
        offsets,
    ]
    return pa.record_batch(
        [*long_columns, rows["source"].take(doc_indices), ids],
        [*_PIECE_LONG_COLUMNS, "source", "ids"],
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], **layout: object
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queues = batch["queue"].to_numpy()
        for queue in np.unique(queues):
            rows = batch.filter(queues == queue)
            yield from (
                _split_documents(rows[block], queue, **layout)
                for block in iter_text_blocks(rows["ids"], _SPLIT_BLOCK_SIZE)
            )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    weights: Mapping[str, float] | None = None,
    window: int = WINDOW_TOKENS,
    separator: int = 0,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Split documents into pieces that fill windows, mixing each ``source`` in proportion to ``weights``.

    Each document is encoded as its token ids followed by ``separator``, so a null or empty text is one token. Every
    token of every row, including duplicate rows, is packed exactly once, and only the last window may be partial. When
    a source is exhausted, its capacity is redistributed to the others. Unweighted sources, including the null source,
    are packed last in proportion to their sizes, so by default every window matches the corpus distribution.

    Every source has its own deficit counter, regardless of the number of sources. ``max_queues`` limits only the size
    of the schedule sent to every task: beyond that limit, the smallest unweighted sources carry their part of the
    schedule in their document rows.

    Each piece has ``doc_id``, ``start`` and ``length`` within the document, ``doc_tokens``, ``sequence_id``, ``offset``
    within the sequence, ``source``, and ``ids`` encoded as little-endian uint32.
    """
    weights = weights or {}
    if window < 1 or min(weights.values(), default=0) < 0:
        raise ValueError(
            "A window needs at least one token, and no weight may be negative"
        )
    id_type = np.dtype(
        "<u2" if max(len(vocabulary.spellings), separator + 1) <= 1 << 16 else "<u4"
    )
    tokenized = _tokenize_documents(docs, vocabulary, separator, id_type)
    assignments, schedule = _assign_queues(tokenized, weights, max_queues)
    assigned_docs = tokenized.join(assignments, "key")
    return assigned_docs.mapInArrow(
        partial(_split_batches, schedule=schedule, window=window, id_type=id_type),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Assemble pieces into ``sequence_id``, ``n_tokens``, ``pieces`` (offset, length, doc_id, source) and ``ids``.

    Sequences are right-padded to ``window`` tokens with ``padding_id``, unless their token count is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "source", "ids"))
    ).alias("parts")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(ids, 4 * window, F.lit(padding_id.to_bytes(4, "little")))
    output_ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids)
    layout = F.transform("parts", lambda piece: piece.dropFields("ids"))
    return grouped.select(
        "sequence_id", "n_tokens", layout.alias("pieces"), output_ids.alias("ids")
    )
