"""Format conversations as prefix trees so that shared turns are trained on in a single pass.

Sorting conversations by their turn hashes puts them in the depth-first order of their prefix tree. Each task scans
its range partition and emits only the turns that differ from the previous conversation. When a tree is full, a new
one is started and repeats the prefix it needs. This avoids skew: a system prompt shared by a third of all
conversations is spread over as many trees and tasks as needed. A conversation with a unique first turn forms its own
tree and skips the sort.

A turn is formatted as ``<turn>role<text>text</turn>`` plus a newline. In roles and texts, ``&`` is escaped as ``&amp;``
and ``<`` as ``&lt;``, which prevents injection of these markers or of special tokens such as ``<|endoftext|>``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkatlas.llm.arrays import (
    iter_block_slices,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from linkatlas.llm.bpe import BpeCodec
from linkatlas.llm.documents import materialize_to_scratch
from linkatlas.llm.vocabulary import Vocabulary

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
MAX_TREE_TOKENS = 8192
TREE_SCHEMA = """
    tree_id long, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, conversations: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, last_node: int>>
"""
_TREES_PER_BATCH = 128
# Non-nullable join key. Spark would null-filter a nullable key only for an inner join, shuffling the texts twice.
_CONVERSATION_KEYS = ["known_id", "has_id"]


def escape_markers(text: Column) -> Column:
    """Escape any character that could start a marker."""
    for raw, escaped in ESCAPES:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape_markers``."""
    for raw, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text


class _Turn(NamedTuple):
    ids: np.ndarray
    loss: np.ndarray


@dataclass
class _PrefixTree:
    """A prefix tree built in depth-first order. ``path`` holds the node indices of the last conversation added."""

    turns: list[_Turn] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    tokens: int = 0

    def shared_turns(self, turns: list[_Turn]) -> int:
        matches = [
            np.array_equal(self.turns[node].ids, turn.ids)
            for node, turn in zip(self.path, turns)
        ]
        return [*matches, False].index(False)

    def _visible(self) -> list[tuple[int, int]]:
        """Return the token intervals of the current path, merging adjacent intervals."""
        if not self.path:
            return []
        last_node = self.nodes[self.path[-1]]
        if (
            last_node["ancestors"]
            and last_node["ancestors"][-1][1] == last_node["start"]
        ):
            return [
                *last_node["ancestors"][:-1],
                (last_node["ancestors"][-1][0], last_node["end"]),
            ]
        return [*last_node["ancestors"], (last_node["start"], last_node["end"])]

    def add(self, conv_id: int | None, turns: list[_Turn], prefix_len: int) -> None:
        del self.path[prefix_len:]
        for turn in turns[prefix_len:]:
            start, self.tokens = self.tokens, self.tokens + len(turn.ids)
            self.nodes.append(
                {
                    "start": start,
                    "end": self.tokens,
                    "conversations": 0,
                    "ancestors": self._visible(),
                }
            )
            self.path.append(len(self.turns))
            self.turns.append(turn)
        for node in self.path:
            self.nodes[node]["conversations"] += 1
        self.conversations.append((conv_id, self.path[-1]))

    def row(self) -> dict:
        depths = [
            sum(end - start for start, end in node["ancestors"]) for node in self.nodes
        ]
        positions = [
            np.arange(depth, depth + len(turn.ids), dtype=np.int32)
            for depth, turn in zip(depths, self.turns)
        ]
        return {
            "tree_id": self.conversations[0][0],
            "input_ids": np.concatenate([turn.ids for turn in self.turns]),
            "position_ids": np.concatenate(positions),
            "loss_mask": np.concatenate([turn.loss for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def _tokenize_conversations(
    batch: pa.RecordBatch, codec: BpeCodec
) -> Iterator[tuple[int | None, list[_Turn]]]:
    """Tokenize each conversation. Markers and text are encoded separately so no token crosses a loss mask boundary."""
    turn_offsets = lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
    turns = batch["turns"].flatten()
    parts = turns.field("parts").flatten()
    is_trained = turns.field("trained").to_numpy(zero_copy_only=False)
    for block in iter_block_slices(get_bytes_and_offsets(parts)[1][3 * turn_offsets]):
        turn_start = turn_offsets[block.start]
        turn_stop = turn_offsets[block.stop]
        encoded = codec.encode(parts[3 * turn_start : 3 * turn_stop])
        ids, offsets = encoded.values.to_numpy(), encoded.offsets.to_numpy()
        loss_mask = np.repeat(
            np.outer(is_trained[turn_start:turn_stop], [False, True, False]).ravel(),
            np.diff(offsets),
        )
        encoded_turns = (
            _Turn(ids[start:end], loss_mask[start:end])
            for start, end in zip(offsets[::3], offsets[3::3])
        )
        for conv_id, num_turns in zip(
            batch["conv_id"][block].to_pylist(), np.diff(turn_offsets)[block].tolist()
        ):
            yield conv_id, list(islice(encoded_turns, num_turns))


def _iter_tree_rows(
    conversations: Iterable[tuple[int | None, list[_Turn]]], max_tokens: int
) -> Iterator[dict]:
    tree = _PrefixTree()
    for conv_id, turns in conversations:
        prefix_len = tree.shared_turns(turns)
        num_new_tokens = sum(len(turn.ids) for turn in turns[prefix_len:])
        is_full = (num_new_tokens and tree.tokens + num_new_tokens > max_tokens) or len(
            tree.conversations
        ) >= max_tokens
        if tree.nodes and (is_full or not prefix_len):
            yield tree.row()
            tree, prefix_len = _PrefixTree(), 0
        tree.add(conv_id, turns, prefix_len)
    if tree.nodes:
        yield tree.row()


def _build_tree_batches(
    batches: Iterator[pa.RecordBatch],
    codec: BpeCodec,
    max_tokens: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    trees = _iter_tree_rows(
        (
            conversation
            for batch in batches
            for conversation in _tokenize_conversations(batch, codec)
        ),
        max_tokens,
    )
    while rows := list(islice(trees, _TREES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _find_unique_first_turns(turns: DataFrame) -> DataFrame:
    """Find conversations with a single first turn that no other conversation starts with. Only hashes are shuffled."""
    window = Window.partitionBy(*_CONVERSATION_KEYS)
    hashed = turns.select(
        *_CONVERSATION_KEYS, "turn", F.xxhash64("role", "text").alias("opening")
    )
    first_turns = hashed.withColumn(
        "rank", F.rank().over(window.orderBy(F.asc_nulls_last("turn")))
    ).where("rank = 1")
    grouped = first_turns.withColumn("tied", F.count("*").over(window)).groupBy(
        "opening"
    )
    counts = grouped.agg(
        F.sum("tied").alias("uses"),
        *(F.min(name).alias(name) for name in _CONVERSATION_KEYS),
    )
    return materialize_to_scratch(
        counts.where("uses = 1").select(*_CONVERSATION_KEYS, F.lit(True).alias("alone"))
    )


def build_prefix_trees(
    turns: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int = MAX_TREE_TOKENS,
    trained_role: str = "assistant",
) -> DataFrame:
    """Merge conversations (rows of ``conv_id``, ``turn``, ``role``, ``text``) by shared prefix into training samples.

    Each tree has ``input_ids`` in depth-first order, ``position_ids`` relative to each conversation, and a
    ``loss_mask`` over the texts of ``trained_role``. Each entry in ``nodes`` is a turn covering the tokens in
    [``start``, ``end``), which attend to the ``ancestors`` intervals and causally to each other. Its ``conversations``
    field counts the conversations that share it, for loss weighting. The tree's ``conversations`` column gives each
    conversation's ``last_node``, and ``tree_id`` is the id of the first conversation.

    ``max_tokens`` limits both the tokens and the conversations per tree. A longer conversation gets its own tree
    without truncation and, like a document, must fit in a task. Null roles and texts are treated as empty. Turns are
    sorted by number (nulls last), then by role and text, and duplicate rows are kept as repeated turns. Rows with a
    null id form one conversation. Other columns are ignored, and empty input produces no trees.
    """
    if vocabulary.normalizer or vocabulary.joiner:
        raise ValueError(
            "Conversations need a vocabulary that decodes to the very text that it encoded"
        )
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    ).alias("turns")
    conv_id = F.col("conv_id").cast("long")
    key_cols = F.coalesce(conv_id, F.lit(0)).alias(
        "known_id"
    ), conv_id.isNotNull().alias("has_id")
    turns = turns.select(*key_cols, "turn", role, text)
    conversations = (
        turns.groupBy(*_CONVERSATION_KEYS)
        .agg(sorted_turns)
        .join(_find_unique_first_turns(turns), _CONVERSATION_KEYS, "left")
    )

    def render_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(TURN_START), escape_markers(turn.role), F.lit(TEXT_START)
        )
        parts = F.array(header, escape_markers(turn.text), F.lit(TURN_END))
        return F.struct(
            parts.alias("parts"), (turn.role == trained_role).alias("trained")
        )

    path = F.transform("turns", lambda turn: F.xxhash64(turn.role, turn.text))
    paths_df = conversations.where("alone IS NULL").withColumn("path", path)
    sorted_df = paths_df.repartitionByRange(
        "path", *_CONVERSATION_KEYS
    ).sortWithinPartitions("path", *_CONVERSATION_KEYS)
    schema = StructType.fromDDL(TREE_SCHEMA)
    build_trees = partial(
        _build_tree_batches,
        codec=BpeCodec(vocabulary),
        max_tokens=max_tokens,
        schema=to_arrow_schema(schema),
    )
    columns = F.expr("if(has_id, known_id, NULL) AS conv_id"), F.transform(
        "turns", render_turn
    ).alias("turns")
    return (
        sorted_df.select(*columns)
        .union(conversations.where("alone").select(*columns))
        .mapInArrow(build_trees, schema)
    )


def _decode_tree_batches(
    batches: Iterator[pa.RecordBatch], codec: BpeCodec
) -> Iterator[pa.RecordBatch]:
    def iter_conversation_tokens() -> (
        Iterator[tuple[int | None, np.ndarray, np.ndarray]]
    ):
        for ids, loss_mask, nodes, conversations in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            ids = ids.values.to_numpy()
            loss_mask = loss_mask.values.to_numpy(zero_copy_only=False)
            for conversation in conversations.as_py():
                last_node = nodes[conversation["last_node"]].as_py()
                indices = np.concatenate(
                    [
                        np.arange(span["start"], span["end"])
                        for span in (*last_node["ancestors"], last_node)
                    ]
                )
                yield conversation["conv_id"], ids[indices], ids[
                    indices[loss_mask[indices]]
                ]

    conversation_tokens = iter_conversation_tokens()
    while rows := list(islice(conversation_tokens, _TREES_PER_BATCH)):
        conv_ids, *token_columns = zip(*rows)
        texts = [
            codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
            for id_lists in token_columns
        ]
        yield pa.record_batch(
            [pa.array(conv_ids, pa.int64()), *texts],
            ["conv_id", "formatted", "loss_text"],
        )


def decode_prefix_trees(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reconstruct each conversation's model input by decoding the tokens that its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, its ``turns`` (role and text), and the mask-selected ``loss_text``.
    """
    tokens = trees.select("input_ids", "loss_mask", "nodes", "conversations")
    decode_batches = partial(_decode_tree_batches, codec=BpeCodec(vocabulary))
    decoded = tokens.mapInArrow(
        decode_batches, "conv_id long, formatted string, loss_text string"
    )
    pattern = F.lit(f"{TURN_START}([^<]*){TEXT_START}([^<]*){TURN_END}")
    roles, texts = (
        F.transform(F.regexp_extract_all("formatted", pattern, group), unescape)
        for group in (1, 2)
    )
    turns = F.arrays_zip(roles.alias("role"), texts.alias("text"))
    return decoded.select(
        "conv_id",
        "formatted",
        turns.alias("turns"),
        unescape(F.col("loss_text")).alias("loss_text"),
    )
