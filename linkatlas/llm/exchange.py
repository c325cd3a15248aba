"""A packed shuffle that co-locates equal hashes, for a corpus with roughly one hash per word.

One Spark row per hash would be several times the size of the text, so hashes are shuffled as fixed-width records in
packets, one packet from each block of texts to each *slot* (hash bucket). There are enough slots for each to fit in a
task's memory. When there are so many that packets would be nearly empty, records are routed over multiple hops, and
each hop determines one digit of the destination slot number.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkatlas.llm.arrays import (
    to_binary_array,
    find_run_offsets,
    splitmix64,
    iter_text_blocks,
)
from linkatlas.llm.documents import materialize_to_scratch
from linkatlas.session import get_parallelism

TEXT_BYTES_PER_SLOT = 6 << 20
MAX_PACKETS_PER_BLOCK = 1 << 14

_PACKET_SCHEMA = "slot int, settled boolean, records binary"
Batches = Iterator[pa.RecordBatch]


def _serialize_packets(
    records: np.ndarray, slots: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Serialize records into one packet per run of equal slots, transposing their bytes for better compression."""
    offsets = find_run_offsets(slots)
    width = records.itemsize
    byte_matrix = records.view(np.uint8).reshape(-1, width)
    packed = np.empty(records.nbytes, np.uint8)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        packed[start * width : stop * width].reshape(width, -1)[:] = byte_matrix[
            start:stop
        ].T
    headers = {
        "slot": slots[offsets[:-1]].astype(np.int32),
        "settled": np.full(len(offsets) - 1, settled),
    }
    return pa.record_batch(
        headers
        | {"records": to_binary_array(packed, offsets * width).cast(pa.binary())}
    )


def _deserialize_packets(packets: list[pa.Buffer], kind: np.dtype) -> np.ndarray:
    records = np.empty(sum(map(len, packets)) // kind.itemsize, kind)
    byte_matrices = [
        np.frombuffer(packet, np.uint8).reshape(kind.itemsize, -1).T
        for packet in packets
    ]
    np.concatenate(byte_matrices, out=records.view(np.uint8).reshape(-1, kind.itemsize))
    return records


def _to_arrow_struct(kind: np.dtype) -> pa.StructType:
    return pa.struct([(name, pa.from_numpy_dtype(kind[name])) for name in kind.names])


def to_records(kind: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array of dtype ``kind`` from one array per field."""
    return np.rec.fromarrays(columns, dtype=kind).view(np.ndarray)


@dataclass(frozen=True)
class Exchange:
    """A scatter-gather job and its record dtypes.

    ``scatter(keys, texts)`` returns a block's ``sent`` records, at most one per ``hash`` value, and its ``settled``
    records, which are already final. ``gather(records)`` reduces all records sent for a set of hashes to ``gathered``
    records. Each block sends a hash only once, so even a passage in a third of all texts does not create a hot slot.
    """

    scatter: Callable[[np.ndarray, pa.Array], tuple[np.ndarray, np.ndarray]]
    gather: Callable[[np.ndarray], np.ndarray]
    sent: np.dtype
    settled: np.dtype
    gathered: np.dtype

    @staticmethod
    def _route(records: np.ndarray, slot: int, base: int, hop: int) -> pa.RecordBatch:
        place_value = base**hop
        digits = (records["hash"] // np.uint64(place_value) % np.uint64(base)).astype(
            np.uint16
        )
        order = np.argsort(digits, kind="stable")
        target_slots = (
            slot
            + (digits[order].astype(np.int64) - slot // place_value % base)
            * place_value
        )
        return _serialize_packets(records.take(order), target_slots, settled=False)

    def send(self, batches: Batches, base: int, hops: int) -> Batches:
        """Scatter documents into packets. Each block starts from a pseudo-random slot."""
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                keys = batch["key"][block].to_numpy()
                sent, settled = self.scatter(keys, batch["text"][block])
                slot = int(splitmix64(keys[:1])[0]) % base**hops
                yield self._route(sent, slot, base, hop=0)
                yield _serialize_packets(
                    settled, np.full(len(settled), slot), settled=True
                )

    def _arrivals(self, batches: Batches) -> Iterator[tuple[int, bool, np.ndarray]]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["slot"].to_pylist(),
                batch["settled"].to_pylist(),
                batch["records"],
            )
        )
        for (slot, settled), group in groupby(rows, itemgetter(0, 1)):
            packets = [packet.as_buffer() for *_, packet in group]
            yield slot, settled, _deserialize_packets(
                packets, self.settled if settled else self.sent
            )

    def forward(self, batches: Batches, base: int, hop: int) -> Batches:
        """Repack the records received by each slot for the next hop."""
        for slot, settled, records in self._arrivals(batches):
            if settled:
                yield _serialize_packets(records, np.full(len(records), slot), settled)
            else:
                yield self._route(records, slot, base, hop)

    def receive(self, batches: Batches, schema: pa.Schema) -> Batches:
        """Convert packets at their destination slots into rows with either ``settled`` or ``gathered`` populated."""
        for _, settled, records in self._arrivals(batches):
            name, records = (
                ("settled", records) if settled else ("gathered", self.gather(records))
            )
            fields = records.dtype.names
            columns = {
                field.name: pa.nulls(len(records), field.type) for field in schema
            }
            columns[name] = pa.StructArray.from_arrays(
                [records[field].copy() for field in fields], fields
            )
            yield pa.record_batch(columns)


def run_exchange(exchange: Exchange, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run the exchange on documents (``key``, ``text``) and return the materialized settled and gathered records."""
    num_partitions = get_parallelism(docs.sparkSession)
    num_slots = max(
        num_partitions,
        (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // TEXT_BYTES_PER_SLOT,
        2,
    )
    hops = math.ceil(math.log(num_slots, MAX_PACKETS_PER_BLOCK))
    base = math.ceil(num_slots ** (1 / hops))

    def shuffle_by_slot(packets: DataFrame) -> DataFrame:
        return packets.repartitionById(
            num_partitions, F.col("slot")
        ).sortWithinPartitions("slot", "settled")

    # Sort so that a retried task builds the same blocks regardless of input row order.
    texts = docs.select("key", "text").sortWithinPartitions("key")
    packets = texts.mapInArrow(
        partial(exchange.send, base=base, hops=hops), _PACKET_SCHEMA
    )
    for hop in range(1, hops):
        packets = shuffle_by_slot(packets).mapInArrow(
            partial(exchange.forward, base=base, hop=hop), _PACKET_SCHEMA
        )
    schema = pa.schema(
        {
            "settled": _to_arrow_struct(exchange.settled),
            "gathered": _to_arrow_struct(exchange.gathered),
        }
    )
    results = materialize_to_scratch(
        shuffle_by_slot(packets).mapInArrow(
            partial(exchange.receive, schema=schema), from_arrow_schema(schema)
        )
    )
    return tuple(
        results.where(F.isnotnull(name)).select(f"{name}.*") for name in schema.names
    )
