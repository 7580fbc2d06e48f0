"""Shuffle billions of hashed keys as compressed arrays instead of one row per key.

Keys are range-partitioned into shards. Each task pre-aggregates equal keys, so a hot key costs only
one entry per sender, and then sends each shard a single row, called a packet. A response lists its
values in request order, so it can omit the keys.
"""

import io
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.functions.frames import union_all
from loanloom.llm.staging import Scratch

_ARROW_SCHEMA = pa.schema(
    {
        "to": pa.int64(),
        "kind": pa.string(),
        "sender": pa.int64(),
        "data": pa.binary(),
        "amount": pa.float64(),
    }
)
PACKET_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)

_ARRAY_HEADER_FORMAT = "<3sQ"


class Packet(NamedTuple):
    """Packed arrays addressed to the shard or block ``to``. ``amount`` is summed to give a total per kind."""

    to: int
    kind: str
    sender: int
    data: bytes = b""
    amount: float = 0.0


class Inbox:
    """All packets addressed to one recipient, read in sender order."""

    def __init__(self, packets: pa.Table):
        self.address = packets["to"][0].as_py()
        self._by_kind = defaultdict(list)
        for kind, sender, data in zip(
            packets["kind"].to_pylist(), packets["sender"].to_pylist(), packets["data"]
        ):
            self._by_kind[kind].append((sender, data.as_buffer()))

    def __contains__(self, kind: str) -> bool:
        return bool(self._by_kind[kind])

    def each(self, kind: str) -> Iterator[tuple[int, list[np.ndarray]]]:
        for sender, data in sorted(self._by_kind[kind], key=lambda packet: packet[0]):
            yield sender, unpack(data)

    def joined(self, kind: str) -> list[np.ndarray]:
        """Concatenate the packets' arrays in sender order, so responses line up with the sorted request keys."""
        return [
            np.concatenate(parts)
            for parts in zip(*(arrays for _, arrays in self.each(kind)))
        ]


def pack(*arrays: np.ndarray) -> bytes:
    """Compress 1-D arrays by byte plane. Small integers and sorted uint64 keys compress best."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = []
    for array in arrays:
        parts.append(
            compressor.compress(
                struct.pack(_ARRAY_HEADER_FORMAT, array.dtype.str.encode(), len(array))
            )
        )
        for plane in _encode_varint_planes(array):
            parts += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, compressor.flush()])


def unpack(data: bytes | pa.Buffer) -> list[np.ndarray]:
    """Decode the arrays serialized by ``pack``. Signed integers are widened to int64."""
    stream = io.BytesIO(zstandard.ZstdDecompressor().decompressobj().decompress(data))
    arrays = []
    while header := stream.read(struct.calcsize(_ARRAY_HEADER_FORMAT)):
        dtype_code, length = struct.unpack(_ARRAY_HEADER_FORMAT, header)
        array = np.empty(length, dtype_code.decode())
        if array.dtype.kind == "i":
            arrays.append(_decode_varint_planes(stream, length))
            continue
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
            plane[:] = np.frombuffer(stream.read(length), np.uint8)
        arrays.append(np.cumsum(array) if array.dtype == np.uint64 else array)
    return arrays


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into equal-width shards, so sorted keys get sorted shard ids."""
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int64
    )


def iter_shard_slices(shard_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct id in the sorted ``shard_ids`` with the slice that it occupies."""
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist()
    return (
        (int(shard_ids[start]), slice(start, stop))
        for start, stop in pairwise([*starts, len(shard_ids)])
    )


def scatter_to_shards(
    kind: str, sender: int, num_shards: int, keys: np.ndarray, *values: np.ndarray
) -> Iterator[Packet]:
    """Split sorted ``keys`` and their ``values`` into one packet per owning shard."""
    for shard, span in iter_shard_slices(assign_shards(keys, num_shards)):
        yield Packet(
            shard, kind, sender, pack(keys[span], *(array[span] for array in values))
        )


def lookup_sorted(
    keys: np.ndarray, columns: Iterable[np.ndarray], query_keys: np.ndarray
) -> list[np.ndarray]:
    """Look up ``query_keys`` in the sorted ``keys`` and return each column's values, with 0 for missing keys."""
    if not len(keys):
        return [np.zeros(len(query_keys), values.dtype) for values in columns]
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    found = keys[indices] == query_keys
    return [values[indices] * found for values in columns]


def packets_to_batch(packets: Iterable[Packet]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [packet._asdict() for packet in packets], _ARROW_SCHEMA
    )


def filter_by_kind(packets: DataFrame, *kinds: str) -> DataFrame:
    return packets.where(col("kind").isin(*kinds))


def process_inboxes(
    handler: Callable[[Inbox], Iterable[Packet]], *packets: DataFrame
) -> DataFrame:
    """Group packets by recipient, apply ``handler`` to each inbox, and return the packets it emits."""

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(packets_to_batch(handler(Inbox(group))))

    return union_all(packets).groupBy("to").applyInArrow(process_group, PACKET_SCHEMA)


def stage_with_totals(scratch: Scratch, packets: DataFrame, *kinds: str) -> tuple:
    """Stage the packets and return them, followed by the total amount for each kind.

    Amounts are summed as decimals so that the totals do not depend on row order.
    """
    observation = Observation()
    sums = (
        F.sum(when(col("kind") == kind, col("amount").cast("decimal(38,12)"))).alias(
            kind
        )
        for kind in kinds
    )
    return scratch.stage(packets.observe(observation, *sums)), *(
        float(observation.get.get(kind) or 0) for kind in kinds
    )


def _encode_varint_planes(array: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the byte planes of an array.

    Signed integers are varint-encoded, with seven data bits and a continuation bit per plane. Other
    types are fixed-width, and uint64 values are delta-encoded first.
    """
    if array.dtype.kind == "i":
        remaining = array.astype(np.int64, copy=False).view(np.uint64)
        while len(remaining):
            has_more = remaining > 0x7F
            yield remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
            remaining = remaining.take(np.flatnonzero(has_more)) >> np.uint64(7)
    else:
        encoded = (
            np.diff(array, prepend=np.uint64(0))
            if array.dtype == np.uint64
            else np.ascontiguousarray(array)
        )
        yield from encoded.view(np.uint8).reshape(-1, array.itemsize).T


def _decode_varint_planes(stream: io.BytesIO, length: int) -> np.ndarray:
    plane = np.frombuffer(stream.read(length), np.uint8)
    values = (plane & 0x7F).astype(np.int64)
    continued_indices = np.flatnonzero(plane > 0x7F)
    if len(continued_indices):
        values[continued_indices] |= (
            _decode_varint_planes(stream, len(continued_indices)) << 7
        )
    return values
