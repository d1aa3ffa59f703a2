"""Shuffle large numbers of small records as compressed packets.

Spark row overhead makes an n-gram or text span several times larger than its content. To avoid
this, the records a task sends to one bucket are batched into one compressed binary value. To keep
packets large, a task writes to at most ``fan_out`` routes; with more buckets than that, packets are
shuffled and split in multiple passes, one per base-``fan_out`` digit of the bucket number.

Records are NumPy structured arrays with a ``bucket`` field.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starplay.llm.arrays import mark_group_starts
from starplay.llm.batches import Batches, map_batches

PACKET_SCHEMA = "route long, payload binary"

FAN_OUT = 1_024


def make_records(kind: np.dtype, size: int, **fields: np.ndarray | float) -> np.ndarray:
    """Create ``size`` records with the given field values, zero-filling the other fields."""
    records = np.zeros(size, kind)
    for name, values in fields.items():
        records[name] = values
    return records


def _get_numeric_fields(kind: np.dtype) -> list[str]:
    """Return the names of the numeric fields, which must precede any raw bytes field."""
    return [name for name in kind.names if kind[name].kind != "V"]


def compress(records: np.ndarray) -> bytes:
    """Compress records, splitting numbers into byte planes, as most are near-constant or zero."""
    columns = (records[name] for name in _get_numeric_fields(records.dtype))
    mask = b"".join(
        np.bitwise_or.reduce(c.view(f"u{c.itemsize}")).tobytes() for c in columns
    )
    matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    planes = [
        *(matrix[:, offset] for offset, bits in enumerate(mask) if bits),
        matrix[:, len(mask) :],
    ]
    # A higher compression level is worthwhile for text, but not for numeric data.
    level = 6 if planes[-1].size else 1
    stream = zstandard.ZstdCompressor(level).compressobj(
        sum(plane.size for plane in planes)
    )
    chunks = [len(records).to_bytes(4, "little"), mask]
    for plane in planes:
        chunks += stream.compress(plane.ravel()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def decompress(payload: bytes, kind: np.dtype) -> np.ndarray:
    n_planes = sum(kind[name].itemsize for name in _get_numeric_fields(kind))
    count = int.from_bytes(payload[:4], "little")
    nonzero_planes = np.flatnonzero(list(payload[4 : 4 + n_planes]))
    data = np.frombuffer(zstandard.decompress(payload[4 + n_planes :]), np.uint8)
    matrix = np.zeros((count, kind.itemsize), np.uint8)
    for i, offset in enumerate(nonzero_planes):
        matrix[:, offset] = data[i * count : (i + 1) * count]
    matrix[:, n_planes:] = data[len(nonzero_planes) * count :].reshape(
        count, kind.itemsize - n_planes
    )
    return matrix.reshape(-1).view(kind)


def concat_records(chunks: list[np.ndarray], kind: np.dtype) -> np.ndarray:
    """Concatenate records as bytes, which is much faster than field by field."""
    byte_views = [np.zeros(0, np.uint8), *(chunk.view(np.uint8) for chunk in chunks)]
    return np.concatenate(byte_views).view(kind)


def rebatch_records(
    chunks: Iterable[np.ndarray], kind: np.dtype, batch_size: int
) -> Iterator[np.ndarray]:
    """Combine a stream of record arrays into batches of about ``batch_size`` records."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= batch_size:
            batch = concat_records(buffer, kind)
            buffer = []
            n_buffered = 0
            yield batch
    if buffer:
        yield concat_records(buffer, kind)


def unpack_payloads(
    payloads: Iterable[bytes], kind: np.dtype, batch_size: int
) -> Iterator[np.ndarray]:
    """Decompress packet payloads into batches of about ``batch_size`` records."""
    return rebatch_records(
        (decompress(payload, kind) for payload in payloads), kind, batch_size
    )


def iter_packets(batches: Batches) -> Iterator[tuple]:
    """Yield each row of a packet table as a tuple."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


@dataclass(frozen=True)
class Exchange:
    """Routes records of one dtype to their buckets, which are numbered from 0."""

    kind: np.dtype
    buckets: int
    fan_out: int = FAN_OUT

    def pack(self, records: np.ndarray, stride: int | None = None) -> pa.RecordBatch:
        """Compress records into one packet per route, preserving their order within each packet."""
        routes = records["bucket"] // (stride or self._strides()[0])
        sort_idx = np.argsort(
            routes.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        starts = np.flatnonzero(mark_group_starts(routes[sort_idx]))
        payloads = [
            compress(records.take(indices))
            for indices in np.split(sort_idx, starts)[1:]
        ]
        columns = routes[sort_idx[starts]].astype(np.int64), pa.array(
            payloads, pa.large_binary()
        )
        return pa.record_batch(list(columns), ["route", "payload"])

    def relay(self, packets: DataFrame) -> DataFrame:
        """Split packets until ``route`` equals the bucket. The caller does the final shuffle."""
        strides = self._strides()
        for stride, next_stride in zip(strides, strides[1:]):
            # A retried task may pack its records differently, but it gets the same salt.
            salted = packets.withColumn(
                "salt", F.pmod(F.spark_partition_id(), F.lit(stride))
            )
            shuffled = salted.repartition("route", "salt").sortWithinPartitions("route")
            packets = self._split(shuffled, next_stride)
        return packets

    def _strides(self) -> list[int]:
        """Return the number of buckets per route for each shuffle pass, first to last."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _split(self, packets: DataFrame, stride: int) -> DataFrame:
        def repack(batches: Batches) -> Batches:
            payloads = (payload for (payload,) in iter_packets(batches))
            for records in unpack_payloads(
                payloads, self.kind, 2**25 // self.kind.itemsize
            ):
                yield self.pack(records, stride)

        return map_batches(packets.select("payload"), repack, PACKET_SCHEMA)
