"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

A byte is removed if it lies in a window of ``depth`` bytes that also occurs earlier: in a document
with a smaller id, or at a lower offset in the same one. Windows never cross documents.

1. ``anchors`` partitions the suffixes into buckets of bounded size, co-locating identical windows.
2. ``radix`` sorts each bucket's suffixes by their first ``depth`` bytes. Groups that remain tied
   are the repeated windows, and all but the first occurrence in each are marked.
3. The marked windows of each document are merged into spans and removed from its text.

Hashes only choose the bucket. Windows are compared byte by byte, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starplay.llm.anchors import AnchorChunker
from starplay.llm.arrays import (
    mark_group_starts,
    flatten_strings,
    from_flat_buffer,
    portions,
    concat_ranges,
)
from starplay.llm.batches import (
    Batches,
    limit_batch_bytes,
    map_batches,
    rebatch_by_group,
)
from starplay.llm.corpus import wrap_in_struct, deduplicate_by_id, texts, sanitize_text
from starplay.llm.packets import (
    FAN_OUT,
    PACKET_SCHEMA,
    Exchange,
    iter_packets,
    unpack_payloads,
    concat_records,
    make_records,
    rebatch_records,
)
from starplay.llm.radix import find_duplicate_windows
from starplay.operators.hot_keys import MAX_HOT_KEYS
from starplay.operators.joins import look_up
from starplay.session import checkpoint

DEPTH = 100

# Number of windows a task holds in memory at a time. There is about one per byte of text.
WINDOWS_PER_BUCKET = 4 * 2**20

# Approximate size of the overlapping text segments, and of the batches they are processed in.
SEGMENT_BYTES = 2**17

# Buffered chunks are combined and flushed at this size. Limiting input bytes would not bound
# memory, because a text that repeats one character produces a chunk for every byte.
_CHUNK_BYTES = 20 * 2**20

# An anchor is hot if it fills half a bucket. About this many of its windows are then sampled.
_SAMPLES_PER_HOT_ANCHOR = 1_000

_SPAN_SCHEMA = "doc_id long, start long, end long"


def _merged(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Merge overlapping or adjacent byte ranges within each document."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order].astype(np.int64)
    ends = ends[order]
    doc_offsets = np.cumsum(mark_group_starts(doc_ids)) << 32
    max_ends = np.maximum.accumulate(doc_offsets + ends)
    is_first = doc_offsets + starts > np.append(0, max_ends)[:-1]
    is_last = np.roll(is_first, -1)
    return {
        "doc_id": doc_ids[is_first],
        "start": starts[is_first],
        "end": (max_ends - doc_offsets)[is_last],
    }


def _get_covered_spans(chunks: np.ndarray, depth: int) -> dict[str, np.ndarray]:
    ends = chunks["start"] + chunks["windows"] + depth - 1
    return _merged(chunks["doc_id"], chunks["start"], ends)


def _contents(chunks: np.ndarray) -> pa.Array:
    content = np.hstack(
        [chunks["windows"].copy()[:, None].view(np.uint8), chunks["text"]]
    )
    return from_flat_buffer(
        content.ravel(), np.arange(len(content) + 1) * content.shape[1]
    )


def _deduplicate_chunks(chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split chunks into first occurrences and duplicates, in corpus order.

    Duplicates can skip the radix sort, since all their windows are known to be repeats.
    """
    chunks = chunks.take(np.lexsort((chunks["start"], chunks["doc_id"])))
    content_ids = _contents(chunks).dictionary_encode().indices.to_numpy()
    is_first = mark_group_starts(np.maximum.accumulate(content_ids))
    return chunks.compress(is_first), chunks.compress(~is_first)


def _combine_before_shuffle(chunks: np.ndarray, chunker: AnchorChunker) -> np.ndarray:
    """Combine chunks map-side, so that only the positions of duplicates are shuffled."""
    originals, duplicates = _deduplicate_chunks(chunks)
    spans = _get_covered_spans(duplicates, chunker.depth)
    span_records = make_records(
        chunker.stretch,
        len(spans["start"]),
        doc_id=spans["doc_id"],
        start=spans["start"],
        windows=spans["end"] - spans["start"] - chunker.depth + 1,
        is_copy=True,
        bucket=spans["doc_id"] % chunker.buckets,
    )
    return concat_records([originals, span_records], chunker.stretch)


def _mark_bucket_repeats(chunks: np.ndarray, depth: int) -> Batches:
    """Yield the spans of repeated windows. ``chunks`` must be in corpus order."""
    # The anchor is the leading digit of the sort. The windows of one chunk contain it at different
    # offsets, so they are distinct, and a chunk with a unique anchor needs no further pass.
    order = np.argsort(chunks["key"], kind="stable")
    is_group_start = mark_group_starts(chunks["key"][order])
    chunks = chunks.take(order[~(is_group_start & np.roll(is_group_start, -1))])
    bounds = np.append(np.flatnonzero(mark_group_starts(chunks["key"])), len(chunks))
    for group_slice in portions(np.diff(bounds), SEGMENT_BYTES // depth + 1):
        batch = chunks[bounds[group_slice.start] : bounds[group_slice.stop]]
        window_counts = batch["windows"]
        width = batch["text"].shape[1]
        suffixes = concat_ranges(np.arange(len(batch)) * width, window_counts)
        keys = np.repeat(batch["key"], window_counts)
        duplicates, is_first = find_duplicate_windows(
            batch["text"].ravel(), suffixes, keys, depth
        )
        row_indices, offsets = np.divmod(np.sort(duplicates[~is_first]), width)
        starts = batch["start"][row_indices] + offsets
        yield pa.record_batch(
            _merged(batch["doc_id"][row_indices], starts, starts + depth)
        )


def _split_into_segments(docs: DataFrame, depth: int) -> DataFrame:
    """Split texts into overlapping segments so that each window lies in exactly one."""
    last_start = F.length("bytes") - depth
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(SEGMENT_BYTES))
    )
    segment = F.substring("bytes", F.col("start") + 1, SEGMENT_BYTES + depth - 1)
    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("bytes"))
        .select("*", F.explode(starts).alias("start"))
        .select("doc_id", "start", segment.alias("text"))
    )


def _iter_chunks(
    batches: Batches, chunker: AnchorChunker
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in limit_batch_bytes(batches, limit=SEGMENT_BYTES):
        positions = batch["doc_id"].to_numpy(), batch["start"].to_numpy()
        yield chunker.stretches(*flatten_strings(batch["text"]), *positions)


def _with_hot_anchors(
    segments: DataFrame, chunker: AnchorChunker, hot_threshold: float
) -> AnchorChunker:
    """Detect hot anchors in a sample and widen them. This only reduces bucket skew."""
    fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / hot_threshold)
    sample = checkpoint(segments.sample(fraction, seed=0).hint("rebalance"))

    def emit_window_counts(batches: Batches) -> Batches:
        for chunks, hashes in _iter_chunks(batches, chunker):
            columns = [
                hashes.astype(np.int64),
                chunks["windows"].copy(),
                _contents(chunks),
            ]
            yield pa.record_batch(columns, ["hash", "windows", "content"])

    # Each widening halves the part of the window that the anchor does not cover.
    for _ in range(chunker.depth.bit_length()):
        sampled_chunks = map_batches(
            sample, emit_window_counts, "hash long, windows int, content binary"
        )
        # Identical chunks are combined before the shuffle, so count them once.
        distinct_chunks = sampled_chunks.select(
            "hash", "windows", F.xxhash64("content")
        ).distinct()
        loads = distinct_chunks.groupBy("hash").agg(F.sum("windows").alias("load"))
        hot_anchors = loads.filter(F.col("load") > fraction * hot_threshold).orderBy(
            F.desc("load"), "hash"
        )
        top_hashes = np.array(
            [row["hash"] for row in hot_anchors.take(MAX_HOT_KEYS)], np.int64
        )
        hot_hashes = np.union1d(chunker.hot, top_hashes.view(np.uint64))
        if len(hot_hashes) == len(chunker.hot):
            break
        chunker = replace(chunker, hot=hot_hashes)
    return chunker


def _compute_spans(
    docs: DataFrame, depth: int, windows_per_bucket: int, fan_out: int
) -> DataFrame:
    if depth < 1:
        raise ValueError("The depth must be at least one byte.")
    sc = docs.sparkSession.sparkContext
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunker = AnchorChunker(
        depth, max(sc.defaultParallelism, -(-total_bytes // windows_per_bucket))
    )
    chunker = _with_hot_anchors(
        _split_into_segments(docs, depth), chunker, windows_per_bucket / 2
    )
    exchange = Exchange(chunker.stretch, chunker.buckets, fan_out)
    broadcast_chunker = sc.broadcast(chunker)

    def build_packets(batches: Batches) -> Batches:
        chunk_stream = (
            chunks for chunks, _ in _iter_chunks(batches, broadcast_chunker.value)
        )
        for chunks in rebatch_records(
            chunk_stream, exchange.kind, _CHUNK_BYTES // exchange.kind.itemsize
        ):
            yield exchange.pack(
                _combine_before_shuffle(chunks, broadcast_chunker.value)
            )

    def find_repeats(batches: Batches) -> Batches:
        for _, packets in groupby(iter_packets(batches), key=lambda packet: packet[0]):
            originals = np.zeros(0, exchange.kind)
            payloads = (payload for _, payload in packets)
            for records in unpack_payloads(
                payloads, exchange.kind, 4 * windows_per_bucket // depth
            ):
                yield pa.record_batch(
                    _get_covered_spans(records.compress(records["is_copy"]), depth)
                )
                records = concat_records(
                    [originals, records.compress(~records["is_copy"])], exchange.kind
                )
                originals, duplicates = _deduplicate_chunks(records)
                yield pa.record_batch(_get_covered_spans(duplicates, depth))
            yield from _mark_bucket_repeats(originals, depth)

    def merge_spans(batches: Batches) -> Batches:
        for batch, _ in rebatch_by_group(batches, ["doc_id"]):
            yield pa.record_batch(
                _merged(*(column.to_numpy() for column in batch.columns))
            )

    # Sort the input so that a retried task combines the same chunks.
    packets = map_batches(
        _split_into_segments(docs.sortWithinPartitions("doc_id"), depth),
        build_packets,
        PACKET_SCHEMA,
    )
    shuffled = (
        exchange.relay(packets).repartition("route").sortWithinPartitions("route")
    )
    partial_spans = (
        map_batches(shuffled, find_repeats, _SPAN_SCHEMA)
        .repartition("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return map_batches(partial_spans, merge_spans, _SPAN_SCHEMA)


def find_repeated_spans(
    docs: DataFrame,
    depth: int = DEPTH,
    windows_per_bucket: int = WINDOWS_PER_BUCKET,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the maximal runs of repeated UTF-8 bytes as ``doc_id``, ``start`` and ``end``.

    Texts that are null, empty or shorter than ``depth`` have no spans. Rows with a null ``doc_id``
    are dropped, and for duplicate ids the text that sorts last is used. Other columns are ignored.
    """
    return _compute_spans(
        deduplicate_by_id(texts(docs)), depth, windows_per_bucket, fan_out
    )


def _remove_spans(text: bytes, bounds: list[int], whole_characters: bool) -> bytes:
    """Remove spans from ``text``, given as alternating start and end offsets in ``bounds``."""
    bounds = [0, *bounds, len(text)]
    for index in range(1, len(bounds) - 1, 2) if whole_characters else ():
        start, end = bounds[index : index + 2]
        # Shrink the span until neither boundary falls on a UTF-8 continuation byte.
        while start < end and text[start] >> 6 == 2:
            start += 1
        while start < end < len(text) and text[end] >> 6 == 2:
            end -= 1
        bounds[index : index + 2] = start, end
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def strip_repeated_spans(
    docs: DataFrame, depth: int = DEPTH, whole_characters: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, ``row``, repeated ``spans`` and remaining ``kept`` bytes.

    Input rows are handled as in ``find_repeated_spans``. A span may begin or end inside a
    multi-byte character; with ``whole_characters``, all bytes of such a character are kept.
    """
    docs = deduplicate_by_id(docs)
    spans = _compute_spans(texts(docs), depth, WINDOWS_PER_BUCKET, FAN_OUT)
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
    docs_with_spans = look_up(
        wrap_in_struct(docs),
        checkpoint(spans.groupBy("doc_id").agg(sorted_spans)),
        "doc_id",
        "left",
    )

    @F.arrow_udf("binary")
    def remove_spans_udf(strings: pa.Array, bounds: pa.Array) -> pa.Array:
        rows = zip(strings.to_pylist(), bounds.to_pylist())
        stripped = [
            text and _remove_spans(text, span_bounds, whole_characters)
            for text, span_bounds in rows
        ]
        return pa.array(stripped, pa.binary())

    text_bytes = sanitize_text("row.text").cast("binary")
    span_bounds = F.flatten(
        F.transform("spans", lambda span: F.array(span["start"], span["end"]))
    )
    # Only send texts that have spans to the Python worker.
    stripped = F.coalesce(
        remove_spans_udf(F.when(F.col("spans").isNotNull(), text_bytes), span_bounds),
        text_bytes,
    )
    spans_or_empty = F.coalesce("spans", F.array())
    return docs_with_spans.select(
        "doc_id", "row", spans_or_empty.alias("spans"), stripped.alias("kept")
    )


def remove_repeats(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all other columns.

    Documents that become empty are dropped. Those that were already null or empty are unchanged.
    """
    stripped_docs = strip_repeated_spans(docs, depth, whole_characters=True)
    text = F.when(F.size("spans") > 0, F.col("kept").cast("string")).otherwise(
        F.col("row.text")
    )
    first_span = F.get("spans", 0)
    is_fully_repeated = (first_span["end"] - first_span["start"]).eqNullSafe(
        F.octet_length(sanitize_text("row.text"))
    )
    remaining_docs = stripped_docs.filter(~is_fully_repeated).select(
        F.col("row").withField("text", text).alias("row")
    )
    return remaining_docs.select("row.*")
