"""Pack documents into training sequences without splitting any document that fits in one.

Only the histogram of chunk lengths is collected to the driver. ``packing_plan`` turns it into
packing patterns, and each chunk is assigned a slot by its rank among chunks of the same length.
Packing is therefore planned across the whole corpus rather than per partition.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starplay.llm.arrays import from_flat_buffer, concat_ranges
from starplay.llm.batches import Batches, limit_batch_bytes, map_batches
from starplay.llm.corpus import texts
from starplay.llm.packing_plan import PackingPattern, plan_packing
from starplay.llm.tokens import broadcast_encoder
from starplay.session import checkpoint

CAPACITY = 1_024
END_ID = 2

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
]


def chunk_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and binary ``ids``. Only a
    document's first chunk can be short. A null or empty text yields one chunk of just ``end_id``.
    Each row is a document, even if its ``doc_id`` is null or duplicated; other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer, end_id)

    def encode_and_chunk(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            ids, offsets = encoder.value.encode(batch["text"])
            doc_lengths = np.diff(offsets)
            n_chunks = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            chunk_idx = concat_ranges(0, n_chunks)
            start = np.maximum(
                0, doc_lengths[doc_idx] - (n_chunks[doc_idx] - chunk_idx) * capacity
            )
            bounds = np.append(offsets[doc_idx] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": np.diff(bounds),
                    "ids": from_flat_buffer(ids, bounds),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(texts(docs), encode_and_chunk, schema)


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build one row per run of equal lengths in a pattern, with its range of chunk ranks."""
    columns = {name: [] for name in _SLOT_COLUMNS}
    next_rank = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * n_sequences
            slot = (
                length,
                first_rank,
                next_rank[length],
                per_sequence,
                first_sequence,
                offset,
            )
            for column, value in zip(columns.values(), slot):
                column.append(value)
            offset += per_sequence * length
        first_sequence += n_sequences
    return spark.createDataFrame(
        pa.table({k: pa.array(v, pa.int64()) for k, v in columns.items()})
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` (contiguous from 0) and an ``offset`` in that sequence.

    Only ``length`` is read. Other columns pass through, but existing ``sequence_id`` and ``offset``
    columns are replaced. Duplicate rows get separate slots. Rows whose length is null or not
    between 1 and ``capacity`` cannot be packed and get nulls.
    """
    spark = chunks.sparkSession
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    passthrough = chunks.drop("sequence_id", "offset")
    indexed = checkpoint(
        passthrough.select(
            F.coalesce(length, F.lit(0)).alias("length"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row_no"),
            F.struct("*").alias("row"),
        )
    )
    counts = checkpoint(indexed.groupBy("length", "part").count())
    histogram = dict(
        counts.filter("length > 0").groupBy("length").sum("count").collect()
    )

    # Rank within each input partition so that a common length does not become a hot key.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("row_no")) - 1
    )
    ranked = indexed.join(
        counts.select("length", "part", rank_offset.alias("earlier")),
        ["length", "part"],
    ).select(
        "row",
        F.col("length").alias("size"),
        (F.col("earlier") + local_rank).alias("rank"),
    )

    # Safe to broadcast: the size of the slot table depends only on the capacity.
    slots = F.broadcast(_build_slot_table(spark, plan_packing(histogram, capacity)))
    join_condition = F.expr("size = length AND rank >= first_rank AND rank < end_rank")
    return ranked.join(slots, join_condition, "left").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * size AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Merge packed chunks into sequences: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(chunks)
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
