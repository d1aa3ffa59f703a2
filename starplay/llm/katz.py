"""An n-gram language model with Katz backoff, for scoring the likelihood of a text.

    P(w | h) = d(c) * c / c(h)        if the n-gram h w was seen c times,
               a(h) * P(w | h')       otherwise, where h' is h without its first word.

``d`` is the Good-Turing discount. The backoff weight ``a`` redistributes the discounted mass to the
words not seen after ``h``, so every distribution sums to one. At the unigram level that mass is
shared by out-of-vocabulary words, whose number is estimated from the words seen once and twice.

The vocabulary and n-grams are not pruned. Each order is stored as a table sharded by context; a hot
context is split across several shards by predicted word. No table is broadcast. Instead, tokens are
shuffled through the orders from lowest to highest, and each order applies the formula to the
lower-order probability. Stored n-grams go through the same pipeline to normalise the backoff
weights. Hot shards are salted: the shard is replicated and its tokens are split among the replicas.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.llm.arrays import mark_group_starts, concat_ranges
from starplay.llm.backoff import LOW_COUNTS, BackoffLevel, ModelSummary, context_dtype
from starplay.llm.batches import Batches, limit_batch_bytes, map_batches
from starplay.llm.corpus import deduplicate_by_id, texts
from starplay.llm.ngrams import (
    CommonWords,
    count_words,
    digest,
    ngram_dtype,
    word_fields,
)
from starplay.llm.packets import (
    PACKET_SCHEMA,
    Exchange,
    iter_packets,
    compress,
    unpack_payloads,
    concat_records,
    make_records,
    rebatch_records,
)
from starplay.operators.hot_keys import SALT_BUCKETS_COLUMN, explode_salts
from starplay.operators.joins import look_up
from starplay.session import checkpoint, generate_run_path
from starplay.sources import files
from starplay.sources.tables import table_path

ORDER = 2
TOKENS_PER_SHARD = 1_500_000
MAX_COMMON_WORDS = 2**20

# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

_RECORDS_PER_BATCH = 2**19

# A shard is replicated across tasks once its load exceeds this multiple of tokens_per_shard.
_SHARDS_PER_TASK = 8

# Hot shards are detected by sampling about this many tokens per full task load.
_SAMPLES_PER_TASK = 100_000

# Terms are rounded to a multiple of this step so that sums do not depend on summation order.
_QUANTIZATION_STEP = 2.0**-34

_SUM_FIELDS = {"n_tokens": "i8", "n_known": "i8", "base_score": "f8", "score": "f8"}
_SUM_DTYPE = np.dtype([("doc_id", "i8"), *_SUM_FIELDS.items(), ("bucket", "u4")])

# Packet types, in the order a task reads them.
_NGRAMS, _CONTEXTS, _TOKENS = range(3)

# Converts table rows to records; the flag selects whether the predicted word is common or rare.
_RecordReader = Callable[[Batches, bool], Iterator[np.ndarray]]


class _Sink(NamedTuple):
    """A stage's output function and schema, which defaults to packets for the next stage."""

    send: Callable[[np.ndarray], pa.RecordBatch]
    schema: str = PACKET_SCHEMA


def _materialize_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    rows.write.option("compression", "zstd").parquet(table_path(folder, name))
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path(folder, name))


def _sum_by_document(doc_ids: np.ndarray, terms: list[np.ndarray]) -> np.ndarray:
    encoded = pa.array(doc_ids).dictionary_encode()
    indices = encoded.indices.to_numpy()
    sums = {name: np.bincount(indices, term) for name, term in zip(_SUM_FIELDS, terms)}
    return make_records(
        _SUM_DTYPE, len(encoded.dictionary), doc_id=encoded.dictionary, **sums
    )


def _merge_document_sums(batches: Batches) -> Batches:
    """Merge per-shard sums by document. A very large route may emit several rows per document."""

    def to_batch(sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {name: sums[name].copy() for name in ("doc_id", *_SUM_FIELDS)}
        )

    for _, packets in groupby(iter_packets(batches), key=lambda packet: packet[0]):
        sums, payloads = np.zeros(0, _SUM_DTYPE), (payload for _, payload in packets)
        for records in unpack_payloads(payloads, _SUM_DTYPE, _RECORDS_PER_BATCH):
            if len(sums) > _RECORDS_PER_BATCH:
                yield to_batch(sums)
                sums = sums[:0]
            records = concat_records([sums, records], _SUM_DTYPE)
            sums = _sum_by_document(
                records["doc_id"], [records[name] for name in _SUM_FIELDS]
            )
        yield to_batch(sums)


def _sum_by_ngram(records: np.ndarray, order: int) -> np.ndarray:
    """Sum the counts for each distinct n-gram and sort the result by context."""
    sort_idx = np.lexsort([records[name] for name in word_fields(order)])
    starts = np.flatnonzero(
        mark_group_starts(*(records[name][sort_idx] for name in word_fields(order)))
    )
    distinct = records.take(sort_idx[starts])
    distinct["times"] = np.add.reduceat(records["times"][sort_idx], starts)
    return distinct


def _count_ngram_shards(level: BackoffLevel, packets: DataFrame) -> DataFrame:
    """Build one order's n-gram table as packets with ``tokens`` and ``frequencies`` columns."""

    def count_ngrams(batches: Batches) -> Batches:
        for route, group in groupby(
            iter_packets(batches), key=lambda packet: packet[0]
        ):
            table = np.zeros(0, level.kind)
            payloads = (payload for _, payload in group)
            for records in unpack_payloads(
                payloads, level.kind, level.summary.tokens_per_shard
            ):
                table = _sum_by_ngram(
                    concat_records([table, records], level.kind), level.order
                )
            for chunk in np.array_split(table, len(table) // _RECORDS_PER_BATCH + 1):
                frequencies = [
                    np.count_nonzero(chunk["times"] == count) for count in LOW_COUNTS
                ]
                row = {
                    "route": route,
                    "payload": compress(chunk),
                    "tokens": chunk["times"].sum(),
                }
                yield pa.RecordBatch.from_pylist([row | {"frequencies": frequencies}])

    shuffled = (
        level.exchange.relay(packets).repartition("route").sortWithinPartitions("route")
    )
    return map_batches(
        shuffled, count_ngrams, f"{PACKET_SCHEMA}, tokens long, frequencies array<long>"
    )


def _build_context_sum_sink(level: BackoffLevel) -> _Sink:
    """Build a sink that sums n-gram counts, discounts and lower-order probability by context."""
    fields = level.context_fields

    def sum_by_context(ngrams: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(mark_group_starts(*(ngrams[name] for name in fields)))
        terms = {
            "total": ngrams["times"],
            "spare": ngrams["times"]
            - level.summary.discounted(level.order, ngrams["times"]),
            "lower": 10 ** level.lower_log_p(ngrams),
        }
        sums = {name: np.add.reduceat(term, starts) for name, term in terms.items()}
        return pa.record_batch({name: ngrams[name][starts] for name in fields} | sums)

    key_schema = ", ".join(f"{name} long" for name in fields)
    return _Sink(
        sum_by_context, f"{key_schema}, total long, spare double, lower double"
    )


def _compute_backoff_weights(level: BackoffLevel, partial_sums: DataFrame) -> DataFrame:
    """Build one order's context table, as packets, from ``_build_context_sum_sink`` output."""
    fields = level.context_fields
    context_level = replace(level, kind=context_dtype(level.order))

    def pack_contexts(batches: Batches) -> Batches:
        for contexts in _batches_to_records(batches, context_level.kind):
            shard_counts = context_level.spread(contexts)
            yield context_level.send(
                contexts.repeat(shard_counts), concat_ranges(0, shard_counts)
            )

    # If a context has no discounted mass, add a pseudocount of one for unseen words.
    is_undiscounted = F.sum("spare") == 0
    total, reserved = (
        F.sum(name) + is_undiscounted.cast("int") for name in ("total", "spare")
    )
    log_backoff = F.log10(reserved / total / (1 - F.sum("lower"))).alias("log_backoff")
    weights = partial_sums.groupBy(*fields).agg(total.alias("total"), log_backoff)
    return context_level.exchange.relay(
        map_batches(weights, pack_contexts, PACKET_SCHEMA)
    )


def _batches_to_records(batches: Batches, kind: np.dtype) -> Iterator[np.ndarray]:
    def to_records(batch: pa.RecordBatch) -> np.ndarray:
        return make_records(
            kind, len(batch), **dict(zip(batch.column_names, batch.columns))
        )

    return rebatch_records(map(to_records, batches), kind, _RECORDS_PER_BATCH)


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model whose tables are stored in ``folder``."""

    spark: SparkSession
    folder: str
    summary: ModelSummary
    common: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        order: int = ORDER,
        tokens_per_shard: int = TOKENS_PER_SHARD,
        max_common_words: int = MAX_COMMON_WORDS,
    ) -> KatzModel:
        """Train on each row's full text and save to a new folder, by default in the shared folder.

        A null or empty text yields only the end token. Rows are not deduplicated, and only the
        ``text`` column is used. A model trained on no rows assigns probability 1 to every token.
        """
        if order < 2:
            raise ValueError("A model that backs off has an order of at least 2.")
        spark = docs.sparkSession
        train_docs = texts(docs.withColumn("doc_id", F.lit(0)))
        folder = str(folder or generate_run_path(spark))
        vocabulary = _materialize_table(count_words(train_docs), folder, "vocabulary")
        common_words = CommonWords.at_most(max_common_words, vocabulary)
        counts_of_counts = (F.count_if(F.col("count") == count) for count in LOW_COUNTS)
        total = F.coalesce(F.sum("count"), F.lit(0))
        n_tokens, n_words, *frequencies = vocabulary.agg(
            total, F.count("*"), *counts_of_counts
        ).first()
        n_shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_tokens / tokens_per_shard),
        )
        layout = common_words.least_count, tokens_per_shard, n_shards
        summary = ModelSummary(n_tokens, n_words, *layout, [frequencies])
        model = cls(spark, folder, summary, spark.sparkContext.broadcast(common_words))
        model._store_rare_words(vocabulary)
        while model.summary.order < order:
            model = model._with_next_order(train_docs)
        files.write_text(
            spark, f"{folder}/summary.json", json.dumps(asdict(model.summary))
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a model that ``fit`` saved to ``folder``."""
        if not (summary_json := files.read_text(spark, f"{folder}/summary.json")):
            raise FileNotFoundError(f"{folder} holds no complete model.")
        summary = ModelSummary(**json.loads(summary_json))
        vocabulary = spark.read.parquet(table_path(folder, "vocabulary"))
        common_words = CommonWords.from_count(summary.least_common_count, vocabulary)
        return cls(
            spark, str(folder), summary, spark.sparkContext.broadcast(common_words)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each text.

        ``score`` is the log10 probability of the full text, and ``base_score`` is the same under a
        unigram model with additive smoothing. A null or empty text yields only the end token. Rows
        with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the
        text that sorts last. Other columns are ignored.
        """
        docs = deduplicate_by_id(texts(docs))
        summary = self.summary
        loads = self._shard_loads(docs)
        top_level = self._level(summary.order)
        n_tokens = loads[-1].agg(F.sum("tokens")).first()[0] or 0
        n_tasks = math.ceil(n_tokens / self._tokens_per_task)
        exchange = Exchange(
            _SUM_DTYPE, max(n_tasks, self.spark.sparkContext.defaultParallelism)
        )
        smoothed_total = summary.tokens + BASELINE_SMOOTHING * (summary.words + 1)

        def pack_sums(records: np.ndarray) -> pa.RecordBatch:
            counts = top_level.word_counts(records)
            log_probs = (
                np.log10((counts + BASELINE_SMOOTHING) / smoothed_total),
                records["log_p"],
            )
            terms = [
                1,
                counts > 0,
                *(
                    np.rint(log_p / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
                    for log_p in log_probs
                ),
            ]
            sums = _sum_by_document(
                records["doc_id"], [records["times"] * term for term in terms]
            )
            sums["bucket"] = digest(sums, ["doc_id"]) % np.uint64(exchange.buckets)
            return exchange.pack(sums.take(np.argsort(sums["doc_id"])))

        def read_ngrams(batches: Batches, is_common: bool) -> Iterator[np.ndarray]:
            for batch in limit_batch_bytes(batches):
                yield top_level.common.value.ngrams(batch, top_level.order, is_common)

        packets = exchange.relay(
            self._evaluate(docs, read_ngrams, top_level.order, loads, _Sink(pack_sums))
        )
        shuffled = packets.repartition("route").sortWithinPartitions("route")
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        partial_sums = map_batches(shuffled, _merge_document_sums, schema)
        return partial_sums.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in _SUM_FIELDS)
        )

    @property
    def _tokens_per_task(self) -> int:
        return _SHARDS_PER_TASK * self.summary.tokens_per_shard

    def _shard_loads(self, docs: DataFrame) -> list[DataFrame]:
        """Estimate the ``tokens`` per ``route`` for each order from a sample of ``docs``.

        Training counts cannot predict this skew, since an unseen word may dominate the input.
        """
        levels = [self._level(order + 1) for order in range(self.summary.order)]
        fraction = min(1.0, _SAMPLES_PER_TASK / self._tokens_per_task)

        def estimate_loads(batches: Batches) -> Batches:
            for batch in limit_batch_bytes(batches):
                records = levels[0].common.value.ngrams(batch, len(levels))
                for level in levels:
                    routed = (
                        records
                        if level.order > 1
                        else records.compress(records["w0"] < 0)
                    )
                    counts = np.bincount(level.shards(routed), routed["times"])
                    routes = np.flatnonzero(counts)
                    columns = [
                        np.full(len(routes), level.order),
                        routes,
                        counts[routes] / fraction,
                    ]
                    yield pa.record_batch(columns, ["level", "route", "tokens"])

        schema = "level long, route long, tokens double"
        sampled = map_batches(docs.sample(fraction, seed=0), estimate_loads, schema)
        loads = checkpoint(
            sampled.groupBy("level", "route").agg(F.sum("tokens").alias("tokens"))
        )
        return [loads.filter(F.col("level") == level.order) for level in levels]

    def _level(self, order: int, record_order: int | None = None) -> BackoffLevel:
        return BackoffLevel(
            self.summary, self.common, order, ngram_dtype(record_order or order)
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    def _store_rare_words(self, vocabulary: DataFrame) -> None:
        level = self._level(1)
        is_rare = F.col("count") < self.summary.least_common_count
        rare_words = vocabulary.filter(is_rare).toDF("w0", "times")

        def pack_words(batches: Batches) -> Batches:
            return map(level.send, _batches_to_records(batches, level.kind))

        packets = map_batches(rare_words, pack_words, PACKET_SCHEMA)
        _materialize_table(_count_ngram_shards(level, packets), self.folder, "ngrams_1")

    def _with_next_order(self, train_docs: DataFrame) -> KatzModel:
        order = self.summary.order + 1
        level = self._level(order)

        def pack_ngrams(batches: Batches) -> Batches:
            for batch in limit_batch_bytes(batches):
                yield level.send(level.common.value.ngrams(batch, order))

        def read_ngrams(batches: Batches, is_common: bool) -> Iterator[np.ndarray]:
            for table in unpack_payloads(
                (payload for (payload,) in iter_packets(batches)), level.kind, 1
            ):
                yield table.compress((table["w0"] >= 0) == is_common)

        ngram_counts = _count_ngram_shards(
            level, map_batches(train_docs, pack_ngrams, PACKET_SCHEMA)
        )
        ngrams = _materialize_table(ngram_counts, self.folder, f"ngrams_{order}")
        sums = ngrams.agg(
            *(F.sum(F.element_at("frequencies", count)) for count in LOW_COUNTS)
        )
        frequencies = [
            *self.summary.frequencies,
            [value or 0 for value in sums.first()],
        ]
        model = replace(self, summary=replace(self.summary, frequencies=frequencies))

        sink = _build_context_sum_sink(model._level(order))
        loads = [
            self._table(f"ngrams_{lower_order}") for lower_order in range(1, order)
        ]
        partial_sums = self._evaluate(
            ngrams.select("payload"), read_ngrams, order, loads, sink
        )
        _materialize_table(
            _compute_backoff_weights(model._level(order), partial_sums),
            self.folder,
            f"contexts_{order}",
        )
        return model

    def _evaluate(
        self,
        source: DataFrame,
        reader: _RecordReader,
        length: int,
        loads: list[DataFrame],
        final_sink: _Sink,
    ) -> DataFrame:
        """Evaluate n-grams of the given ``length`` at each order, then apply ``final_sink``."""
        levels = [self._level(order + 1, length) for order in range(self.summary.order)]
        sinks = [*(_Sink(level.send) for level in levels), final_sink]

        def read_source(is_common: bool, sink: _Sink) -> DataFrame:
            def emit_records(batches: Batches) -> Batches:
                return map(sink.send, reader(batches, is_common))

            return map_batches(source, emit_records, sink.schema)

        # Common words skip the unigram lookup because their counts are broadcast.
        rare_rows = self._visit(
            levels[0], read_source(False, sinks[0]), loads[0], sinks[1]
        )
        rows = read_source(True, sinks[1]).union(rare_rows)
        for level, load, sink in zip(levels[1:], loads[1:], sinks[2:]):
            rows = self._visit(level, rows, load, sink)
        return rows

    def _visit(
        self, level: BackoffLevel, packets: DataFrame, load: DataFrame, sink: _Sink
    ) -> DataFrame:
        """Co-partition records with one order's shards, score them, and pass them to ``sink``."""
        inputs = {_NGRAMS: self._table(f"ngrams_{level.order}")}
        inputs[_TOKENS] = level.exchange.relay(packets)
        if level.order > 1:
            inputs[_CONTEXTS] = self._table(f"contexts_{level.order}")

        n_replicas = F.ceil(F.sum("tokens") / self._tokens_per_task).alias("copies")
        hot_shards = checkpoint(
            load.groupBy("route").agg(n_replicas).filter("copies > 1")
        )

        def add_salt(packet_type: int) -> DataFrame:
            joined = look_up(inputs[packet_type], hot_shards, "route", "left")
            joined = joined.withColumn(
                SALT_BUCKETS_COLUMN, F.coalesce("copies", F.lit(1))
            )
            salt = (
                F.pmod(F.spark_partition_id(), SALT_BUCKETS_COLUMN)
                if packet_type == _TOKENS
                else explode_salts()
            )
            tags = salt.alias("salt"), F.lit(packet_type).alias("holds")
            return joined.select("route", *tags, "payload")

        def score_records(batches: Batches) -> Batches:
            for _, shard in groupby(
                iter_packets(batches), key=lambda packet: packet[:2]
            ):
                ngrams = level.ngrams()
                contexts = level.contexts()
                for packet_type, group in groupby(shard, key=lambda packet: packet[2]):
                    payloads = (packet[3] for packet in group)
                    if packet_type == _NGRAMS:
                        ngrams = level.ngrams(payloads)
                    elif packet_type == _CONTEXTS:
                        contexts = level.contexts(payloads)
                    else:
                        for records in unpack_payloads(
                            payloads, level.kind, _RECORDS_PER_BATCH
                        ):
                            yield sink.send(level.apply(records, ngrams, contexts))

        shuffled = reduce(DataFrame.union, map(add_salt, inputs)).repartition(
            "route", "salt"
        )
        return map_batches(
            shuffled.sortWithinPartitions("route", "salt", "holds"),
            score_records,
            sink.schema,
        )
