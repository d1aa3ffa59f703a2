"""End-to-end tests for the jobs and the corpus pipeline on full sample tables."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starplay.llm import jobs
from starplay.llm.__main__ import main
from starplay.llm.tokens import ID
from tests.builders import make_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.llm.test_katz import ReferenceKatzModel
from tests.llm.test_near_duplicates import (
    find_pairs_within_distance,
    reference_connected_components,
    reference_simhash,
)
from tests.llm.test_repeats import brute_force_spans
from tests.support import assert_rows_equal, sample_data_dir, stored


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict[int, str]:
    return dict(
        sorted(stored(spark, data_dir, "documents").select("doc_id", "text").collect())
    )


def token_id_bytes(text: str, *end_ids: int) -> bytes:
    return np.array([*reference_token_ids(text), *end_ids], ID).tobytes()


def is_held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 0


def assert_valid_packing(pieces, texts: dict[int, str]) -> None:
    ids_by_doc = {doc_id: token_id_bytes(text, 2) for doc_id, text in texts.items()}
    packed_bytes = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in pieces.orderBy("offset").collect():
        expected_bytes = ids_by_doc[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        assert piece.ids_crc32 == zlib.crc32(expected_bytes)
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 1_024 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
        packed_bytes[piece.doc_id] += 4 * piece.length
    assert packed_bytes == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_token_id_checksums_match_reference(spark, data_dir, texts):
    assert_valid_packing(jobs.packed_pieces(spark, data_dir), texts)
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = token_id_bytes(text, 0)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows_equal(jobs.token_file_contents(spark, data_dir), expected)
    round_trips = [
        (doc_id, token_id_bytes(text), text.encode()) for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        jobs.bpe_round_trips(spark, data_dir),
        [
            (doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest())
            for doc_id, ids, text in round_trips
        ],
    )


def test_simhash_groups_and_repeated_passages_match_brute_force(spark, data_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    component_ids = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    expected_groups = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(jobs.simhash_groups(spark, data_dir), expected_groups)

    spans = brute_force_spans(texts, 100)
    expected_passages = []
    for doc_id, text in texts.items():
        remaining = bytearray(text.encode())
        doc_spans = [span for span in spans if span[0] == doc_id]
        size = len(remaining)
        for _, start, end in reversed(doc_spans):
            del remaining[start:end]
        expected_passages.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(doc_spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert_rows_equal(jobs.repeated_passages(spark, data_dir), expected_passages)


def test_language_model_outperforms_baseline_on_held_out_texts(spark, data_dir, texts):
    reference_model = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if not is_held_out(doc_id, 10)], 2
    )
    rows = jobs.language_model_scores(spark, data_dir).collect()
    assert_rows_equal(
        [(*row[:1], *row[2:4], *row[5:]) for row in rows],
        [reference_model.row(*doc) for doc in texts.items()],
    )
    assert {row.train_tokens for row in rows} == {reference_model.followers[()].total()}
    assert all(row.held_out == is_held_out(row.doc_id, 10) for row in rows)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_embedding_duplicates_match_reference_sql(spark, data_dir, tmp_path):
    originals = pq.read_table(f"{data_dir}/embeddings.parquet")
    rng = np.random.default_rng(1)
    noisy_copies = [
        row | {"vec_id": -index, "embedding": list(rng.normal(row["embedding"], 0.04))}
        for index, row in enumerate(originals.to_pylist()[:100] * 3, 1)
    ]
    embeddings = pa.concat_tables(
        [originals, pa.Table.from_pylist(noisy_copies, originals.schema)]
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    connection = duckdb.connect().register("embeddings", embeddings)
    expected = connection.sql(jobs.EMBEDDING_DUPLICATES_SQL).fetchall()
    assert len({links for _, links, *_ in expected}) > 2
    main(["embedding_duplicates", str(tmp_path), f"{tmp_path}/result.parquet"])
    assert_rows_equal(stored(spark, tmp_path, "result"), expected)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.1")
    scored = jobs.toxicity_scores(spark, data_dir).join(
        stored(spark, data_dir, "labels"), "doc_id"
    )
    rows = scored.filter("held_out").collect()
    assert all(is_held_out(row.doc_id, 5) for row in rows)
    assert np.mean([row.predicted for row in rows if row.toxic and row.quality]) > 0.95
    # Some low-quality documents are labelled toxic but no longer contain any abusive words.
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.005


def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path):
    flipped_label = F.when(jobs.is_held_out(5), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = stored(spark, data_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    stored(spark, data_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        jobs.toxicity_scores(spark, tmp_path), jobs.toxicity_scores(spark, data_dir)
    )


def write_corpus(spark, corpus_dir, rows, labels) -> None:
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, labels, doc_id="bigint", toxic="int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )


def test_pipeline_applies_all_stages(spark, tmp_path):
    # The abusive text is synthetic test data.
    clean = {100 + n: generate_text(100 + n, 600) for n in range(40)}
    toxic = [
        (200 + n, f"{generate_text(200 + n, 50)} you stupid idiot") for n in range(10)
    ]
    near_duplicate = (300, f"{clean[100]} ka")
    repeated_passage_doc = (301, f"{generate_text(301, 400)}|{clean[101][:300]}|")
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id in (*range(100, 120), *range(200, 205))
    ]
    write_corpus(
        spark,
        tmp_path,
        [*clean.items(), *toxic, near_duplicate, repeated_passage_doc, *EDGE_CASE_ROWS],
        labels,
    )

    corpus_pipeline.main([str(tmp_path), str(tmp_path)])
    *_, docs = stage_outputs = [
        stored(spark, tmp_path, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == stored(spark, tmp_path, "documents").dtypes for df in stage_outputs
    )
    non_toxic, deduplicated, final = (
        dict(df.select("doc_id", "text").collect()) for df in stage_outputs
    )
    assert non_toxic.keys() == {*clean, 300, 301, *dict(EDGE_CASE_ROWS)}
    assert non_toxic.keys() - deduplicated.keys() == {None, 1, 2, 4, 300, 2**63 - 1}
    assert final == deduplicated | {
        7: "a",
        8: "ab",
        301: f"{generate_text(301, 400)}||",
    }
    assert docs.filter(~F.col("n_chars").eqNullSafe(F.length("text"))).isEmpty()
    assert_valid_packing(corpus_pipeline.run(spark, tmp_path), final)
    bytes_written = sum(
        len(row.ids) for row in stored(spark, tmp_path, "sequences").collect()
    )
    assert bytes_written == sum(len(token_id_bytes(text, 2)) for text in final.values())


@pytest.mark.parametrize(
    "rows, kept", [([], {}), ([(1, None), (2, ""), (3, " ")], {1: ""})]
)
def test_pipeline_handles_empty_or_blank_corpus(spark, tmp_path, rows, kept):
    write_corpus(spark, tmp_path, rows, [(doc_id, doc_id % 2) for doc_id, _ in rows])
    assert_valid_packing(corpus_pipeline.run(spark, tmp_path), kept)
