"""Jobs that run the operators with default settings on the full tables in a data directory.

Each job reports on every row. Large outputs are summarized as sizes and checksums, which can be
used to compare two runs or two copies of the output.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.llm import (
    bpe,
    embedding_dedup,
    packing,
    repeats,
    simhash,
    token_files,
    toxicity,
)
from starplay.llm.corpus import texts, sanitize_text
from starplay.llm.fingerprints import to_hex
from starplay.llm.katz import KatzModel
from starplay.llm.tokens import ID
from starplay.session import generate_run_path
from starplay.sources.tables import spread, table_path

# One in every N documents is held out from each model's training data for evaluation.
TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

_SQL = resources.files("starplay.llm") / "sql"

# DuckDB reference query over the same tables; tests compare its result with the job output.
EMBEDDING_DUPLICATES_SQL = (_SQL / "embedding_duplicates.sql").read_text(
    encoding="utf-8"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, "documents")), "doc_id")


def is_held_out(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0


def fit_toxicity(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the held-out set."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity.ToxicityModel.fit(docs, labels.filter(~is_held_out(TOXICITY_FOLDS)))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Chunk and pack documents, returning each chunk's metadata, checksum and placement."""
    chunks = packing.chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack(chunks.drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return build_packing_layout(read_documents(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings per label by cosine similarity and keep one per group."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return embedding_dedup.find_near_duplicate_vectors(vectors)


def token_file_contents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read them back and summarize their contents."""
    output_path = out_dir or generate_run_path(spark)
    token_files.write_token_files(
        spark.read.parquet(table_path(data_dir, "documents")), output_path
    )
    tokenized_docs = token_files.read_token_files(spark, output_path)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_documents(spark, data_dir)
    score = fit_toxicity(spark, docs, data_dir).score().alias("score")
    scored = texts(docs).select(
        "doc_id", is_held_out(TOXICITY_FOLDS).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", to_hex(F.array("fingerprint")))


def language_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a Katz backoff model on the training split and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = KatzModel.fit(docs.filter(~held_out), out_dir)
    train_tokens = F.lit(model.summary.tokens).cast("long").alias("train_tokens")
    count_cols = ("n_tokens", "n_known", train_tokens)
    score_cols = ("base_score", "score")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), *count_cols, *score_cols
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode every document, returning token counts and checksums."""
    return bpe.encode(read_documents(spark, data_dir), round_trip=True).select(
        "doc_id",
        (F.length("ids") / ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each document and report removal statistics."""
    num_bytes = F.octet_length(sanitize_text("row.text")).cast("long")
    return repeats.strip_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
