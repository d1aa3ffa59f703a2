"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, drop near duplicates, remove repeated passages and pack the
remaining text. Each stage takes a session, the previous stage's output and the data directory.
All stages except the last return documents.

Run ``corpus_pipeline.py DATA OUT`` to write the assembled sequences with their ids.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.llm import jobs, packing, repeats, simhash
from starplay.session import build_session, generate_run_path
from starplay.sources.tables import spread, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labels in ``data_dir`` and drop the documents it flags."""
    docs = spread(docs, "doc_id")
    return jobs.fit_toxicity(spark, docs, data_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Output ids are unique and non-null."""
    return simhash.drop_near_duplicates(spread(docs, "doc_id"))


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeated passages, drop documents left empty, and recompute ``n_chars``."""
    deduplicated_df = repeats.remove_repeats(spread(docs, "doc_id"))
    return deduplicated_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return every document chunk with its position in a training sequence."""
    return jobs.build_packing_layout(spread(docs, "doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("best_fit_packing", pack),
]


def clean(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run all stages except the last, writing each output to a table named after its stage."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(table_path(out_dir, name))
        docs = spark.read.parquet(table_path(out_dir, name))
    return docs


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``data_dir``, writing intermediate results to the shared directory."""
    _, final_stage = STAGES[-1]
    return final_stage(
        spark, clean(spark, data_dir, generate_run_path(spark)), data_dir
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument(
        "out", help="new folder for each stage's documents and for the sequences"
    )
    args = parser.parse_args(argv)
    chunks_df = packing.chunk_documents(clean(build_session(), args.data, args.out))
    packing.assemble_sequences(packing.pack(chunks_df)).write.parquet(
        table_path(args.out, "sequences")
    )


if __name__ == "__main__":
    main()
