"""Test MinHash estimates against the exact Jaccard similarity of two texts' shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starplay.llm.fingerprints import MinHash, to_hex
from tests.builders import make_df
from tests.llm.samples import EDGE_CASE_ROWS, documents


@pytest.mark.parametrize("minhash", [MinHash(), MinHash(1_024, 1), MinHash(192, 32)])
def test_estimates_are_unbiased_even_with_mostly_empty_bins(spark, minhash):
    def make_text(seed: int, start: int, num_shingles: int) -> str:
        return " ".join(
            f"{seed}.{word}" for word in range(start, start + num_shingles + 4)
        )

    rows = [
        (
            size,
            (size - shift) / (size + shift),
            make_text(seed, 0, size),
            make_text(seed, shift, size),
        )
        for size in (4, 40, 1_200)
        for shift in (0, size // 4, size // 2, size)
        for seed in range(60)
    ]
    pairs = make_df(
        spark, rows, size="int", jaccard="double", one="string", other="string"
    )
    estimate = minhash.likeness(
        minhash.fingerprint("one"), minhash.fingerprint("other")
    )
    grouped_errors = pairs.withColumn("error", estimate - F.col("jaccard")).groupBy(
        "size", "jaccard"
    )
    for *_, bias, stddev in grouped_errors.agg(
        F.avg("error"), F.std("error")
    ).collect():
        assert abs(bias) < 0.025 and stddev < 0.06


def test_fingerprint_depends_only_on_normalized_words(spark):
    hex_fingerprint = to_hex(MinHash().fingerprint("text"))
    rows = documents(spark, EDGE_CASE_ROWS).select("text", hex_fingerprint).collect()
    words = [tuple((text or "").encode().lower().split()) for text, _ in rows]
    fingerprints = [fingerprint for _, fingerprint in rows]
    assert len(fingerprints) == len(EDGE_CASE_ROWS) and {
        len(bytes.fromhex(fp)) for fp in fingerprints
    } == {128}
    assert (
        len(set(words))
        == len(set(fingerprints))
        == len(set(zip(words, fingerprints)))
        < len(EDGE_CASE_ROWS) - 4
    )


def test_densification_fills_empty_bins_from_nonempty_bins():
    minhash = MinHash(bins=64, bits=32, shingle_words=1)
    sketch_a, sketch_b, sketch_ab = minhash.sketch(pa.array(["a", "b", "a b"])).view(
        np.uint32
    )
    assert ((sketch_ab == sketch_a) != (sketch_ab == sketch_b)).all() and 16 < (
        sketch_ab == sketch_a
    ).sum() < 48


def test_handles_null_fingerprints_empty_input_and_invalid_parameters(spark):
    null_fingerprint = F.lit(None).cast("array<bigint>")
    assert (
        spark.range(1)
        .select(MinHash().likeness(null_fingerprint, null_fingerprint))
        .first()[0]
        is None
    )
    assert documents(spark, []).select(MinHash().fingerprint("text")).collect() == []
    with pytest.raises(ValueError):
        MinHash(bins=10, bits=3)
