"""Test both encoders and the decoder against the tokenizers library on full texts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starplay.llm import bpe, tokens
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    listed,
    generate_text,
    tokenizer,
    tokenizer_path,
)
from tests.support import assert_rows_equal, get_query_plan

TOKENIZER_JSON = Path(tokenizer_path()).read_text(encoding="utf-8")
CODEC = bpe.BytePairCodec(TOKENIZER_JSON)
ENCODER = tokens.DocumentEncoder(TOKENIZER_JSON, end_id=2)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1f",
    "'s",
    "'",
    "ll",
    "a",
    "the",
    "7",
    ".",
]
TEXT_FRAGMENTS += [
    ",",
    "é",
    "“",
    "<|endoftext|>",
    "<|",
    "aaa",
    "===",
    "࢏",
    "\U00010d4a",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


def assert_encoding_matches_reference(texts: list[str]) -> None:
    expected = [reference_token_ids(text) for text in texts]
    encoded = CODEC.encode(pa.array(texts))
    assert [listed(ids) for ids in encoded.to_pylist()] == expected
    assert CODEC.decode(encoded).to_pylist() == texts
    ids, offsets = ENCODER.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        e + [2] for e in expected
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_token_ids_match_reference_for_arbitrary_texts(texts):
    assert_encoding_matches_reference(texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2_000)
    for seed in range(5):
        assert_encoding_matches_reference([generate_text(seed, 500)])


def test_no_token_spans_a_forced_boundary():
    text = generate_text(1, 500) + " xqzjv 1qx"
    forced_boundaries = np.flatnonzero(
        CODEC.forced_boundaries(np.frombuffer(text.encode(), np.uint8))
    )
    token_boundaries = np.cumsum([0, *map(len, tokenizer().encode(text).tokens)])
    assert set(forced_boundaries) <= set(token_boundaries) and len(
        forced_boundaries
    ) > text.count(" ")


def test_round_trip_preserves_all_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    encoded = bpe.encode(docs, round_trip=True)
    assert_rows_equal(
        [(doc_id, listed(ids), text) for doc_id, ids, text in encoded.collect()],
        [
            (doc_id, reference_token_ids(text), text or "")
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert_rows_equal(bpe.decode(encoded), encoded.select("doc_id", "decoded"))
    assert get_query_plan(encoded).count(") Exchange") == get_query_plan(docs).count(
        ") Exchange"
    )


def test_handles_invalid_token_ids_and_bytes(spark):
    # Covers a truncated character, an out-of-vocabulary ID and an invalid UTF-8 byte.
    ids = [*reference_token_ids("a😀")[:-1], 60_000, 50_256]
    values = F.array(F.lit(np.array(ids, tokens.ID).tobytes()), F.lit(None))
    invalid_ids_df = spark.range(1).select(F.posexplode(values).alias("doc_id", "ids"))
    assert_rows_equal(
        bpe.decode(invalid_ids_df), [(0, tokenizer().decode(ids, False)), (1, "")]
    )
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(x'61FF') AS text")
    assert listed(bpe.encode(invalid_utf8_df).first().ids) == reference_token_ids("a�")


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []


def test_rejects_unsupported_or_missing_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(FileNotFoundError):
        bpe.encode(documents(spark, []), tokenizer_path("missing.json"))
