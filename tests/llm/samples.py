"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starplay.llm.tokens import DEFAULT_TOKENIZER, ID
from tests.builders import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "ids",
    "count",
    "length",
    "start",
    "spans",
    "kept",
    "fingerprint",
    "score",
]
CONFLICTING_COLUMNS += [
    "digest",
    "component_id",
    "offset",
    "part",
    "route",
    "target",
    "votes",
    "_salt",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate synthetic words with a skewed distribution: a few are common and most are rare."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ßu", "té", "ri", "os", "an", "ve"]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "one",
    "ÉTÉ été  　 漢字 😀 \x00 \x1c\x85 ￿ trailing  ",
    "It's  they'll\n\n 12,345.6 <|endoftext|>  <|endoftext|>x <|end \n",
    "a" * 1_001,
    "ab" * 300,
    generate_text(1, 40_000),
]

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-(2**63), generate_text(2, 60)),
    (2**63 - 1, generate_text(2, 60)),
    (None, "a text without an id"),
    (50, generate_text(3, 80)),
    (50, generate_text(3, 80)),
    (51, "lesser text"),
    (51, "this is the greater text"),
    (51, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of IDs and texts, plus columns with conflicting names."""
    df = make_df(spark, rows, doc_id="bigint", text="string").repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def deduplicate_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, ordered by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def listed(id_bytes: bytes) -> list[int]:
    return np.frombuffer(id_bytes, ID).tolist()
