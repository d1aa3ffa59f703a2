"""Tokenization with the ``tokenizers`` library, using a cache to avoid re-encoding repeated words.

In DataFrames, token ID sequences are binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starplay.llm.arrays import (
    find,
    flatten_strings,
    from_flat_buffer,
    lengths_to_offsets,
)
from starplay.sources import files

ID = np.dtype("<u4")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Size limit for each worker's cache of words and token IDs.
CACHE_BYTES = 48 * 2**20

# The tokenizer is fastest on strings of about this many words.
_WORDS_PER_CALL = 100

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

EncodeFn = Callable[[pa.Array], pa.Array]


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read local or remote tokenizer JSON, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    path = str(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    if Path(path).is_file():
        return Path(path).read_text(encoding="utf-8")
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no tokenizer at {path}.")
    return files.read_text(spark, path)


def is_plain_byte_level(config: dict) -> bool:
    """Check for a full byte-level BPE tokenizer with no normalizer and standard pre-tokenization."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        not config["normalizer"]
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def encode_pieces(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray, encode: EncodeFn
) -> pa.Array:
    """Split flattened texts before marked bytes, encode each distinct piece, and concatenate the IDs."""
    split_mask = np.append(split_mask, True)
    split_mask[offsets] = True
    boundaries = np.flatnonzero(split_mask)
    pieces = from_flat_buffer(data, boundaries).dictionary_encode()
    token_bytes, token_offsets = flatten_strings(
        encode(pieces.dictionary).take(pieces.indices)
    )
    return from_flat_buffer(
        token_bytes, token_offsets[np.searchsorted(boundaries, offsets)]
    )


class WordCache:
    """Encodes texts word by word for a plain byte-level tokenizer, caching each word's token IDs.

    These tokenizers always split before a space that is followed by neither whitespace nor a
    special token, and encode the two sides of the split independently.
    """

    def __init__(self, encode_words: EncodeFn, special_tokens: Iterable[str]):
        self._encode_words = encode_words
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in special_tokens]
        ] = False
        self._words = self._ids = pa.array([], pa.large_binary())

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces before which the flattened texts can safely be split."""
        split_mask = data == ord(" ")
        split_mask[offsets[offsets > 0] - 1] = False
        space_indices = np.flatnonzero(split_mask)
        split_mask[space_indices] = self._opens_word[data[space_indices + 1]]
        return split_mask

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_strings(texts)
        return encode_pieces(
            data, offsets, self.word_starts(data, offsets), self._recall
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Hashing the requested words is cheaper than hashing the much larger cache.
        word_indices = find(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._words = pa.concat_arrays([self._words, cache_misses])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(cache_misses)])
        return self._ids.take(cache_indices)


class DocumentEncoder:
    """Produces the token IDs of ``encode(text, add_special_tokens=False)``, followed by ``end_id``."""

    def __init__(self, tokenizer_json: str, end_id: int):
        if not 0 <= end_id <= np.iinfo(ID).max:
            raise ValueError(f"{end_id} is no unsigned 32-bit id.")
        self._definition = tokenizer_json
        self._end_id = end_id
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = is_plain_byte_level(config)
        self._special = [token["content"] for token in config["added_tokens"]]
        vocabulary = tokenizer.get_vocab()
        self.greatest_id = max(end_id, *vocabulary.values())
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in self._special else token
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and their boundary offsets."""
        if self._by_word:
            data, offsets = flatten_strings(self._cache.encode(texts))
            token_ids = data.view(ID)
            offsets = offsets // ID.itemsize
        else:
            token_ids, offsets = self._ask_library(texts)
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words, self._special)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        token_ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, ID)
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.concatenate(token_ids), lengths_to_offsets(list(map(len, token_ids)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # To reduce tokenizer calls, concatenate words wherever it will split them again.
        data, offsets = flatten_strings(words)
        concat_mask = np.append(self._cache.word_starts(data, offsets), False)[offsets]
        concat_mask[::_WORDS_PER_CALL] = False
        token_ids, _ = self._ask_library(from_flat_buffer(data, offsets[~concat_mask]))
        return from_flat_buffer(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer: str | None, end_id: int
) -> Broadcast:
    """Broadcast an encoder so that each worker reuses its tokenizer and cache across a job's tasks."""
    return spark.sparkContext.broadcast(
        DocumentEncoder(read_tokenizer(spark, tokenizer), end_id)
    )
