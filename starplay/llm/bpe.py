"""Byte-level BPE encoding and decoding using forced-boundary splitting.

If two bytes are not adjacent in any vocabulary token, no merge can join them, so the text can be
split between them without changing its token ids. Combined with pre-tokenization, these splits
produce short, frequently repeated fragments. Each distinct fragment is merged independently and
the ids are concatenated. The result matches the ``tokenizers`` library's output for the full text.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from starplay.llm.arrays import (
    mark_group_starts,
    find,
    flatten_strings,
    from_flat_buffer,
    lengths_to_offsets,
)
from starplay.llm.batches import Batches, limit_batch_bytes, map_batches
from starplay.llm.corpus import texts
from starplay.llm.tokens import (
    ID,
    WordCache,
    encode_pieces,
    is_plain_byte_level,
    read_tokenizer,
)

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _split(text: str) -> list[str]:
    if (
        text.isascii()
        or text.isprintable()
        or "Cn" not in map(unicodedata.category, text)
    ):
        return _PRETOKENIZE_PATTERN.findall(text)
    # Whether a recently assigned code point is a letter depends on the tokenizer's Unicode version.
    pretokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pretokens]


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points to byte values.

    Vocabulary files store visible Latin-1 bytes as is and remap the rest starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return dict(zip(visible, visible)) | dict(enumerate(remapped, 256))


class BytePairCodec:
    """BPE encoder and decoder for one vocabulary. Broadcast it so workers reuse their word cache."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        if not is_plain_byte_level(config):
            raise ValueError("The tokenizer is no plain byte-level BPE.")
        vocab = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        self._byte_ids = np.zeros(256, np.int64)
        for code_point, byte in byte_decoder.items():
            self._byte_ids[byte] = vocab[chr(code_point)]

        self._forced = np.ones((256, 256), bool)
        for left, right in {
            pair for token in tokens.values() for pair in zip(token, token[1:])
        }:
            self._forced[left, right] = False

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._pairs = pd.Index([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)

        self._special = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        tokens |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        # All out-of-vocabulary ids map to the trailing empty entry.
        token_bytes = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        self._tokens = pa.array(token_bytes, pa.large_binary())

    def forced_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that can never be merged with the preceding byte."""
        boundaries = np.ones(len(data), bool)
        boundaries[1:] = self._forced[data[:-1], data[1:]]
        return boundaries

    def encode(self, strings: pa.Array) -> pa.Array:
        return self._cache.encode(strings)

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_strings(ids)
        if (offsets % ID.itemsize).any():
            raise ValueError(f"Ids must take {ID.itemsize} bytes each.")
        token_bytes, token_offsets = flatten_strings(
            self._tokens.take(np.minimum(data.view(ID), len(self._tokens) - 1))
        )
        decoded = from_flat_buffer(
            token_bytes, token_offsets[offsets // ID.itemsize]
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in decoded], pa.large_string()
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words, self._special)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Map special tokens to their ids and BPE-encode the text between them."""
        data, offsets = flatten_strings(words)
        boundaries = np.zeros(len(data) + 1, bool)
        raw_bytes = data.tobytes()
        special_tokens = sorted(map(str.encode, self._special), key=len, reverse=True)
        if any(token in raw_bytes for token in special_tokens):
            find_special = regex.compile(
                b"|".join(map(regex.escape, special_tokens))
            ).finditer
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                for match in find_special(raw_bytes, start, end):
                    boundaries[list(match.span())] = True
        return encode_pieces(data, offsets, boundaries[:-1], self._encode_stretches)

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        data, offsets = flatten_strings(segments)
        strings = segments.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        _, split_offsets = flatten_strings(
            pa.array([part for text in strings for part in _split(text)], pa.string())
        )
        boundaries = self.forced_boundaries(data)
        boundaries[split_offsets[:-1]] = True
        bpe_encoded = encode_pieces(data, offsets, boundaries, self._merge)

        special_ids = np.array(list(self._special.values()), ID)
        special_encoded = from_flat_buffer(special_ids, np.arange(len(special_ids) + 1))
        special_idx = find(segments, pa.array(list(self._special), pa.large_binary()))
        indices = np.where(
            special_idx < 0, np.arange(len(bpe_encoded)), len(bpe_encoded) + special_idx
        )
        return pa.concat_arrays([bpe_encoded, special_encoded]).take(indices)

    def _merge(self, fragments: pa.Array) -> pa.Array:
        """Run vectorized BPE, applying each fragment's lowest-ranked merge until none remain."""
        data, offsets = flatten_strings(fragments)
        ids = self._byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        no_merge_rank = len(self._merged)
        positions = np.arange(len(data))
        fragment_idx = np.repeat(np.arange(len(fragments)), np.diff(offsets))
        while len(positions):
            symbols = ids[positions]
            starts = np.flatnonzero(mark_group_starts(fragment_idx))
            ranks = np.append(
                self._pairs.get_indexer(symbols[:-1] << 32 | symbols[1:]), -1
            )
            ranks[starts - 1] = -1
            ranks[ranks < 0] = no_merge_rank
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            merge_idx = np.flatnonzero(
                (ranks == min_ranks) & (min_ranks < no_merge_rank)
            )
            # When occurrences of a pair overlap, as in "aaaa", merge every other one.
            run_start = np.maximum.accumulate(
                merge_idx * (np.diff(merge_idx, prepend=-2) > 1)
            )
            merge_idx = merge_idx[(merge_idx - run_start) % 2 == 0]
            ids[positions[merge_idx]] = self._merged[ranks[merge_idx]]
            keep_mask[positions[merge_idx + 1]] = False
            is_active = min_ranks < no_merge_rank
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            fragment_idx = fragment_idx[is_active]
        return from_flat_buffer(
            ids[keep_mask].astype(ID), lengths_to_offsets(keep_mask)[offsets]
        )


def _broadcast_codec(spark: SparkSession, tokenizer: str | None) -> Broadcast:
    return spark.sparkContext.broadcast(BytePairCodec(read_tokenizer(spark, tokenizer)))


def encode(
    docs: DataFrame, tokenizer: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Encode each row's full text without a shuffle, returning ``doc_id`` and binary ``ids``.

    Null or empty text produces no ids, and special tokens in the text map to their own ids. Rows
    with a null or duplicate ``doc_id`` are encoded as usual; other columns are ignored.
    ``round_trip`` also decodes the ids in the same pass and adds the result as ``decoded``.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer)

    def encode_batches(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": codec.value.encode(batch["text"]),
            }
            if round_trip:
                columns["decoded"] = codec.value.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids binary" + (", decoded string" if round_trip else "")
    return map_batches(texts(docs), encode_batches, schema)


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string. Out-of-vocabulary ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = _broadcast_codec(encoded.sparkSession, tokenizer)

    def decode_batches(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches, "ids"):
            decoded = codec.value.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": decoded})

    df = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_batches(df, decode_batches, "doc_id long, text string")
