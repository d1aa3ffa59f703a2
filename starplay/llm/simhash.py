"""Near-duplicate document detection by Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starplay.llm.batches import Batches, limit_batch_bytes, map_batches
from starplay.llm.components import find_connected_components
from starplay.llm.corpus import wrap_in_struct, deduplicate_by_id, texts
from starplay.llm.pigeonhole import unpack_bits, find_hamming_edges
from starplay.operators.joins import look_up
from starplay.session import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Matches the seed of Spark's built-in xxhash64.
SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    majority = unpack_bits(hashes).sum(0, np.uint32) > len(hashes) // 2
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of each row's full text."""

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            encoded_texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = pa.array(
                [simhash(text, shingle_words) for text in encoded_texts], pa.int64()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return map_batches(
        texts(docs), fingerprint_batches, "doc_id long, fingerprint long"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = checkpoint(compute_fingerprints(docs, shingle_words))
    # Deduplicate by fingerprint so that each one enters the join only once.
    vertices = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    labelled_vertices = look_up(
        vertices,
        find_connected_components(find_hamming_edges(vertices, max_distance)),
        "id",
        "left",
    )
    components = labelled_vertices.select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    return look_up(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the connected component's lowest id.

    Fingerprints match if they differ in at most ``max_distance`` bits, and no match is missed.
    Null, empty and blank texts have fingerprint 0, which is matched like any other. Rows with a
    null ``doc_id`` are dropped, and for duplicate ids the text that sorts last is used. Other
    columns are ignored.
    """
    return _assign_duplicate_groups(
        deduplicate_by_id(texts(docs)), shingle_words, max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    deduplicated = look_up(
        wrap_in_struct(docs),
        checkpoint(duplicates.select("doc_id")),
        "doc_id",
        "left_anti",
    )
    return deduplicated.select("row.*")
