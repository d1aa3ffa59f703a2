"""Tests for repeated span detection against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starplay.llm import repeats
from starplay.llm.anchors import AnchorChunker
from starplay.llm.arrays import flatten_strings
from starplay.llm.radix import find_duplicate_windows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    deduplicate_texts_by_id,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal


def brute_force_spans(texts: dict[int, str], depth: int) -> list[tuple]:
    seen, spans = set(), []
    for doc_id, text in texts.items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - depth + 1):
            if data[start : start + depth] in seen:
                duplicate_mask[start : start + depth] = b"x" * depth
            seen.add(data[start : start + depth])
        spans += [(doc_id, *run.span()) for run in re.finditer(b"x+", duplicate_mask)]
    return spans


def make_overlapping_texts(count: int) -> list[tuple]:
    """Generate texts with random words, a shared line and a roughly window-sized excerpt of one passage."""
    rng = random.Random(3)
    passage = generate_text(9, 200)

    def sample_excerpt() -> str:
        start = rng.randrange(600)
        return passage[start : start + rng.randint(80, 130)]

    shared_line = "\nThis line stands in every text, whatever lies around it.\n"
    return [
        (
            100 + n,
            f"{generate_text(100 + n, 30)}{shared_line}{generate_text(-n, 9)}{sample_excerpt()}",
        )
        for n in range(count)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=20, max_size=90),
    st.integers(1, 19),
)
def test_radix_sort_returns_only_duplicate_windows_in_order(values, depth):
    windows = [
        values[start : start + depth] for start in range(len(values) - depth + 1)
    ]
    positions = np.arange(len(windows))
    duplicate_positions, is_first = find_duplicate_windows(
        np.array(values, np.uint8), positions, positions * 0, depth
    )
    expected_positions = [pos for pos in positions if windows.count(windows[pos]) > 1]
    assert duplicate_positions.tolist() == sorted(
        expected_positions, key=windows.__getitem__
    )
    assert is_first.tolist() == [
        windows.index(windows[pos]) == pos for pos in duplicate_positions
    ]


@pytest.mark.parametrize(
    "depth, bucket, fan_out", [(100, 2**22, 99), (100, 900, 8), (7, 9_000, 6)]
)
def test_spans_match_brute_force(spark, depth, bucket, fan_out):
    long_text = EDGE_CASE_ROWS[9][1]
    rows = (
        EDGE_CASE_ROWS
        + make_overlapping_texts(150)
        + [(900, long_text[20_000:]), (901, "\0" * 300)]
    )
    spans_df = repeats.find_repeated_spans(
        documents(spark, rows), depth, bucket, fan_out
    )
    assert_rows_equal(spans_df, brute_force_spans(deduplicate_texts_by_id(rows), depth))


def test_widening_hot_anchor_reduces_skew():
    data, offsets = flatten_strings(
        pa.array(
            [
                f"{generate_text(n, 30)}{'=' * 70}{generate_text(-n, 30)}"
                for n in range(300)
            ]
        )
    )
    chunker, loads = AnchorChunker(100, buckets=1), []
    for _ in range(9):
        chunks, hashes = chunker.stretches(
            data, offsets, np.arange(300), np.zeros(300, int)
        )
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        loads.append(np.bincount(inverse, chunks["windows"]))
        chunker = replace(
            chunker, hot=np.union1d(chunker.hot, unique_hashes[loads[-1] > 200])
        )
    assert loads[0].max() > 1_000 and loads[-1].max() <= 200
    assert {load.sum() for load in loads} == {len(data) - 99 * 300}


def test_span_removal_preserves_other_columns_and_utf8_boundaries(large):
    passage = "x".join(map(str, range(50)))
    rows = list(
        enumerate([f"Ä{passage}é", f"Ą{passage}è.", passage, None, "", passage[:99]], 1)
    )
    docs = documents(large, [*rows, rows[0], (None, "no id")])
    stripped_by_id = dict(
        repeats.strip_repeated_spans(docs).select("doc_id", "kept").collect()
    )
    assert [stripped_by_id[doc_id] for doc_id in (2, 3, 4)] == [b"\xc4\xa8.", b"", b""]
    cleaned_df = repeats.remove_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [rows[0], (2, "Ąè."), *rows[3:]]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "kept"),
        [(*row, "extra") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).collect() == []
