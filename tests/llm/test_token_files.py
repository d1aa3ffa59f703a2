"""Round-trip tests for token files and their compact Elias-Fano index."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starplay.llm.elias_fano import EliasFano
from starplay.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    deduplicate_texts_by_id,
    documents,
    reference_token_ids,
    listed,
    generate_text,
    tokenizer_path,
)
from tests.support import assert_rows_equal, stored


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), min_size=1),
    st.integers(1, 300),
)
def test_elias_fano_round_trips_sorted_integers(numbers, copies):
    values = np.sort(np.array(numbers * copies, np.uint64))
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    indices = np.random.default_rng(0).permutation(len(values))
    assert encoded.take(indices).tolist() == values[indices].tolist()


def test_elias_fano_is_within_one_bit_per_value_of_lower_bound():
    values = np.random.default_rng(1).integers(1, 2_000, 100_000).cumsum()
    min_bits = math.log2(math.e * values[-1] / len(values))
    assert 8 * len(EliasFano.encode(values).to_bytes()) / len(values) < min_bits + 1


def test_elias_fano_rejects_unsorted_input_and_out_of_range_index():
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2])[2]


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 70_000)]
)
def test_files_contain_all_documents_sorted_by_id(large, tmp_path, name, end_id):
    rows = EDGE_CASE_ROWS + [(100 + n**3, generate_text(n, n)) for n in range(50)]
    output_dir = tmp_path / "a b"
    write_token_files(
        documents(large, rows), output_dir, end_id, tokenizer_path(name), 500
    )
    tokens_by_doc = {
        doc_id: reference_token_ids(text, name) + [end_id]
        for doc_id, text in deduplicate_texts_by_id(rows).items()
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert_rows_equal(
        [
            (*row[:3], listed(row.ids))
            for row in read_token_files(large, output_dir).collect()
        ],
        [
            (doc_id, start, len(tokens), tokens)
            for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
        ],
    )

    manifest = stored(large, output_dir, "manifest").orderBy("file").collect()
    dtype = "<u2" if end_id < 2**16 else "<u4"
    memmaps = [
        np.memmap(output_dir / entry.file, dtype, "r", shape=entry.tokens)
        for entry in manifest
    ]
    assert len(manifest) > 8 and np.concatenate(memmaps).tolist() == sum(
        tokens_by_doc.values(), []
    )
    for entry in manifest:
        with TokenFile(output_dir / entry.file) as file:
            assert (
                file.find(entry.last_doc_id).tolist()
                == tokens_by_doc[entry.last_doc_id]
            )
            assert (
                file[0].tolist() == tokens_by_doc[entry.first_doc_id]
                and file.find(99) is None
            )


def test_single_file_supports_full_int64_id_range(spark, tmp_path):
    write_token_files(documents(spark, [(-(2**63), "a"), (2**63 - 1, None)]), tmp_path)
    expected = [(-(2**63), 0, 2), (2**63 - 1, 2, 1)]
    assert_rows_equal(read_token_files(spark, tmp_path).drop("ids"), expected)


def test_empty_input_writes_empty_manifest_that_is_not_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), tmp_path)
    assert read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "a")]), tmp_path)


def test_rejects_file_without_trailer(tmp_path):
    # Simulate a truncated file.
    (tmp_path / "tokens.bin").write_bytes(bytes(100))
    with pytest.raises(ValueError, match="no complete"):
        TokenFile(tmp_path / "tokens.bin")
