"""Memory-mappable binary token files for training, with Elias-Fano encoded document offsets.

A directory contains ``tokens-*.bin`` files and the ``manifest.parquet`` table. Read in file name
order, the documents are sorted by ascending ID. Each file has four little-endian sections:

1. the concatenated token IDs, 16 bits each if the vocabulary fits, otherwise 32;
2. the Elias-Fano encoded document boundary offsets;
3. the Elias-Fano encoded document IDs, relative to the first ID;
4. the ``TRAILER``.

The manifest is committed last, and files not listed in it are ignored.
"""

from __future__ import annotations

import bisect
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starplay.llm.arrays import from_flat_buffer, lengths_to_offsets, portions
from starplay.llm.batches import Batches, limit_batch_bytes, map_batches
from starplay.llm.corpus import deduplicate_by_id, texts
from starplay.llm.elias_fano import EliasFano
from starplay.llm.tokens import ID, broadcast_encoder
from starplay.session import checkpoint
from starplay.sources import files
from starplay.sources.tables import table_path

END_ID = 0
TOKENS_PER_FILE = 2**27

# Fields: first doc_id, byte size of each of the three sections, bytes per token ID, MAGIC.
TRAILER = struct.Struct("<qQQQB7s")
MAGIC = b"TOKEF01"

MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, documents long, tokens long"
)

_TOKENS_PER_READ = 2**21

# (ascending doc_ids, concatenated token IDs, token count per document)
_EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and a path within it."""
    if path.startswith(("file:", "/")):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class TokenFile:
    """Random-access reader for a single token file. Only the index is held in memory."""

    def __init__(self, path: str):
        fs, fs_path = _resolve_filesystem(str(path))
        self._file = fs.open_input_file(fs_path)
        trailer = self._file.read_at(
            TRAILER.size, max(0, self._file.size() - TRAILER.size)
        )
        if not trailer.endswith(MAGIC):
            raise ValueError(f"{path} is no complete token file.")
        self._first_doc_id, token_bytes, offset_bytes, doc_id_bytes, id_width, _ = (
            TRAILER.unpack(trailer)
        )
        self._id_type = np.dtype(f"<u{id_width}")
        index = self._file.read_at(offset_bytes + doc_id_bytes, token_bytes)
        self.boundaries = EliasFano.from_bytes(index[:offset_bytes])
        self._doc_ids = EliasFano.from_bytes(index[offset_bytes:])

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self._doc_ids)

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token IDs of the document at position ``number`` in the file."""
        return self._ids(self.boundaries[number], self.boundaries[number + 1])

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token IDs for ``doc_id``, or None if it is not in the file."""
        relative_id = doc_id - self._first_doc_id
        idx = bisect.bisect_left(self._doc_ids, relative_id)
        return (
            self[idx] if idx < len(self) and self._doc_ids[idx] == relative_id else None
        )

    def scan(self, start: int = 0) -> Batches:
        """Yield all documents in size-limited batches, with token offsets shifted by ``start``."""
        boundaries = self.boundaries.take(np.arange(len(self) + 1)).astype(np.int64)
        doc_ids = (
            self._doc_ids.take(np.arange(len(self))).view(np.int64) + self._first_doc_id
        )
        for chunk in portions(np.diff(boundaries), _TOKENS_PER_READ):
            offsets = boundaries[chunk.start : chunk.stop + 1]
            token_ids = self._ids(offsets[0], offsets[-1]).astype(ID)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[chunk],
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": from_flat_buffer(token_ids, offsets - offsets[0]),
                }
            )

    def _ids(self, start: int, end: int) -> np.ndarray:
        id_width = self._id_type.itemsize
        data = self._file.read_at((end - start) * id_width, start * id_width)
        return np.frombuffer(data, self._id_type)


def _write_file(
    directory: str, file_name: str, batches: Iterable[_EncodedBatch], id_width: int
) -> dict:
    """Stream batches to a temporary file, rename it when complete, and return its manifest entry."""
    fs, fs_path = _resolve_filesystem(directory)
    temp_path = f"{fs_path}/_{uuid.uuid4().hex}"
    all_doc_ids = []
    all_lengths = []
    with fs.open_output_stream(temp_path) as out:
        for doc_ids, token_ids, lengths in batches:
            out.write(token_ids.astype(f"<u{id_width}").tobytes())
            all_doc_ids.append(doc_ids.copy())
            all_lengths.append(lengths)
        doc_ids, offsets = np.concatenate(all_doc_ids), lengths_to_offsets(
            np.concatenate(all_lengths)
        )
        offset_index = EliasFano.encode(offsets).to_bytes()
        doc_id_index = EliasFano.encode(
            (doc_ids - doc_ids[0]).view(np.uint64)
        ).to_bytes()
        section_sizes = offsets[-1] * id_width, len(offset_index), len(doc_id_index)
        out.write(
            offset_index
            + doc_id_index
            + TRAILER.pack(doc_ids[0], *section_sizes, id_width, MAGIC)
        )
    fs.move(temp_path, f"{fs_path}/{file_name}")
    return {
        "file": file_name,
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "documents": len(doc_ids),
        "tokens": offsets[-1],
    }


def write_token_files(
    docs: DataFrame,
    directory: str,
    end_id: int = END_ID,
    tokenizer: str | None = None,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token files and their manifest.

    The directory must not already contain a manifest. Documents are never split, so a file can
    exceed ``tokens_per_file``. Null or empty text is encoded as just ``end_id``. Rows with a null
    ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the maximum text.
    Other columns are ignored. Empty input produces an empty manifest.

    Executors access the directory through ``pyarrow.fs``. Retried tasks rewrite the same files.
    """
    spark = docs.sparkSession
    directory = files.get_qualified_path(spark, str(directory))
    if files.exists(spark, table_path(directory, "manifest")):
        raise FileExistsError(f"{directory} holds token files already.")
    files.make_dirs(spark, directory)
    encoder = broadcast_encoder(spark, tokenizer, end_id)
    id_width = 2 if encoder.value.greatest_id < 2**16 else 4

    def encode_and_assign_files(
        batches: Batches,
    ) -> Iterator[tuple[int, _EncodedBatch]]:
        tokens_written = 0
        for batch in limit_batch_bytes(batches):
            token_ids, offsets = encoder.value.encode(batch["text"])
            file_indices, starts = np.unique(
                (tokens_written + offsets[:-1]) // tokens_per_file, True
            )
            for file_index, start, end in zip(
                file_indices, starts, [*starts[1:], len(batch)]
            ):
                doc_ids = batch["doc_id"][start:end].to_numpy()
                boundaries = offsets[start : end + 1]
                yield file_index, (
                    doc_ids,
                    token_ids[boundaries[0] : boundaries[-1]],
                    np.diff(boundaries),
                )
            tokens_written += len(token_ids)

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        local_offset = 0
        for file_index, group in groupby(
            encode_and_assign_files(batches), key=lambda item: item[0]
        ):
            file_name = f"tokens-{partition_id:08d}-{file_index:08d}.bin"
            entry = _write_file(
                directory, file_name, (encoded for _, encoded in group), id_width
            )
            yield pa.RecordBatch.from_pylist(
                [entry | {"part": partition_id, "inside": local_offset}]
            )
            local_offset += entry["tokens"]

    sorted_docs = (
        deduplicate_by_id(texts(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    entries = checkpoint(
        map_batches(
            sorted_docs, write_partition, f"{MANIFEST_SCHEMA}, part long, inside long"
        )
    )
    # This unpartitioned window only processes one row per task.
    partition_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    partition_totals = entries.groupBy("part").agg(F.sum("tokens").alias("total"))
    with_offsets = entries.join(
        partition_totals.select("part", partition_offset.alias("earlier")), "part"
    )
    manifest = with_offsets.withColumn("start", F.col("earlier") + F.col("inside"))
    manifest.drop("part", "inside", "earlier").write.parquet(
        table_path(directory, "manifest")
    )


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    directory = files.get_qualified_path(spark, str(directory))
    manifest = spark.read.schema(f"{MANIFEST_SCHEMA}, start long").parquet(
        table_path(directory, "manifest")
    )

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with TokenFile(f"{directory}/{entry['file']}") as token_file:
                yield from token_file.scan(entry["start"])

    total_tokens = manifest.agg(F.sum("tokens")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_tokens // TOKENS_PER_FILE
    )
    partitioned_manifest = manifest.select("file", "start").repartition(
        num_partitions, "file"
    )
    return map_batches(
        partitioned_manifest,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )
