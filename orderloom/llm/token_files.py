"""Binary storage for a tokenized corpus in patched frame-of-reference (PFOR) blocks, with random access by offset.

An output folder contains `tokens-<partition>-<number>.pfor` files, whose names sort in document order, and a Parquet
`manifest` with one row per file. The manifest is written last, so a folder without one is incomplete. File layout:

    blocks         see `pfor`; blocks can span document boundaries
    block offsets  8 bytes per block, plus 8 for the end of the last block
    documents      per document: id (8 bytes), null flag for the id (1) and token count (8)
    footer         block count and document count (8 bytes each), then `MAGIC`
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    cache_per_worker,
    readable,
    chunk_ranges,
)
from orderloom.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from orderloom.llm.tokenizing import WordCache, encode_texts, load_encoder
from orderloom.session import shuffle_partitions
from orderloom.storage import Location

MAGIC = b"PFORTOK1"
TOKENS_PER_FILE = 2**26

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("magic", "S8")])
_MANIFEST_SCHEMA = "file string, documents bigint, tokens bigint, bytes bigint"
_TOKENS_PER_BATCH = 2**19

# A batch of consecutive documents: their `_DOCUMENT_DTYPE` records and concatenated token ids.
_TokenBatch = tuple[np.ndarray, np.ndarray]


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def publish_file(fs: FileSystem, temp_path: str, path: str) -> None:
    """Rename a completed temporary file to `path`, unless an earlier task attempt already committed the same file.

    Some file systems, including HDFS, cannot rename onto an existing file. The hidden temporary file is then left behind.
    """
    try:
        fs.move(temp_path, path)
    except OSError:
        temp_info, target_info = fs.get_file_info([temp_path, path])
        if not target_info.is_file or target_info.size != temp_info.size:
            raise


class TokenFile:
    """Reader for an open token file. Only the index tables are held in memory; blocks are read on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        offset = source.size() - _FOOTER_DTYPE.itemsize
        (footer,) = self._table(_FOOTER_DTYPE, 1, offset)
        if footer["magic"] != MAGIC:
            raise ValueError("not a complete token file")
        offset -= footer["documents"] * _DOCUMENT_DTYPE.itemsize
        self.documents = self._table(_DOCUMENT_DTYPE, footer["documents"], offset)
        self.block_starts = self._table(
            np.dtype("<i8"), footer["blocks"] + 1, offset - 8 * (footer["blocks"] + 1)
        )

    def _table(self, dtype: np.dtype, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, offset), dtype
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions `[start, stop)` within this file."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        bounds = self.block_starts[start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2]
        decoded = decode_blocks(
            self._source.read_at(bounds[-1] - bounds[0], bounds[0]),
            bounds[:-1] - bounds[0],
        )
        return decoded[start % BLOCK_SIZE :][: stop - start]


def _write_file(
    sink: pa.NativeFile,
    batches: Iterable[_TokenBatch],
    max_tokens: int,
    percentile: float,
) -> dict[str, int]:
    """Write batches until `max_tokens` is reached or the input ends. Return the document, token and byte counts."""
    documents = []
    block_sizes = []
    pending = np.zeros(0, np.uint32)
    num_tokens = 0

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), _TOKENS_PER_BATCH):
            payload, sizes = encode_blocks(
                ids[start : start + _TOKENS_PER_BATCH], percentile
            )
            sink.write(payload)
            block_sizes.append(sizes)

    for records, ids in batches:
        documents.append(records)
        num_tokens += len(ids)
        full_blocks, pending = np.split(
            np.concatenate([pending, ids]),
            [(len(pending) + len(ids)) // BLOCK_SIZE * BLOCK_SIZE],
        )
        write_blocks(full_blocks)
        if num_tokens >= max_tokens:
            break
    write_blocks(pending)

    documents = np.concatenate(documents)
    block_starts = lengths_to_offsets(np.concatenate(block_sizes)).astype("<i8")
    footer = np.array([(len(block_starts) - 1, len(documents), MAGIC)], _FOOTER_DTYPE)
    sink.write(block_starts.tobytes() + documents.tobytes() + footer.tobytes())
    return {"documents": len(documents), "tokens": num_tokens, "bytes": sink.tell()}


def _runs(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    cache: WordCache | None,
    end_id: int,
) -> Iterator[_TokenBatch]:
    end_token = np.array([end_id], np.uint32)
    for batch in batches:
        for start, stop in chunk_ranges(batch["size"].to_numpy(), SLICE_BYTES):
            doc_ids, encoded = batch["doc_id"][start:stop], encode_texts(
                tokenizer, batch["text"][start:stop], cache
            )
            records = np.empty(len(encoded), _DOCUMENT_DTYPE)
            records["doc_id"] = doc_ids.fill_null(0).to_numpy()
            records["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
            records["n_tokens"] = [len(ids) + 1 for ids in encoded]
            yield records, np.concatenate(
                [part for ids in encoded for part in (ids, end_token)]
            )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each full `text`, append `end_id`, and write the ids to an empty `folder` in ascending `doc_id` order.

    Null text is treated as empty and produces only `end_id`. Duplicate rows are preserved; rows with the same id are
    ordered by text hash, and null ids sort last. Other columns are ignored. Empty input produces no token files.

    Texts are range-partitioned in a single shuffle, and each task streams its partition into files of about
    `tokens_per_file` tokens. Files are renamed into place only when complete, and task retries are idempotent. `folder`
    must be accessible to both Spark and Arrow. `tokenizer_file` is read on the driver and sent to the executors.
    """
    spark = docs.sparkSession
    target = Location(docs.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    get_encoder = cache_per_worker(
        spark, load_encoder, Path(tokenizer_file).read_bytes()
    )
    target.make_folder()
    uri = target.qualified_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (fs, root) = TaskContext.get(), _resolve_file_system(uri)
        token_batches = _runs(batches, *get_encoder(), end_id)
        for file_index, first_batch in enumerate(token_batches):
            file_name = f"tokens-{task.partitionId():07d}-{file_index:07d}.pfor"
            temp_path = f"{root}/.{file_name}.attempt-{task.taskAttemptId()}"
            with fs.open_output_stream(temp_path, compression=None) as sink:
                counts = _write_file(
                    sink,
                    chain([first_batch], token_batches),
                    tokens_per_file,
                    percentile,
                )
            publish_file(fs, temp_path, f"{root}/{file_name}")
            yield pa.RecordBatch.from_pylist([{"file": file_name, **counts}])

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), readable("text").alias("text"))
    sorted_docs = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("size", F.octet_length("text"))
    )
    # The unpartitioned window processes only one row per file, not one per document.
    start = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).withColumn(
        "start", start
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per `file`, with its `documents`, `tokens` and `bytes` counts and global token offset `start`."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids` (little-endian uint32)."""
    uri = Location(spark, folder).qualified_uri()

    def read_documents(file: TokenFile, file_offset: int) -> Iterator[pa.RecordBatch]:
        doc_offsets = lengths_to_offsets(file.documents["n_tokens"])
        for start, stop in chunk_ranges(file.documents["n_tokens"], _TOKENS_PER_BATCH):
            records = file.documents[start:stop]
            bounds = doc_offsets[start : stop + 1]
            buffers = [
                (4 * (bounds - bounds[0])).astype(np.int32),
                file.read(bounds[0], bounds[-1]).astype("<u4"),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        records["doc_id"].copy(), mask=records["is_null"].copy()
                    ),
                    "start": file_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(records), [None, *map(pa.py_buffer, buffers)]
                    ),
                }
            )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                yield from read_documents(TokenFile(source), entry["start"])

    manifest = read_manifest(spark, folder).repartition(shuffle_partitions(spark))
    return manifest.mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
