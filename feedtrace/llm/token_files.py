"""Read and write token ids as compact binary files, Huffman-coded using corpus-wide frequencies.

A token folder contains one ``.huff`` file per range of document ids and a ``manifest`` Parquet table. All numbers are
little-endian::

    file     "FTHUFF01", u32 vocabulary size, u32 ids per block, u8 code length per id, segments
    segment  u32 document count, u32 block count, u32 CRC-32 of the rest of the segment,
             per document: i64 id, u8 id validity flag, u32 token count
             per block: u64 bit offset (checkpoint)
             the canonical codes of all ids, most significant bit first

The manifest lists each segment's file, byte range and global token offset. Spark commits it last, and every task
attempt writes to a unique file name, so orphaned files from a lost executor are never read.

Tasks open files through PyArrow, using the credentials of their own environment rather than the session's. A folder
that isn't accessible to both is rejected before any text is encoded. This check leaves a ``_writer`` probe file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, lit, xxhash64

from feedtrace.filesystem import HadoopPath
from feedtrace.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    sliced_udf,
    iter_slices,
    unpack_binary,
)
from feedtrace.llm.fragments import FragmentEncoder
from feedtrace.llm.huffman import CanonicalCode, code_lengths
from feedtrace.llm.pre_tokens import TokenizerFile
from feedtrace.operators.skew import with_running_totals
from feedtrace.workspace import materialize, scratch_space

_MAGIC = b"FTHUFF01"
_FILE_HEADER = "<8sII"
_SEGMENT_HEADER = "<III"
_DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_SEGMENT_IDS = 2**20
_SEGMENTS_PER_TASK = 16
_PROBE_FILE = "_writer"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI, which is unescaped and uses ``s3a`` for S3."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _require_shared_storage(spark: SparkSession, uri: str) -> None:
    """Check that a probe file written by a task can be read back through Spark's Hadoop filesystem."""
    probe_id = uuid.uuid4().hex

    def write_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            try:
                fs, path = _resolve_filesystem(uri)
                fs.create_dir(path)
                with fs.open_output_stream(f"{path}/{_PROBE_FILE}") as out:
                    out.write(probe_id.encode())
            except (OSError, pa.ArrowException) as error:
                yield pa.record_batch({"problem": [str(error)]})

    if (
        failures := spark.range(1, numPartitions=1)
        .mapInArrow(write_probe, "problem string")
        .collect()
    ):
        raise ValueError(
            f"Tasks can't write token files to {uri}: {failures[0].problem}"
        )
    probe_path = HadoopPath(spark, f"{uri}/{_PROBE_FILE}")
    if not probe_path.is_file() or probe_path.read_text() != probe_id:
        raise ValueError(
            f"What tasks write to {uri} doesn't reach the session. Use a folder that all machines share."
        )


@lru_cache(maxsize=1)
def _encoder(file: TokenizerFile, id_type: np.dtype) -> Callable[[pa.Array], pa.Array]:
    """Return an encoder from texts to packed ids. Each worker reuses its latest encoder and its cache across tasks."""
    tokenizer, type_code = file.load(), id_type.char
    encode_fragments = FragmentEncoder(
        lambda pre_tokens: [
            array(type_code, ids).tobytes() for ids in tokenizer.encode(pre_tokens)
        ]
    )
    return lambda texts: encode_fragments(tokenizer.cut(texts))


def _tokenize(
    docs: DataFrame, file: TokenizerFile, id_type: np.dtype, end_id: int
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` packed as ``id_type``, with ``end_id`` appended."""
    encode = sliced_udf(lambda: _encoder(file, id_type), "binary")
    ids = concat(encode("text"), lit(id_type.type(end_id).tobytes()))
    return docs.select(col("doc_id").cast("long"), ids.alias("ids"))


def _count_ids(
    tokenized: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Count occurrences of each token id in the corpus. Collects at most one row per vocabulary id to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for ids in iter_slices(batch["ids"], batch["ids"]):
                totals += np.bincount(
                    unpack_binary(ids)[0].view(id_type), minlength=vocabulary_size
                )
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    counts_df = (
        tokenized.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    ids, totals = counts_df.toArrow().columns
    counts = np.zeros(vocabulary_size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


def _encode_segment(
    rows: pa.RecordBatch, id_type: np.dtype, codec: CanonicalCode, block_size: int
) -> tuple[bytes, int]:
    """Encode a batch of documents as one segment and return its bytes and token count."""
    data, offsets = unpack_binary(rows["ids"])
    ids = data.view(id_type)
    documents = np.empty(len(rows), _DOCUMENT_ENTRY)
    documents["doc_id"] = rows["doc_id"].fill_null(0)
    documents["has_id"] = rows["doc_id"].is_valid()
    documents["n_tokens"] = np.diff(offsets) // id_type.itemsize
    bitstream, checkpoints = codec.encode(ids, block_size)
    body = documents.tobytes() + checkpoints.astype("<u8").tobytes() + bitstream
    return struct.pack(
        _SEGMENT_HEADER, len(documents), len(checkpoints), zlib.crc32(body)
    ) + body, len(ids)


def _decode_segment(
    segment: bytes, start: int, codec: CanonicalCode, block_size: int
) -> pa.RecordBatch:
    n_documents, n_blocks, checksum = struct.unpack_from(_SEGMENT_HEADER, segment)
    body = segment[struct.calcsize(_SEGMENT_HEADER) :]
    if zlib.crc32(body) != checksum:
        raise ValueError(f"The segment that starts at token {start} is damaged.")
    documents = np.frombuffer(body, _DOCUMENT_ENTRY, n_documents)
    checkpoints = np.frombuffer(body, "<u8", n_blocks, documents.nbytes)
    ids = codec.decode(
        body[documents.nbytes + checkpoints.nbytes :], checkpoints, block_size
    ).ravel()
    offsets = lengths_to_offsets(documents["n_tokens"])
    return pa.record_batch(
        {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pack_binary(ids, offsets),
        }
    )


def _write_partitions(
    sorted_docs: DataFrame,
    uri: str,
    id_type: np.dtype,
    bit_lengths: np.ndarray,
    block_size: int,
) -> DataFrame:
    """Write each partition to a file, one segment at a time, and return one metadata row per segment."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            rows
            for batch in batches
            for rows in iter_slices(
                batch, batch["ids"], _SEGMENT_IDS * id_type.itemsize
            )
        )
        if (first_slice := next(slices, None)) is None:
            return
        codec = CanonicalCode(bit_lengths)
        file_name = (
            f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.huff"
        )
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as out:
            offset = out.write(
                struct.pack(_FILE_HEADER, _MAGIC, len(bit_lengths), block_size)
                + bit_lengths.tobytes()
            )
            for rows in chain([first_slice], slices):
                segment, n_tokens = _encode_segment(rows, id_type, codec, block_size)
                entry = {
                    "file": file_name,
                    "offset": offset,
                    "n_bytes": len(segment),
                    "n_tokens": n_tokens,
                }
                offset += out.write(segment)
                yield pa.RecordBatch.from_pylist([entry])

    return sorted_docs.mapInArrow(
        write_partition, "file string, offset long, n_bytes long, n_tokens long"
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    max_code_bits: int = 20,
    block_size: int = 256,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new token folder in ascending ``doc_id`` order.

    ``folder`` must be accessible to all executors and must not already contain a manifest. Null or empty text is
    written as ``end_id`` only. All rows are written, including duplicates. Rows that share an id are ordered by content
    hash, and null ids sort last. Empty input produces an empty manifest.
    """
    target = HadoopPath(docs.sparkSession, folder)
    if "manifest" in target.child_names():
        raise FileExistsError(f"{folder} already holds token files.")
    _require_shared_storage(docs.sparkSession, target.uri())
    file = TokenizerFile.read(tokenizer_file)
    vocabulary_size = max(file.load().vocabulary_size(), end_id + 1)
    id_type = np.min_scalar_type(vocabulary_size - 1)
    with scratch_space(docs.sparkSession):
        tokenized = materialize(_tokenize(docs, file, id_type, end_id))
        bit_lengths = code_lengths(
            _count_ids(tokenized, id_type, vocabulary_size), max_code_bits
        )
        sort_keys = [asc_nulls_last("doc_id"), xxhash64("ids")]
        sorted_docs = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        segments = materialize(
            _write_partitions(
                sorted_docs, target.uri(), id_type, bit_lengths, block_size
            )
        )
        manifest = with_running_totals(
            segments, [], ["file", "offset"], end=col("n_tokens")
        )
        manifest.selectExpr(*segments.columns, "end - n_tokens AS start").write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder, returning each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    ``ids`` are packed as little-endian unsigned 32-bit integers. A corrupt segment fails the read.
    """
    uri = HadoopPath(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        for file_name, entries in groupby(
            (entry for batch in batches for entry in batch.to_pylist()),
            itemgetter("file"),
        ):
            with fs.open_input_file(f"{path}/{file_name}") as source:
                header = source.read(struct.calcsize(_FILE_HEADER))
                magic, vocabulary_size, block_size = struct.unpack(_FILE_HEADER, header)
                if magic != _MAGIC:
                    raise ValueError(f"{file_name} is not a token file.")
                codec = CanonicalCode(
                    np.frombuffer(source.read(vocabulary_size), np.uint8)
                )
                for entry in entries:
                    segment = source.read_at(entry["n_bytes"], entry["offset"])
                    yield _decode_segment(segment, entry["start"], codec, block_size)

    manifest = spark.read.parquet(f"{folder}/manifest")
    partitioned = manifest.repartitionByRange(
        manifest.count() // _SEGMENTS_PER_TASK + 1, "start"
    )
    return partitioned.sortWithinPartitions("start").mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
