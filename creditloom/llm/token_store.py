"""Store token ids in binary shard files as compressed byte planes with a chunk index.

The token ids of all documents form one stream in ascending doc_id order. A shard file holds a
contiguous range of whole documents, split into chunks of a fixed number of ids. Each chunk is
transposed so that the least significant bytes of its ids form one plane, the next bytes another,
and so on; each plane is one Zstandard frame. High-order planes have much lower entropy than
low-order ones, so each plane is compressed separately.

Shard file layout (index and trailer numbers are little-endian 64-bit integers):

    frames           in chunk order, least significant plane first
    chunk index      the byte offset of every frame, then the end offset of the last frame
    document index   every doc_id, then every document's token count
    trailer          planes per chunk, ids per chunk, chunk count, doc count, magic ``IDPLANES``

The Parquet table ``manifest`` lists the shards and their start offsets in the stream. Every task
attempt writes uniquely named files and the manifest is written last, so a lost executor or a
failed job never leaves a store with missing, duplicate or partially written shards.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    counts_to_offsets,
    pack_bytes,
    slices_by_size,
    split_text_batches,
)
from creditloom.llm.corpus import materialize_step, prepare_texts
from creditloom.llm.tokenizing import ENCODING_BATCH_BYTES, ID_TYPE, Encoder
from creditloom.operators.ordering import add_running_totals
from creditloom.sources.scratch import scratch_scope
from creditloom.sources.storage import is_complete, resolve_path

_MAGIC_BYTES = b"IDPLANES"
_TRAILER_FORMAT = "<4q8s"
_INDEX_TYPE = np.dtype("<i8")
_IDS_PER_BATCH = 1 << 21
_SHARDS_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_tokens long, n_bytes long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    chunk_ids: int = 1 << 17,
    shard_ids: int = 1 << 28,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into a new store, appending ``end_id`` to each, and return its manifest.

    A shard is closed after the batch that brings it to at least ``shard_ids`` tokens. An existing
    store is never overwritten. A null or empty text is stored as just ``end_id``. Rows with a null
    id are dropped, ids are deduplicated, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    if min(chunk_ids, shard_ids) < 1:
        raise ValueError("chunks and shards must hold at least one id")
    if is_complete(spark, f"{path}/manifest"):
        raise FileExistsError(f"there is a token store at {path} already")
    file_system, shard_dir = resolve_path(spark, f"{path}/shards")
    file_system.mkdirs(shard_dir)

    encoder = Encoder(spark, tokenizer_path, end_id)
    write_fn = partial(
        _write_shards,
        _resolve_shard_dir_uri(spark, path),
        encoder,
        chunk_ids,
        shard_ids,
    )
    with scratch_scope(spark):
        texts = prepare_texts(docs, id_column, text_column)
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        shards = materialize_step(
            sorted_texts.mapInArrow(write_fn, _SHARDS_SCHEMA), "shards"
        )
        running_totals = add_running_totals(
            shards, [], [F.col("first_doc_id")], ["n_tokens"]
        )
        start_offset = (F.col("n_tokens_running") - F.col("n_tokens")).alias("start")
        running_totals.select(*shards.columns, start_offset).write.parquet(
            f"{path}/manifest"
        )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return file, first_doc_id, last_doc_id, n_tokens, n_bytes and start for each shard."""
    if not is_complete(spark, f"{path}/manifest"):
        raise FileNotFoundError(f"token store not found at {path}")
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )


def read_token_store(
    spark: SparkSession,
    path: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Return doc_id, start (offset in the token stream), n_tokens and ids for each document.

    ``ids`` holds little-endian unsigned 32-bit integers. Only the shards and chunks that overlap
    the inclusive doc_id range are read.
    """
    shards = read_manifest(spark, path).filter(
        (F.col("last_doc_id") >= first_doc_id) & (F.col("first_doc_id") <= last_doc_id)
    )
    read_fn = partial(
        _read_shards, _resolve_shard_dir_uri(spark, path), first_doc_id, last_doc_id
    )
    partitioned_shards = shards.repartitionByRange(
        max(1, shards.count()), "first_doc_id"
    )
    return partitioned_shards.mapInArrow(read_fn, _DOCUMENTS_SCHEMA)


class ShardWriter:
    """Appends documents to an open shard file."""

    def __init__(self, sink: pa.NativeFile, max_token_id: int, chunk_ids: int) -> None:
        self._sink, self._chunk_ids = sink, chunk_ids
        self._n_planes = max(1, (max_token_id.bit_length() + 7) // 8)
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._frame_offsets = [0]
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_tokens = 0

    def append(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Buffer documents and flush any full chunks."""
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(offsets))
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any remaining partial chunk, then write both indexes and the trailer."""
        if len(self._pending):
            self._write_chunk()
        indexes = np.concatenate([self._frame_offsets, *self._doc_ids, *self._lengths])
        n_chunks = (len(self._frame_offsets) - 1) // self._n_planes
        trailer_fields = (
            self._n_planes,
            self._chunk_ids,
            n_chunks,
            sum(map(len, self._doc_ids)),
        )
        self._sink.write(indexes.astype(_INDEX_TYPE).tobytes())
        self._sink.write(struct.pack(_TRAILER_FORMAT, *trailer_fields, _MAGIC_BYTES))

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._chunk_ids])
        for plane in (
            chunk.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T[: self._n_planes]
        ):
            frame = self._compressor.compress(plane.tobytes())
            self._frame_offsets.append(
                self._frame_offsets[-1] + self._sink.write(frame)
            )


class ShardReader:
    """Random-access reader for an open shard file. Document i's tokens start at ``offsets[i]``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        trailer = source.read_at(trailer_size, max(0, source.size() - trailer_size))
        if not trailer.endswith(_MAGIC_BYTES):
            raise ValueError("not a complete token shard")
        self._n_planes, self._chunk_ids, n_chunks, n_docs, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        n_offsets = n_chunks * self._n_planes + 1
        index_size = (n_offsets + 2 * n_docs) * _INDEX_TYPE.itemsize
        index_bytes = source.read_at(
            index_size, source.size() - trailer_size - index_size
        )
        self._frame_offsets, self.doc_ids, doc_lengths = np.split(
            np.frombuffer(index_bytes, _INDEX_TYPE), [n_offsets, n_offsets + n_docs]
        )
        self.offsets = counts_to_offsets(doc_lengths)

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the shard's token ids in ``[start, end)``, decoding only the chunks needed."""
        first_chunk = start // self._chunk_ids
        last_chunk = (end - 1) // self._chunk_ids
        token_ids = np.concatenate(
            [self._read_chunk(i) for i in range(first_chunk, last_chunk + 1)]
        )
        return token_ids[start - first_chunk * self._chunk_ids :][: end - start]

    def _read_chunk(self, chunk_index: int) -> np.ndarray:
        offsets = self._frame_offsets[chunk_index * self._n_planes :][
            : self._n_planes + 1
        ]
        frames = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = [
            zstandard.decompress(frames[start:end])
            for start, end in pairwise(offsets - offsets[0])
        ]
        id_bytes = np.zeros((len(planes[0]), ID_TYPE.itemsize), np.uint8)
        for byte_index, plane in enumerate(planes):
            id_bytes[:, byte_index] = np.frombuffer(plane, np.uint8)
        return id_bytes.view(ID_TYPE).ravel()


def _resolve_shard_dir_uri(spark: SparkSession, path: str) -> str:
    """Return the shard directory's fully qualified URI, so it resolves identically on every node.

    Hadoop's ``s3a`` scheme is mapped to Arrow's ``s3``.
    """
    file_system, shard_dir = resolve_path(spark, f"{path}/shards")
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(shard_dir).toUri().toASCIIString()
    )


def _write_shards(
    uri: str,
    encoder: Encoder,
    chunk_ids: int,
    shard_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, shard_dir = FileSystem.from_uri(uri)
    batch_iter = split_text_batches(batches, min(ENCODING_BATCH_BYTES, shard_ids))
    for first_batch in batch_iter:
        first_doc_id = first_batch["doc_id"][0].as_py()
        file_name = f"{first_doc_id:020d}-{uuid.uuid4().hex}.ids"
        with file_system.open_output_stream(f"{shard_dir}/{file_name}") as sink:
            writer = ShardWriter(sink, encoder.largest_id, chunk_ids)
            for batch in chain([first_batch], batch_iter):
                writer.append(
                    batch["doc_id"].to_numpy(), *encoder.encode(batch["text"])
                )
                if writer.n_tokens >= shard_ids:
                    break
            writer.finish()
            n_bytes = sink.tell()
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_doc_id": [first_doc_id],
                "last_doc_id": batch["doc_id"][-1:],
                "n_tokens": [writer.n_tokens],
                "n_bytes": [n_bytes],
            }
        )


def _read_shards(
    uri: str, first_doc_id: int, last_doc_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, shard_dir = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{shard_dir}/{entry['file']}") as source:
            reader = ShardReader(source)
            start = np.searchsorted(reader.doc_ids, first_doc_id, "left")
            end = np.searchsorted(reader.doc_ids, last_doc_id, "right")
            doc_ids, offsets = (
                reader.doc_ids[start:end],
                reader.offsets[start : end + 1],
            )
            for row_slice in slices_by_size(offsets, _IDS_PER_BATCH):
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[row_slice],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": pack_bytes(
                            reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
                        ),
                    }
                )
