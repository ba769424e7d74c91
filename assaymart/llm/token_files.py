"""A compressed binary file format for token ids that supports random access.

Each file contains these little-endian sections, in order:

* the token ids of all its documents as one stream of :mod:`assaymart.llm.pfor` blocks, with the last block padded;
* the block index: the 64-bit byte offset of each block, followed by the end offset of the last one;
* the document table: each document's id, a flag for whether the id is non-null, and its token count;
* the trailer: the block count, the document count and the magic bytes.

Each task attempt writes to unique file names. A Parquet manifest, committed by Spark, lists the files of successful
attempts in order, so a lost executor can leave an orphaned file but cannot corrupt the dataset.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    lit,
    make_valid_utf8,
    xxhash64,
)

from assaymart.llm import arrays, pfor
from assaymart.llm.documents import null_to_empty
from assaymart.llm.storage import create_file, open_file
from assaymart.operators.series import WindowFrame, Series, total
from assaymart.sources.files import Folder, persist_table
from assaymart.sources.scratch import materialize

MANIFEST_FILE = "manifest.parquet"
FILE_TOKENS = 1 << 27
_MAGIC_BYTES = b"TOKPFOR1"
_INDEX_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_TRAILER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("mark", "S8")])
_SLICE_TOKENS = 1 << 18

# Encodes a batch of texts into one or more arrays of token ids.
EncodeFn = Callable[[pa.Array], Iterable[pa.ListArray]]
# The document table and token ids for a range of consecutive documents.
_Slice = tuple[np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    encode: EncodeFn,
    folder: str,
    percentile: float = 90,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize all texts, write them to the absolute path ``folder`` in ``doc_id`` order and return the manifest.

    ``encode`` runs after the sort to avoid shuffling token arrays, which are larger than the texts. Files roll over
    at a document boundary soon after reaching ``file_tokens``. The manifest lists each file's ``name``, ``number``,
    ``n_documents``, ``n_tokens`` and global token offset ``start``. An existing manifest raises ``FileExistsError``.

    Every row is written. Null ids sort last, and ties are broken by a hash of the text. Null text is treated as empty,
    and invalid UTF-8 becomes replacement characters. A negative token id raises an error.
    """
    if Folder(docs.sparkSession, folder).has(MANIFEST_FILE):
        raise FileExistsError(f"{folder} already holds token files")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        slices = _iter_token_slices(batches, encode, min(_SLICE_TOKENS, file_tokens))
        for file_index, first_slice in enumerate(slices):
            file_name = f"tokens-{partition_id:08d}-{file_index:06d}-{uuid4().hex}.pfor"
            with create_file(f"{folder}/{file_name}") as file:
                documents = _write_file(
                    file, chain([first_slice], slices), percentile, file_tokens
                )
            n_tokens = int(documents["n_tokens"].sum())
            yield pa.record_batch(
                {
                    "name": [file_name],
                    "n_documents": [len(documents)],
                    "n_tokens": [n_tokens],
                }
            )

    ordered = docs.orderBy(asc_nulls_last("doc_id"), xxhash64(null_to_empty("text")))
    texts = ordered.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty("text"))
    ).toDF("doc_id", "text")
    files = materialize(
        texts.mapInArrow(
            write_partition, "name string, n_documents long, n_tokens long"
        )
    )
    prefix_sums = {
        "number": total(lit(1), WindowFrame.BEFORE),
        "start": total(col("n_tokens"), WindowFrame.BEFORE),
    }
    manifest = (
        Series.whole(files, ["name"])
        .running(**prefix_sums)
        .rows.fillna(0, list(prefix_sums))
    )
    return persist_table(manifest, f"{folder}/{MANIFEST_FILE}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``token_ids`` and global token offset ``start``.

    Spark estimates the result to be as small as the manifest, so add a ``merge`` hint before joining it.
    """
    return _partition_by_file(spark, folder).mapInArrow(
        _read_files, "doc_id long, start long, token_ids array<int>"
    )


def checksum_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_token_files`, but replace the ids with ``n_tokens`` and ``ids_crc32`` (little-endian int32)."""

    def checksum_files(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in _read_files(entries):
            ids, offsets = arrays.flatten_lists(documents["token_ids"])
            int32_ids = ids.to_numpy().astype("<i4", copy=False)
            checksums = [
                zlib.crc32(int32_ids[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
            key_columns = {name: documents[name] for name in ("doc_id", "start")}
            yield pa.record_batch(
                {**key_columns, "n_tokens": np.diff(offsets), "ids_crc32": checksums}
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return _partition_by_file(spark, folder).mapInArrow(checksum_files, schema)


class TokenFile:
    """Reader for an open token file. Only the block index and document table are held in memory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        size = file.size()
        if (
            size < _TRAILER_DTYPE.itemsize
            or file.read_at(len(_MAGIC_BYTES), size - len(_MAGIC_BYTES)) != _MAGIC_BYTES
        ):
            raise ValueError("not a complete token file")
        (trailer,) = self._read_before(size, _TRAILER_DTYPE, 1)
        self._documents = self._read_before(
            size - trailer.nbytes, _DOCUMENT_DTYPE, int(trailer["documents"])
        )
        index_end = size - trailer.nbytes - self._documents.nbytes
        self._index = self._read_before(
            index_end, _INDEX_DTYPE, int(trailer["blocks"]) + 1
        )
        self._offsets = arrays.lengths_to_offsets(self._documents["n_tokens"])

    def read_tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self._offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        first_block, offset_in_block = divmod(start, pfor.BLOCK_SIZE)
        byte_offsets = self._index[first_block : -(-stop // pfor.BLOCK_SIZE) + 1]
        data = self._read_before(
            int(byte_offsets[-1]),
            np.dtype(np.uint8),
            int(byte_offsets[-1] - byte_offsets[0]),
        )
        return pfor.unpack(data, byte_offsets - byte_offsets[0]).ravel()[
            offset_in_block : offset_in_block + stop - start
        ]

    def read_documents(self, file_start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, in batches."""
        for row_slice in arrays.iter_slices(self._offsets, _SLICE_TOKENS):
            documents = self._documents[row_slice]
            offsets = self._offsets[row_slice.start : row_slice.stop + 1]
            ids = self.read_tokens(offsets[0], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": file_start + offsets[:-1],
                    "token_ids": arrays.to_list_array(
                        pa.array(ids).cast(pa.int32()), offsets - offsets[0]
                    ),
                }
            )

    def _read_before(self, end: int, dtype: np.dtype, count: int) -> np.ndarray:
        n_bytes = count * dtype.itemsize
        return np.frombuffer(self._file.read_at(n_bytes, end - n_bytes), dtype, count)


def _partition_by_file(spark: SparkSession, folder: str) -> DataFrame:
    manifest = spark.read.parquet(f"{folder}/{MANIFEST_FILE}")
    entries = manifest.repartitionByRange(max(manifest.count(), 1), "number")
    return entries.select(concat(lit(f"{folder}/"), "name").alias("path"), "start")


def _read_files(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in entries):
        with open_file(entry["path"]) as file:
            yield from TokenFile(file).read_documents(entry["start"])


def _iter_token_slices(
    batches: Iterable[pa.RecordBatch], encode: EncodeFn, slice_tokens: int
) -> Iterator[_Slice]:
    for batch in batches:
        remaining = np.empty(batch.num_rows, _DOCUMENT_DTYPE)
        remaining["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        remaining["has_id"] = batch["doc_id"].is_valid().to_numpy(False)
        for encoded in encode(batch["text"]):
            ids, offsets = arrays.flatten_lists(encoded)
            documents, remaining = np.split(remaining, [len(encoded)])
            documents["n_tokens"] = np.diff(offsets)
            for row_slice in arrays.iter_slices(offsets, slice_tokens):
                yield documents[row_slice], ids[
                    offsets[row_slice.start] : offsets[row_slice.stop]
                ].cast(pa.uint32()).to_numpy()


def _write_file(
    file: pa.NativeFile, slices: Iterator[_Slice], percentile: float, file_tokens: int
) -> np.ndarray:
    """Write slices until the file reaches ``file_tokens`` or the input is exhausted, and return its document table."""
    doc_tables, block_starts = [], []

    def write_blocks(ids: np.ndarray) -> None:
        data, offsets = pfor.pack(ids.reshape(-1, pfor.BLOCK_SIZE), percentile)
        block_starts.append(file.tell() + offsets[:-1])
        file.write(data)

    buffer, n_tokens = np.empty(0, np.uint32), 0
    for doc_table, ids in slices:
        doc_tables.append(doc_table)
        n_tokens += len(ids)
        buffer = np.concatenate([buffer, ids])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % pfor.BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        if n_tokens >= file_tokens:
            break
    write_blocks(np.pad(buffer, (0, -len(buffer) % pfor.BLOCK_SIZE), "edge"))

    documents = np.concatenate(doc_tables)
    index = np.concatenate([*block_starts, [file.tell()]]).astype(_INDEX_DTYPE)
    for section in (
        index,
        documents,
        np.array([(len(index) - 1, len(documents), _MAGIC_BYTES)], _TRAILER_DTYPE),
    ):
        file.write(section.tobytes())
    return documents
