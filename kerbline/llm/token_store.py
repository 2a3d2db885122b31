"""Storage for a tokenized corpus as bit-packed token id files, for use by training data loaders.

A store is a folder with three parts:

- ``ids/``: the shard files. Sorted by name, they hold all documents' token ids in ascending ``doc_id`` order.
- ``documents/``: a Parquet index with the ``shard``, ``offset`` and ``n_tokens`` of each ``doc_id``.
- ``shards/``: a Parquet manifest with each shard's ``file`` and the total number of ids in all ``earlier`` shards.
  It is written last.

A shard file consists of n blocks, their n + 1 byte offsets as 64-bit integers, and a footer. Each block holds a
fixed number of ids (the last may hold fewer), packed LSB-first at the minimum bit width for the vocabulary, and
ends with its CRC-32. All integers are little-endian.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbline import storage
from kerbline.errors import RejectedDataError
from kerbline.llm.batch_encoding import batch_encoder
from kerbline.llm.columns import text_or_empty
from kerbline.llm.tasks import batch_by_size, configure_executors, iter_rows
from kerbline.llm.vocabulary import broadcast_tokenizer
from kerbline.operators.execution import get_shuffle_partitions
from kerbline.sources.raw_files import create_file, open_file

_MAGIC = b"KTOK"
# Footer fields: total id count, ids per block, bits per id, magic bytes.
_FOOTER = struct.Struct("<QIB4s")
_CHECKSUM = struct.Struct("<I")
_BYTES_PER_STEP = 6 << 20
_DOCUMENT_INDEX_SCHEMA = (
    "doc_id long, shard int, file string, offset long, n_tokens long"
)

_get_encoder = lru_cache(maxsize=1)(batch_encoder)


def write_token_store(
    docs: DataFrame, root: str, tokenizer_file: str, end_id: int
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new store in ascending ``doc_id`` order.

    A null text produces only ``end_id``. Null ``doc_id``s sort first, and ties are broken by text. Each task attempt
    writes its own file, and the store references only the files of attempts that Spark committed.
    """
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_file)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_shard = partial(
        _write_shard, definition, end_id, storage.make_folder(spark, f"{root}/ids")
    )
    sorted_texts.mapInArrow(write_shard, _DOCUMENT_INDEX_SCHEMA).write.parquet(
        f"{root}/documents"
    )

    store = TokenStore(spark, root)
    shards = (
        store.documents()
        .groupBy("shard", "file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("earlier", shard_offset).write.parquet(f"{root}/shards")
    return store


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    root: str

    def documents(self) -> DataFrame:
        """Return the document index, which holds the location of each document's token ids."""
        return self.spark.read.schema(_DOCUMENT_INDEX_SCHEMA).parquet(
            f"{self.root}/documents"
        )

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return each document's global ``start`` offset and its ``token_ids`` as little-endian 32-bit integers.

        If ``doc_ids``, a DataFrame with a ``doc_id`` column, is given, only the blocks of those documents are read.
        """
        configure_executors(self.spark)
        doc_index = (
            self.documents()
            if doc_ids is None
            else self.documents().join(doc_ids, "doc_id", "left_semi")
        )
        shards = self.spark.read.parquet(f"{self.root}/shards").select(
            "shard", "earlier"
        )
        by_shard = doc_index.join(shards, "shard").repartitionById(
            get_shuffle_partitions(self.spark), "shard"
        )
        sorted_index = by_shard.sortWithinPartitions("shard", "offset")
        read_shards = partial(
            _read_shards, storage.make_folder(self.spark, f"{self.root}/ids")
        )
        return sorted_index.mapInArrow(
            read_shards, "doc_id long, start long, token_ids binary"
        )


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    as_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(
        np.unpackbits(as_bytes, axis=1, count=bits, bitorder="little"),
        bitorder="little",
    ).tobytes()


def unpack_bits(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids in ``[start, stop)``, extracting each from the 64-bit word that begins at its first byte."""
    words = np.ndarray(len(packed), "<u8", packed + bytes(7), strides=(1,))
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    return (
        words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
        & np.uint64((1 << bits) - 1)
    ).astype("<u4")


class PackedWriter:
    """Appends bit-packed token ids to a file, buffering less than one block between calls."""

    def __init__(self, file: BinaryIO, bits: int, block_ids: int = 8192):
        self.n_ids = 0
        self._file = file
        self._bits = bits
        self._block_ids = block_ids
        self._offsets = [0]
        self._waiting = np.empty(0, np.uint32)

    def append(self, ids: np.ndarray) -> None:
        if int(ids.max(initial=0)).bit_length() > self._bits:
            raise ValueError(f"id {ids.max()} does not fit in {self._bits} bits")
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        self._file.write(np.array(self._offsets, "<u8").tobytes())
        self._file.write(_FOOTER.pack(self.n_ids, self._block_ids, self._bits, _MAGIC))

    def _write_block(self) -> None:
        packed = pack_bits(self._waiting[: self._block_ids], self._bits)
        self._waiting = self._waiting[self._block_ids :]
        self._offsets.append(
            self._offsets[-1]
            + self._file.write(packed + _CHECKSUM.pack(zlib.crc32(packed)))
        )


class PackedReader:
    """Random-access reader for one shard file. It needs no Spark session, so training data loaders can use it."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(-_FOOTER.size, 2)
        self.n_ids, self._block_ids, self.bits, magic = _FOOTER.unpack(
            file.read(_FOOTER.size)
        )
        if magic != _MAGIC:
            raise RejectedDataError("not a complete token file")
        table_size = 8 * (-(-self.n_ids // self._block_ids) + 1)
        file.seek(footer_offset - table_size)
        self._offsets = np.frombuffer(file.read(table_size), "<u8")
        self._block = lru_cache(maxsize=1)(self._read_block)

    def read(self, start: int, count: int) -> np.ndarray:
        stop, block_size = start + count, self._block_ids
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"ids {start} to {stop} are not among the {self.n_ids} in the file"
            )
        parts = (
            unpack_bits(
                self._block(block_start // block_size),
                self.bits,
                max(start - block_start, 0),
                min(stop - block_start, block_size),
            )
            for block_start in range(start - start % block_size, stop, block_size)
        )
        return np.concatenate([np.empty(0, "<u4"), *parts])

    def _read_block(self, block_index: int) -> bytes:
        start, stop = self._offsets[block_index : block_index + 2].tolist()
        self._file.seek(start)
        block = self._file.read(stop - start)
        packed = block[: -_CHECKSUM.size]
        if not block.endswith(_CHECKSUM.pack(zlib.crc32(packed))):
            raise RejectedDataError(f"block {block_index} of a token file is damaged")
        return packed


def _write_shard(
    definition: Broadcast[str],
    end_id: int,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = _get_encoder(definition.value)
    shard = TaskContext.get().partitionId()
    file_name = f"{shard:07}-{uuid.uuid4().hex}.bin"
    with create_file(folder, file_name) as file:
        writer = PackedWriter(file, max(encoder.greatest_id, end_id, 1).bit_length())
        for batch in map(
            pa.concat_batches,
            batch_by_size(
                chain([first_batch], batches), lambda b: b.nbytes, _BYTES_PER_STEP
            ),
        ):
            encoded = encoder.encode(batch["text"])
            doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
            index_columns = {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard, np.int32),
                "file": pa.repeat(file_name, len(batch)),
                "offset": writer.n_ids + doc_offsets[:-1] + np.arange(len(batch)),
                "n_tokens": np.diff(doc_offsets) + 1,
            }
            writer.append(np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id))
            yield pa.record_batch(index_columns)
        writer.finish()


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_documents() -> Iterator[dict]:
        for file_name, index_entries in groupby(iter_rows(batches), itemgetter("file")):
            with open_file(folder, file_name) as file:
                reader = PackedReader(file)
                for entry in index_entries:
                    ids = reader.read(entry["offset"], entry["n_tokens"]).tobytes()
                    yield {
                        "doc_id": entry["doc_id"],
                        "start": entry["earlier"] + entry["offset"],
                        "token_ids": ids,
                    }

    schema = pa.schema(
        {"doc_id": pa.int64(), "start": pa.int64(), "token_ids": pa.binary()}
    )
    for rows in batch_by_size(iter_documents(), lambda row: len(row["token_ids"])):
        yield pa.RecordBatch.from_pylist(rows, schema)
