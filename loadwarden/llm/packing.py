"""Pack tokenized documents into training sequences of a fixed length with little room to spare."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.corpus import column, read_corpus
from loadwarden.llm.tokens import encode, vocabulary_path

_BATCH_BYTES = 8 << 20


class OpenSequences:
    """Best fit over a bounded number of open sequences.

    Bit f of ``room`` is set while a sequence with f free places is open, so the tightest one
    that takes a piece is the lowest bit at or above its length. When too many are open, the
    fullest closes.
    """

    def __init__(self, capacity: int, limit: int, first_id: int) -> None:
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.room, self.open = 0, 0
        self.by_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece, and where in it the piece begins."""
        fitting = self.room >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        if free > length:
            self.by_room.setdefault(free - length, []).append(sequence)
            self.room |= 1 << (free - length)
            self.open += 1
            if self.open > self.limit:
                self._take((self.room & -self.room).bit_length() - 1)
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        sequence = self.by_room[free].pop()
        if not self.by_room[free]:
            self.room &= ~(1 << free)
        self.open -= 1
        return sequence


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    open_sequences: int = 1024,
    end_id: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id`` (null text: that id alone). Longer ones are
    cut into full sequences after a first piece with the remainder. Returns ``id_col``, ``piece``
    (from 0), ``start`` (ids of the document before it), ``length``, ``ids`` (32 bits each, little
    endian), ``sequence_id`` and ``offset`` (gapless from 0). Each task packs its own documents, the
    longest of each batch first.
    """
    path = vocabulary_path(tokenizer_dir)
    rows = docs.select(column(id_col).alias("doc"), column(text_col).alias("text"))
    schema = rows.select(
        F.col("doc").alias(id_col), F.lit(0).alias("piece"), *(F.lit(0).cast("long").alias(c) for c in ("start", "length")),
        F.lit(b"").alias("ids"), *(F.lit(0).cast("long").alias(c) for c in ("sequence_id", "offset")),
    ).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            encoded = [np.append(encode(path, t.as_py()), end_id).astype("<u4") for t in batch.column("text")]
            remainder = np.array([(e.size - 1) % capacity + 1 for e in encoded])
            order = np.argsort(-remainder, kind="stable")
            out: list[tuple] = []
            size = 0
            for i in order.tolist():
                start, length = 0, int(remainder[i])
                for piece in range(-(-encoded[i].size // capacity)):
                    ids = encoded[i][start : start + length].tobytes()
                    out.append((i, piece, start, length, ids, *sequences.place(length)))
                    start, length, size = start + length, capacity, size + len(ids)
                if size >= _BATCH_BYTES:
                    yield _as_batch(batch.column("doc"), out)
                    out, size = [], 0
            if out:
                yield _as_batch(batch.column("doc"), out)

    def _as_batch(doc: pa.Array, out: list[tuple]) -> pa.RecordBatch:
        which, *rest = zip(*out)
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([doc.take(pa.array(which)), *map(pa.array, rest, kinds)], names=schema.names)

    return rows.mapInArrow(pack, schema)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return with_checksums(pack_documents(read_corpus(spark, data_dir, "documents", "doc_id", "text")))
