"""Exchange of many small hash keys between documents, a fragment of the key space at a time.

The key space is cut into equal ranges. Tasks send each range its keys as packed arrays, a
row for each block of documents, so hundreds of keys travel at six bytes each (eight where
all bits count) instead of as a row each. A range sees every occurrence of its keys. Keys are hashes and each block sends
a key of one document once, so ranges are even however often a passage repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.corpus import column

BLOCK_KEYS = 1 << 20
RANGE_BYTES = 128 << 20
PACKED = "fragment int, ids binary, runs binary, keys binary, extra binary"
_PACKED_ARROW = pa.schema(
    [("fragment", pa.int32()), ("ids", pa.binary()), ("runs", pa.binary()), ("keys", pa.binary()), ("extra", pa.binary())]
)
SHARED = "id long, keys binary, spread binary"
_SHARED_ARROW = pa.schema([("id", pa.int64()), ("keys", pa.binary()), ("spread", pa.binary())])

_U = np.uint64


def text_bytes(texts: DataFrame, text_col: str = "text") -> int:
    """Bytes of all texts of a column."""
    return int(texts.agg(F.sum(F.octet_length(column(text_col)))).first()[0] or 0)


def fragment_bits(spark: SparkSession, partitions_each: int = 1, size: int = 0) -> int:
    """Two to this power ranges: one for so many shuffle partitions, and 65,536 at most.

    There are 32 at least for one partition each, so that small inputs use many cores. With the
    ``size`` of the texts in bytes there is also one for each ``RANGE_BYTES``, so what a task holds
    stays the same as the input grows, up to 8 TB of text.

    Answers come back as one row for each document and range, so a job that sends few keys for
    its texts does better with fewer ranges.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_size = (-(-size // RANGE_BYTES) - 1).bit_length() if size else 0
    return min(16, max(5 if partitions_each == 1 else 3, ((partitions - 1) // partitions_each).bit_length(), by_size))


class Packer:
    """Collects keys of a task's documents and gives packed rows, a block at a time."""

    def __init__(self, bits: int, whole: bool = False, block: int = BLOCK_KEYS) -> None:
        """``whole`` keys travel with all 64 bits, for uses where equal keys are taken as equal texts.

        Keys are packed once ``block`` of them wait.
        """
        self.bits, self.bytes, self.block = bits, 8 if whole else 6, block
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, ids: np.ndarray, keys: np.ndarray, extra: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        """``ids`` and ``extra`` (64 bits each) belong to the keys one by one; equal ids stand together."""
        if keys.size:
            self.waiting.append((ids, keys, np.zeros(0, _U) if extra is None else extra))
            self.size += keys.size
        if self.size >= self.block:
            yield self.flush()

    def flush(self) -> pa.RecordBatch:
        rows: dict[str, list] = {name: [] for name in _PACKED_ARROW.names}
        if self.size:
            ids, keys, extra = (np.concatenate(x) for x in zip(*self.waiting))
            fragment = (keys >> _U(64 - self.bits)).astype(np.uint16)
            order = np.argsort(fragment, kind="stable")
            ids, keys, fragment = ids[order], keys[order], fragment[order]
            extra = extra[order] if extra.size else extra
            low = keys.view(np.uint8).reshape(-1, 8)[:, : self.bytes]
            cuts = np.flatnonzero(np.diff(fragment)) + 1
            for a, b in zip([0, *cuts], [*cuts, keys.size]):
                own = ids[a:b]
                new = own[1:] != own[:-1]
                if extra.size:
                    new |= extra[a + 1 : b] != extra[a : b - 1]
                at = np.concatenate([[0], np.flatnonzero(new) + 1])
                rows["fragment"].append(int(fragment[a]))
                rows["ids"].append(own[at].tobytes())
                rows["runs"].append(np.diff(np.append(at, b - a)).astype(np.uint32).tobytes())
                rows["keys"].append(low[a:b].tobytes())
                rows["extra"].append(extra[a:b][at].tobytes() if extra.size else None)
        self.waiting, self.size = [], 0
        return pa.RecordBatch.from_pydict(rows, schema=_PACKED_ARROW)


def unpack(rows: pa.Table, part: int = 0, parts: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document id, key and extra value of every occurrence in one fragment, or in one of 256 ``parts`` of it at most.

    All occurrences of a key are in the same part.
    """
    ids, keys, extra = [np.zeros(0, np.int64)], [np.zeros(0, _U)], [np.zeros(0, _U)]
    for fragment, own, runs, low, more in zip(*(rows.column(c) for c in _PACKED_ARROW.names)):
        run = np.frombuffer(runs.as_buffer(), np.uint32)
        n, low = int(run.sum()), np.frombuffer(low.as_buffer(), np.uint8)
        if low.size == 8 * n:
            key = low.view(_U)
        else:
            wide = np.zeros((n, 8), np.uint8)
            wide[:, :6] = low.reshape(-1, 6)
            key = wide.reshape(-1).view(_U) | (_U(fragment.as_py()) << _U(48))
        owner = np.repeat(np.arange(run.size), run)
        if parts > 1:
            inside = np.flatnonzero((key >> _U(40) & _U(255)) * _U(parts) >> _U(8) == part)
            key, owner = key[inside], owner[inside]
        keys.append(key)
        ids.append(np.frombuffer(own.as_buffer(), np.int64)[owner])
        if more.is_valid:
            extra.append(np.frombuffer(more.as_buffer(), _U)[owner])
    return np.concatenate(ids), np.concatenate(keys), np.concatenate(extra)


def unpack_by_parts(rows: pa.Table, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What ``unpack`` gives, about ``most`` keys at a time, so that a large fragment needs little more memory than its packed rows."""
    n = sum(len(keys.as_buffer()) for keys in rows.column("keys")) // 6
    parts = min(256, n // most + 1)
    for part in range(parts):
        yield unpack(rows, part, parts)


def as_sent(keys: np.ndarray, bits: int) -> np.ndarray:
    """The form in which keys that are not sent whole come back from the exchange: the fragment and the low 48 bits."""
    return ((keys >> _U(64 - bits)) << _U(48)) | (keys & _U((1 << 48) - 1))


def shared_keys(packed: DataFrame, between_ids: bool) -> DataFrame:
    """Keys that occur more than once, for each id: ``keys`` (64 bits each) and ``spread``.

    With ``between_ids`` only keys of two or more ids count, and ``spread`` (32 bits each) is
    in how many packed blocks and ids a key was seen; otherwise a second occurrence in one
    document counts too. An id may come in several rows, with different keys.
    """

    def repeated(rows: pa.Table) -> pa.Table:
        ids, keys, _ = unpack(rows)
        order = np.argsort(keys)
        ids, keys = ids[order], keys[order]
        at = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
        spread = np.diff(np.append(at, keys.size))
        if between_ids:
            again = np.minimum.reduceat(ids, at) != np.maximum.reduceat(ids, at)
        else:
            again = spread > 1
        keep = np.repeat(again, spread)
        ids, keys, spread = ids[keep], keys[keep], np.repeat(spread, spread)[keep].astype(np.uint32)
        order = np.lexsort((keys, ids))
        ids, keys, spread = ids[order], keys[order], spread[order]
        if ids.size == 0:
            return _SHARED_ARROW.empty_table()
        new = np.concatenate([[True], (np.diff(ids) != 0) | (keys[1:] != keys[:-1])])
        ids, keys, spread = ids[new], keys[new], spread[new]
        at = np.concatenate([[0], np.flatnonzero(np.diff(ids)) + 1, [ids.size]])
        return pa.table(
            [
                pa.array(ids[at[:-1]]),
                pa.array([keys[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
                pa.array([spread[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
            ],
            schema=_SHARED_ARROW,
        )

    return packed.groupBy("fragment").applyInArrow(repeated, SHARED)
