"""Remove long word sequences that occur more than once in a corpus.

Texts are recompressed: in each round, runs of one symbol and then pairs of neighbours get
a new name, and the name depends on nothing but what it stands for. Equal passages thus get
the same symbols inside, whatever surrounds them. Beside each symbol stands the context that
decided it, so for every window of ``width`` words the highest symbol that the window alone
decides is known, and equal windows always choose the same one. A window can only repeat if
its symbol does. That leaves few windows, which are then compared by their own hash.

Names are 64-bit hashes of their parts, so rounds need no table of names and no shuffle; the
two exchanges (symbols, then windows with a repeated symbol) move keys and no text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.corpus import column, read_corpus, row_key, unused_name
from loadwarden.llm.fragments import PACKED, Packer, as_sent, fragment_bits, shared_keys, text_bytes
from loadwarden.llm.wordhash import Piece, mix, pieces, split_words, text_ranges, word_windows

ROUNDS = 4
_U = np.uint64


def recompress(name: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> Iterator[tuple[np.ndarray, ...]]:
    """Levels of symbols over words: names, and the half-open range of words that decided each.

    A range that depends on where the text begins or ends reaches one word past that edge; the
    last two arrays are those places, one word before the text and one after it.
    """
    first = np.flatnonzero(np.diff(text, prepend=-1))
    count = np.diff(np.append(first, name.size))
    low, high = np.repeat(first - 1, count), np.repeat(first + count + 1, count)
    left, right = np.arange(name.size), np.arange(1, name.size + 1)
    yield name, left, right, low, high
    for level in range(1, rounds + 1):
        # Runs of one name become one symbol. That one ends here is up to both neighbours.
        at = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | (low[1:] != low[:-1])]))
        length = np.diff(np.append(at, name.size))
        left, right = _before(left, low)[at], _after(right, high)[at + length - 1]
        name = np.where(length > 1, mix(name[at] + mix(length.astype(_U))), name[at])
        low, high = low[at], high[at]
        # Pairs: a symbol of one half of all names joins a following one of the other half.
        second_half = (mix(name + _U(level)) & _U(1)).astype(bool)
        pair = np.append(~second_half[:-1] & second_half[1:] & (low[1:] == low[:-1]), False)
        joined = mix(name + mix(np.append(name[1:], _U(0)) + _U(level)) * _U(0x9E3779B97F4A7C15))
        keep = np.concatenate([[True], ~pair[:-1]])
        left = np.where(second_half, _before(left, low), left)[keep]
        right = np.where(second_half, right, _after(right, high))[keep]
        name, low, high = np.where(pair, joined, name)[keep], low[keep], high[keep]
        yield name, left, right, low, high


def _before(left: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Where the context of each symbol's left neighbour begins."""
    return np.where(np.concatenate([[False], low[1:] == low[:-1]]), np.concatenate([[0], left[:-1]]), low)


def _after(right: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.where(np.append(high[1:] == high[:-1], False), np.append(right[1:], 0), high)


def window_symbols(name: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols that stand for windows, each with its first and last window (by starting word).

    A window's symbol is the first one inside it of the highest level that has one.
    """
    if name.size < width:
        return np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64)
    levels = []
    rest = np.zeros(name.size + 1, bool)
    rest[: name.size - width + 1] = text[: name.size - width + 1] == text[width - 1 :]
    for level, (names, left, right, low, high) in reversed(list(enumerate(recompress(name, text)))):
        first = np.maximum(np.concatenate([[-1], left[:-1]]), low) + 1
        first = np.maximum(first, right - width)
        last = np.minimum(left, high - 1 - width)
        some = np.flatnonzero(first <= last)
        first, last = first[some], last[some]
        so_far = np.concatenate([[0], np.cumsum(rest)])
        used = so_far[last + 1] > so_far[first]
        some, first, last = some[used], first[used], last[used]
        levels.append((mix(names[some] + _U(level)), first, last))
        rest &= ~_covered(first, last, rest.size)
    return tuple(np.concatenate(x) for x in zip(*levels))


def _covered(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Which places lie in any of the ranges (ends included)."""
    return np.cumsum(np.bincount(first, minlength=size + 1) - np.bincount(last + 1, minlength=size + 1))[:size] > 0


def _known(column: pa.Array, piece: Piece) -> np.ndarray:
    """Keys known to repeat in the corpus, of all texts of a piece."""
    rows = column.slice(piece.first, piece.bounds.size - 1)
    return np.unique(np.frombuffer(b"".join(rows.flatten().to_pylist()), _U))


def _is_in(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not known.size:
        return np.zeros(keys.size, bool)
    return known[np.minimum(np.searchsorted(known, keys), known.size - 1)] == keys


def _collected(shared: DataFrame, key: str, known: str) -> DataFrame:
    return shared.groupBy(column("id").alias(key)).agg(F.collect_list("keys").alias(known))


def drop_repeated_passages(docs: DataFrame, width: int = 35, text_col: str = "text") -> DataFrame:
    """Drop every word covered by a window of ``width`` words that also starts elsewhere.

    Windows are judged on the input: both (all) copies of a passage go. Words are separated by
    spaces and control characters tab to carriage return. Returns the input's columns with the
    text replaced by the kept words joined by single spaces, plus ``n_words`` and ``n_removed``
    (input columns of those names are replaced). A null text reads as empty; repeated rows are
    copies of each other; texts under ``width`` words stay as they are but for white space.
    """
    bits = fragment_bits(docs.sparkSession, 4, text_bytes(docs, text_col))
    texts = docs.select(row_key(docs).alias("id"), column(text_col).alias("text"))

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(bits)
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for piece in pieces(batch.column("text")):
                words = split_words(piece)
                symbol, first, _ = window_symbols(words.name, words.text, width)
                order = np.argsort(first)
                yield from packer.add(ids[piece.first + words.text[first[order]]], symbol[order])
        yield packer.flush()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are removed by these keys alone, so they are sent whole.
        packer = Packer(bits, whole=True)
        for batch in batches:
            ids, known = batch.column(key).to_numpy(), batch.column(known_col)
            for piece in pieces(batch.column(text_col)):
                words = split_words(piece)
                symbol, first, last = window_symbols(words.name, words.text, width)
                again = _is_in(as_sent(symbol, bits), _known(known, piece))
                start = np.flatnonzero(_covered(first[again], last[again], words.name.size))
                yield from packer.add(ids[piece.first + words.text[start]], word_windows(words.name, width)[start])
        yield packer.flush()

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, counts, gone = [], [], []
            for piece in pieces(batch.column(text_col)):
                words, known = split_words(piece), _known(batch.column(known_col), piece)
                whole = words.text[: max(words.name.size - width + 1, 0)] == words.text[width - 1 :]
                start = np.flatnonzero(whole & _is_in(word_windows(words.name, width), known))
                dropped = _covered(start, start + width - 1, words.name.size)
                cuts, raw = text_ranges(words.text, piece.bounds.size - 1), piece.data.tobytes()
                for a, b in zip(cuts, cuts[1:]):
                    kept = np.flatnonzero(~dropped[a:b]) + a
                    spans = zip(words.start[kept].tolist(), words.end[kept].tolist())
                    out.append(b" ".join([raw[s:e] for s, e in spans]).decode())
                    counts.append(b - a)
                    gone.append(b - a - kept.size)
            columns = [pa.array(out, pa.string()) if c == text_col else batch.column(c) for c in keep]
            columns += [pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "n_words", "n_removed"])

    keep = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    key = unused_name(docs, "row_key")
    known_col = unused_name(docs, "known")
    rows = docs.withColumn(key, row_key(docs))
    # Both joins take the same rows by the same key, so Spark moves the texts once.
    candidates = rows.join(_collected(shared_keys(texts.mapInArrow(symbols, PACKED), between_ids=False), key, known_col), key)
    repeated = _collected(shared_keys(candidates.mapInArrow(windows, PACKED), between_ids=False), key, known_col)
    counts = [F.lit(0).cast("long").alias(c) for c in ("n_words", "n_removed")]
    return rows.join(repeated, key, "left").mapInArrow(cleaned, docs.select(*map(column, keep), *counts).schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps once passages of 35 words found elsewhere are cut."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
