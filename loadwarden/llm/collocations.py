"""Find phrases whose words stand together far more often than chance would have it.

Counts are kept as sorted streams. In prefix order every phrase comes after all phrases that it starts
with, in suffix order after all that it ends with, so one pass over each stream gives the counts of all
left and right parts, and a merge of both streams gives every way to cut a phrase. The streams are dealt
out by range, and what a range needs from the ones before it is carried over, so no word is a hot key.

Phrases are counted by 64-bit hashes. A phrase cannot be more frequent than its parts, so words, pairs and
triples are counted first and mark a bit set of fixed size, which leaves out longer phrases that cannot matter.
Only frequent phrases get their text, and hardly any from more than a few places: common ones stand in any
small share of the documents, so the texts of rarer ones only are looked for in larger shares, at last in all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwarden.llm.corpus import column, read_corpus
from loadwarden.llm.wordhash import Piece, Words, mix, pieces, split_words, word_windows
from loadwarden.session import checkpoint, checkpoint_counting

_U = np.uint64
_STOPS = b".,;:!?\n\x0b\x0c\r"
# Between words stand spaces, tabs and what ends a piece; other bytes are hashed, A-Z as a-z.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_TABLE = bytes(0 if b in b" \t" + _STOPS else _LOWER[b] or 0xFF for b in range(256))
_STOP = np.isin(np.arange(256), list(_STOPS))
_FILTER_BITS = 27
_MARKED = 3
_PIECE_BYTES = 3 << 20
_HELD = 1 << 18
# One document in so many gives the texts of phrases, then one in fewer, at last every one.
_SHARES = (512, 64, 8, 1)


def _seeds(langs: pa.Array) -> np.ndarray:
    codes = pc.fill_null(langs, "und").dictionary_encode()
    codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    names = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in codes.dictionary.to_pylist()]
    return np.array(names, _U)[codes.indices.to_numpy(zero_copy_only=False)] if len(codes) else np.zeros(0, _U)


def _scan(piece: Piece, seeds: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a piece, with names that differ by language, and whether each follows the one before
    it directly, without a stop or another text between."""
    words = split_words(piece, _TABLE)
    stops = np.cumsum(_STOP[piece.data], dtype=np.int32)
    follows = np.zeros(words.start.size, bool)
    follows[1:] = (stops[words.start[1:] - 1] == stops[words.end[:-1] - 1]) & (words.text[1:] == words.text[:-1])
    return words, mix(words.name ^ seeds[piece.first + words.text]), follows


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> _U(64 - _FILTER_BITS)
    return (bits[(at >> _U(6)).astype(np.int64)] >> (at & _U(63)) & _U(1)).astype(bool)


def _runs(name: np.ndarray, follows: np.ndarray, marks: np.ndarray, marked: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: the hash of the run of words from each place, and whether it may be frequent.

    A run may be if both runs a word shorter may be and, up to ``marked`` words, if its own hash is in ``marks``.
    """
    able = np.ones(name.size, bool)
    for width in range(1, longest + 1):
        if width > 1:
            able = able[:-1] & able[1:]
        if width == 2:
            able &= follows[1:]
        keys = word_windows(name, width)
        if width <= marked:
            able &= _marked(marks, keys)
        yield width, able, keys


def _mark(keys: DataFrame, marks: np.ndarray) -> None:
    """Add the hashes of the column ``key`` to ``marks``.

    The bit set has a fixed size (16 MB) and comes to the driver by its words of 64 bits.
    """
    at = F.shiftrightunsigned("key", 64 - _FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - _FILTER_BITS}) & 63 as int))")
    found = keys.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(bit).alias("mark")).toArrow()
    marks[found["word"].to_numpy()] |= found["mark"].to_numpy().view(_U)


def _count_frequent(texts: DataFrame, least: int, marks: np.ndarray, width: int, longest: int) -> DataFrame:
    """Hashes of all runs of ``width`` to ``longest`` words that occur ``least`` times or more: ``key`` and ``a``.

    ``marks`` has those of the shorter runs.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = _seeds(batch.column(1))
            for piece in pieces(batch.column(0), _PIECE_BYTES):
                _, name, follows = _scan(piece, seeds)
                for size, able, keys in _runs(name, follows, shared.value, width - 1, longest):
                    if size >= width:
                        keys, n = np.unique(keys[able], return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], names=["key", "n"])

    counts = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    counts = checkpoint(counts)
    shared.destroy()
    return counts


def _word_totals(texts: DataFrame) -> DataFrame:
    """All words of each ``lang`` as ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.bincount(split_words(piece, _TABLE).text, minlength=piece.bounds.size - 1) for piece in pieces(batch.column(0), _PIECE_BYTES)]
            n = np.concatenate([np.zeros(0, np.int64), *words])
            sums = pa.table({"lang": pc.fill_null(batch.column(1), "und"), "n": pa.array(n)}).group_by("lang").aggregate([("n", "sum")])
            yield from sums.select(["lang", "n_sum"]).rename_columns(["lang", "n"]).to_batches()

    return texts.mapInArrow(count, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def _texts_of(texts: DataFrame, wanted: np.ndarray, longest: int) -> DataFrame:
    """``key``, ``lang``, ``phrase`` and ``size`` (words) of the runs whose hashes are in ``wanted``; some come several times."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            seeds, langs = _seeds(batch.column(1)), pc.fill_null(batch.column(1), "und")
            for piece in pieces(batch.column(0), _PIECE_BYTES):
                found, name, follows = _scan(piece, seeds)
                lower = piece.data.tobytes().translate(_LOWER)
                rows: list[tuple[int, str, str, int]] = []
                for width, able, keys in _runs(name, follows, shared.value, 0, longest):
                    at = np.flatnonzero(able & _marked(shared.value, keys))
                    own, one = np.unique(keys[at].view(np.int64), return_index=True)
                    for key, i in zip(own.tolist(), at[one].tolist()):
                        if key not in seen:
                            seen.add(key)
                            words = [lower[found.start[j] : found.end[j]] for j in range(i, i + width)]
                            rows.append((key, langs[piece.first + int(found.text[i])].as_py(), b" ".join(words).decode(), width))
                if len(seen) > _HELD:
                    seen.clear()
                columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string(), pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "lang", "phrase", "size"])

    return texts.mapInArrow(name_runs, "key long, lang string, phrase string, size int")


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases up to ``longest`` words that occur ``least`` times: ``lang``,
    ``phrase``, ``size`` (words) and ``a``; and all words of each ``lang`` as ``n``.

    Phrases lie within pieces between stops; overlapping occurrences count each. Texts are scanned
    whole, a few megabytes at a time; null texts are empty and a null language is ``und``.
    """
    texts = docs.select(column(text_col).cast("string").alias("text"), column(lang_col).cast("string").alias("lang"))
    marks, counts = np.zeros(1 << (_FILTER_BITS - 6), _U), []
    for width in range(1, min(_MARKED, longest) + 1):
        counts.append(_count_frequent(texts, least, marks, width, width))
        _mark(counts[-1], marks)
    if longest > _MARKED:
        counts.append(_count_frequent(texts, least, marks, _MARKED + 1, longest))
        _mark(counts[-1], marks)
    left, named = reduce(DataFrame.union, counts), []
    # Each share of the documents names what the smaller ones before it did not hold.
    for share in _SHARES:
        some = texts.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
        named.append(checkpoint(left.join(_texts_of(some, marks, longest).dropDuplicates(["key"]), "key")))
        if share > 1:
            left, n_left = checkpoint_counting(left.join(named[-1].select("key"), "key", "left_anti"), F.lit(True))
            if not n_left:
                break
            marks = np.zeros_like(marks)
            _mark(left, marks)
    return reduce(DataFrame.union, named).select("lang", "phrase", "size", "a"), checkpoint(_word_totals(texts))


def _parts(counts: DataFrame, backwards: bool, longest: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``a``, with ``parts``: the counts of its first (or last) 1, 2, ... words."""
    words = F.split("phrase", " ")
    order = ["lang", "words"]
    stream = counts.withColumn("words", F.reverse(words) if backwards else words).repartitionByRange(*order).sortWithinPartitions(*order)
    stream = checkpoint(stream.withColumn("block", F.spark_partition_id()))
    so_far = Window.partitionBy("block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = range(1, longest)
    of_size = lambda k: F.when(F.col("size") == k, F.col("a"))
    ends = stream.groupBy("block").agg(*[F.max_by("a", F.when(F.col("size") == k, F.struct(*order))).alias(f"end_{k}") for k in sizes])
    carried = ends.select("block", *[F.last(f"end_{k}", True).over(earlier).alias(f"carried_{k}") for k in sizes])
    here = stream.select("*", *[F.last(of_size(k), True).over(so_far).alias(f"here_{k}") for k in sizes])
    parts = F.array(*[F.coalesce(f"here_{k}", f"carried_{k}") for k in sizes])
    return here.join(F.broadcast(carried), "block").select("lang", "phrase", "size", "a", parts.alias("parts"))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts predict.

    A phrase of ``a`` occurrences is cut where floor(1000 * a * n / (l * r)) is least, with ``l`` and ``r``
    the occurrences of the two parts and ``n`` all words of the language; this is its ``score``. A phrase
    that never occurs outside one longer phrase is left out. Ties go by ``a``, then by the phrase.
    Repeated rows count each; a table without phrases gives no rows.
    """
    counts, totals = phrase_counts(docs, text_col, lang_col, least, longest)
    left = _parts(counts, False, longest).withColumnRenamed("parts", "firsts").where("size > 1")
    right = _parts(counts, True, longest).select("lang", "phrase", F.col("parts").alias("lasts"))
    both = checkpoint(left.join(right.hint("merge"), ["lang", "phrase"]))
    # A longer phrase is never more frequent than one a word shorter, so direct extensions tell all.
    words, size = F.split("phrase", " "), F.col("size")
    shorter = lambda start: F.array_join(F.slice(words, start, size - 1), " ")
    within = F.array_compact(F.array(
        F.when(F.get("firsts", size - 2) == F.col("a"), shorter(1)), F.when(F.get("lasts", size - 2) == F.col("a"), shorter(2))
    ))
    absorbed = both.select("lang", F.explode(within).alias("phrase")).distinct()
    own = both.join(absorbed.hint("merge"), ["lang", "phrase"], "left_anti").join(totals, "lang")
    cuts = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(k.alias("k"), F.get("firsts", k - 1).alias("l"), F.get("lasts", size - k - 1).alias("r")))
    exact = own.select("lang", "phrase", "a", "n", F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "n", "cut.*")
    exact = exact.withColumn("score", F.expr("(cast(a as decimal(19,0)) * 1000 * n) div (cast(l as decimal(19,0)) * r)"))
    best = exact.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in the corpus."""
    return collocations(read_corpus(spark, data_dir, "documents", "text", "lang"))
