"""Find documents whose word n-grams largely agree (Jaccard similarity), without losing a link.

The global order of n-grams is cut into fragments. Each fragment sees all documents' n-grams
in its range and returns, per document, those it shares with another text. The sum over
fragments bounds what a document can have in common with any other, and most documents are
out by that. For the rest, the rarest n-grams of each text name possible partners, and
overlaps are counted in fragments again and summed for each pair.

Texts with equal n-gram sets are one class throughout. In a large group of near copies, each
is first compared with the most typical one; only texts which that leaves in different
components, and which can still reach the threshold, are compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.components import connected_components
from loadwarden.llm.corpus import column, read_corpus, row_key, unused_name
from loadwarden.llm.fragments import PACKED, Packer, fragment_bits, shared_keys, text_bytes
from loadwarden.llm.wordhash import WORDS_FOLDED, Piece, mix, pieces, split_words, text_ranges, word_windows
from loadwarden.session import checkpoint

PARTS = 4
_U = np.uint64


def ngram_sets(piece: Piece, width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct n-grams; a shorter text is one n-gram as a whole."""
    words = split_words(piece, WORDS_FOLDED)
    hashes, cuts = word_windows(words.name, width), text_ranges(words.text, piece.bounds.size - 1).tolist()
    for a, b in zip(cuts, cuts[1:]):
        if b - a >= width:
            own = np.sort(hashes[a : b - width + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            yield word_windows(words.name[a:b], b - a) if b > a else hashes[:0]


def _signature(own: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(mix(own).sum(dtype=_U, keepdims=True) + _U(own.size)).view(np.int64)[0]) if own.size else 0


def _parity(keys: np.ndarray) -> np.ndarray:
    """256 parity bits of a set. Two sets differ in at least as many elements as bits."""
    return np.packbits(np.bincount(keys & 255, minlength=256) & 1 == 1).view(np.int64)


def ngram_classes(docs: DataFrame, text_col: str, width: int) -> DataFrame:
    """The input without its text, with ``n_shingles`` and ``class`` (equal for equal sets)."""
    rest = [c for c in docs.columns if c != text_col]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(own.size, _signature(own)) for piece in pieces(batch.column(text_col)) for own in ngram_sets(piece, width)]
            counts, classes = (pa.array([s[i] for s in sets], pa.int64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), counts, classes], names=[*rest, "n_shingles", "class"])

    zero = F.lit(0).cast("long")
    return docs.mapInArrow(classify, docs.select(*map(column, rest), zero.alias("n_shingles"), zero.alias("class")).schema)


def _candidates(texts: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """Classes that share enough n-grams with others to have a partner at all.

    ``keys`` are those n-grams, ``shared`` their number, ``rare`` the ones of which any partner
    must have one, ``common`` how widespread they are, ``parity`` a digest that tells sets apart.
    """
    bits = fragment_bits(texts.sparkSession, size=text_bytes(texts))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, seen = Packer(bits), set()
        for batch in batches:
            for piece in pieces(batch.column("text")):
                for own in ngram_sets(piece, width):
                    if own.size and (name := _signature(own)) not in seen:
                        seen.add(name)
                        for full in packer.add(np.full(own.size, name), own):
                            seen.clear()
                            yield full
        yield packer.flush()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, n, keys, spread in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "keys", "spread"))):
                own, wide = np.frombuffer(b"".join(keys), np.int64), np.frombuffer(b"".join(spread), np.uint32)
                least = -(-percent * n // 100)
                if own.size >= least:
                    order = np.lexsort((own, wide))
                    rows.append((name, n, own.size, float(wide.mean()), own, own[order[: own.size - least + 1]], _parity(own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.float64(), *[pa.list_(pa.int64())] * 3))],
                names=["id", "n", "shared", "common", "keys", "rare", "parity"],
            )

    found = shared_keys(texts.mapInArrow(pack, PACKED), between_ids=True)
    found = found.groupBy("id").agg(F.collect_list(F.struct("keys", "spread")).alias("s")).join(sizes, "id")
    return found.select("id", "n", "s.keys", "s.spread").mapInArrow(
        choose, "id long, n long, shared long, common double, keys array<long>, rare array<long>, parity array<long>"
    )


def _can_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets whose first common n-gram is this one could reach the threshold.

    What stands before it in the order is then in one of them only, which leaves ``room``.
    """
    c = F.col
    return (100 + percent) * F.least(c(f"{a}.room"), c(f"{b}.room")) >= percent * (c(f"{a}.n") + c(f"{b}.n"))


def _near_enough(a: str, b: str, percent: int) -> Column:
    """Whether two sets differ in few enough n-grams, as far as their parities and own n-grams tell."""
    c = F.col
    apart = c(f"{a}.alone") + c(f"{b}.alone")
    for i in range(4):
        apart = apart + F.bit_count(F.get(f"{a}.parity", F.lit(i)).bitwiseXOR(F.get(f"{b}.parity", F.lit(i))))
    return (100 + percent) * apart <= (100 - percent) * (c(f"{a}.n") + c(f"{b}.n"))


def _linked(pairs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the threshold: overlaps by fragment of the order, summed."""
    part = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.struct(p.alias("part"), F.filter("keys", lambda k: F.pmod(k, F.lit(PARTS)) == p).alias("keys")))
    parts = candidates.select("id", "n", F.inline(part))
    left = pairs.join(parts.toDF("a", "n_a", "part", "keys_a"), "a")
    both = left.join(parts.toDF("b", "n_b", "part", "keys_b"), ["b", "part"])
    overlap = F.sum(F.size(F.array_intersect("keys_a", "keys_b")))
    total = both.groupBy("a", "b").agg(overlap.alias("common"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    return total.where((100 + percent) * F.col("common") >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _class_roots(candidates: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``root`` of all classes with a link."""
    complete = (F.col("shared") / F.col("n")).alias("complete")
    postings = candidates.select("id", "n", "shared", complete, "common", F.posexplode("rare").alias("place", "key"))
    postings = postings.select("id", "n", "complete", "common", "key", (F.col("shared") - F.col("place")).alias("room"))
    # The most typical text has all its n-grams in others too, and the most widespread ones.
    typical = F.max_by(F.struct("id", "n", "room"), F.struct("complete", "common", "id"))
    hubs = postings.groupBy("key").agg(typical.alias("hub"), F.count("*").alias("many")).where("many > 1").select("key", "hub.*")
    first = postings.alias("x").join(hubs.alias("h"), "key").where("x.id != h.id").where(_can_link("x", "h", percent))
    links = checkpoint(_linked(first.select(F.col("x.id").alias("a"), F.col("h.id").alias("b")).distinct(), candidates, percent))
    roots = connected_components(links)

    placed = postings.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    groups = placed.groupBy("key").agg(F.min("n").alias("least_n"), F.count("*").alias("many")).where("many > 1")
    able = placed.join(groups, "key").where((100 + percent) * F.col("room") >= percent * (F.col("n") + F.col("least_n")))
    split = able.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("key")
    digests = candidates.select("id", (F.col("n") - F.col("shared")).alias("alone"), "parity")
    able = checkpoint(able.join(split, "key").select("key", "id", "n", "room", "root").join(digests, "id"))
    x, y = able.alias("x"), able.alias("y")
    apart = (F.col("x.id") < F.col("y.id")) & (F.col("x.root") != F.col("y.root"))
    more = x.join(y, (F.col("x.key") == F.col("y.key")) & apart & _can_link("x", "y", percent) & _near_enough("x", "y", percent))
    more = _linked(more.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), candidates, percent)
    more = checkpoint(more)
    return roots if more.isEmpty() else connected_components(links.union(more))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: all that links of ``percent`` % n-gram similarity connect.

    Words are compared without regard to the case of A to Z. Returns, for each input row, the id,
    ``n_shingles`` (distinct n-grams) and ``component_id``, the smallest id in the group. Texts
    with no words (null included) are alone; repeated rows are in one group.
    """
    rows = docs.select(column(id_col).alias("doc"), column(text_col).alias("text"))
    return _grouped(rows, width, percent).select(F.col("doc").alias(id_col), "n_shingles", F.col("first.doc").alias("component_id"))


def _grouped(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (other columns than ``text``) with ``n_shingles`` and ``first``, the smallest row of the group."""
    own = F.struct(*[c for c in rows.columns if c != "text"])
    classes = checkpoint(ngram_classes(rows, "text", width))
    sizes = classes.where("n_shingles > 0").groupBy(F.col("class").alias("id")).agg(F.first("n_shingles").alias("n"), F.min(own).alias("first"))
    candidates = checkpoint(_candidates(rows.select("text"), sizes.select("id", "n"), width, percent))
    roots = sizes.join(_class_roots(candidates, percent), "id", "left").withColumn("root", F.coalesce("root", "id"))
    firsts = roots.groupBy("root").agg(F.min("first").alias("first"))
    groups = roots.select("id", "root").join(firsts, "root").select(F.col("id").alias("class"), "first")
    alone = classes.where("n_shingles = 0").select("*", own.alias("first"))
    return classes.where("n_shingles > 0").join(groups, "class").select(*classes.columns, "first").unionByName(alone)


def keep_one_of_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The input with only the first document (by id) of each near-duplicate group.

    Documents with no words all stay.
    """
    key = unused_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key(docs))
    rows = keyed.select(column(id_col).alias("doc"), column(key).alias("row"), column(text_col).alias("text"))
    groups = _grouped(rows, width, percent)
    kept = groups.groupBy(F.col("first.row").alias(key)).agg((F.max("n_shingles") > 0).alias("worded"))
    found = keyed.join(kept, key)
    once = found.where("worded").dropDuplicates([key]).unionByName(found.where("not worded"))
    return once.select(*map(column, docs.columns))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents say nearly the same: groups by links of 80 % of five-word shingles."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
