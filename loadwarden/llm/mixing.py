"""Mix sources to target weights by systematic sampling.

All documents of a source are expected equally often, so the prefix sum of expected copies at a
document is its place in the source times that number. One random offset is added for each source, and
a document is taken once for every whole number that the sum crosses there. Documents stand in the order
of their size, so each size is taken in proportion and the words taken keep close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.functions.ordering import with_positions
from loadwarden.llm.corpus import column, read_corpus, row_key, unused_name
from loadwarden.session import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
_EXACT = "decimal(38,12)"


def word_count(text: Column) -> Column:
    """Number of words between spaces, tabs and line ends; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``size`` and ``weight`` with ``target``: its share of ``total`` times all sizes.

    No target passes ``most`` times the size of its source. What is over goes to the others by weight,
    again and again until none is above. Each round sums all sources and brings back three numbers.
    """
    sizes = checkpoint(sizes.withColumn("ceiling", F.col("size") * F.lit(float(most))))
    everything = float(sizes.agg(F.sum("size")).first()[0] or 0) * total
    level, full = 0.0, -1
    while True:
        over = F.col("ceiling") <= F.col("weight") * F.lit(level)
        used, weight, n = sizes.agg(F.sum(F.when(over, F.col("ceiling"))), F.sum(F.when(~over, F.col("weight"))), F.count_if(over)).first()
        if n == full or not weight:
            break
        level, full = (everything - (used or 0.0)) / weight, n
    return sizes.withColumn("target", F.least(F.col("ceiling"), F.col("weight") * F.lit(level))).drop("ceiling")


def with_copies(docs: DataFrame, source: str, size: str, targets: DataFrame, name: str = "copies", seed: int = 0) -> DataFrame:
    """Add how often each document is taken so that its source gives about its ``target``.

    ``targets`` has one row for each ``source`` with its ``size`` and ``target``. The offset follows from
    ``seed`` and the source alone, and equal rows are interchangeable, so a rerun takes the same.
    A null source is a source of its own. A source without a target, or without words, gives nothing.
    """
    place, own, first, rate = (unused_name(docs, c) for c in ("place", "source_key", "first_place", "rate"))
    placed = with_positions(docs, [column(source).asc_nulls_last(), column(size), row_key(docs), F.xxhash64(column(size))], place)
    firsts = placed.groupBy(column(source).alias(own)).agg(F.min(place).alias(first))
    each = F.try_divide("target", "size").cast("decimal(20,12)")
    wanted = targets.select(F.col("source").alias("wanted"), each.alias(rate))
    firsts = firsts.join(wanted, F.col(own).eqNullSafe(F.col("wanted")), "left").drop("wanted")
    rows = placed.join(firsts, column(source).eqNullSafe(F.col(own)), "left")
    offset = (F.pmod(F.xxhash64(F.coalesce(F.col(own), F.lit("")), F.col(own).isNull(), F.lit(seed)), F.lit(10**9)) / F.lit(10**9)).cast(_EXACT)
    before = (F.col(place) - F.col(first)).cast("decimal(17,0)")
    reached = lambda at: F.floor((at * F.col(rate)).cast(_EXACT) + offset)
    copies = reached((before + 1).cast("decimal(17,0)")) - reached(before)
    return rows.select(*map(column, docs.columns), F.coalesce(copies.cast("bigint"), F.lit(0)).alias(name))


def _weighted(sized: DataFrame, source: str, size: str, weights: tuple[float, ...]) -> DataFrame:
    sources = sized.groupBy(column(source).alias("source")).agg(F.sum(column(size)).alias("size"))
    ranked = with_positions(sources, [F.col("source").asc_nulls_last()], "rank")
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    return ranked.select("source", "size", turn.alias("weight"))


def mix_sources(
    docs: DataFrame, text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """The documents of the mix, repeated ones in as many rows, with the columns of the input.

    ``weights`` are given to the sources in the order of their names, null last, again from the first
    when they are used up. Sizes count words. Empty and null texts have no size and may or may not come
    along. An empty table gives an empty mix.
    """
    size, copies = unused_name(docs, "words_"), unused_name(docs, "copies_")
    sized = docs.withColumn(size, word_count(column(text_col)))
    targets = source_targets(_weighted(sized, source_col, size, weights), total, most)
    taken = with_copies(sized, source_col, size, targets, copies, seed).where(column(copies) > 0)
    repeated = taken.withColumn(copies, F.explode(F.sequence(F.lit(1).cast("bigint"), column(copies))))
    return repeated.select(*map(column, docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its size, what its source has and should give, and the words the mix takes of it."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "source", "text")
    sized = checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(_weighted(sized, "source", "size", (3, 1, 2)))
    taken = with_copies(sized, "source", "size", targets)
    about = targets.select(F.col("source").alias("name"), F.col("size").alias("source_size"), "target")
    joined = taken.join(about, F.col("source").eqNullSafe(F.col("name")), "left")
    return joined.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
