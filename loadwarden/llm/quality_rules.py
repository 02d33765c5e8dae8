"""Quality rules for documents, with limits that follow each language and source.

Everything is a column expression or an aggregate. Repeated three-word windows are found inside
the row, by sorting a document's window hashes with their places. Limits come from quantile
sketches that merge across tasks, so a dominant source costs no more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.corpus import column, read_corpus, unused_name
from loadwarden.session import checkpoint

SPACES = r"[\x20\x09-\x0D]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Figures of a document that are judged, and the least spread (distance between quartiles) to
# assume for each, so that a very even source does not reject what is merely unusual in it.
RATIOS = {"word_length": 0.25, "symbols": 0.025, "dup_lines": 0.1, "repeated_words": 0.1}


def _ratios() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    parts = {"word_length": "word_chars", "symbols": "n_symbols", "dup_lines": "n_dup_lines", "repeated_words": "n_repeat_words"}
    # A document has at most as many lines with a word as it has words.
    return [(F.col(parts[name]) / (F.greatest("n_lines", F.lit(1)) if name == "dup_lines" else words)).alias(name) for name in RATIOS]


def measure_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input as column ``doc`` (a struct) with its measures; null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_lines``
    (with a word), ``n_dup_lines`` (equal to an earlier one), ``n_repeat_words`` (in three-word
    windows that the text has twice or more).
    """
    text = F.coalesce(column(text_col), F.lit(""))
    split = docs.select(
        F.struct(*map(column, docs.columns)).alias("doc"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
    )
    window = lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at"))
    windows = F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0)))
    ordered = split.withColumn("windows", F.sort_array(windows))
    same = lambda w, i: (w.hash == F.get("windows", i + 1).hash) | ((i > 0) & (w.hash == F.get("windows", F.greatest(i - 1, F.lit(0))).hash))
    again = F.sort_array(F.transform(F.filter("windows", same), lambda w: w["at"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
    step = lambda s, at: F.struct(at.alias("last"), (s.words + F.least(F.lit(3), at - s["last"])).alias("words"))
    return ordered.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(again, start, step, lambda s: s.words).cast("long").alias("n_repeat_words"),
    )


def fails_base_rules() -> Column:
    """Too short to judge (under 50 words), or more than half of its words repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def adaptive_limits(measured: DataFrame, by: tuple[str, ...], spread: float = 4.0) -> DataFrame:
    """For each group (columns ``by`` of ``doc``) the range in which each figure is accepted.

    From ``spread`` quartile distances under the lower quartile to as far above the upper one,
    over the documents that pass the base rules.
    """
    figures = measured.where(~fails_base_rules()).select(*(F.col("doc")[c].alias(f"by_{i}") for i, c in enumerate(by)), *_ratios())
    quartiles = [F.percentile_approx(c, [0.25, 0.75], 1000).alias(c) for c in RATIOS]
    limits = []
    for name, least in RATIOS.items():
        low, high = F.get(name, F.lit(0)), F.get(name, F.lit(1))
        reach = spread * F.greatest(high - low, F.lit(least))
        limits.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(name))
    return figures.groupBy(*(f"by_{i}" for i in range(len(by)))).agg(*quartiles).select(*(f"by_{i}" for i in range(len(by))), F.struct(*limits).alias("limits"))


def judge(measured: DataFrame, limits: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``. Groups match null with null."""
    same = F.lit(True)
    for i, c in enumerate(by):
        same = same & F.col("doc")[c].eqNullSafe(F.col(f"by_{i}"))
    within = F.lit(True)
    for ratio, name in zip(_ratios(), RATIOS):
        within = within & ratio.between(F.col("limits")[name].low, F.col("limits")[name].high)
    joined = measured.join(limits, same, "left").withColumn("base_failed", fails_base_rules())
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True))).select(*measured.columns, "base_failed", "kept")


def drop_low_quality(docs: DataFrame, text_col: str = "text", by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The input without documents that fail the base rules or their group's limits."""
    # Written once, since a filter on the verdict would otherwise repeat the measures inside itself;
    # without the texts, which are found again by a key of all that the verdict depends on.
    key = unused_name(docs, "verdict_key")
    keyed = docs.withColumn(key, F.xxhash64(*[part for c in (text_col, *by) for part in (column(c), column(c).isNull())]))
    kept_fields = F.struct(*[F.col("doc")[c].alias(c) for c in (key, *by)])
    measured = checkpoint(measure_quality(keyed, text_col).withColumn("doc", kept_fields))
    limits = checkpoint(adaptive_limits(measured, by))
    failed = judge(measured, limits, by).where("not kept").select(F.col("doc")[key].alias(key)).distinct()
    return keyed.join(failed, key, "left_anti").select(*map(column, docs.columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, and whether the rules keep it."""
    measured = measure_quality(read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang", "source"))
    measured = checkpoint(measured.withColumn("doc", F.col("doc").dropFields("text")))
    judged = judge(measured, checkpoint(adaptive_limits(measured, ("lang", "source"))), ("lang", "source"))
    return judged.select("doc.doc_id", *MEASURES, "base_failed", "kept")
