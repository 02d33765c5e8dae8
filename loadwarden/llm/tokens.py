"""Token ids of texts, and exact totals of a corpus for every context limit."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwarden.llm.corpus import column, read_corpus
from loadwarden.session import checkpoint

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}
# How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def encode(path: str, text: str | None) -> np.ndarray:
    """Ids of a text (none for null), 32 bits each."""
    return encoding(path).encode_to_numpy(text or "", allowed_special="all")


def length_histogram(docs: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """How many documents encode to each number of tokens (null: 0): ``length``, ``documents``."""
    path = vocabulary_path(tokenizer_dir)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"length": pa.array((encode(path, t.as_py()).size for t in batch.column(0)), pa.int64())})

    return docs.select(column(text_col)).mapInArrow(lengths, "length long").groupBy("length").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame, block: int = 1024) -> DataFrame:
    """Suffix sums of a length histogram: one row for each length, read as a context limit.

    ``documents_over`` and ``tokens_over``: documents longer than the limit, and their tokens.
    ``truncated_tokens``: all tokens if each document is cut at the limit. ``share_within``: the
    part of all documents that fit, so the first row to reach q holds the q-quantile of length.
    ``total_tokens``: the whole corpus. Sums run inside blocks of lengths and then over the blocks.
    """
    own = checkpoint(histogram).withColumn("block", F.floor(F.col("length") / block)).withColumn("tokens", F.col("length") * F.col("documents"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = own.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block",
        *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "dt"),
        *(F.sum(c).over(everything).alias(f"{c}_all") for c in "dt"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    over = lambda c, rest: F.coalesce(F.sum(c).over(longer), F.lit(0)) + F.col(rest)
    sums = own.join(blocks, "block").select(
        "length", "documents", over("documents", "d_above").alias("documents_over"), over("tokens", "t_above").alias("tokens_over"), "d_all", "t_all"
    )
    return sums.select(
        "length",
        "documents",
        "documents_over",
        "tokens_over",
        (F.col("t_all") - F.col("tokens_over") + F.col("length") * F.col("documents_over")).alias("truncated_tokens"),
        (1 - F.col("documents_over") / F.col("d_all")).alias("share_within"),
        F.col("t_all").alias("total_tokens"),
    )


def corpus_context_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the corpus holds, and keeps, at every context limit."""
    return context_totals(length_histogram(read_corpus(spark, data_dir, "documents", "text")))
