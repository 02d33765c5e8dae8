"""Align the tokens of two tokenizers over the same texts, and count which tokens stand for each other.

Both tokenizers cut the same bytes. A place where both end a token is a cut, and between two cuts lies a
group of tokens that cover the same bytes. All texts of a batch are merged in lockstep: a vector holds the
place reached in each text on both sides, every step moves whichever side is behind and gives the cuts
met, and finished texts leave the vector. Long texts take part in several stretches at once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.corpus import column, read_corpus
from loadwarden.llm.tokens import encoding, vocabulary_path
from loadwarden.session import checkpoint, checkpoint_counting

PIECES = "piece_bpe_32k.model"
_STRETCH = 4096
_BLOCK_CHARS = 4 << 20
_LINKS_AT_ONCE = 1 << 22
_BROADCAST_PAIRS = 1 << 20
_IDS = 1 << 16


class Side(NamedTuple):
    """Tokens of a block of texts: ids, where each ends (bytes from the start of the block), and how many each text has."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


@lru_cache(maxsize=2)
def _byte_vocabulary(path: str) -> np.ndarray:
    tokens = encoding(path)
    return np.array([len(tokens.decode_single_token_bytes(i)) for i in range(tokens.n_vocab)])


@lru_cache(maxsize=2)
def _piece_vocabulary(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = ((model.id_to_piece(i), model.is_byte(i)) for i in range(model.vocab_size()))
    tokens = [bytes([int(name[3:5], 16)]) if is_byte else name.replace("▁", " ").encode() for name, is_byte in names]
    return model, tokens, np.array(list(map(len, tokens)))


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the tokens of both sides that end at the same byte, in order.

    ``starts`` are the bytes where stretches begin, ascending, with the last byte at the end. Each
    stretch is merged on its own, all of them a step at a time.
    """
    a, b = np.searchsorted(a_ends, starts, "right"), np.searchsorted(b_ends, starts, "right")
    state = np.stack([a[:-1], b[:-1], a[1:], b[1:]])
    met_a, met_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while True:
        going = (state[0] < state[2]) & (state[1] < state[3])
        if not going.all():
            state = state[:, going]
        if not state.size:
            break
        at_a, at_b = a_ends[state[0]], b_ends[state[1]]
        cut = at_a == at_b
        met_a.append(state[0, cut])
        met_b.append(state[1, cut])
        state[0] += at_a <= at_b
        state[1] += at_b <= at_a
    a, b = np.concatenate(met_a), np.concatenate(met_b)
    order = np.argsort(a)
    return a[order], b[order]


def _encoded(texts: list[str | None], a_path: str, b_path: str) -> tuple[Side, Side]:
    """Tokens of both sides; a text that the second tokenizer does not keep byte for byte has none."""
    tokens, a_size = encoding(a_path), _byte_vocabulary(a_path)
    model, b_bytes, b_size = _piece_vocabulary(b_path)
    a_ids, b_ids = [], []
    for text, pieces in zip(texts, model.encode([t or "" for t in texts], num_threads=1)):
        whole = bool(text) and b"".join(map(b_bytes.__getitem__, pieces)) == b" " + text.encode()
        a_ids.append(tokens.encode_to_numpy(" " + text, allowed_special=set(), disallowed_special=()).astype(np.int64) if whole else np.zeros(0, np.int64))
        b_ids.append(np.array(pieces if whole else [], np.int64))
    sides = []
    for ids, size in ((a_ids, a_size), (b_ids, b_size)):
        joined = np.concatenate(ids)
        sides.append(Side(joined, np.cumsum(size[joined]), np.array(list(map(len, ids)))))
    return sides[0], sides[1]


def _links(a: Side, b: Side, a_at: np.ndarray, b_at: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text, and ``times << 32 | a << 16 | b``, of each pair of ids that share a group of that text.

    ``a_at`` and ``b_at`` are the bounds of the groups. Groups are spread out a block at a time, and
    one with very many links by its distinct ids.
    """
    a_n, b_n = np.diff(a_at), np.diff(b_at)
    keys, times = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    huge = a_n * b_n > _LINKS_AT_ONCE
    for g in np.flatnonzero(huge).tolist():
        own, own_n = np.unique(a.ids[a_at[g] : a_at[g + 1]], return_counts=True)
        other, other_n = np.unique(b.ids[b_at[g] : b_at[g + 1]], return_counts=True)
        keys.append(((text[g] << 32) + (own[:, None] << 16) + other).reshape(-1).astype(np.uint64))
        times.append((own_n[:, None] * other_n).reshape(-1))
    usual = np.flatnonzero(~huge)
    total = np.cumsum((a_n * b_n)[usual])
    for some in np.split(usual, np.searchsorted(total, np.arange(_LINKS_AT_ONCE, total[-1] if total.size else 0, _LINKS_AT_ONCE))):
        n = (a_n * b_n)[some]
        group = np.repeat(some, n)
        place = np.arange(group.size) - np.repeat(np.cumsum(n) - n, n)
        left, right = a.ids[a_at[group] + place // b_n[group]], b.ids[b_at[group] + place % b_n[group]]
        found = np.unique(((text[group] << 32) + (left << 16) + right).astype(np.uint64), return_counts=True)
        keys.append(found[0])
        times.append(found[1])
    keys, times = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: keys.size])
    summed = np.add.reduceat(times, first) if first.size else times
    keys = keys[first].astype(np.int64)
    return keys >> 32, (summed << 32) | (keys & 0xFFFFFFFF)


@lru_cache(maxsize=1)
def _numbers() -> list[bytes]:
    return [b"%d%c" % (i, mark) for mark in b",|;" for i in range(_IDS)]


def _written_groups(a: Side, b: Side, a_at: np.ndarray, b_at: np.ndarray) -> np.ndarray:
    """Places in ``_numbers`` that write all groups as ``a1,a2|b1;a3|b2,b3;``."""
    group_a, group_b = np.repeat(np.arange(a_at.size - 1), np.diff(a_at)), np.repeat(np.arange(b_at.size - 1), np.diff(b_at))
    out = np.zeros(a.ids.size + b.ids.size, np.int64)
    a_codes, b_codes = a.ids.copy(), b.ids.copy()
    a_codes[a_at[1:] - 1] += _IDS
    b_codes[b_at[1:] - 1] += 2 * _IDS
    out[np.arange(a.ids.size) + b_at[group_a]] = a_codes
    out[np.arange(b.ids.size) + a_at[group_b + 1]] = b_codes
    return out


def _aligned(texts: list[str | None], a_path: str, b_path: str, keep_groups: bool) -> dict[str, pa.Array]:
    a, b = _encoded(texts, a_path, b_path)
    last_a, last_b = np.cumsum(a.counts), np.cumsum(b.counts)
    # Each text starts where the one before it ends; long ones also start in between.
    ends = np.append(0, a.ends)[last_a]
    step = np.arange(_STRETCH, ends[-1] if ends.size else 0, _STRETCH)
    cut_a, cut_b = common_cuts(a.ends, b.ends, np.unique(np.concatenate([[0], ends, step])))
    a_at, b_at = np.append(0, cut_a + 1), np.append(0, cut_b + 1)
    text = np.searchsorted(last_a, cut_a, "right")
    owner, links = _links(a, b, a_at, b_at, text)
    codes, bounds = _written_groups(a, b, a_at, b_at), np.append(0, last_a + last_b).tolist()
    written = [b"".join(map(_numbers().__getitem__, codes[s:e].tolist()))[:-1] for s, e in zip(bounds, bounds[1:])]
    n_links = np.bincount(text, (np.diff(a_at) * np.diff(b_at)).astype(float), len(texts)).astype(np.int64)
    return {
        "n_a": pa.array(a.counts.astype(np.int64)),
        "n_b": pa.array(b.counts.astype(np.int64)),
        "n_groups": pa.array(np.bincount(text, minlength=len(texts)).astype(np.int64)),
        "n_links": pa.array(n_links),
        "groups_sha256": pa.array([hashlib.sha256(w).hexdigest() if w else "" for w in written], pa.string()),
        "groups": pa.array([w.decode() if keep_groups else None for w in written], pa.string()),
        "links": pa.LargeListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.array(links)).cast(pa.list_(pa.int64())),
    }


_RESULT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, links array<long>"


def align_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None, keep_groups: bool = False) -> DataFrame:
    """Each text's tokens by both tokenizers, cut into groups that cover the same bytes.

    ``groups`` (with ``keep_groups``) reads ``a1,a2|b1;a3|b2,b3``: ids of the first and second tokenizer
    in each group. ``links`` holds each pair of ids that share a group, as ``times << 32 | a << 16 | b``.
    Null and empty texts, and texts that the second tokenizer changes, have no tokens. Texts are taken
    whole, however long; repeated rows give repeated rows. ``id_col`` comes back as ``id``.
    """
    a_path = vocabulary_path(tokenizer_dir)
    b_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES)
    slim = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            size = np.cumsum([len(t or "") for t in texts])
            cuts = np.flatnonzero(np.diff(size // _BLOCK_CHARS)) + 1
            for some in np.split(np.arange(len(texts)), cuts):
                if some.size:
                    found = _aligned(texts[some[0] : some[-1] + 1], a_path, b_path, keep_groups)
                    yield pa.RecordBatch.from_pydict({"id": batch.column("id").slice(some[0], some.size), **found})

    return slim.mapInArrow(align, f"id {dict(slim.dtypes)['id']}, {_RESULT}")


def _pair_of(link: str) -> Column:
    return F.col(link).bitwiseAND(F.lit(0xFFFFFFFF)).alias("pair")


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """How many texts link each pair of ids: ``pair`` (``a << 16 | b``), ``a``, ``b`` and ``documents``."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy(_pair_of("link")).agg(F.count("*").alias("documents"))
    return counts.select("pair", F.shiftright("pair", 16).alias("a"), F.col("pair").bitwiseAND(F.lit(_IDS - 1)).alias("b"), "documents")


def link_support(aligned: DataFrame, row: str) -> DataFrame:
    """For each ``row``: ``n_best``, its links whose pair is the most frequent of its first id, and
    ``count_sum``, the texts that share its links, over all links.

    The most frequent pairs, a million at most, are broadcast. They make up nearly all links, and none
    of the others is a hot key; those are joined by a shuffle.
    """
    counts, n = checkpoint_counting(linked_pairs(aligned), F.lit(True))
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    judged = counts.join(F.broadcast(highest), "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    links = aligned.select(row, F.explode("links").alias("link")).select(row, _pair_of("link"), F.shiftright("link", 32).alias("times"))
    rare = 0
    if n > _BROADCAST_PAIRS:
        rare = counts.agg(F.percentile_approx("documents", 1 - _BROADCAST_PAIRS / n, 100_000)).first()[0]
    often = F.broadcast(judged.where(F.col("documents") > rare))
    found = links.join(often, "pair")
    if rare:
        found = found.unionByName(links.join(often.select("pair"), "pair", "left_anti").join(judged.where(F.col("documents") <= rare), "pair"))
    times = F.col("times")
    return found.groupBy(row).agg(F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"), F.sum(times * F.col("documents")).alias("count_sum"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its tokens by both tokenizers, their groups and how usual its links are."""
    aligned = align_texts(read_corpus(spark, data_dir, "documents", "doc_id", "text")).drop("groups")
    aligned = checkpoint(aligned.withColumn("row", F.monotonically_increasing_id()))
    found = aligned.drop("links").join(link_support(aligned, "row"), "row", "left")
    zero = F.lit(0).cast("bigint")
    return found.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )
