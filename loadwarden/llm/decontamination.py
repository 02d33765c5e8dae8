"""Find documents that hold benchmark items, whole, in parts or in another order.

A document and an item that share a run of words are compared by greedy string tiling: the
longest common runs are marked first, no word twice, and the item counts as leaked when the
marked words cover enough of it. Only the item's words count, so a long document hides nothing.

Benchmarks go to the tasks in blocks of bounded size, each compared with all documents where
they lie; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.corpus import column, read_corpus
from loadwarden.llm.wordhash import Piece, pieces, split_words, text_ranges, word_windows

# Letters, digits and everything beyond ASCII; case and punctuation often change in a leak.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256))
BLOCK_BYTES = 16 << 20


def _all_free(free: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` words from each place are all free."""
    taken = np.append(0, np.cumsum(~free))
    return taken[length:] == taken[: taken.size - length] if free.size >= length else np.zeros(0, bool)


def _run_lengths(item: np.ndarray, doc: np.ndarray, free_item: np.ndarray, free_doc: np.ndarray, i: int, at: np.ndarray) -> np.ndarray:
    """How many free words from place ``i`` of the item stand at each place of the document too."""
    lengths, going = np.zeros(at.size, np.int64), np.arange(at.size)
    for n in range(item.size - i):
        going = going[at[going] + n < doc.size]
        place = at[going] + n
        going = going[free_doc[place] & (doc[place] == item[i + n])] if free_item[i + n] else going[:0]
        if not going.size:
            break
        lengths[going] += 1
    return lengths


def common_tiles(item: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (place in item, place in document, length), longest first.

    Window hashes (Karp-Rabin) find runs of at least a search length, which halves until ``least``.
    """
    tiles, free_item, free_doc = [], np.ones(item.size, bool), np.ones(doc.size, bool)
    length = max(least, item.size)
    while True:
        own, other = word_windows(item, length), word_windows(doc, length)
        open_doc = _all_free(free_doc, length)
        matches = []
        for i in np.flatnonzero(_all_free(free_item, length) & np.isin(own, other)).tolist():
            at = np.flatnonzero(open_doc & (other == own[i]))
            if i and free_item[i - 1]:
                # Inside a run that starts earlier.
                at = at[(at == 0) | ~free_doc[at - 1] | (doc[at - 1] != item[i - 1])]
            matches += zip(_run_lengths(item, doc, free_item, free_doc, i, at).tolist(), repeat(-i), (-at).tolist())
        marked = False
        for n, i, j in sorted(matches, reverse=True):
            if not free_item.any():
                return tiles
            if free_item[-i : n - i].all() and free_doc[-j : n - j].all():
                free_item[-i : n - i] = free_doc[-j : n - j] = False
                tiles.append((-i, -j, n))
                marked = True
        if marked:
            continue
        if length == least:
            return tiles
        length = max(least, length // 2)


class Items:
    """Items of one benchmark block with the hashes of their runs of ``least`` words."""

    def __init__(self, rows: list[tuple], least: int) -> None:
        self.ids = [r[0] for r in rows]
        self.words: list[np.ndarray] = []
        for piece in pieces(pa.array([r[1] for r in rows], pa.string())):
            words = split_words(piece, LETTERS)
            cuts = text_ranges(words.text, piece.bounds.size - 1)
            self.words += [words.name[a:b] for a, b in zip(cuts, cuts[1:])]
        seeds = [word_windows(w, least) for w in self.words]
        owner = np.repeat(np.arange(len(seeds)), [s.size for s in seeds])
        seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.least, self.seeds, self.owner = least, seeds[order], owner[order]

    def leaks(self, piece: Piece, coverage: float) -> Iterator[tuple[int, int, int, int]]:
        """Text of the piece, item, covered words and tiles, for each item that a text leaks."""
        words = split_words(piece, LETTERS)
        hashes = word_windows(words.name, self.least)
        if not (hashes.size and self.seeds.size):
            return
        at = np.minimum(np.searchsorted(self.seeds, hashes), self.seeds.size - 1)
        hits = np.flatnonzero((self.seeds[at] == hashes) & (words.text[: hashes.size] == words.text[self.least - 1 :]))
        pairs = set()
        for text, first, last in zip(words.text[hits].tolist(), at[hits].tolist(), np.searchsorted(self.seeds, hashes[hits], "right").tolist()):
            pairs.update((text, item) for item in self.owner[first:last].tolist())
        cuts = text_ranges(words.text, piece.bounds.size - 1)
        for text, item in sorted(pairs):
            tiles = common_tiles(self.words[item], words.name[cuts[text] : cuts[text + 1]], self.least)
            covered = sum(n for _, _, n in tiles)
            if covered >= coverage * self.words[item].size:
                yield text, item, covered, len(tiles)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, least: int) -> Iterator[Items]:
    items = benchmark.select(column(id_col).alias("id"), column(text_col).alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(total // BLOCK_BYTES) + 1
    for block in range(count):
        yield Items(items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).collect(), least)


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", least: int = 5, coverage: float = 0.5,
) -> DataFrame:
    """One row for each document and benchmark item it leaks.

    Columns: ``id_col``, ``item_id``, ``item_words``, ``covered_words``, ``tiles``. Runs of under
    ``least`` words do not count, so neither do items that short. Null texts leak nothing.
    """
    rows = docs.select(column(id_col).alias("doc"), column(text_col).alias("text"))
    item_type = benchmark.schema[item_id_col].dataType
    zero = F.lit(0).cast("long")
    schema = docs.select(column(id_col), F.lit(None).cast(item_type).alias("item_id"), *(zero.alias(c) for c in ("item_words", "covered_words", "tiles"))).schema

    def search(items: Items) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    (piece.first + text, items.ids[item], items.words[item].size, covered, tiles)
                    for piece in pieces(batch.column("text"))
                    for text, item, covered, tiles in items.leaks(piece, coverage)
                ]
                if found:
                    which, *rest = zip(*found)
                    yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(which)), *map(pa.array, rest)], names=schema.names)

        return rows.mapInArrow(scan, schema)

    found = None
    for items in _blocks(benchmark, item_id_col, item_text_col, least):
        found = search(items) if found is None else found.unionByName(search(items))
    return found


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text", least: int = 5, coverage: float = 0.5
) -> DataFrame:
    """The input without the documents that leak an item."""

    def clean(docs: DataFrame, items: Items) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for piece in pieces(batch.column(text_col)):
                    keep[[piece.first + leak[0] for leak in items.leaks(piece, coverage)]] = False
                yield batch.filter(pa.array(keep))

        return docs.mapInArrow(scan, docs.schema)

    for items in _blocks(benchmark, item_text_col, item_text_col, least):
        docs = clean(docs, items)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold half or more of a benchmark item."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return benchmark_leaks(docs, read_corpus(spark, data_dir, "benchmark", "item_id", "text"))
