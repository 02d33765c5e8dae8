"""Find lines that repeat across documents, exactly or with a few characters or words changed.

Two lines are near within a fixed number of changed characters. Lines of ten words and more are
also near within a number of changed words that grows with the line: one, and one more for each
20 words. Both searches cut a line into one segment more than the changes allowed, so a near line
holds one segment unchanged, close to its old place. Lines send hashes of their own segments and
of the places where a line of a near length could have one; equal hashes make candidates. A parity
of the line's character runs or words, which each change alters by few bits, thins them where they
meet. A banded bit-parallel edit distance decides.

Lines come in the order of their hashes, and one is dropped for an earlier near one that stays.
In a large family of near lines, pairs would grow with its square. So each line is first compared
with its earliest candidate only; if that one has no earlier candidate itself, it stays, and what
is near it goes. All pairs are formed between the lines that are left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from operator import ne
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.corpus import column, read_corpus, row_key, unused_name
from loadwarden.llm.fragments import PACKED, Packer, fragment_bits, text_bytes, unpack_by_parts
from loadwarden.llm.wordhash import Piece, mix, pieces, powers, split_words
from loadwarden.session import checkpoint, checkpoint_counting

_U = np.uint64
_BASE = 0xA24BAED4963EE407
_INVERSE = pow(_BASE, -1, 1 << 64)
_LAST_PAIRS = 1 << 14
# Families are thinned again while more than one line in so many goes.
_FEW_GONE = 8
# Lines of fewer words are compared by characters only.
_FEWEST_WORDS = 10
_WORDS_A_CHANGE = 20
# From this limit on all segments have the same width.
_LAST_CLASS = 9
_PARITY_BITS = 48
_MOST_WORDS = (1 << 16) - 1
# Low bits of a key: a line's own segment, a place to look for another's, and a segment of words.
_OWN, _PROBE, _BY_WORDS = 1, 2, 4
# Above this number of lines, a segment's lines are told apart by parts of their parity first.
_CROWD = 64
# What a task holds: keys of a range that are compared at a time, keys and bytes of text that are
# packed at a time, and lines it remembers so as not to send them again.
_AT_ONCE = 1 << 18
_BLOCK_KEYS = 1 << 18
_PIECE_BYTES = 1 << 19
_MOST_SEEN = 1 << 17


class Lines(NamedTuple):
    """Lines of a piece: text and number in it, characters from start to end, words from first to last, and the hash."""

    text: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray
    name: np.ndarray
    letters: np.ndarray
    words: np.ndarray


def running_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(values.size + 1, _U)
    np.cumsum(values * powers(_BASE, values.size), out=sums[1:])
    return sums


def part(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values from start to end, wherever they stand."""
    return (sums[end] - sums[start]) * powers(_INVERSE, sums.size)[start]


def split_lines(piece: Piece) -> tuple[Lines, np.ndarray]:
    """Lines of a piece, and the running sums of its characters."""
    letters = np.frombuffer(piece.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    place = np.concatenate([[0], np.cumsum((piece.data & 0xC0) != 0x80)])
    bounds = place[piece.bounds]
    breaks = np.flatnonzero(letters == 10)
    own = np.searchsorted(bounds, breaks, "right") - 1
    start = np.concatenate([bounds[:-1], breaks + 1])
    end = np.concatenate([bounds[1:], breaks])
    text = np.concatenate([np.arange(bounds.size - 1), own])
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    # Each line ends at the next break of its text, the last one where the text ends.
    last = np.append(text[1:] != text[:-1], True)
    end = np.where(last, bounds[text + 1], np.append(start[1:], 0) - 1)
    number = np.arange(text.size) - np.searchsorted(text, text)
    words = split_words(piece)
    begins = place[words.start]
    sums = running_sums(letters.astype(_U) + _U(1))
    name = mix(part(sums, start, end) + mix((end - start).astype(_U)))
    return Lines(text, number, start, end, np.searchsorted(begins, start), np.searchsorted(begins, end), name, letters, words.name), sums


def parities(lines: Lines, chosen: np.ndarray) -> np.ndarray:
    """64 parity bits of the three-character runs of each chosen line (three characters or more)."""
    x = lines.letters.astype(np.uint32)
    runs = np.zeros(x.size + 1, _U)
    if x.size > 2:
        mixed = (x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA77) ^ x[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        runs[:-3] = _U(1) << (mixed >> np.uint32(26)).astype(_U)
    ends = np.stack([lines.start[chosen], lines.end[chosen] - 2], axis=1).reshape(-1)
    return np.bitwise_xor.reduceat(runs, ends)[::2] if chosen.size else np.zeros(0, _U)


def segment_keys(lines: Lines, sums: np.ndarray, chosen: np.ndarray, edits: int) -> np.ndarray:
    """Keys of the segments of characters, a row for each chosen line."""
    start, size = lines.start[chosen], lines.end[chosen] - lines.start[chosen]
    keys = []
    for less in range(edits + 1):
        other = size - less
        for i in range(edits + 1):
            # Even segments of the other line; the last ones take the remainder.
            short, extra = other // (edits + 1), other % (edits + 1)
            longer = np.maximum(i - (edits + 1 - extra), 0)
            at, width = i * short + longer, short + (i >= edits + 1 - extra)
            for shift in range(max(-i, less - (edits - i)), min(i, less + (edits - i)) + 1):
                begin = start + at + shift
                key = mix(part(sums, begin, begin + width) + mix(other.astype(_U) * _U(edits + 1) + _U(i)))
                keys.append(key & ~_U(7) | _U(_OWN | _PROBE if less == 0 == shift else _PROBE))
    return np.stack(keys, axis=1)


def word_limit(words):
    """Changed words allowed between lines of which the longer has so many."""
    return 1 + words // _WORDS_A_CHANGE


def word_keys(lines: Lines, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``chosen`` and keys of the segments of words; lines of a limit share one width.

    The longer line of a pair counts segments from its start. If the segments before an unchanged
    one have as many changes as there are of them, and one such always exists within the limit,
    the shorter line has it moved by no more words than that. Towards its end it is moved by no more
    words than changes are left behind the segment.
    """
    sums, size = running_sums(lines.words), lines.last[chosen] - lines.first[chosen]
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, _U)]
    for limit in range(1, _LAST_CLASS + 1):
        fewest = max(_FEWEST_WORDS, _WORDS_A_CHANGE * (limit - 1))
        width = fewest // (limit + 1)
        able = size >= max(_FEWEST_WORDS, fewest - limit)
        if limit < _LAST_CLASS:
            able &= size < _WORDS_A_CHANGE * limit
            places = np.unique(np.concatenate([np.arange(i * width - i, i * width + min(i, limit - i) + 1) for i in range(limit + 1)]))
            which = np.flatnonzero(able)
            own, at = np.repeat(which, places.size), np.tile(places, which.size)
            fits = at + width <= size[own]
            own, at = own[fits], at[fits]
        else:
            which = np.flatnonzero(able)
            counts = size[which] - width + 1
            own = np.repeat(which, counts)
            at = np.arange(own.size) - np.repeat(np.cumsum(counts) - counts, counts)
            # Segments i for which the place is in reach, with the highest limit that a longer line can have.
            most = (size[own] + _WORDS_A_CHANGE) // (_WORDS_A_CHANGE - 1)
            first = np.maximum(-(-at // (width + 1)), -((most - at) // (width - 1)))
            reached = first <= np.minimum(at // (width - 1), most)
            own, at = own[reached], at[reached]
        begin = lines.first[chosen][own] + at
        key = mix(part(sums, begin, begin + width) + _U(limit)) & ~_U(7) | _U(_PROBE | _BY_WORDS)
        indexed = (at % width == 0) & (at // width <= word_limit(size[own])) & (size[own] >= fewest)
        owners.append(own)
        keys.append(key | indexed.astype(_U) * _U(_OWN))
    own, keys = np.concatenate(owners), np.concatenate(keys)
    order = np.argsort(own, kind="stable")
    return own[order], keys[order]


def word_parities(lines: Lines, chosen: np.ndarray) -> np.ndarray:
    """48 parity bits of the words of each chosen line, and above them how many words it has."""
    bits = np.append(_U(1) << (lines.words >> _U(32)) % _U(_PARITY_BITS), _U(0))
    ends = np.stack([lines.first[chosen], lines.last[chosen]], axis=1).reshape(-1)
    parity = np.bitwise_xor.reduceat(bits, ends)[::2] if chosen.size else np.zeros(0, _U)
    return parity | np.minimum(lines.last[chosen] - lines.first[chosen], _MOST_WORDS).astype(_U) << _U(_PARITY_BITS)


def _split_crowds(group: np.ndarray, size: np.ndarray, words: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and new groups in which lines of crowded groups meet only if a part of their parity is equal.

    A limit of k words changes 2 k bits at most, so of 2 k + 1 parts one is equal.
    """
    limit = word_limit((sketch >> _U(_PARITY_BITS)).astype(np.int64))
    most = np.maximum.reduceat(limit, np.flatnonzero(np.append(True, group[1:] != group[:-1])))
    most = most[np.cumsum(np.append(False, group[1:] != group[:-1]))]
    crowded = words & (size > _CROWD) & (most < _LAST_CLASS)
    rows, groups = [np.flatnonzero(~crowded)], [group[~crowded]]
    for changes in np.unique(most[crowded]).tolist():
        some = np.flatnonzero(crowded & (most == changes))
        parts = 2 * changes + 1
        for i in range(parts):
            low, high = _PARITY_BITS * i // parts, _PARITY_BITS * (i + 1) // parts
            value = sketch[some] >> _U(low) & _U((1 << high - low) - 1)
            rows.append(some)
            groups.append(mix(group[some] + mix(value * _U(parts) + _U(i + 1))))
    return np.concatenate(rows), np.concatenate(groups)


def _shared(names: np.ndarray, keys: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What has a segment that occurs again."""
    order = np.argsort(keys)
    group = keys[order] >> _U(2)
    same = group[1:] == group[:-1]
    order = order[np.append(same, False) | np.append(False, same)] if order.size else order
    return names[order], keys[order], sketch[order]


def _meetings(names: np.ndarray, keys: np.ndarray, sketch: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Names that share a segment and whose parities leave room for their limit: the lower and the higher ones."""
    order = np.lexsort((names, keys >> _U(2)))
    if not order.size:
        return
    names, keys, sketch = names[order], keys[order], sketch[order]
    group = keys >> _U(2)
    at = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (names[1:] != names[:-1])))
    role = np.bitwise_or.reduceat(keys & _U(_OWN | _PROBE), at)
    names, group, sketch = names[at], group[at], sketch[at]
    _, size = np.unique(group, return_counts=True)
    words = group & _U(1) == 1
    rows, group = _split_crowds(group, np.repeat(size, size), words, sketch)
    order = np.argsort(group, kind="stable")
    rows, group = rows[order], group[order]
    i, step = np.arange(rows.size), 1
    while i.size:
        i = i[i + step < rows.size]
        i = i[group[i] == group[i + step]]
        a, b = rows[i], rows[i + step]
        apart = sketch[a] ^ sketch[b]
        x, y = (sketch[a] >> _U(_PARITY_BITS)).astype(np.int64), (sketch[b] >> _U(_PARITY_BITS)).astype(np.int64)
        limit = word_limit(np.maximum(x, y))
        near = (np.abs(x - y) <= limit) & (np.bitwise_count(apart & _U((1 << _PARITY_BITS) - 1)) <= 2 * limit)
        near |= np.maximum(x, y) == _MOST_WORDS
        near = np.where(words[a], near, np.bitwise_count(apart) <= 6 * edits)
        near &= (role[a] | role[b]) & _U(_OWN) != 0
        a, b = names[a[near]], names[b[near]]
        yield np.minimum(a, b), np.maximum(a, b)
        step += 1


def near_pairs(names: np.ndarray, keys: np.ndarray, sketch: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of candidates, each once."""
    none = np.zeros(0, np.int64)
    low, high = (np.concatenate(x) for x in zip((none, none), *_meetings(*_shared(names, keys, sketch), edits)))
    order = np.lexsort((high, low))
    low, high = low[order], high[order]
    new = np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))[: low.size]
    return low[new], high[new]


def earliest_mates(names: np.ndarray, keys: np.ndarray, sketch: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each name with a candidate the lowest one, or the name itself if that is lower."""
    names, keys, sketch = _shared(names, keys, sketch)
    every = np.unique(names)
    mate, met = every.copy(), np.zeros(every.size, bool)
    for low, high in _meetings(names, keys, sketch, edits):
        at = np.searchsorted(every, high)
        np.minimum.at(mate, at, low)
        met[at] = met[np.searchsorted(every, low)] = True
    return mate[met], every[met]


def _same_start(a: Sequence, b: Sequence) -> int:
    """How many items both begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: Sequence, b: Sequence, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions or changes turn ``a`` into ``b``.

    Only places of ``a`` at most ``edits`` from the place in ``b`` can matter: bit d + edits of
    ``reach[e]`` says that e edits lead to place j + d of ``a`` after j characters of ``b``.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    # What both begin or end with needs no edits.
    begin = _same_start(a, b)
    a, b = a[begin:][::-1], b[begin:][::-1]
    end = _same_start(a, b)
    a, b = a[end:], b[end:]
    if max(len(a), len(b)) <= edits:
        return True
    places: dict = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + edits)
    band = (1 << (2 * edits + 1)) - 1
    reach = [((1 << (e + 1)) - 1) << edits & band for e in range(edits + 1)]
    for j, c in enumerate(b):
        same = places.get(c, 0) >> j
        before = 0
        for e, old in enumerate(reach):
            new = old & same
            if e:
                new |= before | before >> 1 | reach[e - 1] << 1 & band
            before, reach[e] = old, new
        if not reach[edits]:
            return False
    return bool(reach[edits] >> (len(a) - len(b) + edits) & 1)


def near_lines(a: str, b: str, edits: int) -> bool:
    """Whether few enough characters or words were changed."""
    # Bytes are split at ASCII spaces only, as words are everywhere here.
    x, y = a.encode().split(), b.encode().split()
    # A changed word alters how often words occur by two at most, a changed character two words.
    apart = len(set(x) ^ set(y))
    if apart <= 2 * max(word_limit(max(len(x), len(y))), 2 * edits):
        counts = Counter(x)
        counts.subtract(y)
        apart = sum(map(abs, counts.values()))
    if min(len(x), len(y)) >= _FEWEST_WORDS:
        limit = word_limit(max(len(x), len(y)))
        if len(x) == len(y) and sum(map(ne, x, y)) <= limit or apart <= 2 * limit and within_edits(x, y, limit):
            return True
        if limit >= 2 * edits:
            return False
    return apart <= 4 * edits and within_edits(a, b, edits)


def _line_table(keyed: DataFrame, least: int) -> DataFrame:
    """``row``, ``number`` and ``name`` of each line with a word and at least ``least`` characters."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text"), _PIECE_BYTES):
                lines, _ = split_lines(piece)
                long = np.flatnonzero((lines.end - lines.start >= least) & (lines.last > lines.first))
                rows = batch.column("row").take(pa.array(piece.first + lines.text[long]))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(lines.number[long].astype(np.int32)), pa.array(lines.name[long].view(np.int64))], names=["row", "number", "name"]
                )

    return keyed.mapInArrow(scan, "row long, number int, name long")


def _candidates(texts: DataFrame, least: int, edits: int, choose: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Names ``early`` and ``late`` of lines that may be near, as ``choose`` finds them in each range of keys."""
    # Few ranges, since a line's hash and parity travel to each range that gets a key of it. Packed keys take up to twice the texts.
    bits = fragment_bits(texts.sparkSession, 2, 2 * text_bytes(texts))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, seen = Packer(bits, block=_BLOCK_KEYS), set()
        for batch in batches:
            for piece in pieces(batch.column(0), _PIECE_BYTES):
                lines, sums = split_lines(piece)
                long = np.flatnonzero((lines.end - lines.start >= least) & (lines.last > lines.first))
                new = [i for i, name in zip(long.tolist(), lines.name[long].tolist()) if name not in seen and not seen.add(name)]
                new = np.array(new, np.int64)
                n_words = lines.last[new] - lines.first[new]
                # A changed character changes two words at most, so the search by words finds long lines alone.
                short = new[(n_words < _FEWEST_WORDS + 2 * edits) | (word_limit(n_words) < 2 * edits)]
                keys = segment_keys(lines, sums, short, edits)
                width, names = keys.shape[1], lines.name.view(np.int64)
                yield from packer.add(np.repeat(names[short], width), keys.reshape(-1), np.repeat(parities(lines, short), width))
                wordy = new[n_words >= _FEWEST_WORDS]
                own, keys = word_keys(lines, wordy)
                yield from packer.add(names[wordy][own], keys, word_parities(lines, wordy)[own])
                if len(seen) > _MOST_SEEN:
                    seen.clear()
        yield packer.flush()

    def meet(rows: pa.Table) -> pa.Table:
        early, late = zip(*(choose(*part, edits) for part in unpack_by_parts(rows, _AT_ONCE)))
        return pa.table({"early": np.concatenate(early), "late": np.concatenate(late)})

    return texts.mapInArrow(pack, PACKED).groupBy("fragment").applyInArrow(meet, "early long, late long")


def _verified(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """The pairs whose lines are near."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [near_lines(a, b, edits) for a, b in zip(batch.column("line_a").to_pylist(), batch.column("line_b").to_pylist())]
            yield batch.select(["early", "late"]).filter(pa.array(near, pa.bool_()))

    both = pairs.join(lines.toDF("early", "line_a"), "early").join(lines.toDF("late", "line_b"), "late")
    return both.select("early", "late", "line_a", "line_b").mapInArrow(decide, "early long, late long")


def _near_earlier(texts: DataFrame, lines_of: Callable[[DataFrame], DataFrame], least: int, edits: int) -> DataFrame:
    """``name`` of the lines that are near an earlier one that stays; ``lines_of`` gives the lines of names."""
    lines, dropped = None, []
    while True:
        mates = checkpoint(_candidates(texts, least, edits, earliest_mates).groupBy("late").agg(F.min("early").alias("early")))
        if lines is None:
            lines = checkpoint(lines_of(mates.select(F.col("late").alias("name"))))
        first = mates.where("early = late").select("early")
        hooked = mates.where("early < late").join(first, "early", "left_semi")
        gone, n_gone = checkpoint_counting(_verified(hooked, lines, edits).select(F.col("late").alias("name")), F.lit(True))
        dropped.append(gone)
        lines, n_left = checkpoint_counting(lines.join(gone, "name", "left_anti"), F.lit(True))
        texts = lines.select(F.col("line").alias("text"))
        if n_gone * _FEW_GONE <= n_left:
            break
    found = _dropped(_verified(_candidates(texts, least, edits, near_pairs).distinct(), lines, edits))
    for gone in dropped:
        found = found.union(gone)
    return found


def _line_texts(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``name`` and ``line`` of the wanted names, whose ``first`` is a row and number where they stand."""
    asked = wanted.groupBy(F.col("first.row").alias("row")).agg(F.collect_list(F.struct("first.number", "name")).alias("asked"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, asked in zip(batch.column("text"), batch.column("asked")):
                lines, asked = text.as_py().split("\n"), asked.as_py()
                columns = [pa.array([a["name"] for a in asked], pa.int64()), pa.array([lines[a["number"]] for a in asked], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["name", "line"])

    # Documents equal in all columns share a row key; one of them is enough.
    return keyed.join(asked, "row").mapInArrow(pick, "name long, line string").dropDuplicates(["name"])


def _dropped(pairs: DataFrame) -> DataFrame:
    """``name`` of lines to drop, from pairs of near lines (early, late).

    A line goes only for an earlier one that stays. Lines without an undecided earlier one stay, and
    what is near them goes, until few pairs are left; those are settled in order by one task.
    """

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("late", "early")))]
        gone: set[int] = set()
        for late, early in sorted(rest):
            if early not in gone:
                gone.add(late)
        yield pa.RecordBatch.from_pydict({"name": pa.array(gone, pa.int64())})

    dropped = []
    pairs, n = checkpoint_counting(pairs, F.lit(True))
    while n > _LAST_PAIRS:
        later = pairs.select(F.col("late").alias("early")).distinct()
        gone = checkpoint(pairs.join(later, "early", "left_anti").select(F.col("late").alias("name")).distinct())
        dropped.append(gone)
        undecided = pairs.join(gone.toDF("late"), "late", "left_anti").join(gone.toDF("early"), "early", "left_anti")
        pairs, n = checkpoint_counting(undecided.select(*pairs.columns), F.lit(True))
    last = pairs.coalesce(1).mapInArrow(in_order, "name long")
    for gone in dropped:
        last = last.union(gone)
    return last


def repeated_lines(docs: DataFrame, text_col: str = "text", least: int = 20, edits: int = 2, shortest_copy: int = 1) -> DataFrame:
    """Lines that stand, up to a few characters or words, in an earlier place too: ``row`` and ``numbers``.

    Two lines of at least ``least`` characters are near within ``edits`` changed characters or, if
    both have ten words or more, within one changed word and one more for each 20 words of the
    longer one. Shorter lines, down to ``shortest_copy`` characters, count where they are equal;
    lines without a word never do.

    ``row`` is the content key of the document (``corpus.row_key``), ``numbers`` its lines to drop,
    from 0. Of equal lines the one in the document with the lowest key stays. Of near lines the one
    with the lowest hash stays, unless a still lower one that stays is near it. Documents equal in all columns are one here
    and keep the same lines. Null texts have no lines.
    """
    keyed = docs.select(row_key(docs).alias("row"), column(text_col).alias("text"))
    lines = checkpoint(_line_table(keyed, min(least, shortest_copy)))
    firsts = lines.groupBy("name").agg(F.min(F.struct("row", "number")).alias("first"))
    late = _near_earlier(keyed.select("text"), lambda names: _line_texts(keyed, names.join(firsts, "name")), least, edits).withColumn("late", F.lit(True))
    stays = firsts.join(late, "name", "left")
    again = lines.join(stays, "name").where("late or first != struct(row, number)")
    return again.groupBy("row").agg(F.sort_array(F.collect_set("number")).alias("numbers"))


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", least: int = 20, edits: int = 2) -> DataFrame:
    """The input with repeated lines of at least ``least`` characters cut from the texts (see ``repeated_lines``).

    A document that loses all its words this way goes too; others keep their row, null texts included.
    """
    key, numbers = unused_name(docs, "row_key"), unused_name(docs, "numbers")
    found = docs.withColumn(key, row_key(docs)).join(repeated_lines(docs, text_col, least, edits, least).toDF(key, numbers), key, "left")
    kept = F.filter(F.split(column(text_col), "\n"), lambda line, i: ~F.array_contains(column(numbers), i))
    cut = found.withColumn(text_col, F.when(column(numbers).isNull(), column(text_col)).otherwise(F.array_join(kept, "\n")))
    return cut.where(column(numbers).isNull() | column(text_col).rlike(r"[^\x20\x09-\x0D]")).select(*map(column, docs.columns))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the lines (from 0) that an earlier place has too."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    rows = docs.select("doc_id", row_key(docs).alias("row"), F.size(F.split("text", "\n")).alias("n_lines"))
    found = rows.join(repeated_lines(docs), "row", "left")
    none = F.array().cast("array<int>")
    return found.select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("numbers", none).alias("repeated"))
