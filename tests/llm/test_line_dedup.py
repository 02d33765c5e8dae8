from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from loadwarden.llm import line_dedup
from loadwarden.llm.corpus import row_key
from loadwarden.llm.fragments import Packer, unpack, unpack_by_parts
from loadwarden.llm.line_dedup import drop_repeated_lines, repeated_lines, split_lines, within_edits
from loadwarden.llm.wordhash import pieces


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, line, edits):
    line = list(line)
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line[at : at + rng.randrange(2)] = rng.choice(["", "é", "x"])
    return "".join(line)


def test_edit_limit_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(3000):
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(1, 14)))
        b = changed(rng, a, rng.randrange(5))
        for edits in (0, 1, 2, 3, 5, 8):
            assert within_edits(a, b, edits) == (distance(a, b) <= edits), (a, b, edits)


def near(a, b):
    """The rule by full tables: two characters, or a word and one more for each 20 words."""

    def within(x, y, limit):
        return abs(len(x) - len(y)) <= limit and distance(x, y) <= limit

    x, y = a.split(), b.split()
    return (min(len(x), len(y)) >= 10 and within(x, y, 1 + max(len(x), len(y)) // 20)) or within(a, b, 2)


def line_hash(line):
    return int(split_lines(next(pieces(pa.array([line]))))[0].name.view("int64")[0])


def made_up_documents(seed):
    rng = random.Random(seed)
    pool = ["".join(rng.choice("ab é") for _ in range(rng.choice((3, 19, 20, 21, 22, 40, 200)))) for _ in range(25)]
    return ["\n".join(changed(rng, rng.choice(pool), rng.choice((0, 0, 1, 2, 3, 4, 9, 12))) for _ in range(rng.randrange(7))) for _ in range(40)]


def made_up_word_lines(seed):
    """Lines of 8 to 230 words with about as many words changed, added or lost as their limit."""
    rng = random.Random(seed)
    pool = [[rng.choice(("or", "if", "no", "été", "tree", "of")) + str(rng.randrange(9)) for _ in range(n)] for n in (8, 10, 11, 19, 20, 22, 39, 41, 62, 119, 158, 163, 230)]
    out = []
    for words in pool:
        for _ in range(7):
            words = list(words)
            for _ in range(rng.randrange(3 + len(words) // 18)):
                at = rng.randrange(len(words))
                words[at : at + rng.randrange(2)] = [["new"], [], ["two", "more"]][rng.randrange(3)]
            out.append(" ".join(words))
    rng.shuffle(out)
    return ["\n".join(out[i : i + 3]) for i in range(0, len(out), 3)]


@pytest.mark.parametrize("crowd", [1, 64])
def test_matches_comparing_all_lines(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "_CROWD", crowd)
    texts = [*made_up_documents(1), *made_up_documents(2), *made_up_word_lines(3), None, "", "\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    keys = {r.doc_id: r.row for r in docs.select("doc_id", row_key(docs).alias("row")).collect()}
    lines = sorted((keys[i], n, line) for i, t in enumerate(texts) if t for n, line in enumerate(t.split("\n")) if line.strip())
    firsts = {}
    for row, n, line in lines:
        firsts.setdefault(line, (row, n))
    stay = []
    for line in sorted((line for line in firsts if len(line) >= 20), key=line_hash):
        if not any(near(line, other) for other in stay):
            stay.append(line)
    late = {line for line in firsts if len(line) >= 20} - set(stay)
    expected = {}
    for row, n, line in lines:
        if line in late or firsts[line] != (row, n):
            expected.setdefault(row, []).append(n)
    assert {r.row: r.numbers for r in repeated_lines(docs).collect()} == expected


def test_a_long_line_with_another_name_is_near(spark):
    line = "The yearly report of the northern branch was written by {} and sent to all members of the board, who read it in spring and asked for a few more figures."
    docs = spark.createDataFrame([(line.format("Amanda"),), (line.format("Robert"),)], "text string")
    assert [r.numbers for r in repeated_lines(docs).collect()] == [[0]]


def test_pairs_do_not_grow_with_the_square_of_a_family(spark, monkeypatch):
    words = [f"word{i}" for i in range(45)]
    family = [" ".join([*words[: i % 45], f"other{i}", *words[i % 45 + 1 :]]) for i in range(400)]
    docs = spark.createDataFrame([(line,) for line in family], "text string")
    formed, verified = [], line_dedup._verified
    monkeypatch.setattr(line_dedup, "_verified", lambda pairs, *rest: formed.append(pairs.count()) or verified(pairs, *rest))
    assert repeated_lines(docs).count() == 399 and sum(formed) < 400


@pytest.mark.parametrize("at_once", [0, 1 << 14])
def test_each_dropped_line_is_near_a_kept_one(spark, monkeypatch, at_once):
    monkeypatch.setattr(line_dedup, "_LAST_PAIRS", at_once)
    # Each line is near its neighbours only.
    family = ["a numbered line " + "x" * (2 * i) + "." * (24 - 2 * i) for i in range(12)]
    docs = spark.createDataFrame([("\n".join(family),)], "text string")
    stay, gone = [], []
    for n in sorted(range(12), key=lambda n: line_hash(family[n])):
        (gone if any(near(family[n], family[m]) for m in stay) else stay).append(n)
    assert repeated_lines(docs).first().numbers == sorted(gone)


def test_cut_texts_keep_one_copy(spark):
    rows = [
        (1, "a line that all of them have\nfirst of its kind, and long enough\nshort", "p"),
        (2, "a line that all of them have!\nanother one that nobody else has\nshort", "q"),
        (3, "a line that all of them have", "r"), (4, None, "s"), (5, "", "t"), (5, "", "t"),
    ]
    docs = spark.createDataFrame(rows, "numbers int, text string, row string")
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns
    texts = [r.text for r in out.collect()]
    assert sum("a line that all" in (t or "") for t in texts) == 1
    assert sum("short" in (t or "") for t in texts) == 2 and len(texts) >= 5 and None in texts and texts.count("") == 2
    assert drop_repeated_lines(docs.where(F.lit(False))).collect() == []


def made_up_pairs(seed):
    """Lines of numbered words, each with one that has as many words changed, added or lost as the limit allows."""
    rng = random.Random(seed)
    for n in (*range(10, 64), 79, 80, 99, 120, 139, 158, *range(160, 420, 13)):
        for _ in range(12):
            words = [f"{rng.randrange(10**6)}" for _ in range(n)]
            other, kinds = list(words), rng.choice([(0,), (1,), (2,), (0, 1, 2)])
            for at in sorted(rng.sample(range(n), line_dedup.word_limit(n)), reverse=True):
                other[at : at + 1] = [[], ["new"], [words[at], "more"]][rng.choice(kinds)]
            if len(other) >= 10:
                yield " ".join(words), " ".join(other)


def test_lines_within_the_limit_share_a_segment():
    for a, b in made_up_pairs(5):
        keys = []
        for line in (a, b):
            lines, _ = split_lines(next(pieces(pa.array([line]))))
            keys.append(line_dedup.word_keys(lines, np.array([0]))[1])
        x, y = ({int(k) >> 2: 0 for k in ks} for ks in keys)
        for ks, roles in zip(keys, (x, y)):
            for k in ks.tolist():
                roles[k >> 2] |= k & 3
        assert any((x[k] | y[k]) & 1 for k in x.keys() & y.keys()), (len(a.split()), len(b.split()))


def test_a_large_range_of_keys_is_unpacked_in_parts():
    rng = np.random.default_rng(3)
    keys = np.repeat(rng.integers(0, 1 << 60, 3000, dtype=np.uint64), 2)
    names = np.arange(keys.size)
    packer = Packer(4)
    rows = pa.Table.from_batches([*packer.add(names, keys, keys), packer.flush()])
    rows = rows.filter(pc.equal(rows["fragment"], 0))
    parts = list(unpack_by_parts(rows, 500))
    assert len(parts) > 5 and max(part[0].size for part in parts) < 1000
    whole = unpack(rows)
    assert sorted(zip(*(np.concatenate(x).tolist() for x in zip(*parts)))) == sorted(zip(*(x.tolist() for x in whole)))
    assert all(np.all(np.unique(part[1], return_counts=True)[1] == 2) for part in parts)


def test_a_task_sends_its_keys_in_small_blocks(monkeypatch):
    class Texts:
        """Stands for a table and keeps what its tasks would run."""

        sparkSession = None

        def mapInArrow(self, task, schema):
            self.task = task
            return self

        def groupBy(self, *args):
            return self

        applyInArrow = groupBy

    monkeypatch.setattr(line_dedup, "text_bytes", lambda texts: 1)
    monkeypatch.setattr(line_dedup, "fragment_bits", lambda *args: 3)
    texts = Texts()
    line_dedup._candidates(texts, 20, 2, line_dedup.earliest_mates)
    lines = pa.array([f"{i} is the number of this line, and it has a few more words" for i in range(40_000)])
    sent = [sum(len(keys) for keys in batch.column("keys").to_pylist()) // 6 for batch in texts.task(iter([pa.record_batch([lines], ["text"])]))]
    assert sum(sent) > 500_000 and max(sent) < 400_000
