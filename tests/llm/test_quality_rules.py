from __future__ import annotations

import random
import re
from collections import Counter

from loadwarden.llm import quality_rules
from loadwarden.llm.quality_rules import drop_low_quality, measure_quality


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    seen = Counter(zip(words, words[1:], words[2:]))
    again = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for j in (i, i + 1, i + 2)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(again)


def test_measures_equal_plain_counts(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "one", "a b c a b c", "a a a a", "a a a", "x\n\nx\nx ", "日本 $ #é\v\fb", "a b a b a b"]
    texts += ["".join(rng.choice(("a", "b", "é", "$", " ", " ", "\n", "\t")) for _ in range(rng.randrange(120))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, n_words int")
    got = {r[0]: tuple(r[1:]) for r in measure_quality(docs).select("doc.id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: by_hand(t) for i, t in enumerate(texts)}


def test_drops_what_stands_out_in_its_group(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    rows = [(i, prose(80), "en" if i % 2 else None, "s", 0) for i in range(60)]
    rows += [(100, prose(80).replace(" ", "$$$ "), "en", "s", 0), (101, "again " * 80, "en", "s", 0), (102, "short", None, "s", 0), (103, None, "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, kept int")
    out = drop_low_quality(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == list(range(60))
    assert drop_low_quality(docs.limit(0)).collect() == []


def test_symbols_and_long_words_stand_out_in_an_even_group(spark):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    prose = lambda longer=0: [word(rng.randrange(2, 9) + longer) for _ in range(200)]
    rows = [(i, " ".join(prose())) for i in range(60)]
    rows += [(100, " ".join(w + "#" * (i % 8 < 3) for i, w in enumerate(prose()))), (101, " ".join(prose(longer=3)))]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id int, text string, lang string, source string")
    assert sorted(r.doc_id for r in drop_low_quality(docs).collect()) == list(range(60))


def test_no_texts_are_written_to_judge_them(spark, monkeypatch):
    written, checkpoint = [], quality_rules.checkpoint
    monkeypatch.setattr(quality_rules, "checkpoint", lambda rows: written.append(rows.schema.simpleString()) or checkpoint(rows))
    docs = spark.createDataFrame([(" ".join(f"word{i}" for i in range(60)), "en", "s"), ("short", "en", "s")], "text string, lang string, source string")
    assert drop_low_quality(docs).count() == 1
    assert written and not any("text" in schema for schema in written)
