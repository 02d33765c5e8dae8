from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from loadwarden.llm import collocations as module
from loadwarden.llm.collocations import collocations, phrase_counts


def expected(rows, least, longest, top):
    """Count every phrase and try every cut."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        absorbed = {q[i:j] for q, a in found.items() for i in range(len(q)) for j in range(i + 1, len(q) + 1) if j - i < len(q) and own[q[i:j]] == a}
        scored = []
        for p, a in found.items():
            if p not in absorbed:
                score, _, l, r = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_texts(seed):
    rng = random.Random(seed)
    words = ["New", "york", "é", "a\x01", "a", "b", "B", "of", "the", "\x00", "x" * 90]
    set_phrases = ["new york city hall", "a b a b a", "of the", "the end of the"]
    gap = lambda: rng.choice([" ", " ", " ", "\t ", ", ", "\n", "\r\n", ".", "\x1c", "-"])
    text = lambda: "".join(rng.choice(words * 2 + set_phrases * 3) + gap() for _ in range(rng.randrange(40)))
    return [(rng.choice(["en", "en", "en", None, "und", "de"]), text()) for _ in range(300)] + [("en", None), ("fr", ""), ("fr", " . ")]


@pytest.mark.parametrize("seed,least,top", [(1, 10, 2000), (2, 25, 7), (3, 1, 2000)])
def test_equals_counting_every_phrase(spark, seed, least, top):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    got = sorted(map(tuple, collocations(docs, least=least, top=top).collect()))
    want = expected(rows, least, 5, top)
    assert len(want) > 10 and got == want


def test_no_documents_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string, phrase int")
    assert collocations(docs).collect() == []


def test_texts_of_phrases_do_not_come_from_every_task(spark, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(f"w{min(rng.randrange(300), rng.randrange(300))}" for _ in range(60)) for _ in range(6000)]
    docs = spark.createDataFrame([(text, "en") for text in texts], "text string, lang string").repartition(40)
    sent, texts_of = [], module._texts_of
    monkeypatch.setattr(module, "_texts_of", lambda *args: sent.append(texts_of(*args).count()) or texts_of(*args))
    counts, totals = phrase_counts(docs, least=100)
    words = Counter(word for text in texts for word in text.split())
    assert {r.phrase: r.a for r in counts.where("size = 1").collect()} == {w: a for w, a in words.items() if a >= 100}
    assert totals.collect() == [("en", 360000)]
    assert counts.count() <= sum(sent) < 10 * counts.count()
