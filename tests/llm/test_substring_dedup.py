from __future__ import annotations

import random
import re
from collections import Counter

from loadwarden.llm.substring_dedup import drop_repeated_passages


def by_hand(texts, width):
    """Counts every window of words and drops the words under the repeated ones."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i : i + width])] > 1 for j in range(i, i + width)}
        out.append((" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return out


def made_up_texts(seed, count=60):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "é", "long-word", "日本", "x y", *(f"w{i}" for i in range(12 * seed + 2))]
    passages = [[rng.choice(vocabulary) for _ in range(rng.choice((34, 35, 36, 60)))] for _ in range(4)]
    texts = []
    for _ in range(count):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(80))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        texts.append(rng.choice((" ", "\n", " \t ")).join(words))
    return texts


def test_matches_counting_every_window(spark):
    texts = [*made_up_texts(1), *made_up_texts(3), *made_up_texts(9)]
    texts += [None, "", " \n ", "same " * 34, "same " * 35, "same " * 36, "tic tac " * 40, texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(docs).collect()}
    assert got == dict(enumerate(by_hand(texts, 35)))


def test_keeps_other_columns_and_repeated_rows(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, "tail " + passage, 7, "x"), (1, "tail " + passage, 7, "x"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "known long, text string, n_words long, row_key string")
    out = drop_repeated_passages(docs)
    assert out.columns == ["known", "text", "row_key", "n_words", "n_removed"]
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "", "x", 41, 41), (1, "", "x", 41, 41), (None, "", None, 0, 0)]
    assert drop_repeated_passages(docs.limit(0)).collect() == []
