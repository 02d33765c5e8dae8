from __future__ import annotations

import random
import time

import numpy as np

from loadwarden.llm.decontamination import benchmark_leaks, common_tiles, drop_contaminated


def longest_first(item, doc, least):
    """Tiling by comparing every pair of places; only the covered number is unique."""
    free_i, free_d, total = [True] * len(item), [True] * len(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and free_i[i + n] and free_d[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best
        if n < least:
            return total
        free_i[-i : n - i] = free_d[-j : n - j] = [False] * n
        total += n


def test_tiles_match_a_plain_search():
    rng = random.Random(1)
    for _ in range(150):
        item = np.array([rng.randrange(40) for _ in range(rng.randrange(1, 30))], np.uint64)
        doc = [rng.randrange(40) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            a, at = rng.randrange(item.size), rng.randrange(len(doc) + 1)
            doc[at:at] = item[a : a + rng.randrange(12)].tolist()
        tiles = common_tiles(item, np.array(doc, np.uint64), 3)
        assert sum(n for _, _, n in tiles) == longest_first(item.tolist(), doc, 3)
        used = [k for i, _, n in tiles for k in range(i, i + n)]
        assert len(used) == len(set(used)) and all(doc[j + k] == item[i + k] for i, j, n in tiles for k in range(n))


def test_finds_whole_partial_and_reordered_items(spark):
    words = [f"q{i}" for i in range(20)]
    other = " ".join(f"z{i}" for i in range(200))
    docs = [
        (0, f"{other} {' '.join(words).upper()}. {other}"),
        (1, f"{' '.join(words[10:])}, {other} {' '.join(words[:10])}"),
        (2, " ".join(words[:12])),
        (3, " ".join(words[:9])),
        (4, " x ".join(words)),
        (5, None),
        (6, ""),
        (7, other),
    ]
    docs = spark.createDataFrame([(i, t, "a") for i, t in docs], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, " ".join(words)), (1, " ".join(words)), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.covered_words, r.tiles) for r in benchmark_leaks(docs, items).collect()}
    assert got == {0: (1, 20, 1), 1: (1, 20, 2), 2: (1, 12, 1)}
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [3, 4, 5, 6, 7]
    assert benchmark_leaks(docs, items.limit(0)).collect() == [] == benchmark_leaks(docs.limit(0), items).collect()
    assert drop_contaminated(docs, items.limit(0)).count() == 8


def test_a_long_text_of_one_word_takes_seconds():
    item, doc = np.full(50, 7, np.uint64), np.full(250_000, 7, np.uint64)
    began = time.process_time()
    assert common_tiles(item, doc, 8) == [(0, 0, 50)] and time.process_time() - began < 10
