from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from loadwarden.llm.mixing import document_mix, mix_sources


def made_up_documents(seed, sources):
    rng = random.Random(seed)
    size = lambda: rng.choice([0, 1, 5, 20, 20, 20, 300])
    return [(i, rng.choice(sources), rng.choice(["w \t", "é\n"]) * size()) for i in range(900)] + [(900, "b", None), (901, None, "")]


def expected_targets(sizes, total=1.5, most=2.0):
    """Share out by weight, and share again what is above a source's limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights, target, full = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, dict.fromkeys(names, 0.0), set()
    while True:
        rest = total * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = [s for s in names if s not in full]
        for s in free:
            target[s] = rest * weights[s] / sum(weights[f] for f in free)
        over = {s for s in free if target[s] > most * sizes[s]}
        for s in over:
            target[s] = most * sizes[s]
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sources", [["a"], ["a", "b", "B", None], ["a"] * 20 + ["b", "c", "é", "d"]])
def test_each_source_gives_about_its_target(spark, tmp_path, sources):
    rows = made_up_documents(1, sources)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    sizes, size = Counter(), {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in rows}
    for i, s, _ in rows:
        sizes[s] += size[i]
    out = document_mix(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in out) == sorted(size)
    target, taken, source = expected_targets(sizes), defaultdict(int), {i: s for i, s, _ in rows}
    for r in out:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(target[source[r.doc_id]])
        assert r.taken % (r.size or 1) == 0 and r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 2 * max(size[i] for i in size if source[i] == s)
    again = document_mix(spark, str(tmp_path)).collect()
    assert sorted(again) == sorted(out)


def test_the_mix_repeats_whole_rows(spark):
    rows = [(i, i % 2, "one two three" if i % 3 else "one", "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "copies int, source int, text string, place string")
    counts = Counter(map(tuple, mix_sources(docs).collect()))
    assert set(counts) <= set(rows) and max(counts.values()) <= 2 and 84 <= sum(counts.values()) <= 96
    assert mix_sources(docs.where("false")).collect() == []
