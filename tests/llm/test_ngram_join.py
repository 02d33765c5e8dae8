from __future__ import annotations

import random
import re

import numpy as np

from loadwarden.llm.components import connected_components
from loadwarden.llm.ngram_join import _near_enough, _parity, keep_one_of_near_duplicates, near_duplicate_groups


def by_hand(texts):
    """Compares every pair of documents."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def made_up_texts(seed):
    """Texts in groups: copies with a few words exchanged, added or cut."""
    rng = random.Random(seed)
    word = lambda: rng.choice(("The", "of", "é", f"w{rng.randrange(300)}"))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice((3, 6, 20, 60, 150)))]
        for _ in range(rng.choice((1, 2, 12))):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randrange(2)] = [word()]
            if rng.random() < 0.3:
                base = copy
            texts.append(rng.choice((" ", "\n")).join(copy))
    return texts


def test_groups_match_comparing_all_pairs(spark):
    texts = [t for seed in range(6) for t in made_up_texts(seed)]
    texts += [None, "", " \t", "One", "one", "two words", "Two\nwords", texts[0], texts[0].upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == by_hand(texts)


def test_keeps_one_of_each_group(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(3, long, 1), (2, long + " end", 2), (2, long + " end", 2), (5, "other", 3), (6, None, 4), (6, None, 4), (None, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    out = keep_one_of_near_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted((r.n_shingles for r in out.collect())) == [2, 3, 4, 4, 5]
    assert keep_one_of_near_duplicates(docs.limit(0)).collect() == []


def test_parities_never_part_similar_sets(spark):
    rng, rows, similar = random.Random(5), [], []
    for _ in range(400):
        both = rng.choice((4, 40, 400))
        common, *own = ([rng.getrandbits(63) for _ in range(n)] for n in (both, rng.randrange(both // 4 + 2), rng.randrange(both // 4 + 2)))
        # The last of each set's own elements stand in no other set and have no part in its parity.
        x, y = ({"n": both + len(o), "alone": len(o) // 2, "parity": _parity(np.array(common + o[len(o) // 2 :])).tolist()} for o in own)
        rows.append((x, y))
        similar.append(100 * both >= 80 * (both + len(own[0]) + len(own[1])))
    side = "struct<n:long,alone:long,parity:array<long>>"
    got = [r[0] for r in spark.createDataFrame(rows, f"x {side}, y {side}").select(_near_enough("x", "y", 80)).collect()]
    assert all(g for g, s in zip(got, similar) if s) and any(similar)
    assert not all(got)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
