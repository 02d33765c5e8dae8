from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, getcontext

import pytest
from tests.conftest import sf_dir
from tests.helpers import duckdb_rows

getcontext().prec = 2000


def load_edges(scale):
    _, rows = duckdb_rows("SELECT DISTINCT id, prior_id, yield FROM hierarchy_edges", sf_dir(scale))
    return {i: (p, y) for i, p, y in rows}


def brute_cycles(g):
    on = set()
    for start in g:
        seen, v = [], start
        idx = {}
        while v in g and v not in idx:
            idx[v] = len(seen)
            seen.append(v)
            v = g[v][0]
        if v in idx and v == start:
            on.add(start)
    return on


def brute_paths(g):
    cyc = brute_cycles(g)
    parent = {i: (None if i in cyc else p) for i, (p, _) in g.items()}
    out = {}
    for v in g:
        chain, u = [], v
        while True:
            chain.append(u)
            p = parent[u]
            if p is None:
                out[v] = list(reversed(chain))
                break
            if p not in g:
                break
            u = p
    return out


def brute_ancestors(g):
    rows = set()
    for v in g:
        met, u, d = set(), v, 0
        while True:
            met.add(u)
            rows.add((v, u, d))
            p = g[u][0]
            if p is None or p not in g or p in met:
                break
            u, d = p, d + 1
    return rows


def exact(ws):
    if any(w is None for w in ws):
        return None
    r = Decimal(1)
    for w in ws:
        r *= w
    return r


def stepwise(ws):
    if any(w is None for w in ws):
        return None
    r = Decimal(1)
    for w in ws:
        r = (r * w).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return r


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


EDGE_COLS = "id bigint, prior_id bigint, yield decimal(3,2)"


def test_random_hierarchy_is_a_seeded_forest(spark):
    from loadwarden.sources.random_hierarchy import random_edges, random_hierarchy

    raw = {r.id: (r.prior_id, r["yield"]) for r in random_edges(spark, 300, 42).collect()}
    assert set(raw) == set(range(1, 301))
    assert all(1 <= p <= 300 and Decimal("0.01") <= y <= Decimal("1.00") for p, y in raw.values())
    forest = {r.id: (r.prior_id, r["yield"]) for r in random_hierarchy(spark, 300, 42).collect()}
    cyc = brute_cycles(raw)
    assert forest == {i: (None if i in cyc else p, y) for i, (p, y) in raw.items()}
    assert brute_cycles(forest) == set()
    again = {r.id: r.prior_id for r in random_edges(spark.range(1).sparkSession, 300, 42).repartition(7).collect()}
    assert again == {i: p for i, (p, _) in raw.items()}
    assert {r.id: r.prior_id for r in random_edges(spark, 300, 43).collect()} != again
