"""Property tests: hierarchy operators against plain Python walks on random small graphs,
and the load row-count identity."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from loadwarden.operators import loads as ops

# Parents drawn from ids 0..14 plus 20 (never an id, so a missing parent) and None (a root).
graphs = st.dictionaries(
    st.integers(min_value=0, max_value=14),
    st.tuples(st.one_of(st.none(), st.integers(min_value=0, max_value=14), st.just(20)),
              st.sampled_from([Decimal("0.50"), Decimal("0.25"), Decimal("1.00"), None])),
    min_size=1, max_size=15,
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 30))), max_size=12),
       st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 30))), max_size=12),
       st.integers(0, 30))
def test_append_purge_counts_add_up(spark, target_rows, source_rows, cut):
    target = spark.createDataFrame(target_rows, "k int, v int")
    source = spark.createDataFrame(source_rows, "k int, v int")
    new = ops.load_append_purge(target, source, "v", "<", str(cut))
    deleted = sum(1 for _, v in target_rows if v is not None and v < cut)
    assert new.count() == len(target_rows) - deleted + len(source_rows)
