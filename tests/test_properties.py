"""Properties of deduplication and upsert over generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.operators.dedup import keep_first
from orderlake.sources.lake import upsert

keys = st.sampled_from(["a", "b", "c", None])
texts = st.one_of(st.none(), st.sampled_from(["x", "y", "", " x"]))
ints = st.one_of(st.none(), st.integers(-3, 3))
rows = st.lists(st.tuples(keys, texts, ints), min_size=0, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 4))
def test_keep_first_ignores_order_and_partitioning(spark, data, parts):
    schema = "k string, s string, n int"
    forward = {tuple(r) for r in keep_first(spark.createDataFrame(data, schema), ["k"]).collect()}
    backward = spark.createDataFrame(list(reversed(data)), schema).repartition(parts)
    assert {tuple(r) for r in keep_first(backward, ["k"]).collect()} == forward
    assert len(forward) == len({r[0] for r in data})


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.dictionaries(st.sampled_from("abcd"), ints), source=st.dictionaries(st.sampled_from("cdef"), ints))
def test_upsert_is_idempotent(spark, target, source):
    schema = "k string, v int"
    t = spark.createDataFrame(list(target.items()), schema)
    s = spark.createDataFrame(list(source.items()), schema)
    once = upsert(t, s, ["k"])
    twice = upsert(once, s, ["k"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert dict(map(tuple, once.collect())) == {**target, **source}
