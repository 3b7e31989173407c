"""Operators checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from zonecraft.operators.dedup import latest_per_key
from zonecraft.operators import joins
from zonecraft.operators.joins import JoinPolicy, equi_join, fits_broadcast, hot_keys


def brute_sessions(rows, gap):
    out = {}
    for user in {u for u, t in rows if u is not None and t is not None}:
        times = sorted({t for u, t in rows if u == user and t is not None})
        n, prev = 0, None
        for t in times:
            if prev is None or t - prev > gap:
                n += 1
            out[(user, t)] = n
            prev = t
    return out


def test_equi_join_salting_equals_plain_join(spark):
    rows = [("hot", i) for i in range(200)] + [("warm", i) for i in range(60)] + [("cold", 1), (None, 2)]
    big = spark.createDataFrame(rows, "k string, v int")
    small = spark.createDataFrame(
        [("hot", "a"), ("hot", "b"), ("warm", "e"), ("cold", "c"), (None, "d")], "k2 string, w string"
    )
    policy = JoinPolicy(broadcast_max_bytes=0, task_rows=30, task_pairs=10_000)
    assert sorted(map(tuple, hot_keys(big, small, "k", "k2", policy).collect())) == [("hot", 7, 1), ("warm", 2, 1)]
    salted = equi_join(big, small, "k", "k2", policy=policy)
    plain = big.join(small, big["k"] == small["k2"])
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    assert salted.count() == 200 * 2 + 60 + 1


def test_latest_per_key_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", None, "x"), ("a", 5, "z"), ("a", 5, "y"), ("b", None, None), ("b", None, "q"), (None, 9, "n")],
        "k string, t bigint, v string",
    )
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, "k", "t", ["v"]).collect()}
    assert got == {"a": (5, "y"), "b": (None, "q")}


def test_grid_salting_when_both_sides_are_heavy(spark):
    big = spark.createDataFrame([("k", i) for i in range(120)] + [("x", 0)], "k string, v int")
    small = spark.createDataFrame([("k", j) for j in range(45)] + [("x", 1), (None, 2)], "k2 string, w int")
    policy = JoinPolicy(broadcast_max_bytes=0, task_rows=1_000, task_pairs=400)
    # neither side is heavy alone; their pairs are
    assert [tuple(r) for r in hot_keys(big, small, "k", "k2", policy).collect()] == [("k", 6, 3)]
    salted = equi_join(big, small, "k", "k2", policy=policy)
    plain = big.join(small, big["k"] == small["k2"])
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    assert salted.count() == 120 * 45 + 1


def test_a_key_of_equal_rows_is_split_and_keeps_every_repeat(spark):
    big = spark.createDataFrame([("k", 1)] * 100 + [("k", 2)] * 3 + [("only-big", 0)] * 50, "k string, v int")
    small = spark.createDataFrame([("k", 7)] * 30 + [("k", None), ("only-small", 1)], "k2 string, w int")
    policy = JoinPolicy(broadcast_max_bytes=0, task_rows=20, task_pairs=100)
    got = equi_join(big, small, "k", "k2", policy=policy).groupBy("v", "w").count().collect()
    assert sorted(map(tuple, got), key=repr) == [(1, 7, 3000), (1, None, 100), (2, 7, 90), (2, None, 3)]


def test_few_wide_rows_are_not_broadcast(spark):
    policy = JoinPolicy(broadcast_max_bytes=10_000)
    narrow = spark.range(100)
    wide = spark.createDataFrame([(i, "x" * 5_000) for i in range(3)], "id bigint, note string")
    assert fits_broadcast(narrow, policy) and not fits_broadcast(wide, policy)


def test_hot_keys_are_looked_up_in_a_cheaper_frame(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    small = spark.createDataFrame([("a", 7)], "k2 string, w int")
    # fails as soon as it is computed
    costly = rows.where(F.assert_true(F.col("v") < 0).isNull())
    joined = equi_join(costly, small, "k", "k2", policy=JoinPolicy(broadcast_max_bytes=0), big_keys_from=rows)
    assert joined.columns == ["k", "v", "k2", "w"]


def test_search_for_hot_keys_never_holds_every_key(spark, monkeypatch):
    big = spark.createDataFrame([("hot",)] * 9 + [("cold",), (None,)], "k string")
    small = spark.createDataFrame([("hot",), ("other",)], "k2 string")
    policy = JoinPolicy(task_rows=4, task_pairs=100)
    found = hot_keys(big, small, "k", "k2", policy)
    assert "FullOuter" not in found._jdf.queryExecution().executedPlan().toString()
    expected = [tuple(r) for r in found.collect()]
    assert expected == [("hot", 3, 1)]
    monkeypatch.setattr(joins, "KEY_GROUPS", 1)
    assert [tuple(r) for r in hot_keys(big, small, "k", "k2", policy).collect()] == expected
