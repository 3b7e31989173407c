"""The zone and cleaning tables over a hand-sized data set."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from zonecraft.operators.joins import JoinPolicy
from zonecraft.plans import zone

from hand_rows import T0, frames


def names(df, column="customerName"):
    return Counter(r[0] for r in df.select(column).collect())


def test_trusted_customers_keep_zero_consent_and_repeats(spark):
    c, _, _ = frames(spark)
    t = zone.trusted_customers(c)
    assert names(t) == Counter(["Ann-old", "Ann-new", "Bo", "Ed", "Flo"])
    assert t.columns == c.columns


def test_trusted_readings_multiply_and_match_exactly(spark):
    c, a, _ = frames(spark)
    r = zone.trusted_readings(a, zone.trusted_customers(c))
    assert names(r) == Counter({"Ann-old": 1, "Ann-new": 1, "Bo": 3})
    assert r.where(F.col("user") != F.col("email")).count() == 0


def test_curated_takes_latest_record_and_smallest_reading(spark):
    c, a, _ = frames(spark)
    t = zone.trusted_customers(c)
    k = zone.curated_customers(t, zone.trusted_readings(a, t))
    got = {r.customerName: r.x for r in k.collect()}
    assert got == {"Ann-new": 1.0, "Bo": 2.0}


def test_step_and_training_rows(spark):
    c, a, s = frames(spark)
    t = zone.trusted_customers(c)
    r = zone.trusted_readings(a, t)
    q = zone.trusted_steps(s, zone.curated_customers(t, r))
    assert names(q) == Counter({"Ann-new": 4, "Bo": 4})
    ml = zone.training_rows(r, q)
    assert names(ml) == Counter({"Bo": 8})
    assert ml.where(F.col("step_customerName") == "Ann-new").count() == 4
    assert ml.columns == zone.TRAINING_COLUMNS


@pytest.mark.parametrize("policy", [JoinPolicy(), JoinPolicy(broadcast_max_bytes=0, task_rows=1, task_pairs=1)])
def test_stored_rows_meet_without_their_customers_details(spark, monkeypatch, policy):
    c, a, s = frames(spark)
    t = zone.trusted_customers(c)
    r = zone.trusted_readings(a, t)
    q = zone.trusted_steps(s, zone.curated_customers(t, r))
    expected = Counter(map(tuple, zone.training_rows(r, q).collect()))
    met, join = [], zone.equi_join
    monkeypatch.setattr(zone, "equi_join", lambda big, small, *args, **how: met.append(big.columns + small.columns) or join(big, small, *args, **how))
    pairs = zone.training_rows_of_stored(r, q, policy)
    assert Counter(map(tuple, pairs.collect())) == expected and pairs.columns == zone.TRAINING_COLUMNS
    assert len(met) == 1 and not {"customerName", "email", "step_customerName", "step_email"} & set(met[0])


def test_salted_path_gives_the_same_rows(spark):
    c, a, s = frames(spark)
    t = zone.trusted_customers(c)
    tight = JoinPolicy(broadcast_max_bytes=0, task_rows=1, task_pairs=1)
    plain = JoinPolicy(broadcast_max_bytes=0, task_rows=10**9, task_pairs=10**18)
    r1 = zone.trusted_readings(a, t, tight)
    r2 = zone.trusted_readings(a, t, plain)
    assert sorted(map(repr, r1.collect())) == sorted(map(repr, r2.collect()))
    q = zone.trusted_steps(s, zone.curated_customers(t, r2), plain)
    m1 = zone.training_rows(r1, q, tight)
    m2 = zone.training_rows(r2, q, plain)
    assert sorted(map(repr, m1.collect())) == sorted(map(repr, m2.collect()))


def test_out_of_range_epoch_becomes_null(spark):
    from zonecraft.functions.time import epoch_ms_to_timestamp, iso_date_to_timestamp

    df = spark.createDataFrame(
        [(9223372036854, "2262-04-11"), (9223372036855, "2262-04-12"), (-99999999999999, "1677-09-22"), (T0, "1990-02-30")],
        "ms bigint, d string",
    )
    got = df.select(epoch_ms_to_timestamp("ms").isNull(), iso_date_to_timestamp("d").isNull()).collect()
    assert [tuple(r) for r in got] == [(False, False), (True, True), (True, False), (False, True)]


def test_dates_do_not_depend_on_session_time_zone(spark):
    from zonecraft.functions.time import iso_date_to_timestamp, utc_day

    df = spark.createDataFrame([("1990-05-17", T0 - 1)], "d string, ms bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone_name in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone_name)
            row = df.select(F.unix_millis(iso_date_to_timestamp("d")).alias("ms"), utc_day("ms").alias("day")).first()
            results.append((row.ms, row.day))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results == [(642902400000, dt.date(2023, 12, 31))] * 3


@pytest.mark.parametrize("policy", [JoinPolicy(), JoinPolicy(broadcast_max_bytes=-1)])
def test_training_rows_straight_from_landing(spark, policy):
    c, a, s = frames(spark)
    t = zone.trusted_customers(c)
    r = zone.trusted_readings(a, t)
    expected = Counter(map(tuple, zone.training_rows(r, zone.trusted_steps(s, zone.curated_customers(t, r))).collect()))
    assert expected and Counter(map(tuple, zone.training_rows_of_landing(c, a, s, policy).collect())) == expected


def test_only_earliest_readings_are_compared(spark):
    trusted = spark.createDataFrame([("a",), ("b",), ("n",)], "email string")
    rows = [("a", 5, 1.0), ("a", 5, 0.0), ("a", 6, 0.0), ("b", 7, 2.0), ("b", None, 0.0), ("n", None, 3.0), ("other", 1, 0.0), (None, 1, 0.0)]
    found = spark.createDataFrame(rows, "user string, timestamp long, x double").selectExpr("*", "x AS y", "x AS z")
    left = {tuple(r)[:3] for r in zone.earliest_readings(trusted, found).collect()}
    assert left == {("a", 5, 1.0), ("a", 5, 0.0), ("b", 7, 2.0), ("n", None, 3.0)}
