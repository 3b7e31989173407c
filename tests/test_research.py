"""Research datasets and the export of a customer's data."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from zonecraft.operators import joins
from zonecraft.plans import research, training, zone
from zonecraft.sources import tables

from comparisons import assert_same_bag, data_dir, duck_over
from hand_rows import CUSTOMER_COLS, READING_COLS, T0, customer
from test_plans import plan_text

CASES = [
    (research.readings_consented_when_taken, research.CONSENTED_READINGS_SQL),
    (research.drift_tolerant_alignment, research.DRIFT_ALIGNMENT_SQL),
    (research.customer_data_export, research.CUSTOMER_DATA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    con = duck_over(data_dir("odd"))
    con.execute(f"CREATE VIEW IF NOT EXISTS balance_assessments AS SELECT * FROM '{data_dir('odd')}/balance_assessments.parquet'")
    assert_same_bag(job(spark, data_dir("odd")), con, sql)


def test_only_the_record_of_the_time_counts(spark):
    """Consent given, dropped and given again, with readings before, between and after."""
    records = [
        customer("Ann", "a@example.com", None, "SN-1", T0, None, None, None, T0 + 10),
        customer("Ann", "a@example.com", None, "SN-1", None, None, None, None, T0 + 20),
        customer("Ann", "a@example.com", None, "SN-2", T0 + 35, None, None, None, T0 + 30),
    ]
    readings = [("a@example.com", T0 + t, 0.0, 0.0, 0.0) for t in (9, 10, 19, 20, 30, 34, 35, 99)] + [("a@example.com", None, 0.0, 0.0, 0.0)]
    rows = research.consented_readings(spark.createDataFrame(readings, READING_COLS), spark.createDataFrame(records, CUSTOMER_COLS))
    assert sorted((r.timestamp - T0, r.serialNumber) for r in rows.collect()) == [(10, "SN-1"), (19, "SN-1"), (35, "SN-2"), (99, "SN-2")]


def test_release_holds_every_pair_under_a_pseudonym(spark):
    folder, secret = data_dir("odd"), b"made up for this test"
    rows = research.research_release(spark, folder, secret)
    assert rows.columns == ["person", "elapsed_ms", "x", "y", "z", "distance", "birth_decade"]
    pairs = training.ml_curated_same_person(spark, folder).select("email", "timestamp", "x", "y", "z", "step_distanceFromObject").distinct().collect()
    first = {}
    for r in pairs:
        first[r.email] = min(first.get(r.email, r.timestamp), r.timestamp)
    names = {e: hmac.new(secret, e.encode(), hashlib.sha256).hexdigest() for e in first}
    want = sorted(((names[r[0]], r[1] - first[r[0]], *r[2:]) for r in pairs), key=repr)
    found = rows.collect()
    assert sorted((tuple(r)[:6] for r in found), key=repr) == want
    decades = {}
    for r in found:
        decades.setdefault(r.birth_decade, set()).add(r.person)
    assert all(len(people) >= 5 for decade, people in decades.items() if decade is not None) and len(decades) > 1
    latest = {r.email: r.birthDay for r in zone.latest_customers(tables.customers(spark, folder)).collect()}
    born = {names[e]: latest[e] for e in names}
    assert all(str(r.birth_decade)[:3] == born[r.person][:3] for r in found if r.birth_decade is not None)
    assert {r.person for r in research.research_release(spark, folder).collect()}.isdisjoint(names.values())


def test_one_accounts_data_is_read_by_itself(spark):
    text = plan_text(research.customer_data_export(spark, data_dir("odd")).where("email = 'a@example.com'"))
    assert "EqualTo(email,a@example.com)" in text


def test_clocks_that_differ_across_the_edge_of_a_span(spark):
    """Every distance from -6 to 6 ms around the edges of spans, before 1970 too; the nearest reading wins, then the earlier one."""
    edges = [k * joins.SPAN_MS for k in (-1, 0, 1, 8_000_000_000)]
    readings = [(f"{edge} {away} {at}", edge + at, 0.0, 0.0, 0.0) for edge in edges for away in range(-6, 7) for at in (-1, 0)]
    steps = [(email, "SN-1", t - int(email.split()[1]), 5) for email, t, *_ in readings] * 2
    rows = research.nearest_pairs(
        spark.createDataFrame(readings, "email string, timestamp long, x double, y double, z double"),
        spark.createDataFrame(steps, "email string, serialNumber string, sensorReadingTime long, distanceFromObject long"),
    )
    assert sorted((r.email, r.offset_ms) for r in rows.collect()) == sorted((email, int(email.split()[1])) for email, *_ in readings if abs(int(email.split()[1])) <= 5)


def test_alignment_moves_each_row_once(spark):
    """Rows are not copied to every millisecond within reach."""
    counts = plan_text(research.nearest_pairs(
        spark.createDataFrame([], "email string, timestamp long, x double, y double, z double"),
        spark.createDataFrame([], "email string, serialNumber string, sensorReadingTime long, distanceFromObject long"),
    )).count("Exchange hashpartitioning")
    assert counts <= 2


def test_aligned_axes_have_no_negative_zero(spark):
    readings = spark.createDataFrame([("a@example.com", T0, -0.0, 1.0, -0.0)], READING_COLS)
    row = research._timed_readings(readings).first()
    assert [str(v) for v in (row.x, row.y, row.z)] == ["0.0", "1.0", "0.0"]
