"""Physical-plan properties and partition-count invariance."""

from __future__ import annotations

import pytest

from zonecraft.operators import joins
from zonecraft.plans import  zone

from comparisons import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_research_filter_reaches_the_scan(spark):
    text = plan_text(zone.customer_landing_to_trusted(spark, data_dir("odd")))
    assert "PushedFilters: [IsNotNull(shareWithResearchAsOfDate)]" in text


@pytest.mark.parametrize("job", [zone.machine_learning_curated])
def test_same_rows_for_any_partition_count(spark, job):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(repr, job(spark, folder).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(map(repr, job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_joins_of_unbuilt_tables_are_planned_from_the_landing_tables(spark, monkeypatch):
    """Making the training table measures trusted customers alone and counts only landed times."""
    measured, counted = [], []

    def fits(df, *args):
        measured.append(df.columns)
        return real_fits(df, *args)

    def hot(big, small, *args):
        counted.append((big.columns, small.columns, plan_text(big).count("Join"), plan_text(small).count("Join")))
        return real_hot(big, small, *args)

    real_fits, real_hot = joins.fits_broadcast, joins.hot_keys
    monkeypatch.setattr(joins, "fits_broadcast", fits)
    monkeypatch.setattr(joins, "hot_keys", hot)
    zone.machine_learning_curated(spark, data_dir("odd"))
    assert counted == [(["timestamp"], ["sensorReadingTime"], 0, 0)]
    assert len(measured) == 2 and not any("distanceFromObject" in columns for columns in measured)


def test_trusted_steps_are_made_without_planning_the_training_table(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(joins, "hot_keys", lambda *args: searched.append(args))
    zone.step_trainer_landing_to_trusted(spark, data_dir("odd"))
    assert searched == []


def exchanges(df) -> int:
    return plan_text(df).count("Exchange hashpartitioning")
