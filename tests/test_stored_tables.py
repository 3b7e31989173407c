"""Stored tables: restarted appends, merged versions, the catalog, days, and
the list of lines to repair.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from hand_rows import T0, frames

from zonecraft.plans import  training_days, zone
from zonecraft.schemas import zone_path
from zonecraft.session import work_dir
from zonecraft.sources.sinks import write_zone


def landing_root(spark) -> str:
    root = work_dir(spark, "stored")
    for entity, df in zip(("customer", "accelerometer", "step_trainer"), frames(spark)):
        write_zone(df, zone_path(root, entity, "landing"))
    return root


def test_training_rows_by_day(spark):
    rows = zone.training_rows(*_trusted(spark))
    folder = work_dir(spark, "days")
    training_days.store_by_day(rows, folder)
    training_days.store_by_day(rows, folder)
    stored = training_days.read_by_day(spark, folder)
    assert sorted(stored.drop("day").collect(), key=repr) == sorted(rows.collect(), key=repr)
    summary = [tuple(r) for r in training_days.day_summary(stored).collect()]
    assert summary == [(dt.date(2024, 1, 1), rows.count(), 1, T0 + 1000, T0 + 1000)]
    plan = stored.where("day = DATE'2024-01-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def _trusted(spark):
    customers, readings, steps = frames(spark)
    trusted = zone.trusted_customers(customers)
    trusted_readings = zone.trusted_readings(readings, trusted)
    return trusted_readings, zone.trusted_steps(steps, zone.curated_customers(trusted, trusted_readings))
