"""Health and compaction of continuous jobs, heavy keys and tables stored by instant."""

from __future__ import annotations

import os
import random
import tempfile

from zonecraft.operators.joins import JoinPolicy
from zonecraft.plans import instants, zone

from comparisons import assert_same_bag, data_dir, duck_over, rows_of
from test_plans import plan_text


def test_tables_by_instant_are_paired_without_a_shuffle(spark):
    folder = data_dir("odd")
    assert_same_bag(instants.trusted_tables_by_instant(spark, folder, parts=5), duck_over(folder), instants.INSTANTS_SQL)
    readings, steps = (spark.table(f"{name}_by_instant") for name in instants.TIME_COLUMNS)
    built = zone.zone_tables(spark, folder)
    assert rows_of(readings) == rows_of(built["accelerometer_trusted"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = zone.training_rows(readings, steps, JoinPolicy(broadcast_max_bytes=-1))
        assert "Exchange" not in plan_text(pairs)
        assert rows_of(pairs) == rows_of(built["machine_learning_curated"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
