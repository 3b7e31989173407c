"""Approximate answers stay within their stated error; the sample and the
model meet their bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from zonecraft.plans import estimates, models, training, zone
from zonecraft.sources import tables

from comparisons import data_dir


def test_distinct_users_within_five_percent(spark):
    folder = data_dir("sf0.01")
    r = tables.readings(spark, folder)
    est = {row.day: row.users for row in estimates.approx_distinct_users_per_day(spark, folder).collect()}
    exact = {
        row.day: row.n
        for row in r.where("user is not null and timestamp is not null")
        .groupBy(F.to_date(F.timestamp_millis("timestamp")).alias("day"))
        .agg(F.count_distinct("user").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_training_size_is_exact(spark):
    folder = data_dir("odd")
    est = training.approx_ml_curated_size(spark, folder).first().estimated_rows
    assert est == zone.machine_learning_curated(spark, folder).count()


def test_sample_bounds_and_repeatability(spark):
    folder = data_dir("sf0.01")
    n = zone.accelerometer_landing_to_trusted(spark, folder).count()
    a = estimates.sampled_trusted_readings(spark, folder, seed=5)
    rows = sorted(map(repr, a.collect()))
    assert abs(len(rows) - 0.01 * n) <= 5 * math.sqrt(0.01 * 0.99 * n)
    assert rows == sorted(map(repr, estimates.sampled_trusted_readings(spark, folder, seed=5).collect()))
    population = set(map(repr, zone.accelerometer_landing_to_trusted(spark, folder).collect()))
    assert set(rows) <= population


def test_distance_model_beats_baseline(spark):
    folder = data_dir("sf0.01")
    row = models.distance_from_motion_model(spark, folder).first()
    assert row.test_rows > 0
    assert row.model_rmse <= 0.8 * row.baseline_rmse
