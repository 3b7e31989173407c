"""Newest times against those of the zone tables themselves."""

from comparisons import data_dir
from pyspark.sql import functions as F

from zonecraft.functions.time import in_epoch_range
from zonecraft.plans import freshness, zone

TIMES = {
    "customer_trusted": "lastUpdateDate",
    "accelerometer_trusted": "timestamp",
    "customers_curated": "lastUpdateDate",
    "step_trainer_trusted": "sensorReadingTime",
    "machine_learning_curated": "timestamp",
}


def test_newest_times_match_the_zone_tables(spark):
    folder = data_dir("sf0.001")
    rows = {r["zone_table"]: r for r in freshness.zone_freshness(spark, folder).withColumn("ms", F.unix_millis("newest_time")).collect()}
    built = zone.zone_tables(spark, folder)
    assert set(rows) == set(built)
    for name, column in TIMES.items():
        assert rows[name]["ms"] == built[name].where(in_epoch_range(column)).agg(F.max(column)).first()[0]
        assert abs(rows[name]["lag_hours"] - (rows[name]["newest_file"] - rows[name]["newest_time"]).total_seconds() / 3600) < 1e-6


def test_missing_times_and_files_give_null(spark):
    newest = spark.createDataFrame([("customer_trusted", None), ("accelerometer_trusted", 5)], "zone_table string, newest_ms long")
    lines = spark.createDataFrame([], "file_path string, file_time timestamp")
    rows = freshness.lag_behind(newest, lines).collect()
    assert len(rows) == 2 and all(r["newest_file"] is None and r["lag_hours"] is None for r in rows)
