"""Readers and writers over files the tests write themselves."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from zonecraft.schemas import CUSTOMER_SCHEMA
from zonecraft.sources import landing as lf
from zonecraft.sources import sinks
from zonecraft.sources.sinks import export_jsonl, read_zone, write_zone

from hand_rows import CUSTOMERS, READINGS, STEPS, T0, frames


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def jsonl(rows, cols):
    return "".join(json.dumps(dict(zip(cols, r))) + "\n" for r in rows)


def test_typing_rules(spark):
    lines = spark.createDataFrame(
        [
            ("accelerometer/landing/f.json", 1, '{"user": "u", "timestamp": "17", "x": "0.5", "y": 1, "z": 1.0}'),
            ("accelerometer/landing/f.json", 2, '{"user": 5, "timeStamp": 3, "x": true, "y": "a", "z": null}'),
            ("accelerometer/landing/f.json", 3, '{"user": "v", "timestamp": 1.5, "firmwareVersion": "2.1"}'),
        ],
        "file_path string, line_no int, line string",
    )
    rows, _ = lf.accepted_rows(lines, "accelerometer")
    got = {r.line_no: r for r in rows.collect()}
    assert (got[1].user, got[1].timestamp, got[1].x, got[1].y, got[1].z) == ("u", 17, 0.5, 1.0, 1.0)
    assert (got[2].user, got[2].timestamp, got[2].x, got[2].y, got[2].z) == (None, None, None, None, None)
    assert (got[3].timestamp, got[3].firmwareVersion, got[1].firmwareVersion) == (None, "2.1", None)
    assert rows.columns == ["user", "timestamp", "x", "y", "z", "firmwareVersion", "file_path", "line_no"]


def test_strict_scan_names_the_bad_file(spark):
    lines = spark.createDataFrame(
        [("customer/landing/a.json", 1, '{"email": "x"}'), ("customer/landing/b.json", 1, '{"email": ')],
        "file_path string, line_no int, line string",
    )
    with pytest.raises(ValueError, match="customer/landing/b.json"):
        lf.strict_scan(lines)


def test_zone_sink_round_trip_keeps_nulls_and_replaces(spark):
    c, _, _ = frames(spark)
    folder = tempfile.mkdtemp() + "/customer/trusted"
    long_name = c.limit(1).withColumn("customerName", F.lit("Ø" * 3000))
    df = c.unionByName(long_name)
    write_zone(df, folder)
    write_zone(df, folder)
    back = read_zone(spark, folder, CUSTOMER_SCHEMA)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_read_zone_refuses_half_written_folder(spark):
    folder = tempfile.mkdtemp() + "/t"
    write(f"{folder}/part-0.json", '{"email": "x"}\n')
    with pytest.raises(FileNotFoundError):
        read_zone(spark, folder, CUSTOMER_SCHEMA)


def test_export_form_writes_epoch_ms_and_nulls(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string").select(
        F.timestamp_millis(F.lit(T0)).alias("t"), F.lit(None).cast("timestamp").alias("n"), "b"
    )
    folder = tempfile.mkdtemp() + "/e"
    export_jsonl(df, folder)
    line = spark.read.text(folder).first().value
    assert json.loads(line) == {"t": T0, "n": None, "b": None}


def _landing_root(spark, customers=CUSTOMERS):
    root = tempfile.mkdtemp()
    cols_c = [f.name for f in CUSTOMER_SCHEMA.fields]
    write(f"{root}/customer/landing/c.json", jsonl(customers, cols_c))
    write(f"{root}/accelerometer/landing/a.json", jsonl(READINGS, ["user", "timestamp", "x", "y", "z"]))
    write(f"{root}/step_trainer/landing/s.json", jsonl(STEPS, ["sensorReadingTime", "serialNumber", "distanceFromObject"]))
    return root


def test_zone_files_are_compressed_and_hold_few_rows_each(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FILE_ROWS", 300)
    rows = spark.range(1000).selectExpr("id", "'Ada Example' AS customerName", "CAST(NULL AS STRING) AS phone").coalesce(1)
    sinks.write_zone(rows, f"{tmp_path}/zone")
    files = list((tmp_path / "zone").glob("part-*"))
    assert len(files) == 4 and all(f.name.endswith(".json.gz") for f in files)
    assert sum(f.stat().st_size for f in files) * 4 < sum(len(line) + 1 for line in rows.toJSON().collect())
    back = sinks.read_zone(spark, f"{tmp_path}/zone", rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())
