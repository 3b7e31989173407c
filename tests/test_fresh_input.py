"""Jobs read their input files anew when these have changed in the same session."""

import json
import os
from zonecraft.plans import zone
from zonecraft.schemas import CUSTOMER_SCHEMA


def customer(k: int) -> dict:
    return {f.name: 1_770_000_000_000 if f.dataType.typeName() == "long" else f"{f.name}{k}" for f in CUSTOMER_SCHEMA.fields}


def write_tables(spark, folder: str, n: int) -> None:
    people = [customer(k) for k in range(n)]
    spark.createDataFrame(people, CUSTOMER_SCHEMA).write.mode("overwrite").parquet(f"{folder}/customer_landing.parquet")
    readings = [(p["email"], 5, 0.1, 0.2, 0.3) for p in people]
    spark.createDataFrame(readings, "user string, timestamp long, x double, y double, z double").write.mode("overwrite").parquet(
        f"{folder}/accelerometer_landing.parquet"
    )
    steps = [(5, p["serialNumber"], 9) for p in people]
    spark.createDataFrame(steps, "sensorReadingTime long, serialNumber string, distanceFromObject long").write.mode("overwrite").parquet(
        f"{folder}/step_trainer_landing.parquet"
    )


def test_training_table_follows_its_input(spark, tmp_path):
    for n in (2, 5):
        write_tables(spark, str(tmp_path), n)
        assert zone.machine_learning_curated(spark, str(tmp_path)).count() == n * n
        assert zone.customer_trusted_to_curated(spark, str(tmp_path)).count() == n
