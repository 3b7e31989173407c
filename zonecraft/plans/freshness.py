"""How far the zone tables lag behind the delivered landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import in_epoch_range
from ..sources import tables
from . import zone

# The landing entity whose folder holds each zone table.
ENTITIES = {
    "customer_trusted": "customer",
    "accelerometer_trusted": "accelerometer",
    "customers_curated": "customer",
    "step_trainer_trusted": "step_trainer",
    "machine_learning_curated": "step_trainer",
}


def newest_times(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """``zone_table`` and ``newest_ms`` of every zone table, null where it holds no valid time.

    Only the times at which trusted rows exist are needed, so the zone tables
    are not built.
    """
    trusted = zone.trusted_customers(customers)
    readers = readings.where(F.col("user").isNotNull()).select(F.col("user").alias("email")).distinct()
    read = zone.reading_counts(customers, readings).select(F.col("timestamp").alias("time")).distinct()
    stepped = zone.step_counts(customers, readings, steps).select(F.col("sensorReadingTime").alias("time")).distinct()
    times = {
        "customer_trusted": trusted.select(F.col("lastUpdateDate").alias("time")),
        "accelerometer_trusted": read,
        "customers_curated": zone.latest_customers(trusted).join(readers, "email", "left_semi").select(F.col("lastUpdateDate").alias("time")),
        "step_trainer_trusted": stepped,
        "machine_learning_curated": read.join(stepped, "time", "left_semi"),
    }
    found = None
    for name, df in times.items():
        row = df.where(in_epoch_range("time")).agg(F.max("time").alias("newest_ms")).select(F.lit(name).alias("zone_table"), "newest_ms")
        found = row if found is None else found.unionByName(row)
    return found


def lag_behind(newest: DataFrame, lines: DataFrame) -> DataFrame:
    """Each table's newest time beside the newest file below its entity's landing folder."""
    entity = F.regexp_extract("file_path", "^([^/]+)/landing/", 1)
    files = lines.groupBy(entity.alias("entity")).agg(F.max("file_time").alias("newest_file"))
    of_table = F.create_map(*[F.lit(x) for pair in ENTITIES.items() for x in pair])
    lag = (F.unix_micros("newest_file") - F.col("newest_ms") * 1000) / 3.6e9
    return (
        newest.withColumn("entity", of_table[F.col("zone_table")])
        .join(files, "entity", "left")
        .select("zone_table", F.timestamp_millis("newest_ms").alias("newest_time"), "newest_file", lag.alias("lag_hours"))
    )


def zone_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest time and lag of every zone table."""
    newest = newest_times(tables.customers(spark, tables_dir), tables.readings(spark, tables_dir), tables.steps(spark, tables_dir))
    return lag_behind(newest, tables.landing_lines(spark, tables_dir))
