"""The training table stored as a dataset divided by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import MS_PER_DAY, in_epoch_range
from ..session import work_dir
from ..sources.sinks import read_zone
from . import zone
from .zone_run import SCHEMAS

STORED_SCHEMA = T.StructType([*SCHEMAS["machine_learning_curated"].fields, T.StructField("day", T.DateType())])


def store_by_day(rows: DataFrame, path: str) -> None:
    """Write training rows as Parquet with one folder per UTC day of
    ``timestamp``, replacing the dataset at ``path``.

    Rows are gathered by day before the write, and days too large for one task
    are split, so each day ends up in few, evenly sized files.
    """
    ms = F.col("timestamp")
    day = F.date_from_unix_date(F.floor(F.when(in_epoch_range(ms), ms) / MS_PER_DAY).cast("int"))
    rows.withColumn("day", day).hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(path)


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with their ``day``; a filter on it reads that day only."""
    return read_zone(spark, path, STORED_SCHEMA, "parquet")


def day_summary(stored: DataFrame) -> DataFrame:
    """Rows, customers and first and last reading of every stored day."""
    return stored.groupBy("day").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("email").alias("customers"),
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
    )


def training_dataset_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the whole training table by day and list its days."""
    folder = work_dir(spark, "training-by-day")
    store_by_day(zone.machine_learning_curated(spark, tables_dir), folder)
    return day_summary(read_by_day(spark, folder))
