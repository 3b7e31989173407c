"""Named Parquet tables in one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ACCELEROMETER_SCHEMA, CUSTOMER_SCHEMA, STEP_SCHEMA


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def customers(spark: SparkSession, tables_dir: str, row_ids: bool = False) -> DataFrame:
    """Customer landing records in declared column order."""
    df = read_table(spark, tables_dir, "customer_landing")
    if row_ids:
        return with_row_ids(df).select(*CUSTOMER_SCHEMA.names, "__row_id")
    return df.select(*CUSTOMER_SCHEMA.names)


def readings(spark: SparkSession, tables_dir: str, row_ids: bool = False) -> DataFrame:
    """Accelerometer landing readings with the axes as DOUBLE."""
    df = read_table(spark, tables_dir, "accelerometer_landing")
    if row_ids:
        df = with_row_ids(df)
    extra = ["__row_id"] if row_ids else []
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in ACCELEROMETER_SCHEMA.fields], *extra)


def steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-trainer landing readings, including the undeclared distance field."""
    df = read_table(spark, tables_dir, "step_trainer_landing")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in STEP_SCHEMA.fields])


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landing-file lines: ``file_path, file_time, line_no, line``.

    A line may repeat a key, as JSON allows; its last value then counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, tables_dir, "landing_files").select("file_path", "file_time", "line_no", "line")


def with_row_ids(df: DataFrame, name: str = "__row_id") -> DataFrame:
    """Add a stable id per stored row: a hash of its file and row position.

    The id does not depend on how files are split into partitions or in which
    order tasks run, so anything derived from it is repeatable.
    """
    from pyspark.sql import functions as F

    return df.withColumn(name, F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
