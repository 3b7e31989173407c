"""Views of the training table: hot instants, cross-person audit, same-person
rows, an anonymous feature table, its size, and a repeatable sample.

The training table pairs rows by time alone.  Several questions about it are
answered from per-(e-mail, instant) counts of its two inputs, which are far
smaller than the pairs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import equi_join, prefix_columns
from ..schemas import ACCELEROMETER_COLUMNS
from ..sources import tables
from . import zone


def top_instants(reading_rows: DataFrame, step_rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` instants with the most training pairs, ties by smaller instant
    (from zone rows)."""
    r, q = zone.row_counts_by_email_time(reading_rows, step_rows)
    return top_instants_from_counts(r, q, n)


def top_instants_from_counts(reading_counts: DataFrame, step_counts: DataFrame, n: int = 20) -> DataFrame:
    """Top instants from per-(e-mail, instant) row counts of the two sides."""
    a = reading_counts.groupBy(F.col("timestamp").alias("key")).agg(F.sum("rows").alias("accelerometer_rows"))
    s = step_counts.groupBy(F.col("sensorReadingTime").alias("key")).agg(F.sum("rows").alias("step_rows"))
    pairs = a.join(s, "key").select(
        F.col("key").alias("instant"),
        F.col("accelerometer_rows").cast("long").alias("accelerometer_rows"),
        F.col("step_rows").cast("long").alias("step_rows"),
        zone.as_bigint(zone.product("accelerometer_rows", "step_rows")).alias("pairs"),
    )
    top = pairs.orderBy(F.desc("pairs"), F.asc("instant")).limit(n)
    # the window runs over the n rows that are left
    rank = F.row_number().over(Window.orderBy(F.desc("pairs"), F.asc("instant")))
    return top.withColumn("rank", rank.cast("int"))


def _landing(spark: SparkSession, tables_dir: str):
    return tables.customers(spark, tables_dir), tables.readings(spark, tables_dir), tables.steps(spark, tables_dir)


def hot_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty instants that contribute most rows to the training table."""
    c, a, s = _landing(spark, tables_dir)
    return top_instants_from_counts(zone.reading_counts(c, a), zone.step_counts(c, a, s))


def person_pairs(reading_rows: DataFrame, step_rows: DataFrame) -> DataFrame:
    """Training pairs per (e-mail, step e-mail), from zone rows."""
    r, q = zone.row_counts_by_email_time(reading_rows, step_rows)
    return person_pairs_from_counts(r, q)


def person_pairs_from_counts(reading_counts: DataFrame, step_counts: DataFrame) -> DataFrame:
    """Training pairs per (e-mail, step e-mail) from per-(e-mail, instant)
    counts: at each instant, a readings of one e-mail and s step rows of
    another make a*s pairs."""
    a = reading_counts.select("email", F.col("timestamp").alias("t"), F.col("rows").alias("a"))
    s = step_counts.select(
        F.col("email").alias("step_email"), F.col("sensorReadingTime").alias("step_t"), F.col("rows").alias("s")
    )
    joined = equi_join(a, s, "t", "step_t")
    return joined.groupBy("email", "step_email").agg(
        zone.as_bigint(F.sum(zone.product("a", "s"))).alias("pairs"),
        F.min("t").alias("first_instant"),
        F.max("t").alias("last_instant"),
    )


def cross_person_pairs(reading_rows: DataFrame, step_rows: DataFrame) -> DataFrame:
    """Training pairs per (e-mail, step e-mail) where the two differ."""
    return person_pairs(reading_rows, step_rows).where(F.col("email") != F.col("step_email"))


def cross_person_training_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows that pair one person's reading with another's step row."""
    c, a, s = _landing(spark, tables_dir)
    pairs = person_pairs_from_counts(zone.reading_counts(c, a), zone.step_counts(c, a, s))
    return pairs.where(F.col("email") != F.col("step_email"))


def same_person_rows(reading_rows: DataFrame, step_rows: DataFrame) -> DataFrame:
    """Training rows whose two readings belong to the same e-mail.

    The e-mail equality is part of the join key, so only same-person pairs are
    ever produced.
    """
    q = prefix_columns(step_rows.select(*zone.STEP_TRUSTED_COLUMNS), zone.STEP_PREFIX, keep=["sensorReadingTime"])
    joined = equi_join(
        reading_rows.select(*zone.TRUSTED_READING_COLUMNS),
        q,
        ["timestamp", "email"],
        ["sensorReadingTime", zone.STEP_PREFIX + "email"],
    )
    return joined.select(*zone.TRAINING_COLUMNS)


def ml_curated_same_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows whose accelerometer and step readings share an e-mail."""
    return same_person_landing(*_landing(spark, tables_dir))


def same_person_landing(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Same-person training rows straight from the landing tables.

    Narrow readings and step rows meet first, so customer details are added only
    to rows that stay.
    """
    trusted = zone.trusted_customers(customers)
    owners = zone.curated_serials(customers, readings).select(F.col("email").alias("__owner"), F.col("serialNumber").alias("__serial"))
    bound = zone.latest_customers(trusted).select("email", "serialNumber")
    owned = equi_join(steps.where("sensorReadingTime IS NOT NULL"), owners, "serialNumber", "__serial", small_bound=bound).select(
        "__owner", "sensorReadingTime", F.col("distanceFromObject").alias(f"{zone.STEP_PREFIX}distanceFromObject")
    )
    same = (F.col("user") == F.col("__owner")) & (F.col("timestamp") == F.col("sensorReadingTime"))
    pairs = readings.select(*ACCELEROMETER_COLUMNS).join(owned, same).drop("__owner")
    curated = prefix_columns(zone.curated_customers(trusted, readings), zone.STEP_PREFIX)
    people = trusted.join(curated, F.col("email") == F.col(f"{zone.STEP_PREFIX}email"))
    return pairs.join(people, F.col("user") == F.col("email")).select(*zone.TRAINING_COLUMNS)


def training_features(training: DataFrame) -> DataFrame:
    """Anonymous feature rows: time, axes, distance and a same-person flag."""
    same = F.coalesce(F.col("email") == F.col("step_email"), F.lit(False))
    return training.select(
        "timestamp", "x", "y", "z", F.col("step_distanceFromObject").alias("distance"), same.alias("same_person")
    )


def ml_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table of the training rows without personal data."""
    return training_features(zone.machine_learning_curated(spark, tables_dir))


def training_size(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Row count of the training table computed before building any zone.

    The per-(e-mail, instant) counts of the two trusted zones are summed per
    instant, and the table size is the sum over instants of their product.
    Only aggregates are joined.
    """
    a = zone.reading_counts(customers, readings).groupBy(F.col("timestamp").alias("key")).agg(F.sum("rows").alias("a"))
    s = (
        zone.step_counts(customers, readings, steps)
        .groupBy(F.col("sensorReadingTime").alias("key"))
        .agg(F.sum("rows").alias("s"))
    )
    return a.join(s, "key").agg(
        F.coalesce(F.sum(zone.product("a", "s")), F.lit(0)).cast("double").alias("estimated_rows")
    )


def approx_ml_curated_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the training table, from aggregates of the landing tables."""
    return training_size(
        tables.customers(spark, tables_dir), tables.readings(spark, tables_dir), tables.steps(spark, tables_dir)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landing tables registered as views.

HOT_INSTANTS_SQL = f"""
WITH a AS (SELECT "timestamp" AS instant, count(*) AS a FROM ({zone.TRUSTED_READINGS_SQL})
           WHERE "timestamp" IS NOT NULL GROUP BY 1),
s AS (SELECT sensorReadingTime AS instant, count(*) AS s FROM ({zone.TRUSTED_STEPS_SQL})
      WHERE sensorReadingTime IS NOT NULL GROUP BY 1)
SELECT instant, a::BIGINT AS accelerometer_rows, s::BIGINT AS step_rows, (a * s)::BIGINT AS pairs,
  row_number() OVER (ORDER BY a * s DESC, instant)::INTEGER AS rank
FROM a JOIN s USING (instant)
ORDER BY pairs DESC, instant LIMIT 20
"""

CROSS_PERSON_SQL = f"""
SELECT email, step_email, count(*)::BIGINT AS pairs, min("timestamp") AS first_instant,
  max("timestamp") AS last_instant
FROM ({zone.TRAINING_ROWS_SQL})
WHERE email <> step_email GROUP BY 1, 2
"""

SAME_PERSON_SQL = f"""
SELECT * FROM ({zone.TRAINING_ROWS_SQL}) WHERE email = step_email
"""

TRAINING_FEATURES_SQL = f"""
SELECT "timestamp", x, y, z, step_distanceFromObject AS distance,
  coalesce(email = step_email, false) AS same_person
FROM ({zone.TRAINING_ROWS_SQL})
"""

TRAINING_SIZE_SQL = f"""
SELECT count(*)::DOUBLE AS estimated_rows FROM ({zone.TRAINING_ROWS_SQL})
"""
