"""Approximate answers: distinct users per day, magnitude quantiles, and a
repeatable random sample of the trusted readings.

Sketches (HyperLogLog++ and the quantile summaries behind
``percentile_approx``) merge partial results from every partition, so heavy
users and days never hold their raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..operators.joins import equi_join
from ..schemas import ACCELEROMETER_COLUMNS, CUSTOMER_COLUMNS
from ..sources import tables
from . import zone
from .activity import consented, magnitude

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# daily estimate well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch; rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_users_per_day(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per UTC day (HyperLogLog++, relative error rsd)."""
    r = readings.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
    return r.groupBy(utc_day("timestamp").alias("day")).agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("users")
    )


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active users per UTC day."""
    return distinct_users_per_day(tables.readings(spark, tables_dir))


def magnitude_quantiles(readings: DataFrame, customers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per consenting user: reading count and approximate p50 and p95 magnitude."""
    r = readings.where(
        F.col("timestamp").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    ).select("user", magnitude().alias("m"))
    q = F.percentile_approx("m", [0.5, 0.95], accuracy)
    per_user = consented(r, customers).groupBy("user").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return per_user.select("user", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_magnitude_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 95th percentile of motion magnitude per consenting user."""
    return magnitude_quantiles(tables.readings(spark, tables_dir), tables.customers(spark, tables_dir))


def bernoulli_keep(seed: int, fraction: float, *ids) -> F.Column:
    """Keep a row with probability ``fraction``, decided by a hash of the seed
    and the row's stable ids, so the same seed keeps the same rows."""
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), *ids), F.lit(scale))
    return u < F.lit(int(fraction * scale))


def sampled_readings(
    readings_with_ids: DataFrame, customers_with_ids: DataFrame, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Independent Bernoulli sample of the trusted accelerometer rows.

    Every trusted row is one pair of a stored reading and a stored customer
    record; the decision hashes both rows' stable ids, which makes the draw
    independent of partitioning and task order.
    """
    t = customers_with_ids.where(F.col("shareWithResearchAsOfDate").isNotNull()).select(
        *CUSTOMER_COLUMNS, F.col("__row_id").alias("__cid")
    )
    r = readings_with_ids.select(*ACCELEROMETER_COLUMNS, F.col("__row_id").alias("__rid"))
    pairs = equi_join(r, t, "user", "email")
    return pairs.where(bernoulli_keep(seed, fraction, F.col("__rid"), F.col("__cid"))).select(
        *zone.TRUSTED_READING_COLUMNS
    )


def sampled_trusted_readings(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable one-percent sample of the trusted accelerometer rows."""
    return sampled_readings(
        tables.readings(spark, tables_dir, row_ids=True),
        tables.customers(spark, tables_dir, row_ids=True),
        fraction,
        seed,
    )
