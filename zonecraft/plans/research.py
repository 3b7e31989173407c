"""Datasets for research and for the customers themselves.

* ``readings_consented_when_taken``: readings whose customer had consented by then;
* ``drift_tolerant_alignment``: pairs of one person's readings whose clocks differ a little;
* ``research_release``: paired readings under pseudonyms, for people outside;
* ``customer_data_export``: everything held about each customer.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import iso_date_to_timestamp
from ..operators.dedup import asc_nulls_last, first_per_key
from ..operators.joins import SPAN, equi_join, time_spans
from ..schemas import ACCELEROMETER_COLUMNS, CUSTOMER_COLUMNS, READING_COLUMNS
from ..session import work_dir
from ..sources import tables
from . import zone

STEP_KEY = ["email", "serialNumber", "sensorReadingTime", "distanceFromObject"]


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """Write a dataset in place of an earlier one and return it read back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def records_in_force(customers: DataFrame) -> DataFrame:
    """Each customer's records with the time ``__until`` which they were current (null: still are).

    Of records with the same ``lastUpdateDate`` the one that is current by the usual tie rules counts.
    """
    order = [key for c in zone.CUSTOMER_TIE_COLUMNS for key in asc_nulls_last(c)]
    records = first_per_key(customers.select(*CUSTOMER_COLUMNS), ["email", "lastUpdateDate"], order)
    following = F.lead("lastUpdateDate").over(Window.partitionBy("email").orderBy("lastUpdateDate"))
    return records.withColumn("__until", following)


def consented_readings(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Readings whose customer's record of that time carried a research consent given by then."""
    records = records_in_force(customers).select("email", "serialNumber", "lastUpdateDate", "shareWithResearchAsOfDate", "__until")
    # records without consent only end the time of earlier ones
    joined = equi_join(readings.select(*ACCELEROMETER_COLUMNS), records.where("shareWithResearchAsOfDate IS NOT NULL"), "user", "email")
    taken = F.col("timestamp")
    in_force = (taken >= F.col("lastUpdateDate")) & (F.col("__until").isNull() | (taken < F.col("__until")))
    return joined.where(in_force & (F.col("shareWithResearchAsOfDate") <= taken)).select(
        *ACCELEROMETER_COLUMNS, "serialNumber", "lastUpdateDate", "shareWithResearchAsOfDate"
    )


def readings_consented_when_taken(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict research dataset: readings taken under consent, stored."""
    rows = consented_readings(tables.readings(spark, tables_dir), tables.customers(spark, tables_dir))
    return _stored(rows, work_dir(spark, "consented-readings"))


def _timed_readings(readings: DataFrame) -> DataFrame:
    """Timed readings of known users, by ``email``; repeats stay."""
    # adding zero turns -0.0 into 0.0
    axes = [(F.col(c) + F.lit(0.0)).alias(c) for c in ("x", "y", "z")]
    return readings.where("user IS NOT NULL AND timestamp IS NOT NULL").select(F.col("user").alias("email"), "timestamp", *axes)


def _own_steps(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Timed step rows of curated customers' devices, by ``email``; repeats stay."""
    owners = zone.curated_serials(customers, readings).select("email", F.col("serialNumber").alias("__serial"))
    # the latest trusted records bound the curated ones and need no readings
    bound = zone.latest_customers(zone.trusted_customers(customers)).select("email", "serialNumber")
    timed = steps.where("serialNumber IS NOT NULL AND sensorReadingTime IS NOT NULL").select(*STEP_KEY[1:])
    return equi_join(timed, owners, "serialNumber", "__serial", small_bound=bound).select(*STEP_KEY)


def nearest_pairs(readings: DataFrame, own_steps: DataFrame, tolerance_ms: int = 5) -> DataFrame:
    """Each distinct step row with its person's nearest reading at most ``tolerance_ms`` away.

    Rows of either side are moved once, by person and short span of time.  There each
    instant keeps one reading, so a step row meets few of them.
    """
    order = [key for c in ("x", "y", "z") for key in asc_nulls_last(c)]
    timed = time_spans(readings.where("email IS NOT NULL").select("email", *READING_COLUMNS), "timestamp", tolerance_ms)
    first = F.min(F.struct(*[key.alias(f"k{i}") for i, key in enumerate(order)], "x", "y", "z")).alias("r")
    # the keys stay columns of their own, so that the rows lie ready for the join
    near = timed.repartition("email", SPAN).groupBy("email", SPAN, "timestamp").agg(first)
    near = near.select(F.col("email").alias("__email"), F.col(SPAN).alias("__near"), "timestamp", "r.x", "r.y", "r.z")
    steps = time_spans(own_steps.select(*STEP_KEY), "sensorReadingTime").repartition("email", SPAN)
    offset = F.col("timestamp") - F.col("sensorReadingTime")
    met = steps.join(near, (F.col("email") == F.col("__email")) & (F.col(SPAN) == F.col("__near")) & offset.between(-tolerance_ms, tolerance_ms))
    found = F.min(F.struct(F.abs(offset).alias("distance"), "timestamp", "x", "y", "z", offset.alias("offset_ms")))
    return met.groupBy(SPAN, *STEP_KEY).agg(found.alias("r")).select(*STEP_KEY, "r.timestamp", "r.x", "r.y", "r.z", "r.offset_ms")


def drift_tolerant_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same-person training table that bears clocks five milliseconds off, stored."""
    c, a, s = tables.customers(spark, tables_dir), tables.readings(spark, tables_dir), tables.steps(spark, tables_dir)
    # owners of step rows gave consent, so readings of others find no step row
    return _stored(nearest_pairs(_timed_readings(a), _own_steps(c, a, s)), work_dir(spark, "aligned"))


def pseudonym(value: str, secret: bytes) -> Column:
    """Keyed hash (HMAC-SHA256) of a text column: the same for equal texts, and useless without the secret."""
    key = secret.ljust(64, b"\0") if len(secret) <= 64 else None
    if key is None:
        raise ValueError("the secret may have at most 64 bytes")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.col(value).cast("binary")), 256))), 256)


def own_pairs(readings: DataFrame, own_steps: DataFrame) -> DataFrame:
    """Distinct readings with the distinct distances that the same person's device took at that instant.

    Rows are moved once, by person and instant, and lose their repeats there.
    """
    taken = readings.select("email", *READING_COLUMNS).repartition("email", "timestamp").distinct()
    steps = own_steps.select(F.col("email").alias("__email"), "sensorReadingTime", F.col("distanceFromObject").alias("distance"))
    steps = steps.repartition("__email", "sensorReadingTime").distinct()
    same = (F.col("email") == F.col("__email")) & (F.col("timestamp") == F.col("sensorReadingTime"))
    return taken.join(steps, same).select("email", *READING_COLUMNS, "distance")


def released_rows(pairs: DataFrame, customers: DataFrame, secret: bytes, crowd: int = 5) -> DataFrame:
    """Paired readings of the same person without personal data.

    Times count from a person's first pair, and a decade of birth is given only where
    at least ``crowd`` released persons share it.
    """
    people = pairs.groupBy("email").agg(F.min("timestamp").alias("__first"))
    born = zone.latest_customers(customers).select("email", (F.floor(F.year(iso_date_to_timestamp("birthDay")) / 10) * 10).cast("int").alias("decade"))
    people = people.join(born, "email", "left")
    shared = people.groupBy("decade").agg(F.count(F.lit(1)).alias("persons")).where(F.col("persons") >= crowd)
    people = people.join(shared.select("decade", F.col("decade").alias("birth_decade")), "decade", "left")
    people = people.select(F.col("email").alias("__email"), "__first", "birth_decade")
    return equi_join(pairs, people, "email", "__email").select(
        pseudonym("email", secret).alias("person"),
        (F.col("timestamp") - F.col("__first")).alias("elapsed_ms"),
        "x", "y", "z", "distance", "birth_decade",
    )


def research_release(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """The release for outside researchers, stored in place of an earlier one.

    With the same ``secret`` a person has the same pseudonym in every release.  Without
    one, a new secret is drawn and forgotten, so releases can't be linked.
    """
    c, a, s = tables.customers(spark, tables_dir), tables.readings(spark, tables_dir), tables.steps(spark, tables_dir)
    pairs = _stored(own_pairs(_timed_readings(a), _own_steps(c, a, s)), work_dir(spark, "own-pairs"))
    return _stored(released_rows(pairs, c, secret or secrets.token_bytes(32)), work_dir(spark, "research-release"))


EXPORT_COLUMNS = {
    "customerName": "string", "phone": "string", "serialNumber": "string", "shareWithResearchAsOfDate": "bigint",
    "shareWithPublicAsOfDate": "bigint", "shareWithFriendsAsOfDate": "bigint", "registrationDate": "bigint",
    "birthDay": "string", "lastUpdateDate": "bigint", "timestamp": "bigint", "x": "double", "y": "double", "z": "double",
    "sensorReadingTime": "bigint", "distanceFromObject": "bigint", "assessedAt": "bigint", "balanceScore": "double",
}


def held_data(customers: DataFrame, readings: DataFrame, steps: DataFrame, assessments: DataFrame) -> DataFrame:
    """Every row held about each account, whatever it consented to, in one wide table."""
    accounts = customers.where("email IS NOT NULL").select(F.col("email").alias("__email")).distinct()
    devices = customers.where("email IS NOT NULL").select(F.col("email").alias("__email"), F.col("serialNumber").alias("__serial")).distinct()
    parts = {
        "customer_landing": customers.where("email IS NOT NULL"),
        "accelerometer_landing": equi_join(readings, accounts, "user", "__email").withColumnRenamed("user", "email"),
        "step_trainer_landing": equi_join(steps, devices, "serialNumber", "__serial").withColumnRenamed("__email", "email"),
        "balance_assessments": equi_join(assessments, accounts, "email", "__email"),
    }
    rows = None
    for source, df in parts.items():
        columns = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in EXPORT_COLUMNS.items()]
        part = df.select("email", F.lit(source).alias("source"), *columns)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def customer_data_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything held about each customer, stored in order of accounts.

    A filter on ``email`` reads only the files and row groups that can hold it. The
    order goes on by source and time, so an account with very many rows takes several files.
    """
    c, a, s = tables.customers(spark, tables_dir), tables.readings(spark, tables_dir), tables.steps(spark, tables_dir)
    rows = held_data(c, a, s, tables.read_table(spark, tables_dir, "balance_assessments"))
    order = ["email", "source", "timestamp", "sensorReadingTime"]
    return _stored(rows.repartitionByRange(*order).sortWithinPartitions(*order), work_dir(spark, "customer-data"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landing tables registered as views.

_TIES = ", ".join(f"{c} NULLS LAST" for c in zone.CUSTOMER_TIE_COLUMNS)

CONSENTED_READINGS_SQL = f"""
SELECT a."user", a."timestamp", a.x, a.y, a.z, c.serialNumber, c.lastUpdateDate, c.shareWithResearchAsOfDate
FROM accelerometer_landing a JOIN (
  SELECT * EXCLUDE (rn), lead(lastUpdateDate) OVER (PARTITION BY email ORDER BY lastUpdateDate) AS until FROM (
    SELECT *, row_number() OVER (PARTITION BY email, lastUpdateDate ORDER BY {_TIES}) AS rn
    FROM customer_landing WHERE email IS NOT NULL AND lastUpdateDate IS NOT NULL) WHERE rn = 1) c
ON a."user" = c.email AND a."timestamp" >= c.lastUpdateDate AND (c.until IS NULL OR a."timestamp" < c.until)
WHERE c.shareWithResearchAsOfDate <= a."timestamp"
"""

DRIFT_ALIGNMENT_SQL = f"""
WITH r AS (SELECT DISTINCT email, "timestamp" AS t, x, y, z FROM ({zone.TRUSTED_READINGS_SQL})),
q AS (SELECT DISTINCT email, serialNumber, sensorReadingTime, distanceFromObject FROM ({zone.TRUSTED_STEPS_SQL})),
p AS (SELECT q.*, r.t AS "timestamp", r.x, r.y, r.z, r.t - q.sensorReadingTime AS offset_ms,
  row_number() OVER (PARTITION BY q.email, q.serialNumber, q.sensorReadingTime, q.distanceFromObject
    ORDER BY abs(r.t - q.sensorReadingTime), r.t, r.x NULLS LAST, r.y NULLS LAST, r.z NULLS LAST) AS rn
  FROM q JOIN r ON q.email = r.email AND r.t BETWEEN q.sensorReadingTime - 5 AND q.sensorReadingTime + 5)
SELECT * EXCLUDE (rn) FROM p WHERE rn = 1
"""

CUSTOMER_DATA_SQL = """
WITH accounts AS (SELECT DISTINCT email FROM customer_landing WHERE email IS NOT NULL),
devices AS (SELECT DISTINCT email, serialNumber FROM customer_landing WHERE email IS NOT NULL),
parts AS (
  SELECT email, 'customer_landing' AS source, * EXCLUDE (email) FROM customer_landing WHERE email IS NOT NULL
  UNION ALL BY NAME
  SELECT a."user" AS email, 'accelerometer_landing' AS source, a.* EXCLUDE ("user") FROM accelerometer_landing a JOIN accounts ON a."user" = accounts.email
  UNION ALL BY NAME
  SELECT d.email, 'step_trainer_landing' AS source, s.* FROM step_trainer_landing s JOIN devices d USING (serialNumber)
  UNION ALL BY NAME
  SELECT b.email, 'balance_assessments' AS source, b.* EXCLUDE (email) FROM balance_assessments b JOIN accounts USING (email))
SELECT email, source, customerName, phone, serialNumber, shareWithResearchAsOfDate, shareWithPublicAsOfDate,
  shareWithFriendsAsOfDate, registrationDate, birthDay, lastUpdateDate, "timestamp", x, y, z, sensorReadingTime,
  distanceFromObject, assessedAt, balanceScore
FROM parts
"""
