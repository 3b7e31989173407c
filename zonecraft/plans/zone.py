"""Zone pipeline: landing -> trusted -> curated -> training table.

Each zone table is a plain function of DataFrames, so the same logic serves a
file-to-file run (:mod:`zonecraft.plans.zone_run`) and ad-hoc use.

Personal data is kept in every zone table, and the training table pairs
readings by time alone, so a row can combine two different people.  Callers
that need anonymous rows select columns (see
:func:`zonecraft.plans.training.training_features`) or filter on
``email = step_email``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.consent import research_consent
from ..operators.dedup import asc_nulls_last, desc_nulls_last, first_per_key, latest_per_key
from ..operators.joins import DEFAULT_POLICY, JoinPolicy, among, equi_join, fits_broadcast, key_counts, prefix_columns
from ..schemas import ACCELEROMETER_COLUMNS, CUSTOMER_COLUMNS, READING_COLUMNS
from ..sources import tables

STEP_PREFIX = "step_"

# Columns of the tables this module produces, in order.
TRUSTED_READING_COLUMNS = ACCELEROMETER_COLUMNS + CUSTOMER_COLUMNS
CURATED_COLUMNS = CUSTOMER_COLUMNS + ACCELEROMETER_COLUMNS
STEP_TRUSTED_COLUMNS = (
    ["sensorReadingTime", "serialNumber", "distanceFromObject"]
    + [c for c in CURATED_COLUMNS if c != "serialNumber"]
)
TRAINING_COLUMNS = (
    TRUSTED_READING_COLUMNS
    + ["sensorReadingTime"]
    + [STEP_PREFIX + c for c in STEP_TRUSTED_COLUMNS if c != "sensorReadingTime"]
)

# Customer columns that break ties after lastUpdateDate, in column order.
CUSTOMER_TIE_COLUMNS = [c for c in CUSTOMER_COLUMNS if c not in ("email", "lastUpdateDate")]


def trusted_customers(customers: DataFrame) -> DataFrame:
    """Customer records with a research-consent date; repeats stay."""
    return customers.where(research_consent()).select(*CUSTOMER_COLUMNS)


def trusted_readings(
    readings: DataFrame, trusted: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Every pair of a reading and a trusted customer row with user = email.

    A user with d trusted rows and n readings gives d*n rows.  Readings taken
    before the consent date are kept.
    """
    joined = equi_join(
        readings.select(*ACCELEROMETER_COLUMNS), trusted.select(*CUSTOMER_COLUMNS), "user", "email", policy=policy
    )
    return joined.select(*TRUSTED_READING_COLUMNS)


def latest_customers(customers: DataFrame) -> DataFrame:
    """The current record of every e-mail: latest lastUpdateDate, ties broken
    by the other columns ascending, nulls last."""
    return latest_per_key(customers.select(*CUSTOMER_COLUMNS), "email", "lastUpdateDate", CUSTOMER_TIE_COLUMNS)


def first_readings(trusted_reading_rows: DataFrame) -> DataFrame:
    """Smallest reading per user by timestamp, x, y, z ascending, nulls last."""
    order = []
    for c in READING_COLUMNS:
        order += asc_nulls_last(c)
    return first_per_key(trusted_reading_rows.select(*ACCELEROMETER_COLUMNS), "user", order)


def curated_with_counts(trusted: DataFrame, trusted_reading_rows: DataFrame) -> DataFrame:
    """Curated rows plus, per e-mail, its trusted records (``__d``) and its
    trusted reading rows (``__r``).  ``__d * __r`` summed over the rows is the
    size of the trusted-zone join before one row per e-mail is kept."""
    order = desc_nulls_last("lastUpdateDate")
    for c in CUSTOMER_TIE_COLUMNS:
        order += asc_nulls_last(c)
    customer = first_per_key(trusted.select(*CUSTOMER_COLUMNS), "email", order, extra={"__d": F.count(F.lit(1))})
    reading_order = []
    for c in READING_COLUMNS:
        reading_order += asc_nulls_last(c)
    reading = first_per_key(
        trusted_reading_rows.select(*ACCELEROMETER_COLUMNS), "user", reading_order, extra={"__r": F.count(F.lit(1))}
    )
    joined = customer.join(reading, customer["email"] == reading["user"], "inner")
    return joined.select(*CURATED_COLUMNS, "__d", "__r")


def curated_customers(trusted: DataFrame, trusted_reading_rows: DataFrame) -> DataFrame:
    """One row per trusted e-mail that has a trusted reading.

    Both sides are reduced to one row per key before they meet (map-side
    combined aggregates), so the join is one-to-one however many readings
    or versions an account has.
    """
    return curated_with_counts(trusted, earliest_readings(trusted, trusted_reading_rows)).select(*CURATED_COLUMNS)


def earliest_readings(trusted: DataFrame, reading_rows: DataFrame) -> DataFrame:
    """The readings among which every trusted user's first one is: those at the user's smallest time.

    Whole readings are compared in sorted order, for which a task would have to hold
    everything it reads.  Smallest times need room for one number a user, and leave
    few readings to compare.
    """
    rows = reading_rows.select(*ACCELEROMETER_COLUMNS).where(F.col("user").isNotNull())
    smallest = rows.groupBy("user").agg(F.min("timestamp").alias("timestamp"))
    return among(rows, ["user", "timestamp"], smallest.join(trusted, F.col("user") == F.col("email"), "left_semi"))


def trusted_steps(
    steps: DataFrame, curated: DataFrame, policy: JoinPolicy = DEFAULT_POLICY, curated_bound: DataFrame | None = None
) -> DataFrame:
    """Every pair of a step row and a curated customer with the same serial.

    ``curated_bound``, a frame at least as large as ``curated``, is measured in
    its place where that is not stored yet.
    """
    step_cols = ["sensorReadingTime", "serialNumber", "distanceFromObject"]
    k = curated.select(*CURATED_COLUMNS).withColumnRenamed("serialNumber", "__serial")
    joined = equi_join(steps.select(*step_cols), k, "serialNumber", "__serial", policy=policy, small_bound=curated_bound)
    return joined.select(*STEP_TRUSTED_COLUMNS)


def training_rows(
    trusted_reading_rows: DataFrame,
    trusted_step_rows: DataFrame,
    policy: JoinPolicy = DEFAULT_POLICY,
    landing: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Every trusted reading paired with every trusted step row at the same
    millisecond.  An instant with a readings and s step rows gives a*s rows.

    Where the trusted rows are not stored yet, ``landing``, the readings and step
    rows they come from, shows which instants are crowded.
    """
    if landing is not None:
        landing = landing[0].select("timestamp"), landing[1].select("sensorReadingTime")
    q = prefix_columns(trusted_step_rows.select(*STEP_TRUSTED_COLUMNS), STEP_PREFIX, keep=["sensorReadingTime"])
    joined = equi_join(
        trusted_reading_rows.select(*TRUSTED_READING_COLUMNS), q, "timestamp", "sensorReadingTime", policy=policy, counted=landing
    )
    return joined.select(*TRAINING_COLUMNS)


def training_rows_of_stored(
    trusted_reading_rows: DataFrame, trusted_step_rows: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The same rows as :func:`training_rows`, from stored tables in any order.

    Most of a trusted row repeats its customer's details.  These stay behind while
    readings and step rows meet, and are added to the pairs, which are far fewer.
    """
    steps = prefix_columns(trusted_step_rows.select(*STEP_TRUSTED_COLUMNS), STEP_PREFIX, keep=["sensorReadingTime"])
    own = ["sensorReadingTime", *[STEP_PREFIX + c for c in ("distanceFromObject", "x", "y", "z")]]
    r, people = _details_apart(trusted_reading_rows.select(*TRUSTED_READING_COLUMNS), ["timestamp", "x", "y", "z"], "__person")
    q, owners = _details_apart(steps, own, "__owner")
    if people is None or owners is None:
        return training_rows(trusted_reading_rows, trusted_step_rows, policy)
    pairs = equi_join(r, q, "timestamp", "sensorReadingTime", policy=policy)
    for details, number in ((people, "__person"), (owners, "__owner")):
        pairs = pairs.join(F.broadcast(details) if fits_broadcast(details, policy) else details, number)
    return pairs.select(*TRAINING_COLUMNS)


def training_rows_of_landing(
    customers: DataFrame, readings: DataFrame, steps: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The same rows as :func:`training_rows`, straight from the landing tables.

    Readings and step rows of trusted customers meet as they landed, and customer
    details are added to the pairs.
    """
    trusted = trusted_customers(customers)
    r = among(readings.select(*ACCELEROMETER_COLUMNS), ["user"], trusted.select("email"), policy)
    q = steps.select("sensorReadingTime", "serialNumber", "distanceFromObject").join(
        trusted.select("serialNumber").distinct(), "serialNumber", "left_semi"
    )
    counted = readings.select("timestamp"), steps.select("sensorReadingTime")
    q = prefix_columns(q, STEP_PREFIX, keep=["sensorReadingTime"])
    pairs = equi_join(r, q, "timestamp", "sensorReadingTime", policy=policy, counted=counted)
    owners = prefix_columns(curated_customers(trusted, readings), STEP_PREFIX).withColumnRenamed(f"{STEP_PREFIX}serialNumber", "__serial")
    if fits_broadcast(trusted, policy):
        # there are no more curated customers than trusted records
        trusted, owners = F.broadcast(trusted), F.broadcast(owners)
    pairs = pairs.join(trusted, F.col("user") == F.col("email"))
    return pairs.join(owners, F.col(f"{STEP_PREFIX}serialNumber") == F.col("__serial")).select(*TRAINING_COLUMNS)


def _details_apart(rows: DataFrame, own: list[str], number: str) -> tuple[DataFrame, DataFrame | None]:
    """``rows`` with a ``number`` in place of all columns but their ``own``, and the values of these columns by number.

    The number is a hash; should two different values share one, there is no such table.
    """
    details = [c for c in rows.columns if c not in own]
    # nulls leave a hash as it is, so their places count too
    hashed = F.xxhash64(*details, *[F.col(c).isNull() for c in details]).alias(number)
    values = rows.select(*details).distinct().select(hashed, *details).checkpoint()
    shared = values.groupBy(number).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.select(*own, hashed), values if shared.isEmpty() else None


# ---------------------------------------------------------------------------
# Row counts of the joins, from per-key counts, without building the joins.


# Products of per-key counts can exceed 64 bits when one key is heavy on both
# sides, so they are formed in 38-digit decimals; a total that does not fit a
# BIGINT is reported as null instead of failing the job.
WIDE = "decimal(38,0)"


def product(a: str, b: str) -> F.Column:
    """Product of two count columns, in 38-digit decimals."""
    return F.col(a).cast(WIDE) * F.col(b).cast(WIDE)


def as_bigint(c: F.Column) -> F.Column:
    """A wide count as BIGINT, or null when it does not fit."""
    return c.try_cast("long")


def pair_count(left_counts: DataFrame, right_counts: DataFrame, left: str, right: str) -> DataFrame:
    """Per key, the product of two count columns (one row per shared key)."""
    return left_counts.join(right_counts, "key").select("key", product(left, right).alias("pairs"))


def fanout(pairs: DataFrame, name: str) -> DataFrame:
    """Predicted rows and largest single-key product of one join."""
    return pairs.agg(
        F.lit(name).alias("join_name"),
        as_bigint(F.coalesce(F.sum("pairs"), F.lit(0))).alias("predicted_rows"),
        as_bigint(F.coalesce(F.max("pairs"), F.lit(0))).alias("max_key_rows"),
    )


def customer_reading_pair_counts(trusted: DataFrame, trusted_reading_rows: DataFrame) -> DataFrame:
    """Per e-mail, trusted rows times trusted reading rows: the size of the
    join of the two trusted zones before one row per e-mail is kept."""
    d = key_counts(trusted, "email", "d")
    r = key_counts(trusted_reading_rows, "user", "r")
    return pair_count(d, r, "d", "r")


# ---------------------------------------------------------------------------
# Per (e-mail, instant) counts of the trusted zones, from the landing tables.
#
# Analyses of the time join need only how many trusted reading rows and
# trusted step rows each e-mail has at each instant.  These follow from
# aggregates of the landing tables, so the zones need not be built row by row.


def reading_counts(customers: DataFrame, readings: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Trusted reading rows per (email, timestamp), non-null timestamps:
    readings of the user at that instant times the user's trusted records."""
    d = key_counts(trusted_customers(customers), "email", "__d").withColumnRenamed("key", "__email")
    n = (
        readings.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user", "timestamp")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    joined = equi_join(n, d, "user", "__email", policy=policy)
    return joined.select(F.col("user").alias("email"), "timestamp", (F.col("__n") * F.col("__d")).alias("rows"))


def curated_serials(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """(email, serialNumber) of every curated customer: the latest trusted
    record of each e-mail that has at least one reading."""
    readers = readings.where(F.col("user").isNotNull()).select(F.col("user").alias("__reader")).distinct()
    latest = latest_customers(trusted_customers(customers))
    return latest.join(readers, latest["email"] == readers["__reader"], "left_semi").select("email", "serialNumber")


def step_counts(
    customers: DataFrame, readings: DataFrame, steps: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Trusted step rows per (email, sensorReadingTime), non-null times: step
    rows of the e-mail's curated serial at that instant."""
    k = curated_serials(customers, readings).select(F.col("email"), F.col("serialNumber").alias("__serial"))
    m = (
        steps.where(F.col("serialNumber").isNotNull() & F.col("sensorReadingTime").isNotNull())
        .groupBy("serialNumber", "sensorReadingTime")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # the latest trusted records bound the curated ones and need no readings
    bound = latest_customers(trusted_customers(customers)).where(F.col("serialNumber").isNotNull())
    joined = equi_join(m, k, "serialNumber", "__serial", policy=policy, small_bound=bound)
    return joined.select("email", "sensorReadingTime", "rows")


def row_counts_by_email_time(trusted_reading_rows: DataFrame, trusted_step_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same two count tables from stored or built zone rows."""
    r = (
        trusted_reading_rows.where(F.col("timestamp").isNotNull() & F.col("email").isNotNull())
        .groupBy("email", "timestamp")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    q = (
        trusted_step_rows.where(F.col("sensorReadingTime").isNotNull() & F.col("email").isNotNull())
        .groupBy("email", "sensorReadingTime")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return r, q


# ---------------------------------------------------------------------------
# Entry points over a folder of landing tables.


def _landing(spark: SparkSession, tables_dir: str):
    return tables.customers(spark, tables_dir), tables.readings(spark, tables_dir), tables.steps(spark, tables_dir)


def customer_landing_to_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted customer zone from the customer landing table."""
    return trusted_customers(tables.customers(spark, tables_dir))


def accelerometer_landing_to_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted accelerometer zone: readings of research-consenting customers."""
    c, a, _ = _landing(spark, tables_dir)
    return trusted_readings(a, trusted_customers(c))


def customer_trusted_to_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated customers: one row per trusted e-mail with a trusted reading.

    A customer's smallest trusted reading is the smallest landed one, so the
    readings are reduced before any join.
    """
    c, a, _ = _landing(spark, tables_dir)
    return curated_customers(trusted_customers(c), a)


def step_trainer_landing_to_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted step-trainer zone: step rows of curated customers' devices."""
    return trusted_tables(spark, tables_dir)["step_trainer_trusted"]


def trusted_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The zone tables that come before the training table, over one folder of landing tables."""
    c, a, s = _landing(spark, tables_dir)
    t = trusted_customers(c)
    k = curated_customers(t, a)
    # every curated row is a trusted record and a reading, whose user is the record's e-mail
    bound = t.withColumns({"user": F.col("email"), "timestamp": F.lit(0), "x": F.lit(0.0), "y": F.lit(0.0), "z": F.lit(0.0)})
    return {"customer_trusted": t, "accelerometer_trusted": trusted_readings(a, t), "customers_curated": k,
            "step_trainer_trusted": trusted_steps(s, k, curated_bound=bound)}


def zone_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All five zone tables over one folder of landing tables.

    The tables are computed from the landing tables each time they are read, and
    their joins are planned from narrow scans of these, never from one another.
    Where several are needed, :func:`zonecraft.plans.zone_run.zone_run` stores
    each stage and builds the next from it.
    """
    training = training_rows_of_landing(*_landing(spark, tables_dir))
    return trusted_tables(spark, tables_dir) | {"machine_learning_curated": training}


def machine_learning_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table: trusted readings and step rows at the same millisecond."""
    return training_rows_of_landing(*_landing(spark, tables_dir))


def row_count(df: DataFrame) -> DataFrame:
    """One-row frame ``n``: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n"))


def pairs_total(pairs: DataFrame) -> DataFrame:
    """One-row frame ``n``: the sum of per-key products."""
    return pairs.agg(as_bigint(F.coalesce(F.sum("pairs"), F.lit(0))).alias("n"))


def labelled_counts(parts: list[tuple[str, DataFrame]], label: str = "stage") -> DataFrame:
    """Union one-row count frames into ``(label, row_count)`` rows."""
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias(label), F.col("n").cast("long").alias("row_count"))
        out = row if out is None else out.unionByName(row)
    return out


def per_key_products(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> dict[str, DataFrame]:
    """Per-key row products that give the size of every zone join.

    ``accelerometer_trusted``: per e-mail, trusted records x readings;
    ``customer_accelerometer_pairs``: per e-mail, trusted records x trusted
    reading rows; ``step_trainer_trusted``: per serial, step rows x curated
    customers; ``machine_learning_curated``: per instant, trusted reading rows
    x trusted step rows.  All come from aggregates of the landing tables.
    """
    t = trusted_customers(customers)
    d = key_counts(t, "email", "d")
    n = key_counts(readings, "user", "n")
    dn = d.join(n, "key").select("key", "d", product("d", "n").alias("dn"))
    k = key_counts(curated_serials(customers, readings), "serialNumber", "k")
    m = key_counts(steps, "serialNumber", "m")
    a = reading_counts(customers, readings).groupBy(F.col("timestamp").alias("key")).agg(F.sum("rows").alias("a"))
    s = step_counts(customers, readings, steps).groupBy(F.col("sensorReadingTime").alias("key")).agg(
        F.sum("rows").alias("s")
    )
    return {
        "accelerometer_trusted": dn.select("key", F.col("dn").alias("pairs")),
        "customer_accelerometer_pairs": dn.select("key", (F.col("d").cast(WIDE) * F.col("dn")).alias("pairs")),
        "step_trainer_trusted": pair_count(m, k, "m", "k"),
        "machine_learning_curated": pair_count(a, s, "a", "s"),
    }


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage counts of the zone pipeline over a folder of landing tables.

    Every count comes from aggregates of the landing tables (per-key count
    products for the joins), so no zone table is built.
    """
    c, a, s = _landing(spark, tables_dir)
    products = per_key_products(c, a, s)
    return labelled_counts(
        [
            ("customer_landing", row_count(c)),
            ("customer_trusted", row_count(trusted_customers(c))),
            ("accelerometer_trusted", pairs_total(products["accelerometer_trusted"])),
            ("customer_accelerometer_pairs", pairs_total(products["customer_accelerometer_pairs"])),
            ("customers_curated", row_count(curated_serials(c, a))),
            ("step_trainer_landing", row_count(s)),
            ("step_trainer_trusted", pairs_total(products["step_trainer_trusted"])),
            ("machine_learning_curated", pairs_total(products["machine_learning_curated"])),
        ]
    )


def join_fanout_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted row counts of the zone joins from per-key counts, with the
    largest single-key product, to catch row explosion before a run."""
    c, a, s = _landing(spark, tables_dir)
    products = per_key_products(c, a, s)
    out = None
    for name in ["accelerometer_trusted", "customer_accelerometer_pairs", "step_trainer_trusted", "machine_learning_curated"]:
        row = fanout(products[name], name)
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landing tables registered as views.
# Tests compare the jobs above with these statements.

_CUSTOMER_COLS_SQL = (
    "customerName, email, phone, serialNumber, shareWithResearchAsOfDate, shareWithPublicAsOfDate, "
    "shareWithFriendsAsOfDate, registrationDate, birthDay, lastUpdateDate"
)

TRUSTED_CUSTOMERS_SQL = f"""
SELECT {_CUSTOMER_COLS_SQL}
FROM customer_landing
WHERE shareWithResearchAsOfDate IS NOT NULL
"""

TRUSTED_READINGS_SQL = f"""
WITH t AS ({TRUSTED_CUSTOMERS_SQL})
SELECT a."user", a."timestamp", a.x, a.y, a.z, t.*
FROM accelerometer_landing a JOIN t ON a."user" = t.email
"""

CURATED_CUSTOMERS_SQL = f"""
WITH t AS ({TRUSTED_CUSTOMERS_SQL}),
r AS ({TRUSTED_READINGS_SQL}),
c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT t.*, row_number() OVER (
      PARTITION BY email
      ORDER BY lastUpdateDate DESC NULLS LAST, customerName NULLS LAST, phone NULLS LAST,
               serialNumber NULLS LAST, shareWithResearchAsOfDate NULLS LAST,
               shareWithPublicAsOfDate NULLS LAST, shareWithFriendsAsOfDate NULLS LAST,
               registrationDate NULLS LAST, birthDay NULLS LAST) AS rn
    FROM t WHERE email IS NOT NULL) WHERE rn = 1),
f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT "user", "timestamp", x, y, z, row_number() OVER (
      PARTITION BY "user"
      ORDER BY "timestamp" NULLS LAST, x NULLS LAST, y NULLS LAST, z NULLS LAST) AS rn
    FROM r) WHERE rn = 1)
SELECT c.*, f."user", f."timestamp", f.x, f.y, f.z
FROM c JOIN f ON c.email = f."user"
"""

TRUSTED_STEPS_SQL = f"""
WITH k AS ({CURATED_CUSTOMERS_SQL})
SELECT s.sensorReadingTime, s.serialNumber, s.distanceFromObject,
       k.customerName, k.email, k.phone, k.shareWithResearchAsOfDate, k.shareWithPublicAsOfDate,
       k.shareWithFriendsAsOfDate, k.registrationDate, k.birthDay, k.lastUpdateDate,
       k."user", k."timestamp", k.x, k.y, k.z
FROM step_trainer_landing s JOIN k ON s.serialNumber = k.serialNumber
"""

TRAINING_ROWS_SQL = f"""
WITH r AS ({TRUSTED_READINGS_SQL}), q AS ({TRUSTED_STEPS_SQL})
SELECT r.*, q.sensorReadingTime,
       q.serialNumber AS step_serialNumber, q.distanceFromObject AS step_distanceFromObject,
       q.customerName AS step_customerName, q.email AS step_email, q.phone AS step_phone,
       q.shareWithResearchAsOfDate AS step_shareWithResearchAsOfDate,
       q.shareWithPublicAsOfDate AS step_shareWithPublicAsOfDate,
       q.shareWithFriendsAsOfDate AS step_shareWithFriendsAsOfDate,
       q.registrationDate AS step_registrationDate, q.birthDay AS step_birthDay,
       q.lastUpdateDate AS step_lastUpdateDate, q."user" AS step_user,
       q."timestamp" AS step_timestamp, q.x AS step_x, q.y AS step_y, q.z AS step_z
FROM r JOIN q ON r."timestamp" = q.sensorReadingTime
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH t AS ({TRUSTED_CUSTOMERS_SQL}), r AS ({TRUSTED_READINGS_SQL})
SELECT 'customer_landing' AS stage, count(*)::BIGINT AS row_count FROM customer_landing
UNION ALL SELECT 'customer_trusted', count(*) FROM t
UNION ALL SELECT 'accelerometer_trusted', count(*) FROM r
UNION ALL SELECT 'customer_accelerometer_pairs', count(*) FROM t JOIN r ON t.email = r.email
UNION ALL SELECT 'customers_curated', count(*) FROM ({CURATED_CUSTOMERS_SQL})
UNION ALL SELECT 'step_trainer_landing', count(*) FROM step_trainer_landing
UNION ALL SELECT 'step_trainer_trusted', count(*) FROM ({TRUSTED_STEPS_SQL})
UNION ALL SELECT 'machine_learning_curated', count(*) FROM ({TRAINING_ROWS_SQL})
"""

JOIN_FANOUT_SQL = f"""
WITH t AS ({TRUSTED_CUSTOMERS_SQL}), r AS ({TRUSTED_READINGS_SQL}), k AS ({CURATED_CUSTOMERS_SQL}),
q AS ({TRUSTED_STEPS_SQL}),
d AS (SELECT email, count(*) AS d FROM t WHERE email IS NOT NULL GROUP BY 1),
n AS (SELECT "user", count(*) AS n FROM accelerometer_landing WHERE "user" IS NOT NULL GROUP BY 1),
rr AS (SELECT email, count(*) AS rr FROM r GROUP BY 1),
sn AS (SELECT serialNumber, count(*) AS n FROM step_trainer_landing WHERE serialNumber IS NOT NULL GROUP BY 1),
kk AS (SELECT serialNumber, count(*) AS k FROM k WHERE serialNumber IS NOT NULL GROUP BY 1),
ra AS (SELECT "timestamp" AS i, count(*) AS a FROM r WHERE "timestamp" IS NOT NULL GROUP BY 1),
qs AS (SELECT sensorReadingTime AS i, count(*) AS s FROM q WHERE sensorReadingTime IS NOT NULL GROUP BY 1),
p AS (
  SELECT 'accelerometer_trusted' AS join_name, d * n AS p FROM d JOIN n ON d.email = n."user"
  UNION ALL SELECT 'customer_accelerometer_pairs', d * rr FROM d JOIN rr USING (email)
  UNION ALL SELECT 'step_trainer_trusted', n * k FROM sn JOIN kk USING (serialNumber)
  UNION ALL SELECT 'machine_learning_curated', a * s FROM ra JOIN qs USING (i)),
names AS (SELECT * FROM (VALUES ('accelerometer_trusted'), ('customer_accelerometer_pairs'),
                                ('step_trainer_trusted'), ('machine_learning_curated')) AS v(join_name))
SELECT names.join_name, coalesce(sum(p.p), 0)::BIGINT AS predicted_rows, coalesce(max(p.p), 0)::BIGINT AS max_key_rows
FROM names LEFT JOIN p USING (join_name) GROUP BY names.join_name
"""
