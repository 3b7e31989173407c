"""Both trusted sensor tables stored by instant.

Training tables pair the two by time.  Stored in the same number of parts by
the hash of the time, and in order of time within a part, they can be paired part
by part: Spark neither moves nor sorts a row for it, however often it is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from . import zone

TIME_COLUMNS = {"accelerometer_trusted": "timestamp", "step_trainer_trusted": "sensorReadingTime"}


def store_by_instant(tables: dict[str, DataFrame], folder: str, parts: int, database: str | None = None) -> dict[str, str]:
    """Store the two tables below ``folder`` in matching parts and register them, replacing earlier ones.

    Returns their names in the catalog.  An instant lies whole in one part, and rows
    without a time all lie in the same one.
    """
    names = {}
    for name, time in TIME_COLUMNS.items():
        names[name] = f"{database}.{name}_by_instant" if database else f"{name}_by_instant"
        # one task writes each part, so that a part is one sorted file
        (
            tables[name]
            .repartition(parts, time)
            .write.mode("overwrite")
            .bucketBy(parts, time)
            .sortBy(time)
            .option("path", f"{folder.rstrip('/')}/{name}")
            .saveAsTable(names[name])
        )
    return names


def instants_summary(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Per table its rows, its distinct times and the rows whose time occurs in the other table too."""
    sides = [(name, df, time) for (name, time), df in zip(TIME_COLUMNS.items(), (readings, steps))]
    counts = [df.groupBy(F.col(time).alias("time")).agg(F.count(F.lit(1)).alias("n")) for _, df, time in sides]
    rows = None
    for k, (name, _, _) in enumerate(sides):
        other = counts[1 - k].select(F.col("time").alias("__time"))
        row = counts[k].join(other, F.col("time") == F.col("__time"), "left").agg(
            F.lit(name).alias("zone_table"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.count("time").alias("instants"),
            F.coalesce(F.sum(F.when(F.col("__time").isNotNull(), F.col("n"))), F.lit(0)).alias("paired_rows"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


def trusted_tables_by_instant(spark: SparkSession, tables_dir: str, parts: int | None = None) -> DataFrame:
    """Store both trusted sensor tables by instant and summarize them.

    ``parts`` is by default the session's number of shuffle partitions.
    """
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = store_by_instant(zone.trusted_tables(spark, tables_dir), work_dir(spark, "by-instant"), parts)
    return instants_summary(*map(spark.table, names.values()))


# Reference SQL (DuckDB dialect).
INSTANTS_SQL = f"""
WITH r AS ({zone.TRUSTED_READINGS_SQL}), q AS ({zone.TRUSTED_STEPS_SQL})
SELECT 'accelerometer_trusted' AS zone_table, count(*)::BIGINT AS row_count, count(DISTINCT r."timestamp")::BIGINT AS instants,
  count(*) FILTER (WHERE r."timestamp" IN (SELECT sensorReadingTime FROM q WHERE sensorReadingTime IS NOT NULL))::BIGINT AS paired_rows
FROM r
UNION ALL SELECT 'step_trainer_trusted', count(*), count(DISTINCT sensorReadingTime),
  count(*) FILTER (WHERE sensorReadingTime IN (SELECT r."timestamp" FROM r WHERE r."timestamp" IS NOT NULL))
FROM q
"""
