"""Lines that arrive behind the event-time watermark.

Files are taken in arrival order (``file_time``; files with equal time
together).  The watermark for a file is the largest reading time seen in
earlier files minus a delay.  That running maximum over the ordered files is
a prefix scan; it is computed in two levels so that no task sees all files:
per hour of file time, then across the hours of the whole delivery (one row
per hour), then within each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_values import typed_line_columns
from ..operators.joins import equi_join
from ..sources import landing as lf
from ..sources import tables

# Watermark delay, in ms, behind the largest reading time already seen.
WATERMARK_DELAY_MS = 3_600_000
_HOUR_US = 3_600_000_000


def late_lines(lines: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, entity: str = "accelerometer") -> DataFrame:
    """Lines whose reading time is below the watermark of their file's arrival."""
    c = lf.classify_lines(lines.where(F.col("file_path").startswith(entity + "/"))).where("valid")
    rows = typed_line_columns(c, "line", [("timestamp", T.LongType())], ["file_path", "file_time", "line_no"])
    rows = rows.where(F.col("timestamp").isNotNull()).withColumn(
        "t_us", F.unix_micros(F.col("file_time").cast("timestamp"))
    )
    # one row per arrival instant: the largest reading time it delivers
    per_time = rows.groupBy("t_us").agg(F.max("timestamp").alias("max_ts")).withColumn(
        "hour", F.floor(F.col("t_us") / F.lit(_HOUR_US))
    )
    per_hour = per_time.groupBy("hour").agg(F.max("max_ts").alias("hour_max"))
    # the delivery spans a bounded number of hours; one row each
    before_hour = per_hour.withColumn(
        "prior_hours_max",
        F.max("hour_max").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("hour", "prior_hours_max")
    within = Window.partitionBy("hour").orderBy("t_us").rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        per_time.withColumn("prior_in_hour", F.max("max_ts").over(within))
        .join(before_hour, "hour")
        .select(
            "t_us",
            F.try_subtract(F.greatest(F.col("prior_in_hour"), F.col("prior_hours_max")), F.lit(delay_ms)).alias(
                "watermark"
            ),
        )
    )
    marks = marks.withColumnRenamed("t_us", "__t_us")
    flagged = equi_join(rows, marks, "t_us", "__t_us").where(F.col("timestamp") < F.col("watermark"))
    return flagged.select("file_path", F.col("line_no").cast("int").alias("line_no"), "timestamp", "watermark")


def streaming_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accelerometer lines behind the watermark of their file's arrival."""
    return late_lines(tables.landing_lines(spark, tables_dir))


LATE_LINES_SQL = """
WITH c AS (
  SELECT file_path, file_time, line_no, trim(line) AS line FROM landing_files
  WHERE starts_with(file_path, 'accelerometer/') AND NOT regexp_full_match(line, '\\s*')
    AND coalesce(CASE WHEN json_valid(trim(line)) THEN json_type(trim(line)) = 'OBJECT' END, false)),
r AS (
  SELECT file_path, file_time, line_no,
    CASE WHEN json_type(line, '$."timestamp"') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(line, '$."timestamp"') AS BIGINT)
         WHEN json_type(line, '$."timestamp"') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(line, '$."timestamp"'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(line, '$."timestamp"') AS BIGINT) END AS ts
  FROM c),
f AS (SELECT file_time, max(ts) AS m FROM r WHERE ts IS NOT NULL GROUP BY file_time),
w AS (SELECT file_time, max(m) OVER (ORDER BY file_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000 AS watermark FROM f)
SELECT r.file_path, r.line_no::INTEGER AS line_no, r.ts AS "timestamp", w.watermark
FROM r JOIN w USING (file_time) WHERE r.ts IS NOT NULL AND r.ts < w.watermark
"""
