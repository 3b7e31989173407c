"""Lists of the join keys that hold a large share of a zone table's rows.

Whoever plans a join wants to know its heavy keys before reading the table.  A small
sketch of frequent keys is therefore stored inside every folder of a zone
table.  Sketches can be merged, so the list of a table that has grown by deliveries
comes from the sketches of its folders, and each folder is read only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import is_complete
from ..sources.versions import Version
from .zone_run import STAGES, stored_version, version_table

# Join keys of the zone tables.
JOIN_KEYS = {
    "customer_trusted": ["email"],
    "accelerometer_trusted": ["user", "timestamp"],
    "customers_curated": ["serialNumber"],
    "step_trainer_trusted": ["sensorReadingTime"],
}
# Keys a sketch tracks.  A count is off by at most about 3.5 rows in this many.
TRACKED = 10_000
# Keys above this share are listed; the error of the counts leaves room up to 1 % and down to 0.5 %.
SHARE = 0.0075
# Readers of the table pass over names that begin with an underscore.
SKETCHES = "_key_sketches"


def key_sketches(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key column: its rows with a key (``n``) and a sketch of the frequent keys."""
    parts = []
    for key in keys:
        present = f"FILTER (WHERE `{key}` IS NOT NULL)"
        sketch = F.expr(f"approx_top_k_accumulate(CAST(`{key}` AS STRING), {TRACKED}) {present}")
        parts += [F.count(key).alias(f"{key}_n"), sketch.alias(f"{key}_sketch")]
    pairs = [F.struct(F.lit(k).alias("key_column"), F.col(f"{k}_n").alias("n"), F.col(f"{k}_sketch").alias("sketch")) for k in keys]
    return rows.agg(*parts).select(F.explode(F.array(*pairs)).alias("s")).select("s.*")


def store_sketches(spark: SparkSession, root: str, fmt: str = "json") -> None:
    """Sketch the keys of every zone table folder below ``root`` that has no sketch yet."""
    version = stored_version(spark, root)
    for stage, keys in JOIN_KEYS.items():
        for folder in version.tables[stage]:
            if not is_complete(spark, f"{folder}/{SKETCHES}"):
                rows = version_table(spark, Version(0, {stage: [folder]}), stage, fmt)
                key_sketches(rows, keys).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{SKETCHES}")


def heavy_keys(spark: SparkSession, root: str) -> DataFrame:
    """Heavy join keys of the zone tables below ``root``, from the stored sketches alone.

    Every key with more than 1 % of a table's rows is listed and none with less
    than 0.5 %; ``row_count`` is an estimate.
    """
    version = stored_version(spark, root)
    rows = None
    for stage in STAGES:
        if stage not in JOIN_KEYS:
            continue
        files = [f"{folder}/{SKETCHES}/part-*" for folder in version.tables[stage]]
        merged = spark.read.parquet(*files).where("n > 0").groupBy("key_column").agg(
            F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch")
        )
        top = F.explode(F.expr(f"approx_top_k_estimate(sketch, {int(1 / SHARE) + 1})")).alias("top")
        found = merged.select(F.lit(stage).alias("zone_table"), "key_column", "n", top).where(F.col("top.count") > SHARE * F.col("n"))
        found = found.select("zone_table", "key_column", F.col("top.item").alias("key_value"), F.col("top.count").alias("row_count"))
        rows = found if rows is None else rows.unionByName(found)
    return rows
