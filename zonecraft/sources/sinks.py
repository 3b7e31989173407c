"""JSON zone tables and JSON Lines exports.

Zone tables are folders of JSON part files.  Null fields are written out, so
a column that is null in every row still exists in the files, and tables are
read back with their declared schema rather than by inference.  A folder
counts as a table only once its write is committed (``_SUCCESS``), so a
reader never takes a half-written folder for a complete one.

Every row repeats the column names and its customer's details, so the files are
compressed, to a small part of their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import complete_subfolders, is_complete

# Rows that a run appends to a zone table lie in a subfolder of this name.
APPENDED = "appended-"


ZONE_FORMATS = ("json", "parquet")
# How zone rows are written as JSON.
JSON_ROWS = {"ignoreNullFields": "false", "compression": "gzip"}
# One task reads a compressed file whole, so it holds at most so many rows.
FILE_ROWS = 200_000


def write_zone(df: DataFrame, path: str, append_as: str | None = None, fmt: str = "json") -> None:
    """Write all columns of ``df``, replacing the table, or only what an earlier
    write appended under the same name ``append_as``.  Writing again therefore
    never doubles rows.

    JSON is the zone format; Parquet keeps the same rows in a columnar form
    that later stages read with column pruning and filter pushdown.
    """
    if fmt not in ZONE_FORMATS:
        raise ValueError(f"unsupported zone format {fmt!r}")
    writer = df.write.mode("overwrite")
    if fmt == "json":
        writer = writer.options(**JSON_ROWS, maxRecordsPerFile=FILE_ROWS)
    writer.format(fmt).save(path if append_as is None else f"{path.rstrip('/')}/{APPENDED}{append_as}")


def is_stored(spark: SparkSession, path: str, append_as: str | None = None) -> bool:
    """True when the table, or what was appended under a name, is complete."""
    return is_complete(spark, path if append_as is None else f"{path.rstrip('/')}/{APPENDED}{append_as}")


def read_zone(spark: SparkSession, path: str | list[str], schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Read a committed zone table, which may lie in several folders, appended
    rows included, with its schema; fail where there is no complete write."""
    folders = []
    for part in [path] if isinstance(path, str) else path:
        found = [part] if is_complete(spark, part) else []
        found += complete_subfolders(spark, part, APPENDED)
        if not found:
            raise FileNotFoundError(f"zone table {part} is missing or was not completely written")
        folders += found
    return spark.read.schema(schema).format(fmt).load(folders)


def export_form(df: DataFrame) -> DataFrame:
    """Timestamps as integer epoch milliseconds, every other column unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_millis(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_jsonl(df: DataFrame, path: str) -> None:
    """Export as JSON Lines: epoch-ms timestamps, nulls written, full float
    precision, replacing earlier output."""
    export_form(df).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read an export; with no schema, every line is parsed to discover it."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"export {path} is missing or was not completely written")
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def exported_schema(df: DataFrame) -> T.StructType:
    """Schema of ``df`` in export form (timestamps become BIGINT)."""
    return T.StructType(
        [
            T.StructField(f.name, T.LongType() if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else f.dataType, True)
            for f in df.schema.fields
        ]
    )
