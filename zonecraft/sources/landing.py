"""Landing files as lines: validation, tolerant and strict scans, drift.

Every function here takes a DataFrame of raw lines with the columns
``file_path`` (relative to the bucket root, ``<entity>/landing/...``),
``file_time``, ``line_no`` and ``line``.  Such a frame comes from
:func:`zonecraft.sources.files.read_lines` over storage, or from a table of
already delivered lines.  A file is judged as a whole: one invalid line rejects
all its lines, which no JSON reader mode does, so the verdict is an aggregate
per file joined back to the lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import millis_to_timestamp
from ..functions.json_values import is_blank, is_valid_object, parse_variant, stripped, top_level_fields, typed_line_columns, value_kind
from ..operators.joins import equi_join
from ..schemas import ACCELEROMETER_SCHEMA, CUSTOMER_SCHEMA, DECLARED_FIELDS, STEP_SCHEMA

# Undeclared fields that scans return as columns, also when a delivery holds none
# of them.  All other undeclared fields go to the table of undeclared fields.
KNOWN_EXTRA_FIELDS = {
    "accelerometer": ["firmwareVersion"],
    "step_trainer": ["firmwareVersion"],
    "customer": [],
}

# Typed schemas the scans return per entity (declared plus pass-through fields).
SCAN_SCHEMAS = {
    "customer": CUSTOMER_SCHEMA,
    "accelerometer": ACCELEROMETER_SCHEMA,
    "step_trainer": STEP_SCHEMA,
}


def entity_of(path: str = "file_path"):
    return F.split(F.col(path), "/", 2).getItem(0)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``entity``, ``blank`` and ``valid`` to every line."""
    return lines.withColumns(
        {
            "entity": entity_of(),
            "blank": is_blank("line"),
            "valid": ~is_blank("line") & is_valid_object("line"),
        }
    )


def direct_files(entity: str, suffix: str = ".json") -> F.Column:
    """Files directly in ``<entity>/landing/`` whose name ends exactly in suffix."""
    pattern = "^" + entity + r"/landing/[^/]+" + suffix.replace(".", r"\.") + "$"
    return F.col("file_path").rlike(pattern)


def under_prefix(entity: str) -> F.Column:
    """Any file below ``<entity>/landing/``, at any depth."""
    return F.col("file_path").startswith(entity + "/landing/")


def file_verdicts(lines: DataFrame) -> DataFrame:
    """One row per file: line counts, first invalid line and acceptance."""
    c = classify_lines(lines)
    invalid = ~F.col("blank") & ~F.col("valid")
    return (
        c.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("blank")).alias("blank_lines"),
            F.count_if(invalid).alias("invalid_lines"),
            F.min(F.when(invalid, F.col("line_no"))).cast("int").alias("first_invalid_line"),
        )
        .select(
            "file_path",
            entity_of().alias("entity"),
            "line_count",
            "blank_lines",
            "invalid_lines",
            "first_invalid_line",
            (F.col("invalid_lines") == 0).alias("accepted"),
        )
    )


def typed_rows(valid_lines: DataFrame, schema: T.StructType, extras: list[str] = ()) -> DataFrame:
    """Type valid lines under ``schema``; extra fields become STRING columns."""
    fields = [(f.name, f.dataType) for f in schema.fields] + [(n, T.StringType()) for n in extras]
    rows = typed_line_columns(valid_lines, "line", fields, ["file_path", "line_no"])
    return rows.withColumn("line_no", F.col("line_no").cast("int"))


def accepted_lines(lines: DataFrame, selector: F.Column | None) -> tuple[DataFrame, DataFrame]:
    """Valid lines of the selected files that are wholly valid, and the
    verdicts of the selected files that are rejected."""
    selected = lines if selector is None else lines.where(selector)
    verdicts = file_verdicts(selected)
    accepted = verdicts.where("accepted").select(F.col("file_path").alias("__accepted_path"))
    c = classify_lines(selected).where("valid")
    kept = equi_join(c, accepted, "file_path", "__accepted_path").drop("__accepted_path")
    rejected = verdicts.where(~F.col("accepted"))
    return kept, rejected


def json_scan(lines: DataFrame, entity: str = "accelerometer") -> tuple[DataFrame, DataFrame]:
    """Every valid line below ``<entity>/landing/`` typed with the declared
    schema, also from files that hold invalid lines; and the invalid lines."""
    c = classify_lines(lines.where(under_prefix(entity)))
    rows = typed_rows(c.where("valid"), SCAN_SCHEMAS[entity])
    invalid = c.where(~F.col("blank") & ~F.col("valid")).select("file_path", "line_no", "line")
    return rows, invalid


_DEFAULT = object()


def accepted_rows(lines: DataFrame, entity: str, selector=_DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Rows of wholly valid files, with the declared columns and the known extra
    fields, null where absent; and the rejected files.

    No other field adds a column, however it is spelled (see
    :func:`undeclared_fields`).  By default the files are those directly in
    ``<entity>/landing/`` ending in ``.json``; pass ``selector=None`` to take
    every line given.
    """
    kept, rejected = accepted_lines(lines, direct_files(entity) if selector is _DEFAULT else selector)
    return typed_rows(kept, SCAN_SCHEMAS[entity], KNOWN_EXTRA_FIELDS[entity]), rejected


UNDECLARED_SCHEMA = "file_path string, line_no int, field string, value_type string, value string"


def _undeclared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            fields = top_level_fields(row["line"])
            found += [(row["file_path"], row["line_no"], k, *v) for k, v in fields.items() if k not in row["known"]]
        names = [f.split()[0] for f in UNDECLARED_SCHEMA.split(", ")]
        types = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]
        columns = zip(*found) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def undeclared_fields(accepted: DataFrame) -> DataFrame:
    """One row per line and top-level field that is no declared column: file, line
    number, field name, JSON type and value.

    ``accepted`` holds lines of wholly valid files (see :func:`accepted_lines`).
    Names are compared exactly, so ``battery``, ``Battery`` and a misspelled
    ``timeStamp`` are fields of their own.  Of a key repeated in a line the last
    value counts.  A text value is its content, JSON null is null, and any other value
    is the text in the line; Spark's JSON functions rewrite numbers, so the
    lines that hold such fields, and no others, are split in Python.
    """
    known = F.array().cast("array<string>")
    for entity, schema in SCAN_SCHEMAS.items():
        known = F.when(F.col("entity") == entity, F.array(*map(F.lit, schema.names))).otherwise(known)
    rows = accepted.select("file_path", F.col("line_no").cast("int").alias("line_no"), "line", known.alias("known"))
    odd = rows.where(F.exists(F.json_object_keys(stripped("line")), lambda k: ~F.array_contains("known", k)))
    return odd.mapInArrow(_undeclared, UNDECLARED_SCHEMA)


def strict_scan(lines: DataFrame, entity: str = "customer", selector=_DEFAULT) -> DataFrame:
    """Rows of every ``<entity>/landing/*.json`` file (or of every line given
    when ``selector`` is None); any invalid line fails the job with an error
    that names its file."""
    chosen = direct_files(entity) if selector is _DEFAULT else selector
    c = classify_lines(lines if chosen is None else lines.where(chosen))
    bad = (
        c.where(~F.col("blank") & ~F.col("valid"))
        .select("file_path", "line_no")
        .orderBy("file_path", "line_no")
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(
            f"unreadable line {bad[0]['line_no']} in {bad[0]['file_path']}; no {entity} rows were read"
        )
    return typed_rows(c.where("valid"), SCAN_SCHEMAS[entity])


def schema_drift(lines: DataFrame) -> DataFrame:
    """Every field name of valid lines per entity, with file and line counts,
    the JSON types of its non-null values, and whether it is declared."""
    c = classify_lines(lines).where("valid")
    fields = c.select(
        "entity",
        "file_path",
        "line_no",
        F.from_json(F.col("line"), "map<string,string>").alias("texts"),
        F.explode(F.try_variant_get(parse_variant("line"), "$", "map<string,variant>")).alias("field", "value"),
    )
    typed = fields.withColumn("kind", value_kind(F.col("value"), F.element_at("texts", F.col("field"))))
    declared = F.lit(False)
    for entity, names in DECLARED_FIELDS.items():
        declared = declared | ((F.col("entity") == entity) & F.col("field").isin(*names))
    return (
        typed.groupBy("entity", "field")
        .agg(
            F.count_distinct("file_path").alias("files"),
            # a valid line holds each key once, so rows are lines
            F.count(F.lit(1)).alias("lines"),
            F.array_sort(F.collect_set("kind")).alias("types"),
        )
        .withColumn("declared", declared)
    )


def late_files(lines: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Sensor files whose file time lies more than ``max_lag_hours`` after
    their newest reading."""
    sensor = lines.where(F.col("file_path").rlike("^(accelerometer|step_trainer)/"))
    c = classify_lines(sensor).where("valid")
    times = typed_line_columns(
        c, "line", [("timestamp", T.LongType()), ("sensorReadingTime", T.LongType())], ["file_path", "file_time", "entity"]
    )
    reading = F.when(F.col("entity") == "accelerometer", F.col("timestamp")).otherwise(F.col("sensorReadingTime"))
    per_file = (
        times.select("file_path", "file_time", reading.alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy("file_path")
        .agg(F.max("file_time").alias("file_time"), F.min("t").alias("first_ms"), F.max("t").alias("last_ms"))
    )
    file_ms = F.unix_micros(F.col("file_time").cast("timestamp")).cast("double") / 1000.0
    lag = (file_ms - F.col("last_ms").cast("double")) / F.lit(3_600_000.0)
    return per_file.select(
        "file_path",
        F.col("file_time").cast("timestamp").alias("file_time"),
        millis_to_timestamp("first_ms").alias("first_reading"),
        millis_to_timestamp("last_ms").alias("last_reading"),
        lag.alias("lag_hours"),
        (lag > max_lag_hours).alias("late"),
    )
