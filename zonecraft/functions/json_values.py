"""Validity and typing of JSON Lines text.

A non-blank line is valid when, without surrounding white space, it is exactly
one complete JSON object.  Values of a valid line are typed field by field from
the parsed variant, so the JSON type of every value is known:

* a BIGINT field takes a JSON integer or a string of an optional minus and digits;
* a DOUBLE field takes any JSON number or a string holding a decimal number;
* a STRING field takes a JSON string;

anything else, JSON null and absent keys give null.  Keys match exactly.
"""

from __future__ import annotations

import json
from json.decoder import scanstring

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = r"^-?[0-9]+$"
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def stripped(line: str | Column) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(line: str | Column) -> Column:
    """Empty or only white space."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*$")


def is_valid_object(line: str | Column) -> Column:
    """Exactly one complete JSON object, nothing before or after it.

    ``json_array_length`` over ``[line,0]`` is 2 only when the line is one
    complete value followed by nothing else (a second object, a stray bracket
    or trailing text changes the count or fails the parse); the strict variant
    parser then rejects non-standard syntax such as single quotes.
    """
    s = stripped(line)
    wrapped = F.json_array_length(F.concat(F.lit("["), s, F.lit(",0]")))
    return (
        s.startswith("{")
        & F.coalesce(wrapped == 2, F.lit(False))
        & F.try_parse_json(s).isNotNull()
    )


def parse_variant(line: str | Column) -> Column:
    return F.try_parse_json(stripped(line))


def value_kind(value: Column, text: Column) -> Column:
    """JSON type of one value: string, integer, number, boolean, object,
    array, or null for JSON null.  Integer means no fraction or exponent.

    ``value`` is the parsed variant and ``text`` the value's text as the JSON
    reader renders it (numbers with a fraction or exponent keep a ``.`` or an
    ``E``), which tells ``1`` from ``1.0``.
    """
    t = F.schema_of_variant(value)
    numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return (
        F.when(value.isNull() | (t == "VOID"), F.lit(None))
        .when(t == "STRING", F.lit("string"))
        .when(numeric & ~text.rlike("[.eE]"), F.lit("integer"))
        .when(numeric, F.lit("number"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
    )


def field_texts(line: str | Column, names: list[str]) -> Column:
    """Struct of the raw text of the named top-level fields (exact keys)."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return F.from_json(stripped(line), schema)


def field_variant(variant: Column, name: str) -> Column:
    path = "$['" + name.replace("'", "\\'") + "']"
    return F.try_variant_get(variant, path, "variant")


def typed_value(value: Column, text: Column, data_type: T.DataType) -> Column:
    """Type one JSON value under the typing rules of this module."""
    kind = value_kind(value, text)
    if isinstance(data_type, T.LongType):
        return F.when(
            (kind == "integer") | ((kind == "string") & text.rlike(_INTEGER_TEXT)),
            text.try_cast("long"),
        )
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(
            kind.isin("integer", "number") | ((kind == "string") & text.rlike(_DECIMAL_TEXT)),
            text.try_cast("double"),
        ).cast(data_type)
    if isinstance(data_type, T.StringType):
        return F.when(kind == "string", text)
    return F.try_variant_get(value, "$", data_type.simpleString())


def typed_line_columns(df, line: str, fields: list[tuple[str, T.DataType]], keep: list) -> "DataFrame":
    """Select ``keep`` and every field of ``fields`` typed from the JSON text
    in column ``line``.  The line is parsed once as a variant and once into
    raw field texts."""
    names = [n for n, _ in fields]
    parsed = df.select(
        *keep,
        parse_variant(line).alias("__v"),
        field_texts(line, names).alias("__t"),
    )
    cols = [
        typed_value(field_variant(F.col("__v"), n), F.col("__t").getField(n), dt).alias(n) for n, dt in fields
    ]
    return parsed.select(*cols, *keep)


# Numbers stay text: only the place where each value ends is of interest.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str)
_SPACE = " \t\n\r"


def top_level_fields(line: str) -> dict[str, tuple[str, str | None]]:
    """JSON type and text of every top-level field of a valid line.

    The text of a string is its content and that of a JSON null is None; other
    values are given as they are written.  The last of repeated keys counts.
    """
    line = line.strip()
    fields: dict[str, tuple[str, str | None]] = {}
    at = line.index("{") + 1
    while True:
        while line[at] in _SPACE + ",":
            at += 1
        if line[at] == "}":
            return fields
        name, at = scanstring(line, at + 1, False)
        while line[at] in _SPACE + ":":
            at += 1
        value, end = _DECODER.raw_decode(line, at)
        text = line[at:end]
        kind = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}.get(text[0])
        if kind is None:
            kind = "number" if any(c in text for c in ".eE") else "integer"
        fields[name] = (kind, value if kind in ("string", "null") else text)
        at = end
