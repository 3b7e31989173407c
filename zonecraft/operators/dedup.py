"""One row per key, chosen by an explicit order, and whole-row distinct.

Picking a row per key is written as ``min`` over a struct of sort keys followed
by the row itself.  Unlike a window, the aggregate is combined map-side, so a
key holding a large share of the rows is reduced inside every partition before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def asc_nulls_last(c: str | Column) -> list[Column]:
    """Sort keys for ascending order with nulls last."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]


def desc_nulls_last(c: str | Column) -> list[Column]:
    """Sort keys for descending order with nulls last."""
    col = F.col(c) if isinstance(c, str) else c
    # bitwise NOT reverses the order of 64-bit integers without overflow
    return [col.isNull(), F.bitwise_not(col.cast("long"))]


def first_per_key(
    df: DataFrame,
    key: str | list[str],
    order: list[Column],
    columns: list[str] | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """For every non-null key, the row that sorts first under ``order``.

    ``order`` is a list of sort-key expressions compared left to right in
    ascending order (build them with :func:`asc_nulls_last` and
    :func:`desc_nulls_last`).  Returns ``columns`` (default: all columns of
    ``df``) in their original order, followed by any ``extra`` aggregates of
    the key's rows computed in the same pass.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = columns or df.columns
    sort_fields = [o.alias(f"__k{i}") for i, o in enumerate(order)]
    payload = [F.col(c).alias(f"__v{i}") for i, c in enumerate(columns)]
    not_null = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        not_null = not_null & F.col(k).isNotNull()
    extra = extra or {}
    picked = (
        df.where(not_null)
        .groupBy(*keys)
        .agg(F.min(F.struct(*sort_fields, *payload)).alias(_PICK), *[e.alias(n) for n, e in extra.items()])
    )
    return picked.select(*[F.col(f"{_PICK}.__v{i}").alias(c) for i, c in enumerate(columns)], *extra)


def latest_per_key(
    df: DataFrame,
    key: str,
    latest_by: str,
    tie_columns: list[str],
) -> DataFrame:
    """Row with the largest ``latest_by`` per key; ties broken by
    ``tie_columns`` ascending; nulls last throughout."""
    order = desc_nulls_last(latest_by)
    for c in tie_columns:
        order += asc_nulls_last(c)
    return first_per_key(df, key, order)
