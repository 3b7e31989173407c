"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: str | Column) -> Column:
    """Text with surrounding white space removed and lower-cased."""
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
