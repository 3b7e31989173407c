"""Consent rules.

Two rules exist.  The zone pipeline trusts a customer record when its research
consent date is set.  The cleaning pipeline keeps a record when any of the
three consent dates is set.  Neither compares the consent date with the time
of a reading; a zero or future date still counts as consent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import CONSENT_COLUMNS


def research_consent(column: str = "shareWithResearchAsOfDate") -> Column:
    """Research consent: the research date is present."""
    return F.col(column).isNotNull()


def any_consent(columns: list[str] | None = None) -> Column:
    """Any consent: at least one of the consent dates is present; never null."""
    cols = columns or CONSENT_COLUMNS
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])
