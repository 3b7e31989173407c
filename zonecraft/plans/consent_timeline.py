"""The history of each account's consents, from its record versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import tables
from .zone import CUSTOMER_COLUMNS, CUSTOMER_TIE_COLUMNS

CONSENTS = {
    "research_change": "shareWithResearchAsOfDate",
    "public_change": "shareWithPublicAsOfDate",
    "friends_change": "shareWithFriendsAsOfDate",
}


def consent_versions(customers: DataFrame) -> DataFrame:
    """One row per e-mail and record version, oldest first, with what changed.

    Copies of a record are one version, and the highest version is the
    account's current record.  A consent ``appeared`` when its date is set and
    was not in the version before, and ``vanished`` in the opposite case.
    """
    versions = customers.select(*CUSTOMER_COLUMNS).where(F.col("email").isNotNull()).distinct()
    order = [F.col("lastUpdateDate").asc_nulls_first(), *(F.col(c).desc_nulls_first() for c in CUSTOMER_TIE_COLUMNS)]
    history = Window.partitionBy("email").orderBy(*order)

    def change(date: str) -> Column:
        now, before = F.col(date).isNotNull(), F.lag(date).over(history).isNotNull()
        return F.when(now & ~before, "appeared").when(~now & before, "vanished")

    return versions.select(
        "email",
        F.row_number().over(history).alias("version"),
        "lastUpdateDate",
        *CONSENTS.values(),
        *(change(date).alias(name) for name, date in CONSENTS.items()),
    )


def consent_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consent history of every account."""
    return consent_versions(tables.customers(spark, tables_dir))
