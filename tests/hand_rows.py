"""A hand-sized landing data set with one row per interesting case.

All names and addresses are made up for the tests.
"""

from __future__ import annotations

T0 = 1704067200000  # 2024-01-01 UTC in epoch ms

CUSTOMER_COLS = (
    "customerName string, email string, phone string, serialNumber string, shareWithResearchAsOfDate bigint, "
    "shareWithPublicAsOfDate bigint, shareWithFriendsAsOfDate bigint, registrationDate bigint, birthDay string, "
    "lastUpdateDate bigint"
)


def customer(name, email, phone, serial, research, public, friends, birth, updated):
    return (name, email, phone, serial, research, public, friends, T0, birth, updated)


CUSTOMERS = [
    customer("Ann-old", "a@example.com", "0101", "SN-1", T0, None, None, "1990-05-17", T0),
    customer("Ann-new", "a@example.com", "0101", "SN-1", T0, None, None, "1990-05-17", T0 + 1),
    customer("Bo", "b@example.com", "0102", "SN-1", 0, None, None, "1399-01-01", T0),
    customer("Cy", "c@example.com", None, "SN-3", None, T0, None, "unknown", T0),
    customer("Di", "d@example.com", "0104", "SN-4", None, None, None, "1980-01-02", T0),
    customer("Ed", "e@example.com", "0105", "SN-5", T0, None, T0, "1970-03-04", T0),
    customer("Flo", None, "0106", None, T0, None, None, "1960-05-06", T0),
]

READING_COLS = "user string, timestamp bigint, x double, y double, z double"

READINGS = [
    ("a@example.com", T0 - 1000, 1.0, 0.0, 0.0),
    ("b@example.com", T0 + 1000, 2.0, 0.0, 0.0),
    ("b@example.com", T0 + 1000, 2.0, 0.0, 0.0),
    ("b@example.com", None, 3.0, 0.0, 0.0),
    ("c@example.com", T0 + 1000, 4.0, 0.0, 0.0),
    ("d@example.com", T0 + 1000, 5.0, 0.0, 0.0),
    (None, T0 + 1000, 6.0, 0.0, 0.0),
    ("A@example.com", T0 + 1000, 7.0, 0.0, 0.0),
]

STEP_COLS = "sensorReadingTime bigint, serialNumber string, distanceFromObject bigint"

STEPS = [
    (T0 + 1000, "SN-1", 10),
    (T0 + 1000, "SN-1", 10),
    (None, "SN-1", 11),
    (99999999999999, "SN-1", 12),
    (T0 + 1000, "SN-3", 13),
    (T0 + 1000, "SN-5", 14),
    (T0 + 1000, None, 15),
]


def frames(spark):
    return (
        spark.createDataFrame(CUSTOMERS, CUSTOMER_COLS),
        spark.createDataFrame(READINGS, READING_COLS),
        spark.createDataFrame(STEPS, STEP_COLS),
    )
