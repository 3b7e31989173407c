"""Declared schemas of the landing tables and the zone folder layout."""

from __future__ import annotations

from pyspark.sql import types as T

# Declared columns of the customer landing table, in declared order.
CUSTOMER_COLUMNS = [
    "customerName",
    "email",
    "phone",
    "serialNumber",
    "shareWithResearchAsOfDate",
    "shareWithPublicAsOfDate",
    "shareWithFriendsAsOfDate",
    "registrationDate",
    "birthDay",
    "lastUpdateDate",
]

# Customer columns that hold epoch milliseconds.
CUSTOMER_EPOCH_COLUMNS = [
    "shareWithResearchAsOfDate",
    "shareWithPublicAsOfDate",
    "shareWithFriendsAsOfDate",
    "registrationDate",
    "lastUpdateDate",
]

# The three consent dates; a non-null value means consent was given.
CONSENT_COLUMNS = [
    "shareWithResearchAsOfDate",
    "shareWithPublicAsOfDate",
    "shareWithFriendsAsOfDate",
]

ACCELEROMETER_COLUMNS = ["user", "timestamp", "x", "y", "z"]
READING_COLUMNS = ["timestamp", "x", "y", "z"]
STEP_COLUMNS = ["sensorReadingTime", "serialNumber"]
# Undeclared step-trainer field that the pipelines pass through.
STEP_EXTRA_COLUMNS = ["distanceFromObject"]

_STRING_CUSTOMER = {"customerName", "email", "phone", "serialNumber", "birthDay"}

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in _STRING_CUSTOMER else T.LongType(), True)
        for c in CUSTOMER_COLUMNS
    ]
)

ACCELEROMETER_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("x", T.DoubleType(), True),
        T.StructField("y", T.DoubleType(), True),
        T.StructField("z", T.DoubleType(), True),
    ]
)

# The catalog table declares the axes as FLOAT; pipelines read them as DOUBLE.
ACCELEROMETER_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("x", T.FloatType(), True),
        T.StructField("y", T.FloatType(), True),
        T.StructField("z", T.FloatType(), True),
    ]
)

STEP_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("sensorReadingTime", T.LongType(), True),
        T.StructField("serialNumber", T.StringType(), True),
    ]
)

STEP_SCHEMA = T.StructType(
    list(STEP_TABLE_SCHEMA.fields) + [T.StructField("distanceFromObject", T.LongType(), True)]
)

ENTITY_SCHEMAS = {
    "customer": CUSTOMER_SCHEMA,
    "accelerometer": ACCELEROMETER_SCHEMA,
    "step_trainer": STEP_TABLE_SCHEMA,
}

# Declared field names per landing entity, used to mark undeclared fields.
DECLARED_FIELDS = {
    "customer": CUSTOMER_COLUMNS,
    "accelerometer": ACCELEROMETER_COLUMNS,
    "step_trainer": STEP_COLUMNS,
}

LANDING_TABLES = {
    "customer": "customer_landing",
    "accelerometer": "accelerometer_landing",
    "step_trainer": "step_trainer_landing",
}


def zone_path(root: str, entity: str, zone: str) -> str:
    """Folder of one entity in one zone: ``<root>/<entity>/<zone>``."""
    return f"{root.rstrip('/')}/{entity}/{zone}"
