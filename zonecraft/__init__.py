"""Consent-aware curation of customer and sensor data on Apache Spark.

The package turns raw landing data of a balance-training product (customer
records, phone accelerometer readings and step-trainer readings) into trusted
and curated zone tables, cleaned exports, audits and training tables.  Every
job is a composition of DataFrame transformations so that Catalyst plans it and
the work scales with the cluster.
"""

__all__ = ["schemas", "session"]
