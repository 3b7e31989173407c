"""Consent histories of hand-made records."""
from zonecraft.plans.consent_timeline import consent_timeline, consent_versions
from zonecraft.schemas import CUSTOMER_SCHEMA


def record(email, updated, research=None, public=None, phone="1"):
    row = dict.fromkeys(CUSTOMER_SCHEMA.names) | {"email": email, "lastUpdateDate": updated, "phone": phone}
    return row | {"shareWithResearchAsOfDate": research, "shareWithPublicAsOfDate": public}


def test_changes_between_versions(spark):
    records = [
        record("a", 20), record("a", 10, research=0), record("a", 10, research=0), record("a", None, public=5),
        record("b", 7, phone="1"), record("b", 7, research=9, phone="2"), record(None, 1, research=1),
    ]
    rows = consent_versions(spark.createDataFrame(records, CUSTOMER_SCHEMA)).orderBy("email", "version").collect()
    assert [(r["email"], r["version"], r["lastUpdateDate"], r["research_change"], r["public_change"]) for r in rows] == [
        ("a", 1, None, None, "appeared"), ("a", 2, 10, "appeared", "vanished"), ("a", 3, 20, "vanished", None),
        ("b", 1, 7, "appeared", None), ("b", 2, 7, "vanished", None),
    ]
