"""Laws that hold between the zone tables and the cleaned exports."""

from __future__ import annotations

from pyspark.sql import functions as F

from zonecraft.plans import zone

from comparisons import data_dir


def test_zone_laws(spark):
    folder = data_dir("odd")
    z = zone.zone_tables(spark, folder)
    t, r, k, q, ml = (
        z["customer_trusted"],
        z["accelerometer_trusted"],
        z["customers_curated"],
        z["step_trainer_trusted"],
        z["machine_learning_curated"],
    )
    # curated e-mails are unique and are exactly the users of trusted readings
    assert k.count() == k.select("email").distinct().count()
    assert set(r.select("user").distinct().toPandas()["user"]) == set(k.select("email").toPandas()["email"])
    # no zone row lacks research consent
    for df, col in [(t, "shareWithResearchAsOfDate"), (r, "shareWithResearchAsOfDate"),
                    (k, "shareWithResearchAsOfDate"), (q, "shareWithResearchAsOfDate"),
                    (ml, "shareWithResearchAsOfDate"), (ml, "step_shareWithResearchAsOfDate")]:
        assert df.where(F.col(col).isNull()).count() == 0
    # the training table has sum over instants of a*s rows
    a = r.groupBy("timestamp").count().withColumnRenamed("count", "a")
    s = q.groupBy(F.col("sensorReadingTime").alias("timestamp")).count().withColumnRenamed("count", "s")
    expected = a.join(s, "timestamp").select(F.sum(F.col("a") * F.col("s"))).first()[0]
    assert ml.count() == expected


def test_rerun_gives_the_same_rows(spark):
    folder = data_dir("odd")
    first = sorted(map(repr, zone.machine_learning_curated(spark, folder).collect()))
    again = sorted(map(repr, zone.machine_learning_curated(spark, folder).collect()))
    assert first == again
