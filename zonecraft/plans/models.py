"""Models over the training rows.

``distance_from_motion_model`` learns the step trainer's distance reading from
the phone's axes at the same instant.  The relation is strongly non-linear
(distance is high while the phone reads about 1 g, still, and low when it
moves), so a regression tree on the magnitude and its deviation from 1 g is
trained with Spark ML, distributed over the partitions.

``balance_prediction_model`` scores each customer's steadiness from their
same-person training rows.  No balance labels exist, so the score is
unsupervised: the sway (mean deviation of the magnitude from 1 g) ranked
across customers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import training, zone

FEATURES = ["x", "y", "z", "magnitude", "sway"]
# Number of quantile cut points the balance score is measured against.
SCORE_CUTS = 1000


def motion_features(rows: DataFrame) -> DataFrame:
    """Add the acceleration magnitude and its deviation from 1 g (sway)."""
    m = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    return rows.withColumn("magnitude", m).withColumn("sway", F.abs(m - F.lit(1.0)))


def distance_model_scores(features: DataFrame, max_depth: int = 8, seed: int = 11) -> DataFrame:
    """Train on rows whose timestamp is not divisible by 10, test on the rest."""
    rows = features.where(
        F.col("same_person")
        & F.col("distance").isNotNull()
        & F.col("x").isNotNull()
        & F.col("y").isNotNull()
        & F.col("z").isNotNull()
    )
    rows = motion_features(rows).withColumn("label", F.col("distance").cast("double"))
    is_test = F.pmod(F.col("timestamp"), F.lit(10)) == 0
    train, test = rows.where(~is_test), rows.where(is_test)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=max_depth, maxBins=64, seed=seed),
        ]
    )
    model = pipeline.fit(train)
    # a single number, the training mean, is the baseline prediction
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).withColumn("mean", F.lit(mean).cast("double"))
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(F.col("mean") - F.col("label"), 2))).alias("baseline_rmse"),
    )


def distance_from_motion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of a distance-from-motion model against a mean baseline."""
    return distance_model_scores(training.training_features(training.ml_curated_same_person(spark, tables_dir)))


def balance_scores(same_person: DataFrame) -> DataFrame:
    """Per customer: steadiness features and a balance score in [0, 1]
    (1 = steadiest)."""
    rows = motion_features(same_person.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()))
    per_customer = rows.groupBy("email").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("sway").alias("mean_sway"),
        F.stddev_samp("magnitude").alias("magnitude_stddev"),
        F.avg("step_distanceFromObject").alias("mean_distance"),
    )
    # Rank customers against 1000 approximate quantiles of the sway instead of
    # sorting all customers in one task: the score is the share of cut points
    # at or above the customer's sway.
    probs = [i / SCORE_CUTS for i in range(1, SCORE_CUTS)]
    cuts = per_customer.agg(F.percentile_approx("mean_sway", probs, 10_000)).first()[0] or []
    cut_array = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    above = F.size(F.filter(cut_array, lambda q: q >= F.col("mean_sway")))
    return per_customer.select(
        "email", "readings", "mean_sway", "magnitude_stddev", "mean_distance",
        (above / F.lit(SCORE_CUTS - 1)).alias("balance_score"),
    )


def balance_prediction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steadiness score per customer from their curated sensor rows."""
    z = zone.trusted_tables(spark, tables_dir)
    return balance_scores(training.same_person_rows(z["accelerometer_trusted"], z["step_trainer_trusted"]))
