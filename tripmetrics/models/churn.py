"""Predict each passenger's risk of churning (taking no trips) in the next week."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.times import DAY, WEEK, at, elapsed
from tripmetrics.models.holdout import get_training_bounds
from tripmetrics.operators.enrichment import get_latest_per_key
from tripmetrics.session import materialize
from tripmetrics.sources import datasets

# Rider plans to one-hot encode. Any other value falls back to the baseline.
RIDER_PLANS = ("casual", "commuter", "student", "business", "guest")


def _passenger_activity(cutoff: datetime, label_end: datetime) -> Column:
    """Aggregate a passenger's activity before ``cutoff`` and their churn label from then until ``label_end``."""
    days_ago = elapsed(F.col("start_time"), at(cutoff), DAY)
    past_days = F.when(days_ago > 0, days_ago)
    return F.struct(
        F.count(past_days).alias("trips"),
        F.sum(F.exp(-past_days / 7)).alias("recent_trips"),
        F.min(past_days).alias("idle_days"),
        (
            F.count_if((days_ago <= 0) & (F.col("start_time") < at(label_end))) == 0
        ).alias("churned"),
    )


def _feature_columns() -> list[Column]:
    plan_indicators = [
        F.col("rider_plan").eqNullSafe(plan).cast("double") for plan in RIDER_PLANS
    ]
    return [
        F.log("trips"),
        F.log1p("recent_trips"),
        F.log1p("idle_days"),
        *plan_indicators,
    ]


def _fit_churn_risk(examples: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression that scores without a UDF.

    One all-zero example per class is added so that the fit is defined even with little or no training data.
    """
    observed = examples.select(
        F.array(*_feature_columns()).alias("values"),
        F.col("churned").cast("double").alias("label"),
    )
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        F.lit([0.0] * len(_feature_columns())), F.col("id").cast("double")
    )
    training = observed.union(prior).select(
        array_to_vector("values").alias("features"), "label"
    )
    model = LogisticRegression(regParam=0.05, tol=1e-4).fit(training)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), _feature_columns())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def passenger_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted risk and actual churn for each passenger with trips before the holdout week.

    A logistic regression is trained with a cutoff one week earlier, so holdout trips don't leak into its labels.
    With less than two weeks of history, features come from the first half and labels from the second.
    """
    trips = datasets.read(spark, data_dir, "trips")
    train_start, holdout_start = get_training_bounds(trips)
    train_cutoff = holdout_start - min(WEEK, (holdout_start - train_start) / 2)
    plans = get_latest_per_key(
        datasets.read(spark, data_dir, "passengers"), "passenger_id", "rider_plan"
    )
    passengers = materialize(
        trips.dropna(subset=["passenger_id", "start_time"])
        .groupBy("passenger_id")
        .agg(
            _passenger_activity(train_cutoff, holdout_start).alias("earlier"),
            _passenger_activity(holdout_start, holdout_start + WEEK).alias("now"),
        )
        .filter("now.trips > 0")
        .join(plans, "passenger_id", "left")
    )
    risk = _fit_churn_risk(
        passengers.select("earlier.*", "rider_plan").filter("trips > 0")
    )
    return passengers.select("passenger_id", "now.*", "rider_plan").select(
        "passenger_id",
        F.col("trips").alias("past_trips"),
        "churned",
        risk.alias("churn_risk"),
    )
