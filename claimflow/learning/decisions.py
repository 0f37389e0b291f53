"""Predict claim refusal probability and turnaround time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.claims import has_status, turnaround_days
from claimflow.learning.claim_model import ClaimModel
from claimflow.rules import ADJUDICATED_STATUSES, REFUSED_STATUSES


def fit_refusal_model(model: ClaimModel, claims: DataFrame) -> None:
    """Fit the model on adjudicated claims, with denied or rejected as the positive class."""
    adjudicated = claims.where(has_status(*ADJUDICATED_STATUSES))
    model.fit(
        adjudicated.withColumn("label", has_status(*REFUSED_STATUSES)), "binomial"
    )


def predict_refusals(model: ClaimModel, claims: DataFrame) -> DataFrame:
    """Add each claim's predicted refusal probability as ``probability``."""
    return model.score(claims).withColumnRenamed("prediction", "probability")


def fit_turnaround_model(model: ClaimModel, claims: DataFrame) -> None:
    """Fit the model on claims with a non-negative turnaround time.

    The label is log-transformed so that a few very slow decisions don't inflate every estimate.
    """
    days = turnaround_days()
    model.fit(claims.where(days >= 0).withColumn("label", F.log1p(days)), "gaussian")


def predict_turnaround(model: ClaimModel, claims: DataFrame) -> DataFrame:
    """Add each claim's predicted typical turnaround time as ``predicted_days``."""
    days = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.score(claims).withColumn("predicted_days", days).drop("prediction")
