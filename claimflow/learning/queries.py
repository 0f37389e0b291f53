"""Run the ML models on a data directory. Predictions are returned alongside actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.claims import has_status, turnaround_days
from claimflow.functions.dates import timestamp_ntz_literal
from claimflow.learning import decisions, forecasts, fraud, segments
from claimflow.learning.claim_model import ClaimModel
from claimflow.models.staging import read_claims, read_providers
from claimflow.rules import ADJUDICATED_STATUSES, REFUSED_STATUSES
from claimflow.sources.scratch import materialize, create_scratch_dir

SCORED_FROM = date(2025, 7, 1)


def denial_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = SCORED_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a refusal model on claims before ``cutoff_date``; score later claims."""
    train_df, test_df = _split_by_date(read_claims(spark, data_dir), cutoff_date)
    model = ClaimModel(spark, model_dir or create_scratch_dir(spark, "refusal_model"))
    decisions.fit_refusal_model(model, train_df)
    scored = decisions.predict_refusals(
        model, test_df.where(has_status(*ADJUDICATED_STATUSES))
    )
    return scored.select(
        "claim_id", has_status(*REFUSED_STATUSES).alias("refused"), "probability"
    )


def turnaround_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = SCORED_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a turnaround model on claims before ``cutoff_date``; score later claims."""
    train_df, test_df = _split_by_date(read_claims(spark, data_dir), cutoff_date)
    model = ClaimModel(
        spark, model_dir or create_scratch_dir(spark, "turnaround_model")
    )
    decisions.fit_turnaround_model(model, train_df)
    scored = decisions.predict_turnaround(model, test_df)
    return scored.select(
        "claim_id", turnaround_days().alias("turnaround_days"), "predicted_days"
    )


def member_cost_prediction(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict each member's payments for six months from ``as_of_date`` using earlier claims."""
    return forecasts.member_costs(read_claims(spark, data_dir), as_of_date)


def claim_volume_forecast(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 9, 1)
) -> DataFrame:
    """Forecast the next four weeks of daily volume per speciality from claims before ``as_of_date``."""
    claims = read_claims(spark, data_dir)
    return forecasts.forecast_claim_volumes(
        claims, read_providers(spark, data_dir), as_of_date
    )


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members into five segments by utilisation and cost."""
    return segments.segment_members(read_claims(spark, data_dir))


def provider_fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by anomalies in price, volume, duplicate billing and refusals."""
    return fraud.fraud_scores(
        read_claims(spark, data_dir), read_providers(spark, data_dir)
    )


def _split_by_date(claims: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Materialize claims for reuse and split them into before and on or after ``cutoff_date``.

    Claims with a null timestamp are excluded from both splits.
    """
    materialized = materialize(claims.drop("paid_amt", "ingestion_ts"), "claims")
    is_before_cutoff = F.col("claim_ts") < timestamp_ntz_literal(cutoff_date)
    return materialized.where(is_before_cutoff), materialized.where(~is_before_cutoff)
