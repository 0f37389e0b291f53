"""Tests for the ML models: accuracy on held-out claims, target leakage and edge-case inputs."""

import math
from random import Random

import numpy as np
import pandas as pd
import pytest

from claimflow.catalog import get_package_queries
from claimflow.learning import decisions, queries
from claimflow.learning.claim_model import ClaimModel
from claimflow.learning.fraud import fraud_scores
from claimflow.learning.segments import FEATURES
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.rows import at, claim, input_frame, provider, values, write_data_dir


def test_denial_predictions_meet_auc_and_calibration_thresholds(
    spark, sample_dir, tmp_path
):
    predictions_df = queries.denial_prediction(
        spark, sample_dir, model_dir=str(tmp_path)
    )
    assert_matches_sql(
        predictions_df.drop("probability"),
        """
        SELECT claim_id, status <> 'PAID' AS refused FROM ${current_claims}
        WHERE claim_ts >= '2025-07-01' AND status IN ('PAID', 'DENIED', 'REJECTED')
        """,
        sample_dir,
    )
    pdf = predictions_df.toPandas()
    refused_count = pdf.refused.sum()
    paid_count = (~pdf.refused).sum()
    auc = (
        pdf.probability.rank()[pdf.refused].mean() - (refused_count + 1) / 2
    ) / paid_count
    assert auc >= 0.65
    assert pdf.probability.mean() == pytest.approx(pdf.refused.mean(), abs=0.05)

    unseen_claim = claim(
        "new", member_id=-1, provider_id=-1, diagnosis=None, amount=None
    )
    saved_model = ClaimModel(spark, str(tmp_path))
    scored_df = decisions.predict_refusals(
        saved_model, input_frame(spark, "claim_loads", unseen_claim)
    )
    assert 0 < scored_df.first().probability < 1


def test_turnaround_prediction_beats_median_baseline(spark, sample_dir):
    (median,) = run_sql(
        """
        SELECT median(turnaround_days) FROM ${current_claims}
        WHERE claim_ts < '2025-07-01' AND turnaround_days >= 0
        """,
        sample_dir,
    ).fetchone()
    predictions_df = queries.turnaround_prediction(spark, sample_dir)
    holdout_sql = "SELECT claim_id, turnaround_days FROM ${current_claims} WHERE claim_ts >= '2025-07-01'"
    assert_matches_sql(predictions_df.drop("predicted_days"), holdout_sql, sample_dir)
    pdf = predictions_df.where("turnaround_days >= 0").toPandas()
    mae = (pdf.predicted_days - pdf.turnaround_days).abs().mean()
    assert mae <= 0.85 * (pdf.turnaround_days - median).abs().mean()


def test_member_cost_predictions_track_actual_ranking_and_total(spark, sample_dir):
    predictions_df = queries.member_cost_prediction(spark, sample_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_paid"),
        """
        SELECT
            member_id, count(*) FILTER (claim_ts < '2025-01-01') AS history_claims,
            sum(if(claim_ts >= '2025-01-01' AND claim_ts < '2025-07-01', paid, 0))::DOUBLE
                AS actual_paid
        FROM ${current_claims} GROUP BY member_id HAVING history_claims > 0
        """,
        sample_dir,
    )
    pdf = predictions_df.toPandas()
    assert pdf.predicted_paid.rank().corr(pdf.actual_paid.rank()) >= 0.35
    assert pdf.predicted_paid.sum() == pytest.approx(pdf.actual_paid.sum(), rel=0.3)


def test_volume_forecast_beats_trailing_mean_baseline(spark, large_sample_dir):
    daily_rows = run_sql(
        """
        SELECT speciality, claim_date, count(*) FROM ${claims_with_speciality}
        WHERE speciality IS NOT NULL AND claim_date >= DATE '2025-09-01' - 56 GROUP BY ALL
        """,
        large_sample_dir,
    ).fetchall()
    counts = {(speciality, day): count for speciality, day, count in daily_rows}
    history_pdf = pd.DataFrame(
        [row for row in daily_rows if row[1].isoformat() < "2025-09-01"]
    )
    forecast_pdf = queries.claim_volume_forecast(spark, large_sample_dir).toPandas()
    assert len(forecast_pdf) == 28 * history_pdf[0].nunique()
    assert all(
        r.actual_claims == counts.get(r[1:3], 0) for r in forecast_pdf.itertuples()
    )
    baseline = forecast_pdf.speciality.map(history_pdf.groupby(0)[2].sum() / 56)
    mae = (forecast_pdf.forecast_claims - forecast_pdf.actual_claims).abs().mean()
    assert mae <= 0.8 * (baseline - forecast_pdf.actual_claims).abs().mean()


def test_five_segments_explain_at_least_75_percent_of_variance(spark, sample_dir):
    segments_df = queries.member_segments(spark, sample_dir)
    assert_matches_sql(
        segments_df.drop("segment"),
        """
        SELECT
            member_id, count(*) AS claims, sum(paid)::DOUBLE AS total_paid,
            count(DISTINCT provider_id) AS providers, count(DISTINCT diagnosis) AS diagnoses
        FROM ${current_claims} GROUP BY member_id
        """,
        sample_dir,
    )
    pdf = segments_df.toPandas()
    features = np.log1p(pdf[list(FEATURES)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(pdf.segment).transform("mean")
    assert (residuals**2).sum().sum() <= (features**2).sum().sum() / 4
    usage = features.sum(axis=1).groupby(pdf.segment).mean()
    assert list(usage.index) == [0, 1, 2, 3, 4] and usage.is_monotonic_increasing


@pytest.mark.parametrize(
    ("name", "made_on", "columns"),
    [
        ("denial_prediction", "2025-07-01", ("claim_id", "probability")),
        ("turnaround_prediction", "2025-07-01", ("claim_id", "predicted_days")),
        ("member_cost_prediction", "2025-01-01", ("member_id", "predicted_paid")),
        (
            "claim_volume_forecast",
            "2025-09-01",
            ("speciality", "claim_date", "forecast_claims"),
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, awkward_dir, tmp_path, name, made_on, columns
):
    tables = generate_edge_case_tables(seed=1)
    for row in tables["claim_loads"]:
        if row["claim_ts"] and row["claim_ts"] >= at(made_on):
            row.update(paid_amt=1.0, adjudicated_ts=None)
            row["status"] = "DENIED" if row["status"] == "PAID" else row["status"]
            if "claim_id" not in columns:
                row["claim_ts"] = at(made_on)
    query = get_package_queries("learning")[name]
    original = values(query(spark, awkward_dir), *columns)
    assert original and all(0 <= row[-1] < math.inf for row in original)
    assert_same_rows(
        values(query(spark, write_data_dir(tmp_path, **tables)), *columns), original
    )


@pytest.mark.parametrize("name", get_package_queries("learning"))
def test_models_handle_empty_and_minimal_input(spark, empty_dir, tmp_path, name):
    query = get_package_queries("learning")[name]
    assert query(spark, empty_dir).collect() == []
    claims = [
        claim("a", claim_ts="2024-05-01"),
        claim("b", claim_ts="2024-06-01", status="DENIED"),
        claim("c", claim_ts="2025-08-01", member_id=2),
    ]
    data_dir = write_data_dir(
        tmp_path, claim_loads=claims, provider_loads=[provider(10)]
    )
    rows = query(spark, data_dir).collect()
    assert rows and all(0 <= row[-1] < math.inf for row in rows)


def test_injected_fraud_patterns_rank_highest_with_matching_reasons(spark):
    rng = Random(8)
    claims = []
    for provider_id in range(60):
        denial_rate = 0.9 if provider_id == 4 else 0.1
        for number in range(40):
            # Odd provider IDs are in a speciality with costlier diagnoses, which is not suspicious.
            row = {
                "provider_id": provider_id,
                "member_id": rng.randrange(3 if provider_id == 2 else 60),
                "diagnosis": f"D{provider_id % 2}",
                "claim_ts": f"2025-03-{rng.randint(1, 28):02d}",
                "amount": rng.uniform(80, 120) * 50 ** (provider_id % 2),
                "status": "DENIED" if rng.random() < denial_rate else "PAID",
            }
            row["amount"] *= 3 if provider_id == 1 else 1
            is_duplicated = rng.random() < (0.5 if provider_id == 3 else 0.05)
            claims += [
                claim(f"{provider_id}-{number}-{copy}", **row)
                for copy in range(1 + is_duplicated)
            ]
    providers = [provider(n, speciality=f"S{n % 2}") for n in range(60)]
    scores_df = fraud_scores(
        input_frame(spark, "claim_loads", *claims),
        input_frame(spark, "provider_loads", *providers),
    )
    top_providers = values(
        scores_df.where("fraud_rank <= 4"), "provider_id", "main_reason"
    )
    assert top_providers == [(1, "PRICE"), (2, "VOLUME"), (3, "REPEAT"), (4, "REFUSAL")]
    assert sorted(values(scores_df, "fraud_rank")) == list(range(1, 61))
