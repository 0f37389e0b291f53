"""Provider performance reports: volume, prices, refusals and turnaround, with peer benchmarks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.analytics.measures import (
    claim_count,
    sum_measures,
    total_amount,
    total_paid,
)
from claimflow.functions.claims import has_status, risk_flag, turnaround_days
from claimflow.functions.dates import month_number, month_start, quarter_start
from claimflow.functions.money import difference, zero_if_null, ratio, total
from claimflow.models.reporting import with_speciality
from claimflow.operators.joins import lookup_join
from claimflow.operators.ordered import (
    group_sum,
    previous_non_null,
    row_number,
    add_running_aggregates,
)
from claimflow.operators.quantiles import compute_distribution, percentile
from claimflow.rules import ADJUDICATED_STATUSES, REFUSED_STATUSES, SLOW_TURNAROUND_DAYS
from claimflow.sources.scratch import materialize


def scorecard(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return every provider's volume, payments, refusal rate, turnaround and speciality benchmarks.

    ``paid_rank`` is 1 for the highest-paid provider in a speciality, and equal totals share a rank.
    """
    activity = claims.groupBy("provider_id").agg(
        claim_count(),
        F.count_distinct("member_id").alias("members"),
        total_paid(),
        F.count_if(has_status(*REFUSED_STATUSES)).alias("refused"),
        F.count_if(has_status(*ADJUDICATED_STATUSES)).alias("decided"),
        F.avg(turnaround_days()).alias("avg_turnaround_days"),
    )
    provider_metrics = materialize(
        providers.select("provider_id", "speciality")
        .join(activity, "provider_id", "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("claims", "members", "total_paid")}
        )
        .withColumn("best_paid_first", -F.col("total_paid")),
        "scorecard",
    )
    new_rank = F.expr("if(total_paid <=> paid_above, NULL, place)")
    ranked = add_running_aggregates(
        provider_metrics,
        ["speciality"],
        ["best_paid_first", "provider_id"],
        {
            "peers_refused": group_sum("refused"),
            "peers_decided": group_sum("decided"),
            "place": row_number(),
            "paid_above": previous_non_null("total_paid"),
        },
        {"rank_above": previous_non_null(new_rank)},
    )
    return ranked.select(
        "provider_id",
        "speciality",
        "claims",
        "members",
        "total_paid",
        ratio("refused", "decided").alias("refusal_rate"),
        ratio("peers_refused", "peers_decided").alias("peer_refusal_rate"),
        "avg_turnaround_days",
        F.coalesce(new_rank, "rank_above").alias("paid_rank"),
    )


def risk_trend(claims: DataFrame) -> DataFrame:
    """Track each provider's rolling three-month risk flag and its changes in months with decisions."""
    provider_window = Window.partitionBy("provider_id").orderBy("month_number")
    rolling_window = provider_window.rangeBetween(-2, 0)
    flag = F.col("provider_risk_flag")
    return (
        claims.withColumn("days", turnaround_days())
        .dropna(subset=["provider_id", "days"])
        .groupBy("provider_id", month_start("claim_ts").alias("claim_month"))
        .agg(claim_count(), *sum_measures("days"))
        .withColumn("month_number", month_number("claim_month"))
        .withColumns(
            {
                f"{name}_3m": F.sum(name).over(rolling_window)
                for name in ("claims", "days")
            }
        )
        .withColumn("avg_turnaround_3m", ratio("days_3m", "claims_3m"))
        .withColumn("provider_risk_flag", risk_flag("avg_turnaround_3m"))
        .withColumn(
            "flag_changed", flag != F.coalesce(F.lag(flag).over(provider_window), flag)
        )
        .drop("claims", "days", "days_3m", "month_number")
    )


def billing_spikes(
    claims: DataFrame,
    lookback_months: int = 6,
    min_ratio: float = 2,
    min_deviations: float = 4,
) -> DataFrame:
    """Find months in which a provider's claim count far exceeds its trailing average.

    A spike is at least ``min_ratio`` times the average over the preceding ``lookback_months`` and
    at least ``min_deviations`` above it after the variance-stabilising transform ``2 * sqrt(n)``,
    which gives roughly unit variance at any provider size. A provider is evaluated only once its
    billing history spans half of the lookback period.
    """
    provider_window = Window.partitionBy("provider_id").orderBy("month_number")
    months_since_first_claim = F.col("month_number") - F.min("month_number").over(
        provider_window
    )
    prior_claims = zero_if_null(
        F.sum("claims").over(provider_window.rangeBetween(-lookback_months, -1))
    )
    return (
        claims.dropna(subset=["provider_id", "claim_ts"])
        .groupBy("provider_id", month_start("claim_ts").alias("claim_month"))
        .agg(claim_count(), total_amount())
        .withColumn("month_number", month_number("claim_month"))
        .withColumn(
            "months_seen", F.least(months_since_first_claim, F.lit(lookback_months))
        )
        .withColumn("usual_claims", ratio(prior_claims, "months_seen"))
        .withColumn("deviations", 2 * (F.sqrt("claims") - F.sqrt("usual_claims")))
        .where(F.col("months_seen") >= lookback_months / 2)
        .where(F.col("claims") >= F.col("usual_claims") * min_ratio)
        .where(F.col("deviations") >= min_deviations)
        .drop("month_number", "months_seen")
    )


def case_mix_index(claims: DataFrame) -> DataFrame:
    """Compare each provider's billed amounts with all other providers' mean for the same diagnoses.

    Only positive amounts are included. Diagnoses that no other provider bills are excluded.
    """
    provider_totals = (
        claims.where("amount > 0 AND provider_id IS NOT NULL AND diagnosis IS NOT NULL")
        .groupBy("provider_id", "diagnosis")
        .agg(claim_count(), total_amount())
    )
    diagnosis_totals = provider_totals.groupBy("diagnosis").agg(
        F.sum("claims").alias("all_claims"), total("total_amount").alias("all_amount")
    )
    leave_one_out_mean = ratio(
        difference("all_amount", "total_amount"), F.expr("all_claims - claims")
    )
    return (
        lookup_join(provider_totals, diagnosis_totals, ["diagnosis"], "inner")
        .where("all_claims > claims")
        .groupBy("provider_id")
        .agg(
            *sum_measures("claims"),
            total("total_amount").alias("billed"),
            F.sum(F.col("claims") * leave_one_out_mean).alias("expected"),
        )
        .withColumn("cost_index", ratio("billed", "expected"))
    )


def turnaround_percentiles(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute exact turnaround percentiles and the slow-decision rate by speciality and quarter."""
    decided_claims = claims.select(
        "provider_id",
        quarter_start("claim_ts").alias("claim_quarter"),
        turnaround_days().alias("days"),
    ).where("days >= 0")
    group_cols = ["speciality", "claim_quarter"]
    slow_count = F.when(F.col("days") > SLOW_TURNAROUND_DAYS, F.col("count")).otherwise(
        0
    )
    return (
        compute_distribution(
            with_speciality(decided_claims, providers),
            group_cols,
            "days",
            few_values=True,
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("claims"),
            *[
                percentile("days", percent).alias(f"p{percent}_days")
                for percent in (50, 90, 99)
            ],
            F.max("days").alias("max_days"),
            ratio(F.sum(slow_count), F.sum("count")).alias("slow_share"),
        )
    )
