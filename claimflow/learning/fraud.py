"""Rank providers by how far their billing deviates from peers in the same speciality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.analytics.measures import claim_count
from claimflow.analytics.screening import SERVICE_KEY, find_duplicate_billings
from claimflow.functions.claims import has_status
from claimflow.functions.money import zero_if_null, ratio
from claimflow.models.reporting import with_speciality
from claimflow.operators.joins import lookup_join
from claimflow.operators.ordered import row_number, add_running_aggregates
from claimflow.rules import ADJUDICATED_STATUSES, REFUSED_STATUSES
from claimflow.sources.scratch import materialize

# Each signal is a mean, defined as (sum column, observation count column).
SIGNALS = {
    "price": ("markup", "priced"),
    "volume": ("claims", "members"),
    "repeat": ("repeats", "claims"),
    "refusal": ("refused", "decided"),
}

# Smoothing strength: the weight of the speciality mean, in number of observations.
_PRIOR_OBSERVATIONS = 10


def fraud_scores(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return four signals, a ``fraud_score``, its main reason and a rank per billing provider.

    The signals are price relative to the average for the same diagnoses, claims per member,
    duplicate billing rate and refusal rate. Each is shrunk towards the speciality mean, so small
    samples don't produce outliers, and then converted to a z-score within the speciality. The fraud
    score is the L2 norm of the positive z-scores. It flags providers for review and is not evidence
    of fraud.
    """
    provider_stats = materialize(
        with_speciality(_aggregate_provider_stats(claims), providers),
        "billing_behaviour",
    )
    speciality_means = provider_stats.groupBy("speciality").agg(
        *[F.avg(ratio(*cols)).alias(f"{name}_norm") for name, cols in SIGNALS.items()]
    )
    deviations = lookup_join(
        provider_stats, speciality_means, ["speciality"]
    ).withColumns({f"{name}_excess": _shrunk_excess(name) for name in SIGNALS})
    speciality_stddevs = deviations.groupBy("speciality").agg(
        *[
            F.sqrt(F.avg(F.pow(f"{name}_excess", 2))).alias(f"{name}_spread")
            for name in SIGNALS
        ]
    )
    # Round so that floating-point noise in the means doesn't break ties.
    z_scores = {
        f"{name}_z": F.round(
            zero_if_null(ratio(f"{name}_excess", F.round(f"{name}_spread", 9))), 6
        )
        for name in SIGNALS
    }
    score = F.sqrt(sum(F.pow(F.greatest(name, F.lit(0)), 2) for name in z_scores))
    max_z = F.greatest(*z_scores)
    reasons = [
        F.when((F.col(f"{name}_z") == max_z) & (max_z > 0), name) for name in SIGNALS
    ]
    scored = (
        lookup_join(deviations, speciality_stddevs, ["speciality"])
        .withColumns(z_scores)
        .select(
            "provider_id",
            "speciality",
            "claims",
            F.exp(ratio(*SIGNALS["price"])).alias("price_index"),
            ratio(*SIGNALS["volume"]).alias("claims_per_member"),
            ratio(*SIGNALS["repeat"]).alias("repeat_rate"),
            ratio(*SIGNALS["refusal"]).alias("refusal_rate"),
            *z_scores,
            score.alias("fraud_score"),
            F.upper(F.coalesce(*reasons)).alias("main_reason"),
        )
    )
    with_sort_key = materialize(scored, "fraud_scores").withColumn(
        "worst_first", -F.col("fraud_score")
    )
    ranked = add_running_aggregates(
        with_sort_key, [], ["worst_first", "provider_id"], {"fraud_rank": row_number()}
    )
    return ranked.drop("worst_first")


def _aggregate_provider_stats(claims: DataFrame) -> DataFrame:
    """Aggregate the per-provider sums and counts used to compute the signals."""
    projected = claims.select(*SERVICE_KEY, "claim_id", "claim_ts", "amount", "status")
    provider_claims = materialize(projected.where("provider_id IS NOT NULL"), "billed")
    baseline_prices = (
        provider_claims.where("diagnosis IS NOT NULL")
        .groupBy("diagnosis")
        .agg(F.avg(F.log("amount")).alias("usual_log_amount"))
    )
    markup = F.log("amount") - F.col("usual_log_amount")
    duplicate_counts = (
        find_duplicate_billings(provider_claims)
        .groupBy("provider_id")
        .agg(F.count("*").alias("repeats"))
    )
    return (
        lookup_join(provider_claims, baseline_prices, ["diagnosis"])
        .groupBy("provider_id")
        .agg(
            claim_count(),
            F.count_distinct("member_id").alias("members"),
            zero_if_null(F.sum(markup)).alias("markup"),
            F.count(markup).alias("priced"),
            F.count_if(has_status(*REFUSED_STATUSES)).alias("refused"),
            F.count_if(has_status(*ADJUDICATED_STATUSES)).alias("decided"),
        )
        .join(duplicate_counts, "provider_id", "left")
        .fillna(0, "repeats")
    )


def _shrunk_excess(signal: str) -> Column:
    signal_sum, count = (F.col(name) for name in SIGNALS[signal])
    return (signal_sum - count * F.col(f"{signal}_norm")) / (
        count + _PRIOR_OBSERVATIONS
    )
