"""Backtested forecasts that use only claims before an as-of date and are returned with actuals."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.money import zero_if_null, ratio, total
from claimflow.models.reporting import with_speciality
from claimflow.sources.scratch import materialize_with_metrics

# Half-life of the exponential decay applied to a member's claim frequency.
_FREQUENCY_HALF_LIFE_DAYS = 240
# Added to each member's weighted claim count, since low past activity doesn't rule out new claims.
_PRIOR_FREQUENCY = 0.5
# Weight of the global mean payment in a member's severity estimate, in number of claims.
_PRIOR_SEVERITY_CLAIMS = 25

# Half-life of the exponential smoothing applied to a speciality's weekly claim volume.
_LEVEL_HALF_LIFE_WEEKS = 3
# Weight of the global weekday distribution in a speciality's weekday shares, in number of claims.
_PRIOR_WEEKDAY_CLAIMS = 2_000


def member_costs(claims: DataFrame, as_of_date: date, months: int = 6) -> DataFrame:
    """Return each member's predicted and actual payments for ``months`` from ``as_of_date``.

    Uses a frequency-severity credibility model. A member's risk is their recency-weighted claim
    frequency times their mean payment, which is shrunk towards the global mean. The total paid in
    the same number of months before ``as_of_date`` is then allocated in proportion to risk.
    """
    cutoff = F.lit(as_of_date)
    claim_date = F.to_date("claim_ts")
    is_past = claim_date < cutoff
    is_recent = is_past & (claim_date >= F.add_months(cutoff, -months))
    weight = F.pow(0.5, F.datediff(cutoff, claim_date) / _FREQUENCY_HALF_LIFE_DAYS)

    def sum_paid(condition: Column) -> Column:
        return total("paid_amt", condition)

    members = claims.groupBy("member_id").agg(
        F.count_if(is_past).alias("history_claims"),
        sum_paid(~is_past & (claim_date < F.add_months(cutoff, months))).alias(
            "actual_paid"
        ),
        F.greatest(sum_paid(is_past), F.lit(0)).alias("history_paid"),
        F.greatest(sum_paid(is_recent), F.lit(0)).alias("recent_paid"),
        F.sum(F.when(is_past, weight)).alias("frequency"),
    )
    members, metrics = materialize_with_metrics(
        members.where("history_claims > 0"),
        "member_history",
        usual_payment=zero_if_null(
            ratio(F.sum("history_paid"), F.sum("history_claims"))
        ),
        budget=zero_if_null(F.sum("recent_paid")),
    )

    prior_paid = _PRIOR_SEVERITY_CLAIMS * metrics["usual_payment"]
    budget = metrics["budget"]
    severity = (F.col("history_paid") + prior_paid) / (
        F.col("history_claims") + _PRIOR_SEVERITY_CLAIMS
    )
    risk = (F.col("frequency") + _PRIOR_FREQUENCY) * severity
    risk_share = zero_if_null(ratio(risk, members.agg(F.sum(risk)).scalar()))
    return members.select(
        "member_id",
        "history_claims",
        "actual_paid",
        (risk_share * budget).alias("predicted_paid"),
    )


def forecast_claim_volumes(
    claims: DataFrame, providers: DataFrame, as_of_date: date, weeks: int = 4
) -> DataFrame:
    """Return forecast and actual daily claims per speciality for ``weeks`` from ``as_of_date``.

    The forecast is the speciality's exponentially smoothed weekly volume times its weekday share,
    which is shrunk towards the share across all specialities. Claims are aggregated to seven rows
    per speciality before any window function is applied.
    """
    day_offset = F.datediff("claim_ts", F.lit(as_of_date))
    daily_counts = (
        with_speciality(claims.where(day_offset < weeks * 7), providers)
        .where("speciality IS NOT NULL")
        .groupBy(
            "speciality",
            F.pmod(day_offset, 7).alias("weekday"),
            F.floor(day_offset / 7).alias("week"),
        )
        .count()
    )
    week, count = F.col("week"), F.col("count")
    decay = 0.5 ** (1 / _LEVEL_HALF_LIFE_WEEKS)
    # Explode each count across all seven weekdays so every speciality has a row for each weekday.
    weekday_count = F.when(F.col("weekday") == F.col("day"), count).otherwise(0)
    weekday_stats = (
        daily_counts.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("speciality", "day")
        .agg(
            F.sum(F.when(week < 0, count)).alias("history"),
            F.sum(F.when(week < 0, weekday_count)).alias("on_day"),
            F.sum(F.when(week < 0, count * F.pow(decay, -week - 1))).alias("smoothed"),
            F.max(-week).alias("weeks_seen"),
            F.array(
                *[
                    zero_if_null(F.sum(F.when(week == i, weekday_count)))
                    for i in range(weeks)
                ]
            ).alias("actuals"),
        )
        .where("history > 0")
    )
    weekday_window = Window.partitionBy("day")
    global_share = F.sum("on_day").over(weekday_window) / F.sum("history").over(
        weekday_window
    )
    weekday_share = (F.col("on_day") + global_share * _PRIOR_WEEKDAY_CLAIMS) / (
        F.col("history") + _PRIOR_WEEKDAY_CLAIMS
    )
    weekly_volume = F.col("smoothed") * (1 - decay) / (1 - F.pow(decay, "weeks_seen"))
    return (
        weekday_stats.withColumn("forecast_claims", weekly_volume * weekday_share)
        .select("*", F.posexplode("actuals").alias("week", "actual_claims"))
        .withColumn(
            "claim_date", F.date_add(F.lit(as_of_date), week * 7 + F.col("day"))
        )
        .select("speciality", "claim_date", "actual_claims", "forecast_claims")
    )
