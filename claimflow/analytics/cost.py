"""Claim cost reports: speciality and diagnosis breakdowns, the payment cube and trends."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.analytics.measures import (
    claim_count,
    sum_measures,
    total_amount,
    total_paid,
)
from claimflow.functions.claims import is_high_value, value_bucket
from claimflow.functions.dates import month_number, month_start
from claimflow.functions.money import zero_if_null, ratio, total
from claimflow.models.reporting import with_member_state, with_speciality
from claimflow.operators.joins import lookup_join
from claimflow.sources.scratch import materialize

# The bit set in the cube's rolled_up column when each dimension is rolled up.
_CUBE_GROUPING_BITS = {"year": 8, "state": 4, "status": 2, "claim_value_bucket": 1}


def cost_by_speciality(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Aggregate volume, amounts, payment ratio and monthly paid share by month and speciality."""
    monthly_costs = (
        with_speciality(claims, providers)
        .groupBy(month_start("claim_ts").alias("claim_month"), "speciality")
        .agg(
            claim_count(),
            F.count_distinct("member_id").alias("members"),
            F.count_if(is_high_value()).alias("high_value_claims"),
            total_amount(),
            total_paid(),
        )
    )
    month_paid = total("total_paid", over=Window.partitionBy("claim_month"))
    ratios = {
        "payment_ratio": ratio("total_paid", "total_amount"),
        "paid_share": ratio("total_paid", month_paid),
    }
    return monthly_costs.withColumns(ratios)


def payment_cube(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Build a cube of volume, members and amounts by year, member state, status and value bucket.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, which distinguishes subtotals from null
    values. Claims are aggregated and cubed per member first, so row counts are distinct member
    counts. Each member has one state, so subtotals across states are additive.
    """
    claim_dims = ("year", "status", "claim_value_bucket")
    measures = ("claims", "total_amount", "total_paid")
    per_member = claims.groupBy(
        "member_id",
        F.year("claim_ts").alias("year"),
        "status",
        value_bucket().alias("claim_value_bucket"),
    ).agg(claim_count(), total_amount(), total_paid())

    member_dims = ("member_id", "state")
    subsets = [subset for size in range(4) for subset in combinations(claim_dims, size)]
    grouping_mask = sum(
        F.grouping(name) * _CUBE_GROUPING_BITS[name] for name in claim_dims
    )
    by_state = (
        with_member_state(per_member, members)
        .groupingSets(
            [[*member_dims, *subset] for subset in subsets], *member_dims, *claim_dims
        )
        .agg(grouping_mask.alias("left_out"), *sum_measures(*measures))
        .groupBy("left_out", *_CUBE_GROUPING_BITS)
        .agg(F.count("*").alias("members"), *sum_measures(*measures))
    )
    group_cols = ["left_out", *claim_dims]
    cube = by_state.groupingSets(
        [group_cols, [*group_cols, "state"]], *group_cols, "state"
    ).agg(
        (F.col("left_out") + F.grouping("state") * _CUBE_GROUPING_BITS["state"]).alias(
            "rolled_up"
        ),
        *sum_measures("members", *measures),
    )
    return cube.select(
        "rolled_up",
        *_CUBE_GROUPING_BITS,
        "claims",
        "members",
        "total_amount",
        "total_paid",
        ratio("total_paid", "total_amount").alias("payment_ratio"),
    )


def daily_trend(claims: DataFrame) -> DataFrame:
    """Return claims, payments, rolling metrics and active members for every calendar day.

    A member is active for 28 days from each claim. Each day on which a member claims adds +1 to a
    running sum, offset by -1 when that period expires or the member claims again. This gives an
    exact distinct count without exploding claims. Every window has at most one row per day.
    """
    day = F.col("claim_date")
    next_claim_date = F.lead(day).over(Window.partitionBy("member_id").orderBy(day))
    active_periods = (
        claims.where("claim_ts IS NOT NULL")
        .groupBy("member_id", F.to_date("claim_ts").alias("claim_date"))
        .agg(claim_count(), total_paid())
        .withColumn("lapse_date", F.least(next_claim_date, day + 28))
        .groupBy("claim_date", "lapse_date")
        .agg(F.count("*").alias("members"), *sum_measures("claims", "total_paid"))
    )
    deltas = active_periods.selectExpr(
        "stack(2, claim_date, members, claims, total_paid, lapse_date, -members, NULL, NULL)"
        " AS (claim_date, members, claims, total_paid)"
    )
    deltas = deltas.groupBy("claim_date").agg(
        *sum_measures("members", "claims", "total_paid")
    )

    # Fill date gaps between consecutive deltas with zero-valued rows.
    window = Window.orderBy("claim_date")
    last_claim_date = F.max(F.when(F.col("claims") > 0, day)).over(Window.partitionBy())
    measures = [
        zero_if_null(F.when(F.col("pos") == 0, F.col(name))).alias(name)
        for name in ("members", "claims", "total_paid")
    ]
    daily_totals = (
        deltas.withColumn(
            "through", F.least(F.lead(day).over(window) - 1, last_claim_date)
        )
        .where("claim_date <= through")
        .select("*", F.posexplode(F.sequence("claim_date", "through")))
        .select(F.col("col").alias("claim_date"), *measures)
    )
    return daily_totals.select(
        "claim_date",
        "claims",
        "total_paid",
        F.avg("claims").over(window.rowsBetween(-6, 0)).alias("claims_avg_7d"),
        total("total_paid", over=window.rowsBetween(-27, 0)).alias("paid_28d"),
        F.sum("members").over(window).alias("active_members_28d"),
        total("total_paid", over=Window.partitionBy(F.year(day)).orderBy(day)).alias(
            "paid_ytd"
        ),
    )


def diagnosis_growth(claims: DataFrame) -> DataFrame:
    """Return monthly payments per diagnosis with month-over-month and year-over-year ratios."""
    window = Window.partitionBy("diagnosis").orderBy(month_number("claim_month"))
    return (
        claims.where("claim_ts IS NOT NULL")
        .groupBy("diagnosis", month_start("claim_ts").alias("claim_month"))
        .agg(claim_count(), total_paid())
        .withColumns(
            {
                "prior_month_paid": F.max("total_paid").over(
                    window.rangeBetween(-1, -1)
                ),
                "prior_year_paid": F.max("total_paid").over(
                    window.rangeBetween(-12, -12)
                ),
            }
        )
        .withColumns(
            {
                "month_ratio": ratio("total_paid", "prior_month_paid"),
                "year_ratio": ratio("total_paid", "prior_year_paid"),
            }
        )
    )


def top_diagnoses(
    claims: DataFrame, members: DataFrame, per_state: int = 5
) -> DataFrame:
    """Return each member state's top diagnoses by total paid, with their share of its payments."""
    costs = materialize(
        with_member_state(claims.where("diagnosis IS NOT NULL"), members)
        .groupBy("state", "diagnosis")
        .agg(claim_count(), total_paid()),
        "diagnosis_costs",
    )
    rank_window = Window.partitionBy("state").orderBy(F.desc("total_paid"), "diagnosis")
    ranked = costs.withColumn("cost_rank", F.row_number().over(rank_window))
    state_totals = costs.groupBy("state").agg(total("total_paid").alias("state_paid"))
    top_ranked = lookup_join(
        ranked.where(F.col("cost_rank") <= per_state), state_totals, ["state"]
    )
    return top_ranked.select(
        "state",
        "cost_rank",
        "diagnosis",
        "claims",
        "total_paid",
        ratio("total_paid", "state_paid").alias("paid_share"),
    )


def trend_drivers(claims: DataFrame, end_date: date, months: int = 6) -> DataFrame:
    """Decompose each diagnosis's year-over-year payment change into volume, mix and price effects.

    The ``months`` before ``end_date`` are compared with the same period a year earlier, and the
    three effects sum to the change. Volume is the effect of overall claim growth at base-period
    prices. Mix is the additional effect of the diagnosis's own growth, or the full cost of a new
    diagnosis. Price is the effect of the change in its mean payment.
    """

    def build_period_aggs(name: str, months_ago: int) -> list[Column]:
        period_end = F.add_months(F.lit(end_date), -months_ago)
        day = F.to_date("claim_ts")
        in_period = (F.add_months(period_end, -months) <= day) & (day < period_end)
        paid = total("paid_amt", in_period)
        return [
            F.count_if(in_period).alias(f"{name}_claims"),
            paid.alias(f"{name}_paid"),
        ]

    periods = claims.groupBy("diagnosis").agg(
        *build_period_aggs("base", 12), *build_period_aggs("current", 0)
    )
    periods = materialize(periods.where("base_claims + current_claims > 0"), "periods")
    growth = periods.agg(
        zero_if_null(ratio(F.sum("current_claims"), F.sum("base_claims")))
    ).scalar()

    base = F.col("base_paid")
    current = F.col("current_paid")
    paid_at_base_prices = F.coalesce(
        F.col("current_claims") * ratio(base, "base_claims"), current
    )
    effects = {
        "volume_effect": base * growth - base,
        "mix_effect": paid_at_base_prices - base * growth,
        "price_effect": current - paid_at_base_prices,
    }
    return periods.withColumns(effects)
