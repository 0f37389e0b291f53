"""Member utilisation and cost: per member, per enrolled month, per cohort and per episode."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.analytics.measures import (
    claim_count,
    sum_measures,
    total_amount,
    total_paid,
)
from claimflow.functions.dates import month_number, month_start, quarter_start
from claimflow.functions.money import (
    extreme,
    zero_if_null,
    ordinary,
    ratio,
    combine_partial_sums,
    total,
)
from claimflow.operators.latest import deduplicate_per_load
from claimflow.operators.ordered import (
    group_sum,
    previous_non_null,
    row_number,
    running_sum,
    add_running_aggregates,
)
from claimflow.rules import HIGH_VALUE_AMOUNT
from claimflow.sources.scratch import materialize

# Inclusive bounds of each age band; all other ages are UNKNOWN.
AGE_BANDS = ((0, 17), (18, 44), (45, 64), (65, 120))


def utilization(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Summarise every member's claims, visit days, providers, spend and most frequent diagnosis.

    Claims are aggregated by day, by provider and by diagnosis in one shuffle, which reduces skew
    from members with many claims. The collected list of days has at most one entry per date.
    """
    stacked = claims.selectExpr(
        "member_id",
        """stack(3,
            to_date(claim_ts), NULL, NULL, 1, amount, paid_amt,
            NULL, provider_id, NULL, 0, NULL, NULL,
            NULL, NULL, diagnosis, 0, NULL, NULL
        ) AS (day, provider_id, diagnosis, claims, amount, paid_amt)""",
    )
    diagnosis_sort_key = F.struct(-F.col("uses"), "diagnosis")
    usage = (
        stacked.groupBy("member_id", "day", "provider_id", "diagnosis")
        .agg(
            F.count("*").alias("uses"),
            *sum_measures("claims"),
            total_amount(),
            total_paid(),
        )
        .groupBy("member_id")
        .agg(
            *sum_measures("claims", "total_amount", "total_paid"),
            F.count("day").alias("visit_days"),
            F.count("provider_id").alias("providers"),
            F.sort_array(F.collect_list("day")).alias("days"),
            F.min(F.when(F.isnotnull("diagnosis"), diagnosis_sort_key)).alias("main"),
        )
    )
    measures = ("claims", "visit_days", "providers", "total_amount", "total_paid")
    gaps = F.transform("days", lambda day, i: F.datediff(day, F.get("days", i - 1)))
    all_members = members.select("member_id").join(usage, "member_id", "left")
    return all_members.select(
        "member_id",
        *[zero_if_null(name).alias(name) for name in measures],
        F.array_max("days").alias("last_claim_date"),
        F.array_max(gaps).alias("longest_gap_days"),
        F.col("main.diagnosis").alias("main_diagnosis"),
    )


def attribute_members_to_providers(claims: DataFrame) -> DataFrame:
    """Attribute each member with claims to a main provider and measure continuity of care.

    The main provider has the most claims; ties are broken by latest claim, then by highest id.
    ``continuity`` is the Bice-Boxerman index: the probability that two of the member's claims have
    the same provider. Claims without a provider are ignored.
    """
    per_member_provider = (
        claims.where("provider_id IS NOT NULL")
        .groupBy("member_id", "provider_id")
        .agg(claim_count(), F.max("claim_ts").alias("last_seen_ts"))
    )
    pair_count = F.expr("double(claims) * (claims - 1)")
    per_member = per_member_provider.groupBy("member_id").agg(
        F.max(F.struct("claims", "last_seen_ts", "provider_id")).alias("main"),
        F.count("*").alias("providers"),
        F.sum(pair_count).alias("pairs_alike"),
        *sum_measures("claims"),
    )
    return per_member.select(
        "member_id",
        "main.provider_id",
        "claims",
        "providers",
        ratio("main.claims", "claims").alias("provider_share"),
        ratio("pairs_alike", pair_count).alias("continuity"),
    )


def per_member_month(claims: DataFrame, member_loads: DataFrame) -> DataFrame:
    """Compute per-member-per-month (PMPM) cost and claim rates by month, state and age band.

    Each month's roster is the latest extract in ``member_loads`` ingested in or before that month.
    """
    month = F.col("load_month")
    end_month = F.coalesce(
        F.add_months(F.lead(month).over(Window.orderBy(month)), -1), month
    )
    effective_months = F.sequence(month, end_month, F.expr("INTERVAL 1 MONTH"))
    # One row per calendar month, so it is safe to sort in a single partition and to broadcast.
    calendar = (
        member_loads.groupBy(month_start("ingestion_ts").alias("load_month"))
        .agg(F.max("ingestion_ts").alias("ingestion_ts"))
        .withColumn("months", effective_months)
        .select("ingestion_ts", F.explode("months").alias("roster_month"))
    )
    rosters = deduplicate_per_load(member_loads, "member_id").join(
        F.broadcast(calendar), "ingestion_ts"
    )
    costs = claims.groupBy(
        "member_id", month_start("claim_ts").alias("roster_month")
    ).agg(claim_count(), total_paid())
    bands = [
        F.when(F.col("age").between(low, high), f"{low}-{high}")
        for low, high in AGE_BANDS
    ]
    segment_totals = (
        rosters.join(costs, ["member_id", "roster_month"], "left")
        .groupBy(
            "roster_month",
            "state",
            F.coalesce(*bands, F.lit("UNKNOWN")).alias("age_band"),
        )
        .agg(F.count("*").alias("members"), *sum_measures("claims", "total_paid"))
    )
    rates = {
        "paid_per_member": ratio("total_paid", "members"),
        "claims_per_1000": ratio(F.col("claims") * 1000, "members"),
    }
    return segment_totals.withColumns(rates)


def cohort_utilization(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate active members and claim costs by enrolment quarter and quarters since joining."""
    cohorts = members.select(
        "member_id", quarter_start("join_ts").alias("cohort")
    ).dropna()
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_members"))
    quarters_since_join = ((month_number("quarter") - month_number("cohort")) / 3).cast(
        "int"
    )
    cohort_activity = (
        claims.groupBy("member_id", quarter_start("claim_ts").alias("quarter"))
        .agg(claim_count(), total_paid())
        .join(cohorts, "member_id")
        .where("quarter >= cohort")
        .groupBy("cohort", quarters_since_join.alias("quarters_since_join"))
        .agg(
            F.count("*").alias("active_members"), *sum_measures("claims", "total_paid")
        )
    )
    return cohort_activity.join(cohort_sizes, "cohort").select(
        "cohort",
        "quarters_since_join",
        "cohort_members",
        "active_members",
        "claims",
        "total_paid",
        ratio("active_members", "cohort_members").alias("active_share"),
    )


def cost_concentration(claims: DataFrame) -> DataFrame:
    """Group members into percentiles by descending cost, with the cumulative share of payments."""
    costs = claims.groupBy("member_id").agg(total_paid())
    costs = materialize(costs, "member_costs").withColumn(
        "costliest_first", -F.col("total_paid")
    )
    aggregates = {"place": row_number(), "everyone": group_sum(F.lit(1))}
    percentile = F.expr("int((100 * place + everyone - 1) div everyone)")
    percentile_totals = (
        add_running_aggregates(costs, [], ["costliest_first", "member_id"], aggregates)
        .groupBy(percentile.alias("percentile"))
        .agg(
            F.count("*").alias("members"),
            *sum_measures("total_paid"),
            F.min("total_paid").alias("least_member_paid"),
        )
    )
    running_window = Window.orderBy("percentile")
    global_window = Window.partitionBy()
    share = ratio(
        total("total_paid", over=running_window),
        total("total_paid", over=global_window),
    )
    return percentile_totals.withColumn("cumulative_share", share)


def threshold_crossings(
    claims: DataFrame, threshold: int = HIGH_VALUE_AMOUNT
) -> DataFrame:
    """Return the first claim per member and year where cumulative payments reach ``threshold``."""
    dated_claims = claims.where("claim_ts IS NOT NULL").select(
        "member_id",
        F.year("claim_ts").alias("year"),
        "claim_id",
        "claim_ts",
        zero_if_null(ordinary("paid_amt")).alias("paid"),
        zero_if_null(extreme("paid_amt")).alias("extreme"),
    )
    aggregates = {
        "claim_number": row_number(),
        **{f"{name}_so_far": running_sum(name) for name in ("paid", "extreme")},
        **{f"{name}_in_all": group_sum(name) for name in ("paid", "extreme")},
    }
    paid_totals = {
        "paid_at_crossing": combine_partial_sums("paid_so_far", "extreme_so_far"),
        "paid_in_year": combine_partial_sums("paid_in_all", "extreme_in_all"),
    }
    crossing = F.struct("claim_id", "claim_ts", "claim_number", *paid_totals)
    crossings = (
        add_running_aggregates(
            dated_claims, ["member_id", "year"], ["claim_ts", "claim_id"], aggregates
        )
        .withColumns(paid_totals)
        .where(F.col("paid_at_crossing") >= threshold)
        .groupBy("member_id", "year")
        .agg(F.min_by(crossing, "claim_number").alias("first"))
    )
    return crossings.select("member_id", "year", "first.*")


def episodes(claims: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Group claims into episodes by member and diagnosis, split at gaps over ``max_gap_days``."""
    dated_claims = claims.dropna(subset=["claim_ts", "diagnosis"]).select(
        "member_id",
        "diagnosis",
        F.to_date("claim_ts").alias("day"),
        "claim_id",
        "provider_id",
        "amount",
        "paid_amt",
    )
    episode_start = F.expr(
        f"if(datediff(day, previous_day) <= {max_gap_days}, NULL, day)"
    )
    with_boundaries = add_running_aggregates(
        dated_claims,
        ["member_id", "diagnosis"],
        ["day", "claim_id"],
        {"previous_day": previous_non_null("day")},
        {"previous_start": previous_non_null(episode_start)},
    )
    start_date = F.coalesce(episode_start, "previous_start").alias("start_date")
    return with_boundaries.groupBy("member_id", "diagnosis", start_date).agg(
        F.max("day").alias("end_date"),
        claim_count(),
        F.count_distinct("provider_id").alias("providers"),
        total_amount(),
        total_paid(),
    )


def enrolment_movements(member_loads: DataFrame) -> DataFrame:
    """Count total, new, returning, retained and departed members for each member extract.

    The member history can't provide this because its records stay open when a member drops out of
    the extracts. Both windows have at most one row per load in each partition.
    """
    load_ts = F.col("ingestion_ts")
    member_window = Window.partitionBy("member_id").orderBy(load_ts)
    movements = (
        member_loads.select("member_id", load_ts)
        .dropna()
        .distinct()
        .withColumn("last_listed", F.lag(load_ts).over(member_window))
        .groupBy(load_ts, "last_listed")
        .count()
    )
    extracts = movements.groupBy(load_ts).agg(
        F.sum("count").alias("members"),
        F.sum(F.expr("if(last_listed IS NULL, count, 0)")).alias("joined"),
        F.max(F.struct("last_listed", "count")).alias("most_recent"),
    )
    load_window = Window.orderBy(load_ts)
    in_previous_load = F.col("most_recent.last_listed") == F.lag(load_ts).over(
        load_window
    )
    retained_count = F.col("stayed")
    previous_count = zero_if_null(F.lag("members").over(load_window))
    return (
        extracts.withColumn(
            "stayed", zero_if_null(F.when(in_previous_load, F.col("most_recent.count")))
        )
        .drop("most_recent")
        .withColumns(
            {
                "returned": F.col("members") - F.col("joined") - retained_count,
                "departed": previous_count - retained_count,
                "retention": ratio(retained_count, previous_count),
            }
        )
    )
