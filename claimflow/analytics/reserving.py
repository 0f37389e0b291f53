"""Claims development analytics: ledger postings, restatements, payment triangles and reserves."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.analytics.measures import claim_count
from claimflow.functions.claims import has_status
from claimflow.functions.dates import timestamp_ntz_literal, month_number, month_start
from claimflow.functions.money import difference, zero_if_null, ratio, to_cents, total
from claimflow.models.staging import current_claims
from claimflow.operators.latest import filter_loaded_between
from claimflow.rules import PAID

# Payment lags longer than this many months are capped at this value.
MAX_LAG_MONTHS = 12


def payment_postings(loads: DataFrame) -> DataFrame:
    """Derive PAYMENT, ADJUSTMENT and REVERSAL ledger postings from the load history.

    Each load restates a claim's paid amount, but the ledger is append-only. When a claim's provider
    changes, the amount is reversed for the old provider and paid to the new one, so each provider's
    postings reconcile with the fact table. A claim's window partition has at most one row per load.
    """
    claim_window = Window.partitionBy("claim_id").orderBy("posted_ts")
    versions = (
        loads.selectExpr(
            "claim_id",
            "ingestion_ts AS posted_ts",
            "provider_id",
            "ifnull(paid_amt, 0) AS paid",
        )
        .distinct()
        .withColumn("last_provider_id", F.lag("provider_id").over(claim_window))
        .withColumn("last_paid", F.lag("paid", default=0.0).over(claim_window))
        .withColumn(
            "carried", F.expr("if(provider_id <=> last_provider_id, last_paid, 0)")
        )
    )
    balances = versions.selectExpr(
        "claim_id",
        "posted_ts",
        "stack(2, last_provider_id, last_paid - carried, 0d, provider_id, carried, paid)"
        " AS (provider_id, opening, balance)",
    )
    entry_type = F.expr(
        "if(opening = 0, 'PAYMENT', if(balance = 0, 'REVERSAL', 'ADJUSTMENT'))"
    )
    return balances.where("opening != balance").select(
        "claim_id",
        "posted_ts",
        "provider_id",
        entry_type.alias("entry_type"),
        difference("balance", "opening").alias("posted"),
        "balance",
    )


def restatement(loads: DataFrame, reported_on: date) -> DataFrame:
    """Reconcile each claim month's totals as of ``reported_on`` with its current totals.

    A month gains claims through late filings or claim date changes, and loses them through date
    changes. The reported and current versions of each claim come from one pass over ``loads``.
    """
    ingestion_ts = F.col("ingestion_ts")
    ts_before_cutoff = F.when(
        ingestion_ts < timestamp_ntz_literal(reported_on), ingestion_ts
    )
    month_transitions = (
        loads.groupBy("claim_id")
        .agg(
            F.max(ts_before_cutoff).isNotNull().alias("reported"),
            month_start(F.max_by("claim_ts", ts_before_cutoff)).alias("old_month"),
            F.max_by("paid_amt", ts_before_cutoff).alias("old_paid"),
            month_start(F.max_by("claim_ts", ingestion_ts)).alias("new_month"),
            F.max_by("paid_amt", ingestion_ts).alias("new_paid"),
        )
        .groupBy("reported", "old_month", "new_month")
        .agg(
            claim_count(),
            *[total(name).alias(name) for name in ("old_paid", "new_paid")],
        )
    )
    unpivoted = month_transitions.selectExpr(
        "stack(2, true, new_month, new_paid, false, old_month, old_paid)"
        " AS (is_current, claim_month, paid)",
        "reported AND old_month IS DISTINCT FROM new_month AS moved",
        "reported",
        "claims",
    )
    metric_specs = {
        "reported_claims": ("claims", "NOT is_current"),
        "reported_paid": ("paid", "NOT is_current"),
        "current_claims": ("claims", "is_current"),
        "current_paid": ("paid", "is_current"),
        "late_claims": ("claims", "NOT reported"),
        "moved_in": ("claims", "moved AND is_current"),
        "moved_out": ("claims", "moved AND NOT is_current"),
    }
    aggregators = {
        "claims": lambda condition: F.expr(f"sum(if({condition}, claims, 0))"),
        "paid": lambda condition: total("paid", F.expr(condition)),
    }
    agg_exprs = [
        aggregators[measure](condition).alias(name)
        for name, (measure, condition) in metric_specs.items()
    ]
    return (
        unpivoted.where("is_current OR reported").groupBy("claim_month").agg(*agg_exprs)
    )


def payment_triangle(claims: DataFrame, valued_on: date) -> DataFrame:
    """Aggregate paid claim counts and amounts by claim month and adjudication lag in months.

    Only claims adjudicated before ``valued_on`` are included. Each month has a row for every lag
    observable by that date, with zeros where there were no payments.
    """
    valuation_ts = timestamp_ntz_literal(valued_on)
    adjudicated_ts = F.col("adjudicated_ts")
    is_settled = (
        has_status(PAID)
        & (F.col("claim_ts") <= adjudicated_ts)
        & (adjudicated_ts < valuation_ts)
    )
    lag = F.least(
        month_number(adjudicated_ts) - month_number("claim_ts"), F.lit(MAX_LAG_MONTHS)
    )
    last_month = month_number(F.date_sub(valuation_ts, 1))
    last_lag = F.least(last_month - month_number("claim_month"), F.lit(MAX_LAG_MONTHS))
    cell = F.try_element_at("cells", "lag_months")
    triangle = (
        claims.where(is_settled)
        .groupBy(month_start("claim_ts").alias("claim_month"), lag.alias("lag"))
        .agg(F.struct(claim_count(), total("paid_amt").alias("paid")).alias("cell"))
        .groupBy("claim_month")
        .agg(F.map_from_entries(F.collect_list(F.struct("lag", "cell"))).alias("cells"))
        .withColumn("lag_months", F.explode(F.sequence(F.lit(0), last_lag)))
        .withColumns({name: zero_if_null(cell[name]) for name in ("claims", "paid")})
        .drop("cells")
    )
    cumulative_paid = total(
        "paid", over=Window.partitionBy("claim_month").orderBy("lag_months")
    )
    return triangle.withColumn("cumulative_paid", cumulative_paid)


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Estimate the outstanding reserve for each claim month with the chain-ladder method.

    The development factor between consecutive lags is the ratio of cumulative payments across all
    months observed at both lags. It defaults to 1 where that ratio is undefined.
    """
    lag_window = Window.partitionBy("claim_month").orderBy("lag_months")
    cells = triangle.withColumn("next_paid", F.lead("cumulative_paid").over(lag_window))
    cumulative_factors = (
        cells.where("next_paid IS NOT NULL")
        .groupBy("lag_months")
        .agg(ratio(total("next_paid"), total("cumulative_paid")).alias("factor"))
        .withColumn("last_lag", F.explode(F.sequence(F.lit(0), "lag_months")))
        .groupBy("last_lag")
        .agg(F.product("factor").alias("factor"))
    )
    factor = F.coalesce("factor", F.lit(1.0))
    paid_to_date = F.col("cumulative_paid")
    latest_diagonal = cells.where("next_paid IS NULL").withColumnRenamed(
        "lag_months", "last_lag"
    )
    return latest_diagonal.join(cumulative_factors, "last_lag", "left").select(
        "claim_month",
        "last_lag",
        paid_to_date.alias("paid_to_date"),
        factor.alias("development_factor"),
        (paid_to_date * factor).alias("ultimate_paid"),
        to_cents(paid_to_date * factor - paid_to_date).alias("reserve"),
    )


def reserve_run_off(loads: DataFrame, valued_on: date, checked_on: date) -> DataFrame:
    """Backtest each claim month's reserve as of ``valued_on`` against payments by ``checked_on``.

    Each triangle uses only the loads ingested before its date. A negative ``surplus`` means that
    payments have already exceeded the reserve, typically because claims were filed late.
    """

    def build_triangle(as_of_date: date) -> DataFrame:
        return payment_triangle(
            current_claims(filter_loaded_between(loads, end=as_of_date)), as_of_date
        )

    actuals = (
        build_triangle(checked_on)
        .groupBy("claim_month")
        .agg(total("paid").alias("paid"))
    )
    reserves_with_actuals = chain_ladder(build_triangle(valued_on)).join(
        actuals, "claim_month", "left"
    )
    paid_since = difference("paid", "paid_to_date").alias("paid_since")
    run_off = reserves_with_actuals.select(
        "claim_month", "paid_to_date", "reserve", paid_since
    )
    return run_off.withColumn("surplus", difference("reserve", "paid_since"))
