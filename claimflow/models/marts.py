"""Marts built on the claims fact table: daily member metrics and the provider dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.claims import CLAIM_MONTH_PARTITION_COLUMNS, risk_flag
from claimflow.functions.money import (
    extreme,
    zero_if_null,
    ordinary,
    ratio,
    combine_partial_sums,
)
from claimflow.operators.joins import lookup_join
from claimflow.operators.totals import IncrementalAggregate
from claimflow.sources.table import Table

REQUIRED_FACT_COLUMNS = (
    "member_id",
    "provider_id",
    "claim_ts",
    "amount",
    "paid_amt",
    "reimbursement_ratio",
    "turnaround_days",
    *CLAIM_MONTH_PARTITION_COLUMNS,
)
MEMBER_DAY_KEYS = ("member_id", "claim_date")
MEMBER_DAY_COLUMNS = (
    *MEMBER_DAY_KEYS,
    "total_claims",
    "total_claimed_amount",
    "total_paid_amount",
    "avg_reimbursement_ratio",
)
PROVIDER_ATTRIBUTES = ("provider_id", "provider_name", "speciality", "city", "state")
PROVIDER_METRICS = ("total_claims", "avg_turnaround_days", "provider_risk_flag")

# Ratios are summed as integer hundredths below this threshold. Larger ones are summed as doubles,
# like extreme amounts.
_EXACT_HUNDREDTHS = 1e8
_EXTREME_SUMS = ("extreme_billed", "extreme_paid", "extreme_hundredths")


def _non_null_indicator(name: str) -> Column:
    return F.col(name).isNotNull().cast("int")


def _member_day_contributions(fact: DataFrame) -> DataFrame:
    hundredths = F.rint(F.col("reimbursement_ratio") * 100)
    in_exact_range = F.abs(hundredths) < _EXACT_HUNDREDTHS
    extreme_values = (
        extreme("amount"),
        extreme("paid_amt"),
        F.when(~in_exact_range, hundredths),
    )
    return fact.select(
        "member_id",
        F.to_date("claim_ts").alias("claim_date"),
        *CLAIM_MONTH_PARTITION_COLUMNS,
        F.lit(1).alias("total_claims"),
        ordinary("amount").alias("billed"),
        _non_null_indicator("amount").alias("billed_claims"),
        ordinary("paid_amt").alias("paid"),
        _non_null_indicator("paid_amt").alias("paid_claims"),
        F.when(in_exact_range, hundredths.cast("bigint")).alias("ratio_hundredths"),
        _non_null_indicator("reimbursement_ratio").alias("ratio_claims"),
        *[
            value.alias(name)
            for name, value in zip(_EXTREME_SUMS, extreme_values, strict=True)
        ],
        F.coalesce(*extreme_values).isNotNull().cast("int").alias("extreme_claims"),
    )


def _member_day_metrics(sums: DataFrame) -> DataFrame:
    # Floating-point values don't cancel exactly, so reset their sums to null when the last claim
    # with an extreme value is retracted.
    reset_sums = {
        name: F.expr(f"if(extreme_claims > 0, {name}, NULL)") for name in _EXTREME_SUMS
    }
    billed = combine_partial_sums("billed", "extreme_billed")
    paid = combine_partial_sums("paid", "extreme_paid")
    hundredths = combine_partial_sums("ratio_hundredths", "extreme_hundredths")
    return sums.withColumns(reset_sums).withColumns(
        {
            "total_claimed_amount": F.when(F.col("billed_claims") > 0, billed),
            "total_paid_amount": F.when(F.col("paid_claims") > 0, paid),
            "avg_reimbursement_ratio": ratio(hundredths, F.col("ratio_claims") * 100),
        }
    )


def _provider_contributions(fact: DataFrame) -> DataFrame:
    return fact.where("provider_id IS NOT NULL").select(
        "provider_id",
        F.lit(1).alias("total_claims"),
        F.col("turnaround_days").alias("turnaround_sum"),
        _non_null_indicator("turnaround_days").alias("turnaround_claims"),
    )


def _provider_metrics(sums: DataFrame) -> DataFrame:
    avg_turnaround = ratio("turnaround_sum", "turnaround_claims")
    return sums.withColumns(
        {
            "total_claims": zero_if_null("total_claims"),
            "avg_turnaround_days": avg_turnaround,
            "provider_risk_flag": risk_flag(avg_turnaround),
        }
    )


MEMBER_DAY_AGGREGATE = IncrementalAggregate(
    (*MEMBER_DAY_KEYS, *CLAIM_MONTH_PARTITION_COLUMNS),
    "total_claims",
    _member_day_contributions,
    _member_day_metrics,
)
PROVIDER_AGGREGATE = IncrementalAggregate(
    ("provider_id",), "total_claims", _provider_contributions, _provider_metrics
)


def member_day_table(spark: SparkSession, path: str) -> Table:
    """Return the daily mart table at ``path``, partitioned like the fact table."""
    return Table(spark, path, CLAIM_MONTH_PARTITION_COLUMNS)


def member_claims_daily(fact: DataFrame) -> DataFrame:
    """Aggregate claim count, billed and paid amounts and average ratio by member and claim date.

    Undated claims are grouped under a null date. The average is the mean of the claims' rounded
    ratios, not the ratio of the sums. A metric is null if all of its inputs in the group are null.
    """
    return MEMBER_DAY_AGGREGATE.of(fact).select(*MEMBER_DAY_COLUMNS)


def member_day_changes(
    changes: DataFrame, mart_before: DataFrame, mart_after: DataFrame
) -> DataFrame:
    """Return the member-days affected by fact changes, given the mart before and after a refresh.

    Each row has its updated metrics and a ``change_type``: INSERT, UPDATE or DELETE.
    """
    affected_keys = (
        changes.select(
            F.explode(F.array_compact(F.array("before", "after"))).alias("claim")
        )
        .select("claim.member_id", F.to_date("claim.claim_ts").alias("claim_date"))
        .distinct()
    )
    existing_keys = mart_before.select(*MEMBER_DAY_KEYS, F.lit(True).alias("existed"))
    change_type = (
        F.when(F.col("existed").isNull(), "INSERT")
        .when(F.col("total_claims").isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return (
        lookup_join(
            lookup_join(affected_keys, existing_keys, MEMBER_DAY_KEYS),
            mart_after,
            MEMBER_DAY_KEYS,
        )
        .withColumns(
            {"change_type": change_type, "total_claims": zero_if_null("total_claims")}
        )
        .select(*MEMBER_DAY_COLUMNS, "change_type")
    )


def build_provider_dimension(providers: DataFrame, fact: DataFrame) -> DataFrame:
    """Build the provider dimension with claim count, average turnaround and risk flag.

    A provider ID gets one row per distinct set of attributes. Claims are aggregated by provider
    before the join, so high-volume providers don't skew it.
    """
    distinct_providers = providers.select(*PROVIDER_ATTRIBUTES).distinct()
    joined = lookup_join(
        distinct_providers, PROVIDER_AGGREGATE.of(fact), ["provider_id"]
    )
    return _provider_metrics(joined).select(*PROVIDER_ATTRIBUTES, *PROVIDER_METRICS)
