"""Column expressions for claim business rules, derived measures and partition columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName, as_column
from claimflow.functions.money import ratio
from claimflow.rules import HIGH_VALUE_AMOUNT, SLOW_TURNAROUND_DAYS

CLAIM_MONTH_PARTITION_COLUMNS = ("year", "month")
JOIN_MONTH = ("join_year", "join_month")
LOAD_MONTH_PARTITION_COLUMNS = ("load_month",)


def has_status(*statuses: str) -> Column:
    """Check whether ``status`` exactly matches one of ``statuses``; null if the status is null."""
    return F.col("status").isin(*statuses)


def is_high_value(amount: ColumnOrName = "amount") -> Column:
    """Check whether the amount is at or above the high-value threshold; false if it is null."""
    return F.coalesce(as_column(amount) >= HIGH_VALUE_AMOUNT, F.lit(False))


def value_bucket(amount: ColumnOrName = "amount") -> Column:
    """Return HIGH for a high-value amount, otherwise NORMAL."""
    return F.when(is_high_value(amount), "HIGH").otherwise("NORMAL")


def turnaround_days() -> Column:
    """Return the number of calendar days from claim to adjudication.

    The result is negative if adjudication predates the claim, and null if either timestamp is null.
    """
    return F.datediff("adjudicated_ts", "claim_ts")


def risk_flag(mean_turnaround: ColumnOrName) -> Column:
    """Return HIGH_RISK if mean turnaround exceeds the threshold, else LOW_RISK (also for null)."""
    is_slow = as_column(mean_turnaround) > SLOW_TURNAROUND_DAYS
    return F.when(is_slow, "HIGH_RISK").otherwise("LOW_RISK")


def claim_month() -> dict[str, Column]:
    """Return the partition columns for claims."""
    return {"year": F.year("claim_ts"), "month": F.month("claim_ts")}


def join_month() -> dict[str, Column]:
    """Return the partition columns for members and providers."""
    return {"join_year": F.year("join_ts"), "join_month": F.month("join_ts")}


def load_month() -> dict[str, Column]:
    """Return the partition column for logs and archives, as a yyyyMM integer."""
    return {"load_month": F.year("ingestion_ts") * 100 + F.month("ingestion_ts")}


def claim_measures() -> dict[str, Column]:
    """Return the derived columns for cleaned or staged claims."""
    return {
        "reimbursement_ratio": F.when(F.col("amount") > 0, ratio("paid_amt", "amount")),
        "turnaround_days": turnaround_days(),
        "high_value_flag": is_high_value().cast("int"),
        **claim_month(),
    }
