"""Aggregate expressions shared across reports, with standard column aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.money import zero_if_null, total

_MONEY_COLUMNS = ("total_amount", "total_paid")


def claim_count() -> Column:
    """Return the row count, aliased as ``claims``."""
    return F.count("*").alias("claims")


def total_amount() -> Column:
    """Return the exact sum of billed amounts, aliased as ``total_amount``."""
    return total("amount").alias("total_amount")


def total_paid() -> Column:
    """Return the exact sum of paid amounts, aliased as ``total_paid``."""
    return total("paid_amt").alias("total_paid")


def sum_measures(*names: str) -> list[Column]:
    """Sum pre-aggregated counts or totals, keeping their column names and defaulting to 0."""
    return [
        (total(name) if name in _MONEY_COLUMNS else zero_if_null(F.sum(name))).alias(
            name
        )
        for name in names
    ]
