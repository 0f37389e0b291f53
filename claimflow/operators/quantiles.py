"""Exact quantiles per group, without holding a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.ordered import group_sum, running_sum, add_running_aggregates


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, few_values: bool = False
) -> DataFrame:
    """Return the ``count``, ``cumulative`` count and group ``total`` per group and distinct value.

    Set ``few_values`` if the cardinality of ``value_col`` doesn't grow with the data.
    """
    counts = df.groupBy(*keys, value_col).count()
    aggregates = {"cumulative": running_sum("count"), "total": group_sum("count")}
    return add_running_aggregates(
        counts, keys, [value_col], aggregates, bounded=few_values
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of ``compute_distribution``."""
    return F.min(
        F.when(F.col("cumulative") * 100 >= F.col("total") * percent, F.col(value_col))
    )
