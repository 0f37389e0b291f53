"""Running aggregates over ordered groups of any size.

A window processes each group in one task, which fails when the data is skewed towards one member
or diagnosis. ``add_running_aggregates`` first checks for skew and uses a plain window if there is
none. Otherwise it range-partitions the rows evenly, runs the window within each range, and joins
back the contribution of earlier ranges from a summary with at most two rows per range.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName, as_column
from claimflow.functions.money import zero_if_null
from claimflow.operators.frames import get_shuffle_partitions
from claimflow.sources.scratch import release_materialized, materialize

# The session config key and default for the row count up to which a group is never split.
SMALL_GROUP_SETTING = "spark.claimflow.smallGroupRows"
SMALL_GROUP_ROWS = 25_000

_PROBED_ROWS_PER_SMALL_GROUP = 400
_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed per range and combined across a group's ranges."""

    # Computes the aggregate over the ordered rows of one range.
    within: Callable[[WindowSpec], Column]
    # Computes the partial aggregate of one range, given each row's sort key.
    summary: Callable[[Column], Column]
    # Computes the value carried into a range, given the summaries and a window over the ranges.
    carry: Callable[[Column, WindowSpec], Column]
    # Combines the within-range result with the carry, which may be null.
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum of a non-null value within the group, including the current row."""
    return RunningAggregate(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            _preceding_rows_window(window)
        ),
        combine=lambda within, carry: within + zero_if_null(carry),
    )


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over the whole group."""
    return RunningAggregate(
        within=lambda window: F.sum(value).over(_unbounded_window(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_window(window)),
        combine=lambda within, carry: F.coalesce(carry, within),
    )


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value among the group's preceding rows."""
    value = as_column(value)
    return RunningAggregate(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        combine=F.coalesce,
    )


def previous_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum value among the group's preceding rows."""
    return RunningAggregate(
        within=lambda window: F.max(value).over(_preceding_rows_window(window)),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, window: F.max(summary).over(
            _preceding_rows_window(window)
        ),
        combine=F.greatest,
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *passes: Mapping[str, RunningAggregate],
    bounded: bool = False,
) -> DataFrame:
    """Add running aggregate columns, partitioned by ``keys`` and sorted by ``order`` ascending.

    Each pass maps new column names to aggregates, and may reference columns from earlier passes.
    The last ``order`` column must be unique within a group. Without keys, all rows form one group.
    Set ``bounded`` to skip the skew check when no group can be skewed.
    """
    if bounded or not _has_skewed_group(df, keys, order[-1]):
        window = Window.partitionBy(*keys).orderBy(*order)
        for aggregates in passes:
            df = df.withColumns(
                {name: agg.within(window) for name, agg in aggregates.items()}
            )
        return df

    # Range boundaries come from a random sample, so materialize the assignment before reusing it.
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df) * _RANGES_PER_PARTITION, *keys, *order
    )
    df = materialize(partitioned.withColumn("_range", F.spark_partition_id()), "ranges")
    for aggregates in passes[:-1]:
        previous_df = df
        df = materialize(_aggregate_ranges(df, keys, order, aggregates), "ranges")
        release_materialized(previous_df)
    return _aggregate_ranges(df, keys, order, passes[-1]).drop("_range")


def _has_skewed_group(df: DataFrame, keys: Sequence[str], id_col: str) -> bool:
    """Return whether any group exceeds both the small-group limit and an average shuffle partition.

    Sizes are estimated from the rows with the lowest hashes of ``id_col``. Unlike a random sample,
    this filter is pushed down below a deduplication on the same column, which keeps the estimate
    cheap. The estimate only selects between two plans that give the same result.
    """
    small_group_rows = int(
        df.sparkSession.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS))
    )
    fraction = min(1.0, _PROBED_ROWS_PER_SMALL_GROUP / small_group_rows)
    sample = df.where(F.xxhash64(id_col) <= (2 * fraction - 1) * 2.0**63)
    sizes = sample.groupBy(*keys).count()
    total, max_size = sizes.agg(
        zero_if_null(F.sum("count")), zero_if_null(F.max("count"))
    ).first()
    return max_size > max(
        small_group_rows * fraction, total / get_shuffle_partitions(df)
    )


def _aggregate_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Run one aggregation pass over materialized, range-partitioned rows.

    Both broadcasts have at most two rows per range.
    """
    segment_key = F.struct(*keys, "_range")
    sort_key = F.struct(*order)
    # Only the first and last groups of a range can cross a range boundary.
    boundary_segments = (
        df.groupBy("_range")
        .agg(F.array(F.min(segment_key), F.max(segment_key)).alias("ends"))
        .select(F.explode("ends").alias("_piece"))
    )
    carry_window = Window.partitionBy(*keys).orderBy("_range")
    carry_cols = [
        agg.carry(F.col(name), carry_window).alias(name)
        for name, agg in aggregates.items()
    ]
    carry_df = (
        df.join(F.broadcast(boundary_segments), segment_key == F.col("_piece"), "semi")
        .groupBy(*keys, "_range")
        .agg(*[agg.summary(sort_key).alias(name) for name, agg in aggregates.items()])
        .select(segment_key.alias("_piece"), F.struct(*carry_cols).alias("_carry"))
    )
    segment_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    combined_cols = {
        name: agg.combine(F.col(name), F.col("_carry")[name])
        for name, agg in aggregates.items()
    }
    return (
        df.withColumns(
            {name: agg.within(segment_window) for name, agg in aggregates.items()}
        )
        .join(F.broadcast(carry_df), segment_key == F.col("_piece"), "left")
        .withColumns(combined_cols)
        .drop("_piece", "_carry")
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
