"""Approximate aggregations using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.analytics.measures import claim_count, sum_measures
from claimflow.functions.dates import month_start
from claimflow.models.reporting import with_speciality
from claimflow.operators.frames import get_shuffle_partitions

# 2^14 registers give a standard error below 1% in at most 16 kB.
_HLL_REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def member_sketches(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute the claim count and a HyperLogLog sketch of member IDs per speciality and month."""
    return (
        with_speciality(claims, providers)
        .groupBy("speciality", month_start("claim_ts").alias("claim_month"))
        .agg(
            claim_count(),
            F.hll_sketch_agg("member_id", _HLL_REGISTER_BITS).alias("sketch"),
        )
    )


def distinct_member_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct members by speciality, by month, by both and overall."""
    grouping_level = F.lit(["SPECIALITY_MONTH", "SPECIALITY", "MONTH", "ALL"])[
        F.grouping_id()
    ]
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.cube("speciality", "claim_month")
        .agg(
            grouping_level.alias("level"),
            *sum_measures("claims"),
            estimate.alias("approx_members"),
        )
        .select("level", "speciality", "claim_month", "claims", "approx_members")
    )


def amount_quantiles(
    claims: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact min/max and approximate quantiles of ``amount``, per diagnosis and overall."""
    quantiles = F.percentile_approx(
        "amount", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    amount_stats = (
        claims.where("amount IS NOT NULL")
        .rollup("diagnosis")
        .agg(
            (F.grouping("diagnosis") == 1).alias("is_total"),
            claim_count(),
            F.min("amount").alias("min_amount"),
            quantiles.alias("quantiles"),
            F.max("amount").alias("max_amount"),
        )
    )
    quantile_columns = [
        F.col("quantiles")[index].alias(f"p{p}") for index, p in enumerate(percentiles)
    ]
    return amount_stats.select(
        "is_total", "diagnosis", "claims", "min_amount", *quantile_columns, "max_amount"
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 500
) -> DataFrame:
    """Find each column's non-null values that occur in at least ``1 / inverse_support`` of rows.

    A Misra-Gries summary per column yields at most ``2 * inverse_support`` candidates with no false
    negatives, which bounds the broadcast size. A second scan counts only those candidates, so
    neither pass shuffles the long tail. Input splits are coalesced, so the number of summaries to
    merge depends on the session's shuffle partition count rather than the table size.
    """

    def cast_and_unpivot(
        wide_df: DataFrame, data_type: str, value_column: str
    ) -> DataFrame:
        cast_df = wide_df.toDF(*columns).select(
            *[F.col(name).cast(data_type) for name in columns]
        )
        return cast_df.unpivot([], None, "column_name", value_column)

    summaries = df.coalesce(get_shuffle_partitions(df)).freqItems(
        list(columns), 1 / (2 * inverse_support)
    )
    candidates = cast_and_unpivot(summaries, "array<string>", "items").select(
        "column_name", F.explode("items").alias("item")
    )
    total_rows = df.agg(F.count("*")).scalar()
    return (
        cast_and_unpivot(df.select(*columns), "string", "item")
        .join(F.broadcast(candidates), ["column_name", "item"], "semi")
        .groupBy("column_name", "item")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", total_rows)
        .where(F.col("approx_rows") * inverse_support >= F.col("total_rows"))
    )
