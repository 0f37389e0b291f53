"""Per-load data quality checks and audits of the warehouse sources."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import hours_between, timestamp_ntz_literal
from claimflow.functions.money import net_total, zero_if_null, total
from claimflow.operators.frames import union_with_label, union_all
from claimflow.operators.latest import deduplicate_per_load
from claimflow.quality.checks import pass_or_fail


def find_orphan_keys(
    claims: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return non-null foreign keys missing from their dimension, with claim counts and amounts.

    ``dimensions`` maps each foreign key column to its dimension table. Both sides are reduced to
    one row per key before the join.
    """
    referenced_keys = (
        claims.unpivot("amount", list(dimensions), "column_name", "orphan_id")
        .where("orphan_id IS NOT NULL")
        .groupBy("column_name", "orphan_id")
        .agg(F.count("*").alias("claims"), total("amount").alias("total_amount"))
    )
    key_dfs = {
        key: df.select(F.col(key).alias("orphan_id")) for key, df in dimensions.items()
    }
    dimension_keys = union_with_label("column_name", key_dfs).distinct()
    return referenced_keys.join(dimension_keys, ["column_name", "orphan_id"], "anti")


def find_unaccepted_values(
    loads: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return non-null values not in ``accepted``, with row counts and first and last load times."""
    return (
        loads.where(~F.col(column).isin(*accepted))
        .groupBy(F.lit(column).alias("column_name"), F.col(column).alias("bad_value"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("ingestion_ts").alias("first_seen_ts"),
            F.max("ingestion_ts").alias("last_seen_ts"),
        )
    )


def check_keys(loads: DataFrame, key: str) -> DataFrame:
    """Count null-key rows, duplicate keys and duplicate keys with conflicting values per load."""
    values = F.struct(
        *[name for name in loads.columns if name not in (key, "ingestion_ts")]
    )
    has_id = F.col(key).isNotNull()
    return (
        loads.groupBy(key, "ingestion_ts")
        .agg(
            F.count("*").alias("copies"),
            (F.min(values) != F.max(values)).alias("conflict"),
        )
        .groupBy("ingestion_ts")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.when(has_id, 0).otherwise(F.col("copies"))).alias("null_ids"),
            F.count_if(has_id & (F.col("copies") > 1)).alias("repeated_ids"),
            F.count_if(has_id & F.col("conflict")).alias("conflicting_ids"),
        )
        .withColumn("status", pass_or_fail(F.col("null_ids") + F.col("repeated_ids")))
    )


def check_freshness(
    sources: Mapping[str, DataFrame], check_time: datetime, max_age_hours: float = 24
) -> DataFrame:
    """Report each source's latest load, freshness and longest load gap as of ``check_time``."""
    check_ts = timestamp_ntz_literal(check_time)

    def count_per_load(loads: DataFrame) -> DataFrame:
        counts = (
            loads.where(F.col("ingestion_ts") <= check_ts)
            .groupBy("ingestion_ts")
            .count()
        )
        # A placeholder row with a null load time keeps sources with no loads in the report.
        return union_all([counts, loads.sparkSession.range(1).toDF("count")])

    counts = union_with_label(
        "table_name", {name: count_per_load(df) for name, df in sources.items()}
    )
    previous_load_ts = F.lag("ingestion_ts").over(
        Window.partitionBy("table_name").orderBy("ingestion_ts")
    )
    age_hours = hours_between(F.max("ingestion_ts"), check_ts)
    return (
        counts.withColumn("pause", hours_between(previous_load_ts, "ingestion_ts"))
        .groupBy("table_name")
        .agg(
            F.count("ingestion_ts").alias("loads"),
            F.max("ingestion_ts").alias("last_load_ts"),
            zero_if_null(F.max_by("count", "ingestion_ts")).alias("last_load_rows"),
            age_hours.alias("age_hours"),
            F.max("pause").alias("longest_gap_hours"),
            F.when(age_hours <= max_age_hours, "FRESH")
            .otherwise("STALE")
            .alias("status"),
        )
    )


def detect_volume_anomalies(
    loads: DataFrame, weeks: int = 8, tolerance: float = 0.5
) -> DataFrame:
    """Return the row count and volume status for each day from the first load to the last.

    The baseline is the median for the same weekday over the previous ``weeks`` weeks. A day is
    MISSING if it has no rows, and LOW or HIGH if it deviates by more than the fraction
    ``tolerance``. Regardless of the baseline, it is DOUBLED if its row count exceeds its distinct
    claim ``versions`` by more than that fraction, as happens when a load is sent twice. The window
    functions process only one row per day.
    """
    day = F.col("load_date")
    row_count = F.col("row_count")
    fill_end_date = F.coalesce(F.lead(day).over(Window.orderBy(day)) - 1, day)
    hash_cols = [name for name in loads.columns if name != "ingestion_ts"]
    row_hash = F.xxhash64(*hash_cols, *map(F.isnull, hash_cols))
    counts = {"row_count": F.count("*"), "versions": F.count_distinct(row_hash)}
    daily_df = (
        loads.groupBy(F.to_date("ingestion_ts").alias("load_date"))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .withColumn("days", F.sequence(day, fill_end_date))
        .select(F.posexplode("days").alias("days_since_load", "load_date"), *counts)
        .select(
            day,
            *[
                F.expr(f"if(days_since_load = 0, {name}, 0) AS {name}")
                for name in counts
            ],
        )
    )
    lookback = Window.partitionBy(F.dayofweek(day)).orderBy(day).rowsBetween(-weeks, -1)
    baseline = F.col("usual_rows")
    status = (
        F.when(row_count == 0, "MISSING")
        .when(row_count > F.col("versions") * (1 + tolerance), "DOUBLED")
        .when(row_count < baseline * (1 - tolerance), "LOW")
        .when(row_count > baseline * (1 + tolerance), "HIGH")
        .otherwise("NORMAL")
    )
    baseline_df = daily_df.withColumn(
        "usual_rows", F.percentile(row_count, 0.5).over(lookback)
    )
    return baseline_df.withColumn("status", status)


def summarise_merge_effects(loads: DataFrame) -> DataFrame:
    """Report inserted, updated and unchanged fact rows and the paid amount change per claim load.

    Window partitions hold at most one row per load, so they do not grow with claim volume.
    """
    version_keys = ("claim_id", "ingestion_ts")
    values = F.struct(*[name for name in loads.columns if name not in version_keys])
    previous_values = F.lag("after").over(
        Window.partitionBy("claim_id").orderBy("ingestion_ts")
    )
    load_summary = (
        loads.groupBy(*loads.columns)
        .count()
        .select(*version_keys, "count", values.alias("after"))
        .withColumn("before", previous_values)
        .groupBy("ingestion_ts")
        .agg(
            F.sum("count").alias("rows_received"),
            F.count_if(F.col("before").isNull()).alias("inserted"),
            F.count_if(F.col("after") != F.col("before")).alias("updated"),
            F.count_if(F.col("after") == F.col("before")).alias("unchanged"),
            net_total("after.paid_amt", "before.paid_amt").alias("paid"),
        )
    )
    return load_summary.withColumns(
        {
            "fact_rows_after": F.sum("inserted").over(Window.orderBy("ingestion_ts")),
            "paid_change": F.col("paid"),
        }
    ).drop("paid")


def detect_attribute_changes(
    loads: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per attribute change between a key's consecutive loads, with string values."""
    key_window = Window.partitionBy(key).orderBy("ingestion_ts")
    change_structs = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(f"before.{name}").cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in attributes
    ]
    lag_cols = {
        "before": F.lag(F.struct(*attributes)).over(key_window),
        "previous_ts": F.lag("ingestion_ts").over(key_window),
    }
    return (
        deduplicate_per_load(loads, key)
        .withColumns(lag_cols)
        .where(F.struct(*attributes) != F.col("before"))
        .withColumnRenamed("ingestion_ts", "changed_ts")
        .select(key, "changed_ts", F.inline(F.array(*change_structs)), "previous_ts")
        .where("old_value IS DISTINCT FROM new_value")
    )
