"""Upserts, appends, compaction and extracts for claims partitioned by year and month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.claims import CLAIM_MONTH_PARTITION_COLUMNS, claim_month
from claimflow.functions.dates import month_number
from claimflow.functions.money import total
from claimflow.operators.frames import union_all
from claimflow.operators.joins import lookup_join
from claimflow.operators.merge import append_new, compact, merge
from claimflow.sources.table import Table


def monthly_table(spark: SparkSession, path: str) -> Table:
    """Return a table partitioned by ``claim_ts`` year and month; null dates share a partition."""
    return Table(spark, path, CLAIM_MONTH_PARTITION_COLUMNS, track_changes=True)


def upsert_claims(table: Table, loads: DataFrame) -> None:
    """Upsert the latest row for each claim, rewriting only its old and new monthly partitions."""
    merge(table, loads.withColumns(claim_month()), "claim_id", ["ingestion_ts"])


def build_upsert_report(table: Table, base_version: int) -> DataFrame:
    """Summarise the stored table's changes since ``base_version`` for each monthly partition."""
    changes = table.changes(base_version, table.version().number)
    partition_changed = F.expr(
        "NOT (before.year <=> after.year AND before.month <=> after.month)"
    )
    events = [
        table.read(version=base_version).select(
            *CLAIM_MONTH_PARTITION_COLUMNS, F.lit(True).alias("was_stored")
        ),
        table.read().select(
            *CLAIM_MONTH_PARTITION_COLUMNS, F.lit(True).alias("is_stored"), "amount"
        ),
        changes.select("after.year", "after.month", F.lit(False).alias("moved")),
        changes.dropna(subset="before").select(
            "before.year", "before.month", partition_changed.alias("moved")
        ),
    ]
    report = (
        union_all(events)
        .groupBy(*CLAIM_MONTH_PARTITION_COLUMNS)
        .agg(
            F.count("was_stored").alias("rows_before"),
            F.count("is_stored").alias("rows_after"),
            F.count_if("moved").alias("moved_out"),
            (F.count("moved") > 0).alias("touched"),
            total("amount").alias("total_amount"),
        )
    )
    return report


def append_loads(table: Table, loads: DataFrame) -> None:
    """Append all claim versions idempotently, so a redelivered load adds no rows."""
    append_new(table, loads.withColumns(claim_month()), ["claim_id"], "ingestion_ts")


def compact_with_report(table: Table, target_file_bytes: int) -> DataFrame:
    """Compact the table and report each partition's totals and before/after file counts."""

    def count_files(alias: str) -> DataFrame:
        return (
            table.data_files()
            .groupBy(*CLAIM_MONTH_PARTITION_COLUMNS)
            .agg(F.count("*").alias(alias))
        )

    files_before = count_files("files_before")
    compact(table, target_file_bytes)
    partition_stats = (
        table.read()
        .groupBy(*CLAIM_MONTH_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("claim_id").alias("claims"),
            total("amount").alias("total_amount"),
        )
    )
    file_counts = lookup_join(
        files_before, count_files("files_after"), CLAIM_MONTH_PARTITION_COLUMNS
    )
    return lookup_join(partition_stats, file_counts, CLAIM_MONTH_PARTITION_COLUMNS)


def extract_period(claims: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Return the stored claims for an inclusive range of months.

    The range filter uses only partition columns, so partition pruning skips all other months.
    The read fails if a row's ``claim_ts`` doesn't match its partition.
    """
    partition_month = F.col("year") * 12 + F.col("month") - 1
    first, last = (month_number(F.lit(month)) for month in (first_month, last_month))
    error_message = F.format_string(
        "claim %s is misplaced in %d-%d", "claim_id", *CLAIM_MONTH_PARTITION_COLUMNS
    )
    partition_check = F.assert_true(
        month_number("claim_ts") == partition_month, error_message
    ).isNull()
    return claims.where(partition_month.between(first, last)).where(partition_check)
