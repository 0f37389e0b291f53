"""Queries that backfill each streaming job from a data directory and return its final table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimflow.models.snapshots import build_member_dimension
from claimflow.models.staging import read_providers
from claimflow.sources import files, raw_zone
from claimflow.sources.inputs import read_input
from claimflow.sources.scratch import create_scratch_dir
from claimflow.streaming import models, monitors
from claimflow.streaming.feed import Feed, create_backfill_feed, replay
from claimflow.warehouse import Warehouse, scratch_warehouse


def stream_claims_file_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean claims, upserted from a file stream of raw claim records."""
    return _run_backfill(spark, data_dir, "raw_claims", models.pick_up_claims).read(
        "clean_claims"
    )


def stream_claims_csv_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean claims, upserted directly from the source CSV files in micro-batches."""
    warehouse = scratch_warehouse(spark)
    raw_dir = create_scratch_dir(spark, "raw")
    raw_zone.restore_files(
        read_input(spark, data_dir, "landing_lines"), raw_dir, "claims"
    )
    inbox = f"{raw_dir}/claims"
    file_count = files.count_matching(
        spark, raw_zone.get_completed_uploads_glob(spark, inbox)
    )
    if file_count:
        feed = create_backfill_feed(spark, inbox, file_count)
        models.pick_up_claim_files(feed, warehouse).awaitTermination()
    else:
        # No micro-batch runs without input files, so create the empty table directly.
        models.upsert_clean_claims(
            warehouse, raw_zone.read_dataset(spark, raw_dir, "claims")
        )
    return warehouse.read("clean_claims")


def stream_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims fact table, merged from loads that may be duplicated or out of order."""
    return _run_backfill(spark, data_dir, "claim_loads", models.maintain_fact).read(
        "fct_claims"
    )


def stream_member_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily member mart, with corrected claims' earlier contributions retracted."""
    job = partial(models.maintain_fact, followers=models.DAILY_MART)
    return _run_backfill(spark, data_dir, "claim_loads", job).read(
        "fct_member_claims_daily"
    )


def stream_provider_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billing provider's running claim count, mean turnaround and risk flag."""
    downstream_marts = models.provider_risk(read_providers(spark, data_dir))
    job = partial(models.maintain_fact, followers=downstream_marts)
    return _run_backfill(spark, data_dir, "claim_loads", job).read("provider_risk")


def stream_members_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 member dimension, built from a stream of member extracts."""
    warehouse = _run_backfill(
        spark, data_dir, "member_loads", models.maintain_member_history
    )
    return build_member_dimension(warehouse.table("members_snapshot").read())


def stream_claim_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated alerts for claim versions with high or invalid amounts."""
    return _run_backfill(spark, data_dir, "claim_loads", monitors.raise_alerts).read(
        "claim_alerts"
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed amount and total, late and incomplete rows per seven-day sliding window."""
    return _run_backfill(spark, data_dir, "claim_loads", monitors.monitor_loads).read(
        "load_windows"
    )


def stream_overdue_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending claims that received no decision within 15 days."""
    warehouse = _run_backfill(spark, data_dir, "claim_loads", monitors.watch_decisions)
    return warehouse.read("overdue_claims")


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[[Feed, Warehouse], StreamingQuery],
) -> Warehouse:
    """Backfill a new scratch warehouse by running ``job`` over the input table, and return it."""
    warehouse = scratch_warehouse(spark)
    replay(spark, data_dir, table_name, lambda feed: job(feed, warehouse))
    return warehouse
