"""Batch jobs that read from a data directory and write to the session's shared directory."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from claimflow.functions.claims import CLAIM_MONTH_PARTITION_COLUMNS, claim_month
from claimflow.models import fact, marts
from claimflow.models.staging import read_claims
from claimflow.operators.frames import create_literal_df, union_all
from claimflow.operators.latest import filter_loaded_between
from claimflow.operators.merge import TARGET_FILE_BYTES
from claimflow.plans import cleaning, daily, loading, partitions, rollback, scheduled
from claimflow.plans.build import build_warehouse, staging_models
from claimflow.plans.journal import RunJournal
from claimflow.session import run_concurrently
from claimflow.sources import clean_zone, raw_zone
from claimflow.sources.inputs import read_delivery, read_input
from claimflow.sources.scratch import create_scratch_dir
from claimflow.warehouse import (
    SOURCE_TABLES,
    Warehouse,
    read_all_loads,
    scratch_warehouse,
)

RUN_TIME = datetime(2025, 11, 8, 6)


def clean_claims_job(
    spark: SparkSession,
    data_dir: str,
    clean_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Clean and deduplicate the delivered claims into the clean zone, and read them back."""
    return _clean_input_dataset(spark, data_dir, "claims", clean_dir, run_time)


def clean_members_job(
    spark: SparkSession,
    data_dir: str,
    clean_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Standardise the delivered members into the clean zone, and read them back."""
    return _clean_input_dataset(spark, data_dir, "members", clean_dir, run_time)


def clean_providers_job(
    spark: SparkSession,
    data_dir: str,
    clean_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Standardise the delivered providers into the clean zone, and read them back."""
    return _clean_input_dataset(spark, data_dir, "providers", clean_dir, run_time)


def clean_zone_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Clean the archived CSV files of all three datasets, and summarise each partition written."""
    raw_dir = _restore_raw_zone(spark, data_dir)
    clean_dir = create_scratch_dir(spark, "clean")
    outcomes = cleaning.clean_raw_zone(spark, raw_dir, clean_dir, run_time)
    written_datasets = [
        dataset for dataset, outcome in outcomes.items() if outcome.succeeded
    ]
    return cleaning.partition_summary(spark, clean_dir, written_datasets)


def warehouse_load_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Clean the delivery, load it into the source tables, and return null counts per column."""
    warehouse = scratch_warehouse(spark)
    clean_dir = create_scratch_dir(spark, "clean")
    cleaning.clean_delivery(
        spark, partial(read_delivery, spark, data_dir), clean_dir, run_time
    )
    loading.load_warehouse(warehouse, loading.clean_folders(clean_dir))
    return union_all(warehouse.null_counts(name) for name in SOURCE_TABLES)


def warehouse_build(
    spark: SparkSession, data_dir: str, severities: Sequence[str] = ("error", "warn")
) -> DataFrame:
    """Build all models, resume with test failures downgraded to warnings, and report each node.

    Runs one attempt per severity, each processing only the nodes that have not yet succeeded.
    The report covers staging, the fact table and mart lineage; it excludes the provider snapshot.
    """
    warehouse = scratch_warehouse(spark)
    sources = read_all_loads(spark, data_dir)
    report = []
    for attempt, severity in enumerate(severities, start=1):
        outcomes = build_warehouse(
            warehouse, sources, RunJournal(warehouse, "first-build"), severity
        )
        outcomes.pop("providers_snapshot", None)
        report += [
            (attempt, node, outcome.status, outcome.rows)
            for node, outcome in outcomes.items()
        ]

    # The initial build loads every staged claim, so reuse the fact count to skip deduplication.
    staging_dfs = {
        name: df for name, df in staging_models(sources).items() if "claims" not in name
    }
    view_counts = dict(
        zip(
            staging_dfs,
            run_concurrently(spark, [df.count for df in staging_dfs.values()]),
        )
    )
    view_counts["staging_claims"] = warehouse.table("fct_claims").row_count()
    report = [
        (attempt, node, status, view_counts.get(node, count))
        for attempt, node, status, count in report
    ]
    schema = {
        "attempt": "int",
        "node": "string",
        "status": "string",
        "row_count": "bigint",
    }
    return create_literal_df(spark, report, schema)


def daily_run_end_to_end(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill historical loads, run the daily pipeline, and return the fact table."""
    return _run_on_past_loads(spark, data_dir, run_time, stops=[None]).read(
        "fct_claims"
    )


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    stops: Sequence[str | None] = ("load", "fct_claims", None, None),
) -> DataFrame:
    """Simulate recovery by stopping and resuming the daily run, and return per-table counts.

    Each entry in ``stops`` is one attempt: the stage to stop after, or None to run to completion.
    """
    return daily.summarise_run_counts(
        _run_on_past_loads(spark, data_dir, run_time, stops), run_time
    )


def scheduled_daily_runs(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2025, 11, 2, 6),
    days: int = 7,
) -> DataFrame:
    """Run the scheduled job daily on the archived CSV files, reporting table state after each."""
    warehouse = scratch_warehouse(spark)
    raw_dir = _restore_raw_zone(spark, data_dir)
    reports = []
    for run_time in (first_run + timedelta(days=day) for day in range(days)):
        outcomes = scheduled.run_scheduled(warehouse, raw_dir, run_time)
        reports.append(scheduled.build_run_report(warehouse, run_time, outcomes))
    return union_all(reports)


def bad_load_rollback(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 9, 15),
    last_day: date = date(2025, 9, 17),
) -> DataFrame:
    """Build the fact and daily mart, roll back loads in a date range, and list affected claims."""
    warehouse = scratch_warehouse(spark)
    loads = read_input(spark, data_dir, "claim_loads")
    claims = warehouse.table("fct_claims")
    fact.refresh_fact(claims, loads)
    marts.MEMBER_DAY_AGGREGATE.follow(
        warehouse.table("fct_member_claims_daily"), claims
    )
    return rollback.roll_back(warehouse, first_day, last_day, loads)


def claims_partition_upsert(
    spark: SparkSession, data_dir: str, batch_from: date = date(2025, 10, 25)
) -> DataFrame:
    """Upsert the loads since ``batch_from`` and report the changes to each monthly partition."""
    loads = read_input(spark, data_dir, "claim_loads")
    table = partitions.monthly_table(spark, create_scratch_dir(spark, "claims"))
    partitions.upsert_claims(table, filter_loaded_between(loads, end=batch_from))
    base_version = table.version().number
    partitions.upsert_claims(table, filter_loaded_between(loads, start=batch_from))
    return partitions.build_upsert_report(table, base_version)


def clean_zone_append_compact(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2025, 1, 1), date(2025, 10, 1)),
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append loads in batches, replay the last batch, compact, and report on each partition."""
    loads = read_input(spark, data_dir, "claim_loads")
    table = partitions.monthly_table(spark, create_scratch_dir(spark, "claim_versions"))
    batch_ranges = list(pairwise([None, *run_dates, None]))
    for start, end in [*batch_ranges, batch_ranges[-1]]:
        partitions.append_loads(table, filter_loaded_between(loads, start, end))
    return partitions.compact_with_report(table, target_file_bytes)


def claims_period_extract(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 11, 1),
    last_month: date = date(2025, 1, 1),
) -> DataFrame:
    """Write the current claims partitioned by month, and read back only the requested months."""
    claims = read_claims(spark, data_dir).withColumns(claim_month())
    folder = f"{create_scratch_dir(spark, 'clean')}/claims"
    partitioned_df = clean_zone.write_partitioned(
        claims, folder, CLAIM_MONTH_PARTITION_COLUMNS
    )
    extract_df = partitions.extract_period(partitioned_df, first_month, last_month)
    return extract_df.drop("adjudicated_ts", "ingestion_ts")


def _restore_raw_zone(spark: SparkSession, data_dir: str) -> str:
    """Restore the landing archive in ``data_dir`` to a new raw zone and return its path."""
    raw_dir = create_scratch_dir(spark, "raw")
    restore = partial(
        raw_zone.restore_files, read_input(spark, data_dir, "landing_lines"), raw_dir
    )
    run_concurrently(
        spark, [partial(restore, dataset) for dataset in cleaning.DATASETS]
    )
    return raw_dir


def _clean_input_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    clean_dir: str | None,
    run_time: datetime,
) -> DataFrame:
    raw_df = read_delivery(spark, data_dir, dataset)
    clean_dir = clean_dir or create_scratch_dir(spark, "clean")
    clean_df, _ = cleaning.clean_dataset(dataset, raw_df, clean_dir, run_time)
    return clean_df


def _run_on_past_loads(
    spark: SparkSession, data_dir: str, run_time: datetime, stops: Sequence[str | None]
) -> Warehouse:
    warehouse = scratch_warehouse(spark)
    clean_dir = create_scratch_dir(spark, "clean")
    daily.backfill(warehouse, read_all_loads(spark, data_dir))
    delivery = partial(read_delivery, spark, data_dir)
    for stop_after in stops:
        daily.run_daily(warehouse, delivery, clean_dir, run_time, stop_after=stop_after)
    return warehouse
