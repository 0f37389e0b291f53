"""Build the models from a data directory. Tables are stored in the session's scratch directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.models import fact, marts, reporting, snapshots, staging
from claimflow.operators.history import Scd2History, history_table
from claimflow.operators.latest import get_latest_load, filter_loaded_between
from claimflow.sources.inputs import read_input
from claimflow.sources.scratch import create_scratch_dir


def staging_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current claims with their ratio, turnaround, value bucket and month."""
    return staging.stage_claims(staging.read_claims(spark, data_dir))


def staging_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the latest member extract, with the year and month of enrolment."""
    return staging.stage_members(
        get_latest_load(read_input(spark, data_dir, "member_loads"))
    )


def staging_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the latest provider extract, with the year and month of joining."""
    return staging.stage_providers(
        get_latest_load(read_input(spark, data_dir, "provider_loads"))
    )


def fct_claims_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the claims fact table, and read it back."""
    table = fact.fact_table(spark, create_scratch_dir(spark, "fct_claims"))
    fact.refresh_fact(table, read_input(spark, data_dir, "claim_loads"))
    return fact.read_fact(table)


def fct_claims_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date | None] = (
        date(2025, 1, 1),
        date(2025, 10, 1),
        None,
        None,
    ),
) -> DataFrame:
    """Backfill the fact table in incremental runs, and return it with its run audit columns.

    Each run reads the loads ingested before its run date, or all loads if the date is None.
    """
    loads = read_input(spark, data_dir, "claim_loads")
    table = fact.fact_table(spark, create_scratch_dir(spark, "fct_claims"))
    for run, run_date in enumerate(run_dates, start=1):
        fact.merge_new_loads(table, filter_loaded_between(loads, end=run_date), run)
    return table.read().select(*fact.FACT_COLUMNS, *fact.AUDIT_COLUMNS)


def members_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 member snapshot, tracking changes to state and age."""
    loads = staging.stage_members(read_input(spark, data_dir, "member_loads"))
    return _backfill_then_apply_latest(snapshots.MEMBER_HISTORY, loads)


def providers_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 provider snapshot, tracking changes to speciality, city and state."""
    loads = staging.stage_providers(read_input(spark, data_dir, "provider_loads"))
    return _backfill_then_apply_latest(snapshots.PROVIDER_HISTORY, loads)


def dim_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every member, with its validity period and a current flag."""
    loads = read_input(spark, data_dir, "member_loads")
    return snapshots.build_member_dimension(snapshots.MEMBER_HISTORY.versions(loads))


def dim_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load's providers, with claim count, average turnaround and risk flag."""
    claims = fact.build_fact_rows(staging.read_claims(spark, data_dir))
    return marts.build_provider_dimension(staging_providers(spark, data_dir), claims)


def fct_member_claims_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim count, billed and paid totals and average reimbursement ratio per member-day."""
    return marts.member_claims_daily(
        fact.build_fact_rows(staging.read_claims(spark, data_dir))
    )


def daily_mart_incremental_refresh(
    spark: SparkSession, data_dir: str, batch_start: date = date(2025, 10, 1)
) -> DataFrame:
    """Incrementally refresh the daily mart with one batch, and return the affected member-days.

    The mart is initialised from the loads before ``batch_start``; the rest form the batch.
    """
    loads = read_input(spark, data_dir, "claim_loads")
    scratch_dir = create_scratch_dir(spark, "daily_mart")
    claims = fact.fact_table(spark, f"{scratch_dir}/fct_claims", track_changes=True)
    mart = marts.member_day_table(spark, f"{scratch_dir}/fct_member_claims_daily")

    fact.refresh_fact(claims, filter_loaded_between(loads, end=batch_start))
    marts.MEMBER_DAY_AGGREGATE.follow(mart, claims)
    fact_version = claims.version().number
    mart_before = mart.read()

    fact.merge_loads(claims, filter_loaded_between(loads, start=batch_start))
    marts.MEMBER_DAY_AGGREGATE.follow(mart, claims)
    changes = claims.changes(fact_version, claims.version().number)
    return marts.member_day_changes(changes, mart_before, mart.read())


def claims_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide reporting table of claims with the latest member and provider attributes."""
    return reporting.enrich_claims(
        staging.read_claims(spark, data_dir),
        staging.read_members(spark, data_dir),
        staging.read_providers(spark, data_dir),
    )


def claims_asof_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its member's age and state as of the claim timestamp."""
    claims = staging.read_claims(spark, data_dir)
    history = dim_members(spark, data_dir)
    return reporting.with_attributes_as_of(
        claims, history, "member_id", ["age", "state"]
    )


def claims_asof_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its provider's speciality and location as of the claim timestamp."""
    claims = staging.read_claims(spark, data_dir)
    scd2 = snapshots.PROVIDER_HISTORY
    history = scd2.versions(read_input(spark, data_dir, "provider_loads"))
    return reporting.with_attributes_as_of(claims, history, scd2.key, scd2.tracked)


def claims_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with stable surrogate keys, a date key and first and last load times."""
    return reporting.build_keyed_claims(read_input(spark, data_dir, "claim_loads"))


def _backfill_then_apply_latest(scd2: Scd2History, loads: DataFrame) -> DataFrame:
    """Backfill the history from earlier loads, then apply the latest load as a daily run would."""
    spark = loads.sparkSession
    table = history_table(spark, create_scratch_dir(spark, "history"))
    (latest_ts,) = loads.agg(F.max("ingestion_ts")).first()
    scd2.advance(table, filter_loaded_between(loads, end=latest_ts))
    scd2.advance(table, loads)
    return snapshots.snapshot_rows(table.read())
