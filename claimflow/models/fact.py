"""The claims fact table: one row per claim, partitioned by claim month and updated by merges."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.claims import CLAIM_MONTH_PARTITION_COLUMNS
from claimflow.functions.dates import timestamp_ntz_literal
from claimflow.functions.money import rounded_ratio
from claimflow.models.staging import current_claims, stage_claims
from claimflow.operators.frames import has_same_rows
from claimflow.operators.joins import lookup_join
from claimflow.operators.merge import apply_changes, merge
from claimflow.sources.table import PLACE, Table

# The published columns. The stored table also has its partition columns and the audit columns
# inserted_run and written_run: the numbers of the runs that first and last wrote a claim.
FACT_COLUMNS = (
    "claim_id",
    "member_id",
    "provider_id",
    "claim_ts",
    "amount",
    "paid_amt",
    "reimbursement_ratio",
    "turnaround_days",
    "claim_value_bucket",
    "high_value_flag",
    "status",
    "ingestion_ts",
)
AUDIT_COLUMNS = ("inserted_run", "written_run")

# The high-water mark of an empty fact table.
INITIAL_HIGH_WATER_MARK = datetime(1900, 1, 1)


class LoadRollback(NamedTuple):
    """An inclusive ISO date range of rolled-back loads, and the pre-rollback table version."""

    first_day: str
    last_day: str
    version_before: int

    def covers(self) -> Column:
        """Return a predicate matching rows ingested within the rolled-back date range."""
        first_day_ts, last_day_ts = (
            timestamp_ntz_literal(date.fromisoformat(day))
            for day in (self.first_day, self.last_day)
        )
        ingestion_ts = F.col("ingestion_ts")
        return (first_day_ts <= ingestion_ts) & (
            ingestion_ts < last_day_ts + F.expr("INTERVAL 1 DAY")
        )


def fact_table(spark: SparkSession, path: str, track_changes: bool = False) -> Table:
    """Return the fact table at ``path``. Incremental mart refreshes need ``track_changes``."""
    return Table(
        spark, path, CLAIM_MONTH_PARTITION_COLUMNS, track_changes, clock="ingestion_ts"
    )


def build_fact_rows(source: DataFrame) -> DataFrame:
    """Map each source row to the fact table's published and partition columns.

    Unlike in staging, the ratio is rounded and also computed for negative amounts, and the
    high-value flag is a string.
    """
    overrides = {
        "reimbursement_ratio": rounded_ratio("paid_amt", "amount"),
        "high_value_flag": F.col("high_value_flag").cast("string"),
    }
    return (
        stage_claims(source)
        .withColumns(overrides)
        .select(*FACT_COLUMNS, *CLAIM_MONTH_PARTITION_COLUMNS)
    )


def read_fact(table: Table) -> DataFrame:
    """Read the fact table's published columns."""
    return table.read().select(*FACT_COLUMNS)


def high_water_mark(table: Table) -> datetime:
    """Return the fact table's latest ingestion timestamp, from version metadata if available."""
    if latest := table.version().latest:
        return datetime.fromisoformat(latest)
    return table.read().agg(F.max("ingestion_ts")).first()[0] or INITIAL_HIGH_WATER_MARK


def refresh_fact(table: Table, loads: DataFrame, run: int | None = None) -> None:
    """Overwrite the fact table with a full refresh. Rolled-back loads stay excluded."""
    claims = current_claims(_exclude_rolled_back_loads(table, loads))
    table.overwrite(_build_audited_fact_rows(table, claims, run), table.version().notes)


def merge_loads(table: Table, loads: DataFrame, run: int | None = None) -> None:
    """Upsert loads by claim ID, keeping the latest ``ingestion_ts`` regardless of arrival order."""
    updates = _build_audited_fact_rows(
        table, _exclude_rolled_back_loads(table, loads), run
    )
    merge(table, updates, "claim_id", ["ingestion_ts"], keep=["inserted_run"])


def merge_new_loads(table: Table, loads: DataFrame, run: int | None = None) -> None:
    """Incrementally merge rows above the high-water mark, or all rows on the first run.

    If there are no new rows, none of the fact table's data files are read.
    """
    if table.exists():
        loads = loads.where(
            F.col("ingestion_ts") > timestamp_ntz_literal(high_water_mark(table))
        )
        if loads.isEmpty():
            return
    merge_loads(table, loads, run)


def merge_late_loads(table: Table, loads: DataFrame) -> DataFrame:
    """Merge late-arriving loads behind the high-water mark, and return the repaired claims.

    A claim is reported as MISSING if it was absent and STALE if it came from an older load. Raises
    ValueError if the table still differs from a full refresh, which indicates other corruption.
    """
    table = fact_table(table.spark, table.path, track_changes=True)
    version_before = table.version().number
    merge_loads(table, loads)
    expected = build_fact_rows(
        current_claims(_exclude_rolled_back_loads(table, loads))
    ).select(*FACT_COLUMNS)
    if not has_same_rows(read_fact(table), expected):
        raise ValueError(
            f"{table.path} differs from its source even after repair; refresh it"
        )

    report_columns = ("ingestion_ts", "status", "paid_amt")
    return table.changes(version_before, table.version().number).select(
        "after.claim_id",
        F.when(F.col("before").isNull(), "MISSING").otherwise("STALE").alias("problem"),
        *[F.col(f"before.{name}").alias(f"stored_{name}") for name in report_columns],
        *[f"after.{name}" for name in report_columns],
    )


def roll_back_loads(
    table: Table, loads: DataFrame, first_day: date, last_day: date
) -> LoadRollback:
    """Idempotently roll back the loads in a date range, and exclude them from future runs.

    A claim last written by one of these loads reverts to its latest remaining row in ``loads``, or
    is deleted if it has none. Loads above the high-water mark are left to the next incremental run.
    """
    rollback = LoadRollback(
        first_day.isoformat(), last_day.isoformat(), table.version().number
    )
    previous_rollbacks = _get_rollbacks(table)
    for previous in previous_rollbacks:
        if (previous.first_day, previous.last_day) == (
            rollback.first_day,
            rollback.last_day,
        ):
            return previous

    affected_claims = (
        table.located()
        .where(rollback.covers())
        .select("claim_id", "inserted_run", *PLACE)
    )
    within_high_water_mark = F.col("ingestion_ts") <= timestamp_ntz_literal(
        high_water_mark(table)
    )
    remaining_loads = _exclude_rolled_back_loads(table, loads).where(
        within_high_water_mark & ~rollback.covers()
    )
    restored = _build_audited_fact_rows(
        table,
        current_claims(
            lookup_join(remaining_loads, affected_claims, ["claim_id"], "semi")
        ),
        None,
    )
    after_images = restored.select(
        "claim_id", F.struct(*restored.columns).alias("after")
    )
    after = (
        F.col("after").withField("inserted_run", F.col("inserted_run")).alias("after")
    )
    changes = affected_claims.join(after_images, "claim_id", "left").select(
        after, *PLACE
    )
    apply_changes(table, changes, {"withdrawn": [*previous_rollbacks, rollback]})
    return rollback


def _get_rollbacks(table: Table) -> list[LoadRollback]:
    return [
        LoadRollback(*entry) for entry in table.version().notes.get("withdrawn", [])
    ]


def _exclude_rolled_back_loads(table: Table, loads: DataFrame) -> DataFrame:
    for rollback in _get_rollbacks(table):
        loads = loads.where(~rollback.covers())
    return loads


def _build_audited_fact_rows(
    table: Table, loads: DataFrame, run: int | None
) -> DataFrame:
    run_number = F.lit(table.version().number + 1 if run is None else run)
    return build_fact_rows(loads).withColumns(dict.fromkeys(AUDIT_COLUMNS, run_number))
