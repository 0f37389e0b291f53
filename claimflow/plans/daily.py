"""Daily pipeline: run the clean, load and build stages in order."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import timestamp_ntz_literal
from claimflow.models import fact, staging
from claimflow.models.snapshots import MEMBER_HISTORY, PROVIDER_HISTORY
from claimflow.operators.frames import union_all
from claimflow.plans.archive import archive_loads
from claimflow.plans.build import build_warehouse
from claimflow.plans.cleaning import Delivery, clean_delivery
from claimflow.plans.journal import NOT_DELIVERED, RunJournal, Outcome, combine_outcomes
from claimflow.plans.loading import clean_folders, ensure_source_table, load_warehouse
from claimflow.session import run_concurrently
from claimflow.warehouse import Sources, Warehouse

# ID column of each table populated from a delivery.
_ID_COLUMNS = {
    "CLAIMS": "claim_id",
    "MEMBERS": "member_id",
    "PROVIDERS": "provider_id",
    "fct_claims": "claim_id",
    "members_snapshot": "member_id",
}


def run_id(run_time: datetime) -> str:
    """Return the run's journal ID. Attempts with the same run time share the same ID."""
    return run_time.isoformat().replace(":", "")


def backfill(warehouse: Warehouse, sources: Sources) -> None:
    """Backfill a new warehouse's fact and snapshot tables from all historical loads."""
    members, providers = map(
        warehouse.table, ("members_snapshot", "providers_snapshot")
    )
    tasks = [
        partial(fact.refresh_fact, warehouse.table("fct_claims"), sources.claims),
        partial(
            MEMBER_HISTORY.advance, members, staging.stage_members(sources.members)
        ),
        partial(
            PROVIDER_HISTORY.advance,
            providers,
            staging.stage_providers(sources.providers),
        ),
    ]
    run_concurrently(warehouse.spark, tasks)


def run_daily(
    warehouse: Warehouse,
    delivery: Delivery,
    clean_dir: str,
    run_time: datetime,
    severity: str = "error",
    stop_after: str | None = None,
    archive: bool = False,
) -> dict[str, Outcome]:
    """Process one delivery and return the status and row count of every stage so far.

    Completed stages are recorded in the warehouse, keyed by run time. Rerunning with the same run
    time resumes at the first incomplete stage and is a no-op once all stages are complete.
    ``stop_after`` names a stage or model after which to pause. If ``archive`` is set, the loaded
    delivery is also archived for reporting.

    If a dataset has no delivered files, its clean folder and source table are left unchanged, and
    the ``clean`` and ``load`` outcome details list it as NOT_DELIVERED.
    """

    def run_clean() -> Outcome:
        return combine_outcomes(
            clean_delivery(warehouse.spark, delivery, clean_dir, run_time)
        )

    def run_load() -> Outcome:
        folders = clean_folders(clean_dir)
        undelivered = {}
        for dataset, clean_result in journal.outcomes["clean"].detail.items():
            if clean_result == NOT_DELIVERED:
                del folders[dataset.upper()]
                undelivered[dataset.upper()] = ensure_source_table(
                    warehouse, dataset.upper()
                )
        return combine_outcomes(load_warehouse(warehouse, folders) | undelivered)

    def run_archive() -> Outcome:
        return combine_outcomes(archive_loads(warehouse, warehouse.sources()))

    journal = RunJournal(warehouse, run_id(run_time), stop_after)
    journal.run({"clean": run_clean})
    journal.run({"load": run_load})
    if archive:
        journal.run({"archive": run_archive})
    if not journal.stopped:
        build_warehouse(warehouse, warehouse.sources(), journal, severity)
    return journal.outcomes


def summarise_run_counts(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Count total rows, distinct IDs and this run's rows in each table populated by a delivery."""
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(id_column).alias("distinct_ids"),
            F.count_if(F.col("ingestion_ts") == timestamp_ntz_literal(run_time)).alias(
                "rows_from_run"
            ),
        )
        for name, id_column in _ID_COLUMNS.items()
    )
