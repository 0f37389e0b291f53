"""Scheduled daily run that incrementally ingests new files from the raw zone."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import timestamp_ntz_literal
from claimflow.functions.money import total
from claimflow.operators.frames import union_with_label, create_literal_df, union_all
from claimflow.plans.build import LAYERS
from claimflow.plans.daily import run_daily, run_id
from claimflow.plans.journal import BUILT, NOT_DELIVERED, RunJournal, Outcome
from claimflow.schemas import DATASET_FIELDS
from claimflow.sources import files, raw_zone
from claimflow.sources.table import Table
from claimflow.warehouse import Warehouse

MODELS = (
    "fct_claims",
    "fct_member_claims_daily",
    "members_snapshot",
    "providers_snapshot",
    "dim_members",
    "dim_providers",
)

_BILLED_AMOUNT_COLUMNS = {
    "CLAIMS": "amount",
    "fct_claims": "amount",
    "fct_member_claims_daily": "total_claimed_amount",
}


def run_scheduled(
    warehouse: Warehouse,
    raw_dir: str,
    run_time: datetime,
    severity: str = "warn",
    archive: bool = False,
) -> dict[str, Outcome]:
    """Run the daily pipeline on unprocessed files that landed by ``run_time``.

    Files are first registered in the ``taken_files`` manifest, so a resumed run cleans the same
    files and rerunning a completed run is a no-op. A file re-uploaded under the same name is
    ingested again. The clean zone is the warehouse's ``clean_zone`` folder. Run times must increase
    between runs. If the previous run stopped before persisting its rows, it is resumed first.
    """
    manifest = warehouse.table("taken_files")
    last_run = _get_last_run_time(manifest) or run_time
    if last_run < run_time and not RunJournal(warehouse, run_id(last_run)).finished(
        *LAYERS[0]
    ):
        run_scheduled(warehouse, raw_dir, last_run, severity, archive)
    RunJournal(warehouse, run_id(run_time)).run(
        {"take": partial(_register_new_files, manifest, raw_dir, run_time)}
    )
    run_files = (
        manifest.read()
        .where(F.col("run_ts") == timestamp_ntz_literal(run_time))
        .collect()
    )

    def read_dataset(dataset: str) -> DataFrame | None:
        names = [
            files.escape_glob(row.upload) for row in run_files if row.dataset == dataset
        ]
        if not names:
            return None
        paths = [f"{raw_dir}/{dataset}/{name}" for name in names]
        return raw_zone.read_records(
            warehouse.spark.read, paths, DATASET_FIELDS[dataset]
        )

    clean_dir = f"{warehouse.location}/clean_zone"
    return run_daily(
        warehouse, read_dataset, clean_dir, run_time, severity, archive=archive
    )


def build_run_report(
    warehouse: Warehouse, run_time: datetime, outcomes: dict[str, Outcome]
) -> DataFrame:
    """Report the status, row count and billed total (if any) of each source table and model."""
    load_results = outcomes["load"].detail
    statuses = {
        name: result if result == NOT_DELIVERED else "LOADED"
        for name, result in load_results.items()
    }
    statuses |= {name: outcomes[name].status for name in MODELS}
    schema = {
        "run_ts": "timestamp_ntz",
        "table_name": "string",
        "status": "string",
        "row_count": "bigint",
        "total_amount": "double",
    }
    totals_df = union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("name"), total(column).alias("billed")
        )
        for name, column in _BILLED_AMOUNT_COLUMNS.items()
    )
    billed_totals = dict(totals_df.collect())
    rows = [
        (
            run_time,
            name,
            status,
            warehouse.table(name).row_count(),
            billed_totals.get(name),
        )
        for name, status in statuses.items()
    ]
    return create_literal_df(warehouse.spark, rows, schema)


def _get_last_run_time(taken: Table) -> datetime | None:
    last_run_iso = taken.version().notes.get("last_run")
    return datetime.fromisoformat(last_run_iso) if last_run_iso else None


def _register_new_files(taken: Table, raw_dir: str, run_time: datetime) -> Outcome:
    if (last_run := _get_last_run_time(taken)) and run_time < last_run:
        raise ValueError(f"a later run, of {last_run}, has taken its files already")
    listings = {
        name: raw_zone.list_uploads(taken.spark, raw_dir, name)
        for name in DATASET_FIELDS
    }
    landed_files = union_with_label("dataset", listings).where(
        F.col("landed_ts") <= timestamp_ntz_literal(run_time)
    )
    if taken.exists():
        landed_files = landed_files.join(taken.read(), landed_files.columns, "anti")
    new_files = landed_files.withColumn("run_ts", timestamp_ntz_literal(run_time))
    return Outcome(BUILT, taken.append(new_files, {"last_run": run_time.isoformat()}))
