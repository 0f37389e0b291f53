"""Clean, load, build and analyse insurance claims on Spark."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimflow import catalog
from claimflow.models.fact import merge_late_loads
from claimflow.operators.merge import TARGET_FILE_BYTES, compact
from claimflow.plans import cleaning, daily, loading, rollback, scheduled
from claimflow.plans.archive import archive_loads
from claimflow.plans.build import build_warehouse
from claimflow.plans.journal import NOT_DELIVERED, RunJournal, Outcome
from claimflow.quality.audit import audit_models
from claimflow.quality.checks import SEVERITY_TO_STATUS
from claimflow.quality.deliveries import quarantine_claims
from claimflow.quality.warehouse import store_fact_failures
from claimflow.session import get_session
from claimflow.sources import raw_zone
from claimflow.sources.inputs import read_input
from claimflow.streaming import models, monitors
from claimflow.streaming.feed import Feed
from claimflow.warehouse import Warehouse, read_all_loads

STREAMS = {
    "claim-files": models.pick_up_claim_files,
    "claim-records": models.pick_up_claims,
    "fact": models.maintain_fact,
    "fact-and-marts": models.maintain_fact_and_marts,
    "member-history": models.maintain_member_history,
    "alerts": monitors.raise_alerts,
    "load-monitor": monitors.monitor_loads,
    "overdue": monitors.watch_decisions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 if a step failed or was blocked, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimflow").setLevel(logging.INFO)
    return options.command(options) or 0


def _clean(options: argparse.Namespace) -> int:
    """Clean the raw zone's CSV datasets and write them to the clean zone."""
    spark = _get_or_create_session()
    return _report_outcomes(
        cleaning.clean_raw_zone(spark, options.raw, options.clean, options.run_time)
    )


def _load(options: argparse.Namespace) -> int:
    """Overwrite the warehouse's source tables with data from the clean zone."""
    clean_dirs = loading.clean_folders(options.clean)
    return _report_outcomes(
        loading.load_warehouse(_open_warehouse(options), clean_dirs)
    )


def _build(options: argparse.Namespace) -> int:
    """Build and test the models from the warehouse's source tables."""
    warehouse = _open_warehouse(options)
    journal = RunJournal(warehouse, daily.run_id(options.run_time))
    sources = warehouse.sources()
    return _report_outcomes(
        build_warehouse(
            warehouse, sources, journal, options.severity, options.full_refresh
        )
    )


def _run_daily(options: argparse.Namespace) -> int:
    """Run the clean, load and build steps. Reuse the same run time to resume an interrupted run."""
    warehouse = _open_warehouse(options)
    delivery = cleaning.csv_delivery(warehouse.spark, options.raw)
    run_args = (warehouse, delivery, options.clean, options.run_time, options.severity)
    return _report_outcomes(daily.run_daily(*run_args, archive=options.archive))


def _run_scheduled(options: argparse.Namespace) -> int:
    """Run the daily pipeline on files that have landed since the last scheduled run."""
    run_args = (
        _open_warehouse(options),
        options.raw,
        options.run_time,
        options.severity,
        options.archive,
    )
    return _report_outcomes(scheduled.run_scheduled(*run_args))


def _rollback(options: argparse.Namespace) -> None:
    """Roll back the claim loads in a date range, and show or write the outcome for their claims."""
    warehouse = _open_warehouse(options)
    loads = read_input(warehouse.spark, options.data, "claim_loads")
    _write_or_show(rollback.roll_back(warehouse, *options.days, loads), options.output)


def _backfill(options: argparse.Namespace) -> int:
    """Backfill a new warehouse's fact and history tables from the loads in a data directory."""
    warehouse = _open_warehouse(options)
    historical_loads = read_all_loads(warehouse.spark, options.data)
    daily.backfill(warehouse, historical_loads)
    return _report_outcomes(
        archive_loads(warehouse, historical_loads) if options.archive else {}
    )


def _quarantine(options: argparse.Namespace) -> None:
    """Quarantine the raw claim records that cleaning rejects, and count them by reason."""
    table = _open_warehouse(options).table("claims_quarantine")
    quarantine_claims(table, raw_zone.read_dataset(table.spark, options.raw, "claims"))
    table.read().groupBy("reason").count().show()


def _audit(options: argparse.Namespace) -> int:
    """Test all built models and their relationships, and store the failing fact rows."""
    warehouse = _open_warehouse(options)
    model_names = (
        "fct_claims",
        "dim_members",
        "dim_providers",
        "fct_member_claims_daily",
    )
    fact, *other_models = map(warehouse.read, model_names)
    store_fact_failures(warehouse.table("fct_claims_test_failures"), fact)
    test_results = audit_models(fact, *other_models).collect()
    return _report_outcomes(
        {
            f"{model}.{test}": Outcome(status, n)
            for model, test, n, status in test_results
        }
    )


def _export(options: argparse.Namespace) -> int:
    """Export warehouse tables to a Spark catalog database, overwriting previous exports."""
    return _report_outcomes(
        loading.export_tables(
            _open_warehouse(options), options.tables, options.database
        )
    )


def _repair(options: argparse.Namespace) -> None:
    """Merge late-arriving loads into the fact table, and show or write the repaired claims."""
    warehouse = _open_warehouse(options)
    loads = read_input(warehouse.spark, options.data, "claim_loads")
    _write_or_show(
        merge_late_loads(warehouse.table("fct_claims"), loads), options.output
    )


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates warehouse tables from files arriving in a directory."""
    warehouse = _open_warehouse(options)
    checkpoint_dir = f"{warehouse.location}/_checkpoints/{options.job}"
    feed_options = {"interval": options.interval, "archive": options.move_to}
    feed = Feed(warehouse.spark, options.inbox, checkpoint_dir, **feed_options)
    STREAMS[options.job](feed, warehouse).awaitTermination()


def _compact(options: argparse.Namespace) -> None:
    """Compact small files in all tables, and list the paths that are no longer in use."""
    warehouse = _open_warehouse(options)
    for table in map(warehouse.table, warehouse.names()):
        compact(table, options.file_bytes)
        for path in table.unused_paths():
            print(path)


def _run_sql(options: argparse.Namespace) -> None:
    """Run Spark SQL on the warehouse's tables, and show or write the result."""
    warehouse = _open_warehouse(options)
    warehouse.publish(*warehouse.names())
    _write_or_show(warehouse.spark.sql(options.statement), options.output)


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query on a data directory, and show or write the result."""
    query = catalog.get_all_queries()[options.name]
    query_kwargs = catalog.parse_query_arguments(
        query, dict(pair.split("=", 1) for pair in options.set)
    )
    _write_or_show(
        query(_get_or_create_session(), options.data, **query_kwargs), options.output
    )


def _list_queries(options: argparse.Namespace) -> None:
    """List the built-in queries and their configurable parameters."""
    for name, query in catalog.get_all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
        for parameter in catalog.get_configurable_parameters(query).values():
            print(f"    {parameter.name}={parameter.default}")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or get_session()


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_or_create_session(), options.warehouse)


def _report_outcomes(outcomes: Mapping[str, Outcome]) -> int:
    width = max(map(len, outcomes), default=0) + 2
    for name, outcome in outcomes.items():
        row_count = "" if outcome.rows is None else outcome.rows
        missing_inputs = [
            f"({dataset}: {status})"
            for dataset, status in outcome.detail.items()
            if status == NOT_DELIVERED
        ]
        print(f"{name:<{width}}{outcome.status:<9}{row_count}", *missing_inputs)
    return 0 if all(outcome.succeeded for outcome in outcomes.values()) else 1


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "--raw": {
            "required": True,
            "help": "folder with claims/, members/ and providers/ CSVs",
        },
        "--clean": {"required": True, "help": "folder of the clean zone"},
        "--warehouse": {"required": True, "help": "folder of the warehouse"},
        "--data": {
            "required": True,
            "help": "folder of input tables, or an archiving warehouse",
        },
        "--inbox": {"required": True, "help": "folder in which the files arrive"},
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC).replace(tzinfo=None),
            "help": "stamps the rows and identifies the run; without a zone (default: now, in UTC)",
        },
        "--severity": {
            "choices": list(SEVERITY_TO_STATUS),
            "default": "error",
            "help": "whether a failing test holds back the marts (default: error)",
        },
        "--days": {
            "required": True,
            "nargs": 2,
            "type": date.fromisoformat,
            "metavar": ("FIRST", "LAST"),
            "help": "the days on which the bad loads were made",
        },
        "--full-refresh": {
            "action": "store_true",
            "help": "rebuild the fact instead of merging",
        },
        "--archive": {
            "action": "store_true",
            "help": "also keep the loads, for the reports",
        },
        "--interval": {
            "help": "such as '1 minute', to keep running (default: catch up and stop)"
        },
        "--move-to": {
            "help": "folder that finished files are moved to (default: leave them)"
        },
        "--file-bytes": {
            "type": int,
            "default": TARGET_FILE_BYTES,
            "help": "size to aim for",
        },
        "--database": {
            "required": True,
            "help": "an existing database, as [catalog.]name",
        },
        "--output": {
            "help": "new folder for the result, as Parquet (default: show some rows)"
        },
        "--set": {
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": "parameter",
        },
        "name": {
            "choices": catalog.get_all_queries(),
            "metavar": "name",
            "help": "see 'queries'",
        },
        "job": {"choices": list(STREAMS), "help": "what to keep current"},
        "statement": {"help": "a query that names the tables, such as fct_claims"},
        "tables": {"nargs": "+", "help": "names of warehouse tables"},
    }
    zone_flags = ("--raw", "--clean", "--warehouse")
    commands = {
        "clean": (_clean, "--raw", "--clean", "--run-time"),
        "load": (_load, "--clean", "--warehouse"),
        "build": (_build, "--warehouse", "--run-time", "--severity", "--full-refresh"),
        "daily": (_run_daily, *zone_flags, "--run-time", "--severity", "--archive"),
        "scheduled": (
            _run_scheduled,
            "--raw",
            "--warehouse",
            "--run-time",
            "--severity",
            "--archive",
        ),
        "rollback": (_rollback, "--days", "--data", "--warehouse", "--output"),
        "backfill": (_backfill, "--data", "--warehouse", "--archive"),
        "quarantine": (_quarantine, "--raw", "--warehouse"),
        "audit": (_audit, "--warehouse"),
        "export": (_export, "tables", "--warehouse", "--database"),
        "repair": (_repair, "--data", "--warehouse", "--output"),
        "stream": (
            _run_stream,
            "job",
            "--inbox",
            "--warehouse",
            "--interval",
            "--move-to",
        ),
        "compact": (_compact, "--warehouse", "--file-bytes"),
        "sql": (_run_sql, "statement", "--warehouse", "--output"),
        "query": (_run_query, "name", "--data", "--set", "--output"),
        "queries": (_list_queries,),
    }
    parser = argparse.ArgumentParser(prog="claimflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (command, *flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **argument_specs[flag])
    return parser
