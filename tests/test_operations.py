"""Tests for scheduled runs and rollbacks (synthetic data)."""

import os
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest

from claimflow.definitions import load_definition
from claimflow.models import fact, marts
from claimflow.plans.archive import archive_loads
from claimflow.plans.daily import run_daily
from claimflow.plans.journal import StepError
from claimflow.plans.queries import scheduled_daily_runs
from claimflow.plans.rollback import roll_back
from claimflow.plans.scheduled import MODELS, run_scheduled
from claimflow.sources.inputs import INPUT_SCHEMAS
from claimflow.warehouse import Sources
from tests.compare import assert_same_rows, run_sql
from tests.rows import claim, get_file_mtimes, input_frame, values
from tests.site import MONDAY, TUESDAY, claim_line

# Maps each dataset to (SQL definition of its raw records, load history table).
DATASETS = {
    "claims": ("landed_claims", "claim_loads"),
    "members": ("read_members_csv", "member_loads"),
    "providers": ("read_providers_csv", "provider_loads"),
}
BILLED_AMOUNT_COLUMNS = {
    "CLAIMS": "amount",
    "fct_claims": "amount",
    "fct_member_claims_daily": "total_claimed_amount",
}


def set_arrival_time(path, arrival_time: datetime):
    os.utime(path, (arrival_time.replace(tzinfo=UTC).timestamp(),) * 2)


def compute_expected_runs(data_dir: str, run_times: list[datetime]) -> list[tuple]:
    """Build the expected run report by applying the SQL definitions to each run's files."""
    db = run_sql("ALTER TABLE landing_lines RENAME TO sent", data_dir)
    report = []
    last_run = datetime.min
    for _, loads_table in DATASETS.values():
        db.execute(f"DELETE FROM {loads_table}")
    for run_time in run_times:
        db.execute(f"""CREATE OR REPLACE TABLE landing_lines AS FROM sent
            WINDOW file AS (PARTITION BY dataset, file_name)
            QUALIFY max(landed_ts) OVER file > '{last_run}'
                AND max(landed_ts) OVER file <= '{run_time}'""")
        tables = {name: ("BUILT", load_definition(name)) for name in MODELS[1:]}
        last_run = run_time
        tables["fct_claims"] = ("BUILT", load_definition("fct_claims_full_refresh"))
        for dataset, (raw_definition, loads_table) in DATASETS.items():
            delivered = db.execute(
                f"FROM landing_lines WHERE dataset = '{dataset}'"
            ).fetchone()
            db.execute(
                f"CREATE OR REPLACE TABLE raw_{dataset} AS {load_definition(raw_definition)}"
            )
            clean_sql = f"""SELECT * REPLACE (TIMESTAMP '{run_time}' AS ingestion_ts)
                FROM ({load_definition(f"clean_{dataset}_job")})"""
            create_clause = (
                "CREATE OR REPLACE TABLE" if delivered else "CREATE TABLE IF NOT EXISTS"
            )
            db.execute(f"{create_clause} {dataset} AS {clean_sql}")
            db.execute(
                f"INSERT INTO {loads_table} SELECT {', '.join(INPUT_SCHEMAS[loads_table])} FROM ({clean_sql})"
            )
            tables[dataset.upper()] = (
                "LOADED" if delivered else "NOT_DELIVERED",
                f"FROM {dataset}",
            )
        providers_sql = (
            f"SELECT DISTINCT {', '.join(marts.PROVIDER_ATTRIBUTES)} FROM providers"
        )
        for name, (status, table_sql) in {
            **tables,
            "dim_providers": ("BUILT", providers_sql),
        }.items():
            billed_expr = (
                f"coalesce(sum({BILLED_AMOUNT_COLUMNS[name]}), 0)"
                if name in BILLED_AMOUNT_COLUMNS
                else "NULL"
            )
            metrics = db.execute(
                f"SELECT count(*), {billed_expr} FROM ({table_sql})"
            ).fetchone()
            report.append((run_time, name, status, *metrics))
    return report


@pytest.mark.parametrize(
    ("folder", "first_day", "days"),
    [
        ("sample_dir", 2, 7),
        ("awkward_dir", 1, 2),
        ("empty_dir", 2, 1),
    ],
)
def test_each_scheduled_run_matches_sql_definitions(
    spark, request, folder, first_day, days
):
    data_dir = request.getfixturevalue(folder)
    first_run = datetime(2025, 11, first_day, 6)
    expected = compute_expected_runs(
        data_dir, [first_run + timedelta(days=n) for n in range(days)]
    )
    assert_same_rows(
        scheduled_daily_runs(spark, data_dir, first_run, days).collect(), expected
    )


def test_scheduled_runs_ingest_each_file_arrival_exactly_once(site, tmp_path):
    for path in site.raw.glob("*/*.csv"):
        set_arrival_time(path, MONDAY)
    set_arrival_time(
        site.deliver("claims", claim_line(3), name="late [1].csv"),
        MONDAY + timedelta(seconds=1),
    )
    set_arrival_time(site.deliver("members", name="nobody.csv"), TUESDAY)
    assert run_scheduled(site.warehouse, str(site.raw), MONDAY)["take"].rows == 3

    set_arrival_time(site.deliver("claims", claim_line(4)), TUESDAY)
    load_detail = run_scheduled(site.warehouse, str(site.raw), TUESDAY)["load"].detail
    assert load_detail == {"CLAIMS": 2, "MEMBERS": 0, "PROVIDERS": "NOT_DELIVERED"}
    assert values(site.warehouse.read("fct_claims"), "claim_id") == ["1", "2", "3", "4"]

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    for run_time in (MONDAY, TUESDAY):
        run_scheduled(site.warehouse, str(site.raw), run_time)
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun
    with pytest.raises(StepError, match="a later run"):
        run_scheduled(site.warehouse, str(site.raw), MONDAY + timedelta(hours=1))


def test_next_run_recovers_files_from_interrupted_run(site, monkeypatch):
    for path in site.raw.glob("*/*.csv"):
        set_arrival_time(path, MONDAY)
    with monkeypatch.context() as patch:
        patch.setattr(
            "claimflow.plans.scheduled.run_daily",
            partial(run_daily, stop_after="clean"),
        )
        run_scheduled(site.warehouse, str(site.raw), MONDAY)
    run_scheduled(site.warehouse, str(site.raw), TUESDAY)
    assert values(site.warehouse.read("fct_claims"), "ingestion_ts") == [MONDAY, MONDAY]


def test_rollback_reverts_only_bad_loads_and_blocks_reingestion(site, tmp_path):
    rows = [
        claim("restored", "2025-03-09 23:59:59", paid_amt=None),
        *[
            claim("restored", day, member_id=2, claim_ts=None)
            for day in ("2025-03-10", "2025-03-11")
        ],
        *[claim("deleted", "2025-03-11 23:59:59", member_id=3)] * 2,
        claim("kept", "2025-03-10"),
        claim("kept", "2025-03-12", paid_amt=5.0),
        claim("unaffected", "2025-03-01"),
    ]
    warehouse = site.warehouse
    loads_df = input_frame(site.spark, "claim_loads", *rows)
    claims = warehouse.table("fct_claims")
    mart = warehouse.table("fct_member_claims_daily")
    extracts = [
        input_frame(site.spark, name) for name in ("member_loads", "provider_loads")
    ]
    archive_loads(warehouse, Sources(loads_df, *extracts))
    fact.refresh_fact(claims, loads_df)
    marts.MEMBER_DAY_AGGREGATE.follow(mart, claims)

    date_range = (date(2025, 3, 10), date(2025, 3, 11))
    columns = (
        "claim_id",
        "action",
        "withdrawn_versions",
        "paid_before",
        "paid_amt",
        "member_id",
    )
    expected = [
        ("deleted", "DELETED", 1, 80.0, None, None),
        ("kept", "KEPT", 1, 5.0, 5.0, 1),
        ("restored", "RESTORED", 2, 80.0, None, 1),
    ]
    assert values(roll_back(warehouse, *date_range), *columns) == expected
    assert values(mart.read(), "member_id", "total_claims", "total_paid_amount") == [
        (1, 3, 85.0)
    ]
    assert values(warehouse.read("claim_loads"), "claim_id") == [
        "kept",
        "restored",
        "unaffected",
    ]

    mtimes_after_rollback = get_file_mtimes(tmp_path)
    rows_after_rollback = values(fact.read_fact(claims))
    assert values(roll_back(warehouse, *date_range, loads_df), *columns) == expected
    assert fact.merge_late_loads(claims, loads_df).isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_after_rollback
    fact.refresh_fact(claims, loads_df)
    assert values(fact.read_fact(claims)) == rows_after_rollback
