"""End-to-end CLI tests, from file ingestion to warehouse queries. All records are synthetic."""

import pyarrow.parquet as pq
import pytest

from claimflow import cli
from claimflow.definitions import load_definition
from tests.compare import assert_matches_sql
from tests.rows import make_arrow_table, claim, member, provider, values, write_data_dir
from tests.site import claim_line


def run(site, *args):
    return cli.main([*map(str, args), "--warehouse", site.warehouse.location])


def test_stages_run_independently_and_failed_data_test_sets_exit_code(site, capsys):
    site.deliver("claims", claim_line(1, amount=""))
    assert cli.main(["clean", "--raw", str(site.raw), "--clean", site.clean]) == 0
    assert run(site, "load", "--clean", site.clean) == 0
    assert run(site, "build") == 1
    assert "SKIPPED" in capsys.readouterr().out
    assert run(site, "build", "--severity", "warn", "--full-refresh") == 0


def test_stream_updates_daily_run_tables_across_compaction(site, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    output = tmp_path / "result"
    inbox.mkdir()
    run_time_args = ("--run-time", "2025-03-01")
    assert (
        run(site, "daily", "--raw", site.raw, "--clean", site.clean, *run_time_args)
        == 0
    )
    february_df = site.warehouse.table("fct_member_claims_daily").read(
        ["year=2025/month=2"]
    )
    for claim_id in ("a", "b"):
        pq.write_table(
            make_arrow_table("claim_loads", [claim(claim_id)]),
            inbox / f"{claim_id}.parquet",
        )
        run(site, "stream", "fact-and-marts", "--inbox", inbox)
        run(site, "compact")
    assert "fct_claims/write=2" in capsys.readouterr().out
    assert site.warehouse.table("fct_claims").data_files().count() == 2

    # Compaction leaves rows unchanged, so it must not trigger a rebuild of the mart.
    mart_df = site.warehouse.read("fct_member_claims_daily")
    assert set(february_df.inputFiles()) < set(mart_df.inputFiles())
    assert values(mart_df, "total_claims") == [1, 3]
    run(
        site,
        "sql",
        "SELECT speciality, total_claims FROM provider_risk",
        "--output",
        output,
    )
    assert values(site.spark.read.parquet(str(output))) == [("Ob-gyn", 4)]


def test_repair_adds_late_arriving_claim_to_backfilled_fact_table(
    site, tmp_path, capsys
):
    write_data_dir(tmp_path, claim_loads=[claim("early")], member_loads=[member(1)])
    run(site, "backfill", "--data", tmp_path)
    write_data_dir(tmp_path, claim_loads=[claim("early"), claim("late", "2025-03-02")])
    run(site, "repair", "--data", tmp_path)
    assert "MISSING" in capsys.readouterr().out
    assert values(site.warehouse.read("fct_claims"), "claim_id") == ["early", "late"]


def test_query_audit_and_export_with_archiving_enabled(site, tmp_path, capsys):
    historical_loads = {
        "claim_loads": [claim("1", paid_amt=30.0)],
        "provider_loads": [provider(10)],
    }
    for _ in range(2):
        run(
            site,
            "backfill",
            "--data",
            write_data_dir(tmp_path, **historical_loads),
            "--archive",
        )
    site.deliver("members", "2,al tor,9,m,AV")
    assert (
        run(site, "daily", "--raw", site.raw, "--clean", site.clean, "--archive") == 0
    )
    assert values(site.warehouse.read("claim_loads"), "claim_id") == ["1", "1", "2"]
    assert values(site.warehouse.read("providers_snapshot"), "speciality") == [
        "Imaging",
        "Ob-gyn",
    ]

    output = str(tmp_path / "ledger")
    cli.main(
        [
            "query",
            "payment_ledger",
            "--data",
            site.warehouse.location,
            "--output",
            output,
        ]
    )
    assert values(site.spark.read.parquet(output), "posted") == [30.0, 50.0, 80.0]

    assert run(site, "audit") == 1
    failed_checks = [
        line.split() for line in capsys.readouterr().out.splitlines() if "FAIL" in line
    ]
    assert failed_checks == [["fct_claims.known_member_id", "FAIL", "2"]]

    site.spark.sql(f"CREATE DATABASE reporting LOCATION '{tmp_path}/reporting'")
    assert run(site, "export", "CLAIMS", "--database", "reporting") == 0
    assert run(site, "export", "absent", "CLAIMS", "--database", "reporting") == 1
    assert values(site.spark.table("reporting.CLAIMS"), "CLAIM_ID") == ["1", "2"]


def test_rollback_reverts_scheduled_load(site, capsys):
    assert (
        run(
            site,
            "scheduled",
            "--raw",
            site.raw,
            "--archive",
            "--run-time",
            "2999-01-02",
        )
        == 0
    )
    run(
        site,
        "rollback",
        "--days",
        "2999-01-01",
        "2999-01-02",
        "--data",
        site.warehouse.location,
    )
    assert capsys.readouterr().out.count("DELETED") == 2
    assert site.warehouse.read("fct_member_claims_daily").isEmpty()


def test_rejected_csv_records_are_quarantined(site):
    site.deliver("claims", claim_line(1), claim_line(1), claim_line(""))
    assert run(site, "quarantine", "--raw", site.raw) == 0
    reasons = values(site.warehouse.read("claims_quarantine"), "reason")
    assert reasons == ["DUPLICATE", "MISSING_CLAIM_ID"]


def test_query_applies_parameter_overrides_and_writes_output(
    spark, awkward_dir, tmp_path
):
    output = str(tmp_path / "result")
    options = [
        "--data",
        awkward_dir,
        "--output",
        output,
        "--set",
        "report_date=2025-02-03",
    ]
    assert cli.main(["query", "pending_claims_aging", *options]) == 0
    expected_sql = load_definition("pending_claims_aging").replace(
        "2025-11-01", "2025-02-03"
    )
    assert_matches_sql(spark.read.parquet(output), expected_sql, awkward_dir)


def test_query_rejects_unknown_parameter(awkward_dir):
    with pytest.raises(ValueError, match="report_date"):
        cli.main(
            ["query", "pending_claims_aging", "--data", awkward_dir, "--set", "day=1"]
        )


def test_queries_command_lists_parameters(capsys):
    cli.main(["queries"])
    assert "    report_date=2025-11-01\n" in capsys.readouterr().out
