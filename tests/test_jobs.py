"""End-to-end batch job tests from CSV to marts, including failures and restarts (synthetic data)."""

import os
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimflow.definitions import load_definition
from claimflow.plans import cleaning, daily, loading
from claimflow.plans.journal import BUILT, RunJournal, Outcome, StepError
from claimflow.plans.queries import clean_zone_append_compact
from claimflow.sources import landing, raw_zone
from claimflow.sources.inputs import read_input
from claimflow.sources.table import Table
from claimflow.warehouse import Warehouse
from tests.compare import assert_matches_sql
from tests.rows import get_file_mtimes, frame, input_frame, largest_file_share, values
from tests.site import MONDAY, TUESDAY, Site, claim_line, statuses


def make_delivery_without(site, missing_dataset):
    def read_delivery(dataset):
        folder = "missing" if dataset == missing_dataset else "raw"
        return raw_zone.read_dataset(site.spark, str(site.raw.parent / folder), dataset)

    return read_delivery


def test_cleaning_rerun_removes_stale_partitions_and_refreshes_latest_copy(
    site, caplog
):
    site.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    site.run_cleaning()
    site.deliver("claims", claim_line(3, amount="0.004"))
    site.deliver("claims", claim_line(4), name="upload.csv.tmp")
    assert site.run_cleaning()["claims"].rows == 1
    for folder in ("claims", "claims/_latest"):
        stored_df = site.spark.read.parquet(f"{site.clean}/{folder}")
        assert values(stored_df, "claim_id", "amount", "month") == [("3", 0.0, 3)]
    assert "1 claims bill nothing or less" in caplog.text


def test_failed_cleaning_preserves_existing_dataset(site):
    raw_df = raw_zone.read_dataset(site.spark, str(site.raw), "claims")
    _, row_count = cleaning.clean_dataset("claims", raw_df, site.clean, MONDAY)
    assert row_count == 2
    failing_df = raw_df.withColumn("status", F.raise_error("bad block").cast("string"))
    with pytest.raises(PySparkException, match="bad block"):
        cleaning.clean_dataset("claims", failing_df, site.clean, TUESDAY)
    assert values(site.spark.read.parquet(f"{site.clean}/claims"), "month") == [2, 3]


def test_latest_copy_is_written_without_rename_on_object_store(site, monkeypatch):
    monkeypatch.setattr("claimflow.sources.files.renames_in_place", lambda *_: False)
    monkeypatch.delattr("claimflow.sources.files.rename")
    raw_df = raw_zone.read_dataset(site.spark, str(site.raw), "members")
    cleaning.clean_dataset("members", raw_df, site.clean, MONDAY)
    assert values(
        site.spark.read.parquet(f"{site.clean}/members/_latest"), "member_id"
    ) == [1]
    assert os.listdir(site.clean) == ["members"]


def test_deduplication_keeps_record_from_latest_file(site):
    older_path = site.deliver("claims", claim_line(1, amount="900"), name="older.csv")
    landed_ts = datetime(2020, 1, 1, tzinfo=UTC).timestamp()
    os.utime(older_path, (landed_ts, landed_ts))
    site.run_cleaning()
    assert values(site.spark.read.parquet(f"{site.clean}/claims"), "amount") == [
        100.0,
        100.0,
    ]


def test_members_failure_does_not_block_providers(site):
    outcomes = cleaning.clean_delivery(
        site.spark, make_delivery_without(site, "members"), site.clean, MONDAY
    )
    assert statuses(outcomes) == {
        "claims": "BUILT",
        "members": "ERROR",
        "providers": "BUILT",
    }


def test_claims_failure_aborts_cleaning(site):
    with pytest.raises(FileNotFoundError):
        cleaning.clean_delivery(
            site.spark, make_delivery_without(site, "claims"), site.clean, MONDAY
        )
    assert not os.path.exists(site.clean)


def test_load_casts_null_partitions_and_rejects_only_folder_with_column_collision(
    site, tmp_path
):
    site.run_cleaning()
    colliding_df = frame(site.spark, "x int, y int", [(1, 2)]).toDF("a.b", "A_b")
    colliding_df.write.parquet(str(tmp_path / "clash"))
    folders = {"CLASH": str(tmp_path / "clash"), **loading.clean_folders(site.clean)}
    for _ in range(2):
        outcomes = loading.load_warehouse(site.warehouse, folders)
    assert "A_B" in outcomes.pop("CLASH").detail["error"]
    assert [outcome.rows for outcome in outcomes.values()] == [2, 1, 1]
    members_df = site.warehouse.read("MEMBERS")
    assert members_df.dtypes[-2:] == [("JOIN_YEAR", "int"), ("JOIN_MONTH", "int")]
    assert values(members_df, "STATE", "JOIN_YEAR") == [("ELY, NV", None)]


def test_daily_runs_merge_claims_and_skip_marts_on_failed_data_test(site):
    assert set(site.run_daily().values()) == {"BUILT", "PASS"}
    risk_flags = values(
        site.spark.table("dim_providers"), "speciality", "provider_risk_flag"
    )
    assert risk_flags == [("Ob-gyn", "HIGH_RISK")]

    site.deliver("claims", claim_line(2, paid="101"), claim_line(3))
    site.deliver("members", '1,ula brin,41,f,"Ely, NV"')
    unbuilt_steps = {
        name for name, status in site.run_daily(TUESDAY).items() if status != "BUILT"
    }
    assert unbuilt_steps == {
        "fct_claims_tests",
        "dim_providers",
        "fct_member_claims_daily",
    }
    assert values(site.spark.table("fct_claims"), "claim_id") == ["1", "2", "3"]
    assert values(site.spark.table("dim_members"), "age", "is_current") == [
        (40, "N"),
        (41, "Y"),
    ]
    assert values(site.spark.table("fct_member_claims_daily"), "total_claims") == [1, 1]

    assert set(site.run_daily(TUESDAY, severity="warn").values()) == {"BUILT", "WARN"}
    assert values(site.spark.table("fct_member_claims_daily"), "total_claims") == [3]
    assert site.warehouse.table("fct_claims").version().number == 2


def test_new_claims_are_distributed_across_tasks(spread_spark, tmp_path):
    site = Site(spread_spark, tmp_path)
    site.run_daily()
    site.deliver("claims", *map(claim_line, range(2, 401)))
    assert set(site.run_daily(TUESDAY).values()) == {"BUILT", "PASS"}
    assert values(site.warehouse.read("fct_member_claims_daily"), "total_claims") == [
        400
    ]
    assert largest_file_share(site.warehouse.table("fct_claims").changes(1, 2)) < 0.75


def test_extreme_amounts_propagate_to_mart_and_can_be_corrected(site):
    outliers = [
        claim_line(2, amount="2e32", paid="1e30"),
        claim_line(3, amount="0.01", paid="1e15"),
    ]
    site.deliver("claims", claim_line(1, amount="0.1", paid="0.1"), *outliers)
    site.run_daily(severity="warn")
    metrics = ("total_claimed_amount", "total_paid_amount", "avg_reimbursement_ratio")
    (daily_row,) = values(site.warehouse.read("fct_member_claims_daily"), *metrics)
    assert daily_row == pytest.approx((2e32, 1e30 + 1e15, 1e17 / 3), rel=1e-15)
    assert values(
        cleaning.partition_summary(site.spark, site.clean, ["claims"]), "total_amount"
    ) == [2e32]

    site.deliver(
        "claims", *[claim_line(number, amount="0.1", paid="0.1") for number in (2, 3)]
    )
    site.run_daily(TUESDAY)
    assert values(site.warehouse.read("fct_member_claims_daily"), *metrics) == [
        (0.3, 0.3, 1.0)
    ]


def test_claims_only_delivery_preserves_previous_extracts(site):
    site.run_daily()
    provider_mtimes = get_file_mtimes(f"{site.clean}/providers")
    for dataset in ("members", "providers"):
        (site.raw / dataset / "delivery.csv").unlink()
    site.deliver("claims", claim_line(3))
    delivery = cleaning.csv_delivery(site.spark, str(site.raw))
    outcomes = daily.run_daily(site.warehouse, delivery, site.clean, TUESDAY)
    undelivered = {"MEMBERS": "NOT_DELIVERED", "PROVIDERS": "NOT_DELIVERED"}
    assert outcomes["load"].detail == {"CLAIMS": 1, **undelivered}
    assert [site.warehouse.read(name).count() for name in undelivered] == [1, 1]
    assert values(
        site.warehouse.read("dim_providers"), "provider_id", "total_claims"
    ) == [(10, 3)]
    assert get_file_mtimes(f"{site.clean}/providers") == provider_mtimes


def test_run_resumes_after_crash_between_write_and_journal_entry(
    site, tmp_path, monkeypatch
):
    original_record = RunJournal._record

    def crash_after_fact_write(journal, outcomes):
        if "fct_claims" in outcomes:
            raise SystemExit
        original_record(journal, outcomes)

    assert list(site.run_daily(stop_after="clean")) == ["clean"]
    clean_mtimes = get_file_mtimes(site.clean)
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(RunJournal, "_record", crash_after_fact_write)
        site.run_daily()
    assert set(site.run_daily().values()) == {"BUILT", "PASS"}
    assert get_file_mtimes(site.clean) == clean_mtimes
    assert values(site.warehouse.read("fct_claims"), "claim_id") == ["1", "2"]
    assert site.warehouse.read("members_snapshot").count() == 1

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    site.run_daily()
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun


def test_load_is_skipped_when_cleaning_fails(site):
    with pytest.raises(StepError, match="providers"):
        daily.run_daily(
            site.warehouse, make_delivery_without(site, "providers"), site.clean, MONDAY
        )
    assert not site.warehouse.table("CLAIMS").exists()


@pytest.mark.parametrize(("failures", "status"), [(1, "BUILT"), (5, "ERROR")])
def test_failed_step_is_retried_exactly_once(spark, tmp_path, failures, status):
    calls = []

    def flaky_step():
        calls.append(None)
        if len(calls) <= failures:
            raise OSError("connection lost")
        return Outcome(BUILT, 0)

    warehouse = Warehouse(spark, str(tmp_path))
    journal = RunJournal(warehouse, "run")
    if status == "ERROR":
        with pytest.raises(StepError, match="connection lost"):
            journal.run({"step": flaky_step})
    else:
        journal.run({"step": flaky_step})
    assert len(calls) == 2
    assert statuses(RunJournal(warehouse, "run").outcomes) == {"step": status}


def test_restoring_files_in_chunks_preserves_records(spark, awkward_dir, tmp_path):
    lines_df = read_input(spark, awkward_dir, "landing_lines")
    raw_zone.restore_files(lines_df, str(tmp_path), "claims", lines_per_piece=3)
    records_df = raw_zone.read_dataset(spark, str(tmp_path), "claims")
    assert_matches_sql(records_df, load_definition("landed_claims"), awkward_dir)


def test_append_with_schema_evolution_does_not_rewrite_or_duplicate_records(
    spark, tmp_path
):
    def make_lines(file_name, *texts):
        file_key = {"dataset": "claims", "file_name": file_name}
        return [
            {**file_key, "line_no": n, "line": text}
            for n, text in enumerate(texts, start=1)
        ]

    def append(*rows):
        lines_df = input_frame(spark, "landing_lines", *rows)
        landing.append_by_name(table, lines_df, landing.EVOLVED_CLAIM_FIELDS)

    table = Table(spark, str(tmp_path))
    old_lines = make_lines("old.csv", "claim_id,amount", "1,5")
    append(*old_lines)
    initial_mtimes = get_file_mtimes(tmp_path)
    append(*old_lines, *make_lines("new.csv", "Channel, CLAIM_ID", "paper,2"))
    assert values(table.read()) == [
        ("new.csv", "2", None, "paper"),
        ("old.csv", "1", 5.0, None),
    ]
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_appended_loads_are_compacted_to_one_file_per_small_partition(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    report_df = clean_zone_append_compact(spark, data_dir)
    partitions_df = report_df.drop("files_before", "files_after")
    assert_matches_sql(partitions_df, load_definition("appended_partitions"), data_dir)
    assert all(
        row.files_after == 1 <= row.files_before <= 3 for row in report_df.collect()
    )
