"""Tests that streaming jobs stay correct despite out-of-order data, duplicates and crashes."""

import os
from dataclasses import replace
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimflow.definitions import load_definition
from claimflow.models.snapshots import MEMBER_HISTORY, build_member_dimension
from claimflow.models.staging import read_providers, stage_members
from claimflow.sources.files import RecordLog
from claimflow.sources.parquet import write_observed
from claimflow.streaming import models, monitors
from claimflow.streaming.feed import Feed, replay
from claimflow.warehouse import Warehouse
from tests.compare import assert_matches_sql, get_executed_plan
from tests.rows import (
    make_arrow_table,
    claim,
    get_file_mtimes,
    input_frame,
    largest_file_share,
    member,
    provider,
    values,
)

# Definition name -> (source table, streaming job, target table).
JOBS = {
    "stream_claims_file_pickup": ("raw_claims", models.pick_up_claims, "clean_claims"),
    "stream_fact_merge": ("claim_loads", models.maintain_fact, "fct_claims"),
    "stream_member_daily_mart": (
        "claim_loads",
        models.maintain_fact,
        "fct_member_claims_daily",
    ),
    "stream_provider_risk": ("claim_loads", models.maintain_fact, "provider_risk"),
    "stream_members_snapshot": (
        "member_loads",
        models.maintain_member_history,
        "members_snapshot",
    ),
    "stream_claim_alerts": ("claim_loads", monitors.raise_alerts, "claim_alerts"),
    "stream_load_monitor": ("claim_loads", monitors.monitor_loads, "load_windows"),
    "stream_overdue_decisions": (
        "claim_loads",
        monitors.watch_decisions,
        "overdue_claims",
    ),
}


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Feed(
        spark, str(tmp_path / "inbox"), str(tmp_path / "checkpoint"), files_per_batch=1
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def write_to_inbox(feed, arrow_table):
    path = f"{feed.inbox}/{len(os.listdir(feed.inbox))}.parquet"
    pq.write_table(arrow_table, path)
    return path


def result(warehouse, table_name):
    if table_name == "members_snapshot":
        return build_member_dimension(warehouse.table(table_name).read())
    return warehouse.read(table_name)


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_mid_batch_failure(
    feed, warehouse, awkward_dir, monkeypatch, name
):
    source, job, target = JOBS[name]
    marts = {
        **models.DAILY_MART,
        **models.provider_risk(read_providers(feed.spark, awkward_dir)),
    }
    if target in marts:
        job = partial(job, followers={target: marts[target]})

    def run_job():
        job(feed, warehouse).awaitTermination()

    rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
    shuffled_indices = Random(7).sample(range(len(rows)), len(rows))
    write_to_inbox(feed, rows.take(shuffled_indices[0::3]))
    run_job()

    original_write = RecordLog.write

    def fail_after_first_commit(log, number, record):
        original_write(log, number, record)
        raise OSError("power cut")

    write_to_inbox(feed, rows.take(shuffled_indices[1::3]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(RecordLog, "write", fail_after_first_commit)
        run_job()

    # Backdate the last file so its modification time is much earlier than the others.
    os.utime(write_to_inbox(feed, rows.take(shuffled_indices[2::3])), (10**9, 10**9))
    run_job()
    assert_matches_sql(result(warehouse, target), load_definition(name), awkward_dir)

    mtimes_before = get_file_mtimes(warehouse.location)
    run_job()
    assert get_file_mtimes(warehouse.location) == mtimes_before


@pytest.mark.parametrize(
    "name", ["stream_members_snapshot", "stream_overdue_decisions"]
)
def test_batch_replay_is_idempotent_for_all_tables(feed, warehouse, awkward_dir, name):
    source, job, _ = JOBS[name]
    write_to_inbox(feed, pq.read_table(f"{awkward_dir}/{source}.parquet"))
    contents = []
    for _ in range(2):
        job(feed, warehouse).awaitTermination()
        contents.append(
            {
                table: values(warehouse.table(table).read())
                for table in warehouse.names()
            }
        )
        # Delete the checkpoint commit file so Spark treats the batch as incomplete and reruns it.
        for commit_file in Path(feed.checkpoint, "commits").glob("*0*"):
            commit_file.unlink()
    assert len(contents[0]) == 2 and contents[0] == contents[1]


@pytest.mark.parametrize("layout", ["one file", "many files", "partitioned"])
def test_replay_starts_job_twice_and_reads_directories_in_place(
    spark, warehouse, awkward_dir, tmp_path, layout
):
    table_path = tmp_path / "claim_loads.parquet"
    claims_df = spark.read.parquet(f"{awkward_dir}/claim_loads.parquet").repartition(6)
    claims_df.write.parquet(
        str(table_path),
        partitionBy=["provider_id"] if layout == "partitioned" else None,
    )
    inboxes = []

    def start_job(feed):
        inboxes.append(feed.inbox)
        return monitors.monitor_loads(feed, warehouse)

    replay(
        spark,
        awkward_dir if layout == "one file" else str(tmp_path),
        "claim_loads",
        start_job,
    )
    assert inboxes == [inboxes[0] if layout == "one file" else str(table_path)] * 2
    assert warehouse.table("load_windows").version().number in (3, 4)
    windows_df = warehouse.read("load_windows")
    assert_matches_sql(windows_df, load_definition("stream_load_monitor"), awkward_dir)


def test_load_window_aggregation_does_not_coalesce_shuffle_partitions(
    feed, warehouse, monkeypatch
):
    plans = []

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        return write_observed(df, *args, **kwargs)

    monkeypatch.setattr(
        "claimflow.sources.table.write_observed", capture_plan_and_write
    )
    write_to_inbox(
        feed,
        make_arrow_table(
            "claim_loads", [claim("a", "2025-03-10"), claim("b", "2025-03-12")]
        ),
    )
    monitors.monitor_loads(feed, warehouse).awaitTermination()

    windows_df = warehouse.read("load_windows")
    assert values(windows_df, "row_count") == [1] * 4 + [2] * 5
    assert len(windows_df.inputFiles()) == 1
    (plan,) = plans
    assert "HashAggregate" in plan and "Coalesce" not in plan


class TestManyNewClaims:
    def changes_followed(self, feed, warehouse, followers):
        write_to_inbox(
            feed,
            make_arrow_table("claim_loads", [claim("0", member_id=2, provider_id=20)]),
        )
        write_to_inbox(
            feed,
            make_arrow_table(
                "claim_loads", [claim(str(n), "2025-03-11") for n in range(400)]
            ),
        )
        warehouse = replace(warehouse, spark=feed.spark)
        models.maintain_fact(feed, warehouse, followers).awaitTermination()
        return warehouse.table("fct_claims").changes(1, 2)

    def test_changes_propagate_to_daily_mart_in_parallel(
        self, spread_spark, feed, warehouse
    ):
        feed = replace(feed, spark=spread_spark)
        changes_df = self.changes_followed(feed, warehouse, models.DAILY_MART)
        daily_df = warehouse.read("fct_member_claims_daily")
        assert values(daily_df, "member_id", "total_claims", "total_paid_amount") == [
            (1, 400, 32_000)
        ]
        assert largest_file_share(changes_df) < 0.75

    def test_changes_propagate_to_provider_risk_in_parallel(
        self, spread_spark, feed, warehouse
    ):
        feed = replace(feed, spark=spread_spark)
        providers_df = input_frame(spread_spark, "provider_loads", provider(10))
        changes_df = self.changes_followed(
            feed, warehouse, models.provider_risk(providers_df)
        )
        assert values(warehouse.read("provider_risk")) == [
            (10, "Imaging", 400, 4.0, "LOW_RISK")
        ]
        assert largest_file_share(changes_df) < 0.75

    def test_month_partition_is_written_in_parallel(self, feed, warehouse, monkeypatch):
        monkeypatch.setattr("claimflow.session.TASK_ROWS", 100)
        providers_df = input_frame(feed.spark, "provider_loads", provider(10))
        self.changes_followed(feed, warehouse, models.provider_risk(providers_df))
        assert values(warehouse.read("provider_risk")) == [
            (10, "Imaging", 400, 4.0, "LOW_RISK")
        ]
        assert largest_file_share(warehouse.read("fct_claims")) < 0.5


def test_provider_risk_batch_uses_single_shuffle_join_with_fact(
    spread_spark, feed, warehouse, stored_plans
):
    feed = replace(feed, spark=spread_spark)
    warehouse = replace(warehouse, spark=spread_spark)
    reassigned_claim = claim("a", "2025-03-11")
    write_to_inbox(
        feed, make_arrow_table("claim_loads", [claim("a", provider_id=20), claim("b")])
    )
    write_to_inbox(
        feed,
        make_arrow_table(
            "claim_loads",
            [
                reassigned_claim,
                reassigned_claim,
                claim("b", "2025-03-09", provider_id=30),
            ],
        ),
    )
    downstream_marts = models.provider_risk(
        input_frame(spread_spark, "provider_loads", provider(10))
    )
    models.maintain_fact(feed, warehouse, downstream_marts).awaitTermination()
    assert values(warehouse.read("provider_risk")) == [
        (10, "Imaging", 2, 4.0, "LOW_RISK")
    ]
    (plan,) = stored_plans
    assert plan.count("SortMergeJoin") == 1 and "HashAggregate" not in plan


def test_processed_files_can_be_archived(feed, warehouse, tmp_path):
    session = feed.spark.newSession()
    session.conf.set("spark.sql.streaming.fileSource.cleaner.numThreads", "0")
    feed = replace(feed, spark=session, archive=str(tmp_path / "archive"))
    for claim_id in "abc":
        write_to_inbox(
            feed, make_arrow_table("claim_loads", [claim(claim_id, amount=None)])
        )
    monitors.raise_alerts(feed, warehouse).awaitTermination()
    assert values(warehouse.read("claim_alerts"), "claim_id") == ["a", "b", "c"]
    archived_files = list((tmp_path / "archive").rglob("*.parquet"))
    assert (
        len(archived_files) >= 2
        and len(archived_files) + len(os.listdir(feed.inbox)) == 3
    )


def test_csv_file_is_ingested_only_after_upload_completes(feed, warehouse, tmp_path):
    # The record is synthetic test data.
    upload_path = tmp_path / "inbox" / "monday.csv.tmp"
    upload_path.write_text("header\n 7 ,1,10,j20,2025-03-01,100,80,paid,")
    models.pick_up_claim_files(feed, warehouse).awaitTermination()
    assert warehouse.names() == []
    upload_path.rename(upload_path.with_suffix(""))
    models.pick_up_claim_files(feed, warehouse).awaitTermination()
    assert values(warehouse.read("clean_claims"), "claim_id", "status") == [
        ("7", "PAID")
    ]


class TestLateExtracts:
    def periods_after(self, feed, warehouse, *rows):
        for row in rows:
            write_to_inbox(feed, make_arrow_table("member_loads", [row]))
            models.maintain_member_history(feed, warehouse).awaitTermination()
        return values(
            result(warehouse, "members_snapshot"), "month(dbt_valid_from)", "age"
        )

    def test_late_extract_splits_previously_unchanged_version(self, feed, warehouse):
        rows = (
            member(1, "2025-01-01"),
            member(1, "2025-03-01"),
            member(1, "2025-02-01", age=9),
        )
        assert self.periods_after(feed, warehouse, *rows) == [(1, 40), (2, 9), (3, 40)]

    def test_later_files_of_same_load_rewrite_closed_versions_only_if_affected(
        self, feed, warehouse
    ):
        history_table = warehouse.table("members_snapshot")
        make_march_member = partial(member, loaded="2025-03-01")
        write_to_inbox(
            feed,
            make_arrow_table(
                "member_loads", [member(1), member(2, age=50), member(3, age=60)]
            ),
        )
        write_to_inbox(
            feed,
            make_arrow_table(
                "member_loads",
                [make_march_member(1, age=39), make_march_member(3, age=60)],
            ),
        )
        models.maintain_member_history(feed, warehouse).awaitTermination()
        closed_version_files = set(history_table.read(["is_current=N"]).inputFiles())

        # Within the load, member 3's second row loses the tie-break (lower value); member 1's wins.
        periods = self.periods_after(
            feed, warehouse, make_march_member(2, age=51), make_march_member(3, age=59)
        )
        assert periods == [(1, 40), (1, 50), (1, 60), (3, 39), (3, 51)]
        assert closed_version_files and closed_version_files < set(
            history_table.read().inputFiles()
        )
        periods = self.periods_after(feed, warehouse, make_march_member(1))
        assert periods == [(1, 40), (1, 50), (1, 60), (3, 51)]

    def test_late_extract_does_not_rewrite_files_of_other_members(
        self, feed, warehouse
    ):
        history_table = warehouse.table("members_snapshot")
        self.periods_after(
            feed, warehouse, member(2, "2024-01-01"), member(2, "2024-06-01", age=8)
        )
        other_member_files = set(history_table.read().inputFiles())
        rows = (
            member(1),
            member(1, "2025-03-01", age=41),
            member(1, "2025-02-01", age=9),
        )
        periods = self.periods_after(feed, warehouse, *rows)
        assert periods == [(1, 40), (1, 40), (2, 9), (3, 41), (6, 8)]
        assert {path for path in other_member_files if "=N/" in path} < set(
            history_table.read().inputFiles()
        )

    def test_late_extract_preserves_versions_written_before_stream_started(
        self, spark, feed, warehouse
    ):
        historical_df = input_frame(
            spark, "member_loads", member(1), member(1, "2025-03-01", age=41)
        )
        MEMBER_HISTORY.advance(
            warehouse.table("members_snapshot"), stage_members(historical_df)
        )
        late_row = member(1, "2025-02-01", age=9)
        assert self.periods_after(feed, warehouse, late_row) == [
            (1, 40),
            (2, 9),
            (3, 41),
        ]


def test_claim_becomes_overdue_and_is_cleared_by_late_arriving_row(feed, warehouse):
    steps = [
        (claim("a", "2025-03-01", status="PENDING"), []),
        (claim("b", "2025-03-17", status="VOID"), [("a", 16)]),
        (claim("a", "2025-03-16", status="DENIED"), []),
    ]
    for row, expected in steps:
        write_to_inbox(feed, make_arrow_table("claim_loads", [row]))
        monitors.watch_decisions(feed, warehouse).awaitTermination()
        assert (
            values(warehouse.read("overdue_claims"), "claim_id", "days_waited")
            == expected
        )


def test_in_order_loads_do_not_rewrite_or_duplicate_late_decisions(feed, warehouse):
    def process_batch(*rows):
        write_to_inbox(feed, make_arrow_table("claim_loads", rows))
        monitors.watch_decisions(feed, warehouse).awaitTermination()
        return set(
            warehouse.table("overdue_claims").read(["stage=DECIDED_LATE"]).inputFiles()
        )

    make_pending = partial(claim, status="PENDING")
    decided_late_files = process_batch(
        make_pending("a", "2025-03-01"),
        make_pending("b", "2025-03-19"),
        claim("a", "2025-03-20"),
    )
    assert decided_late_files < process_batch(
        make_pending("a", "2025-04-01"), claim("b", "2025-04-09")
    )
    overdue_rows = values(warehouse.read("overdue_claims"), "claim_id", "days_waited")
    assert overdue_rows == [("a", 19), ("b", 21)]


def test_late_arriving_row_does_not_rewrite_files_of_other_claims(feed, warehouse):
    def process_batch(*rows):
        write_to_inbox(feed, make_arrow_table("claim_loads", rows))
        monitors.watch_decisions(feed, warehouse).awaitTermination()
        return {
            path
            for name in warehouse.names()
            for path in warehouse.read(name).inputFiles()
        }

    make_pending = partial(claim, status="PENDING")
    other_claim_files = process_batch(
        make_pending("a", "2025-03-01"), claim("a", "2025-03-20")
    )
    process_batch(
        make_pending("b", "2025-03-02"),
        claim("b", "2025-02-20"),
        claim("b", "2025-03-25"),
    )
    assert other_claim_files < process_batch(make_pending("b", "2025-02-01"))
    overdue_rows = values(warehouse.read("overdue_claims"), "claim_id", "days_waited")
    assert overdue_rows == [("a", 19), ("b", 19)]
