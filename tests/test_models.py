"""Tests for cleaning rules, the incremental fact table, SCD Type 2 history and marts."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimflow.functions.claims import CLAIM_MONTH_PARTITION_COLUMNS, claim_month
from claimflow.models import fact, marts
from claimflow.models.clean import clean_claims
from claimflow.models.snapshots import MEMBER_HISTORY
from claimflow.models.staging import read_claims, stage_claims
from claimflow.operators.history import history_table
from claimflow.plans.partitions import extract_period
from claimflow.sources.clean_zone import write_partitioned
from tests.compare import get_executed_plan
from tests.rows import claim, input_frame, member, provider, make_raw_claim, values

RUN_TIME = datetime(2025, 11, 8, 6)


@pytest.fixture
def loads(spark):
    return partial(input_frame, spark, "claim_loads")


@pytest.fixture
def claims(spark, tmp_path):
    return fact.fact_table(spark, str(tmp_path / "fact"), track_changes=True)


def test_cleaning_drops_only_records_missing_claim_or_member_id(spark):
    raw_df = input_frame(
        spark,
        "raw_claims",
        make_raw_claim("007", provider_id="x", claim_date="junk", amount=None),
        make_raw_claim("7", amount=-5.0),
        make_raw_claim("  "),
        make_raw_claim(""),
        make_raw_claim("8", member_id="x"),
    )
    valid_rows = values(
        clean_claims(raw_df, RUN_TIME), "claim_id", "provider_id", "year"
    )
    assert valid_rows == [("", 10, 2025), ("007", None, None), ("7", 10, 2025)]


def test_cleaning_keeps_extra_columns_and_tolerates_missing_adjudicated_date(spark):
    raw_df = input_frame(spark, "raw_claims", make_raw_claim("1")).drop(
        "adjudicated_date", "landed_ts"
    )
    clean_df = clean_claims(raw_df.withColumn("sent.by", F.lit("post")), RUN_TIME)
    assert "sent.by" in clean_df.columns[15:]
    assert values(clean_df, "turnaround_days", "ingestion_ts") == [(None, RUN_TIME)]


def test_staging_and_fact_differ_in_ratio_and_flag(loads):
    source_df = loads(
        claim("a", amount=-8.0, paid_amt=1.0),
        claim("b", amount=0.0),
        claim("c", amount=60_000.0, paid_amt=20_000.0),
    )
    columns = ("claim_id", "reimbursement_ratio", "high_value_flag")
    assert values(stage_claims(source_df), *columns) == [
        ("a", None, 0),
        ("b", None, 0),
        ("c", 1 / 3, 1),
    ]
    expected_fact_rows = [("a", -0.13, "0"), ("b", None, "0"), ("c", 0.33, "1")]
    assert values(fact.build_fact_rows(source_df), *columns) == expected_fact_rows


def test_incremental_run_merges_only_rows_after_watermark(claims, loads):
    fact.merge_new_loads(
        claims, loads(claim("kept", "2025-03-10"), claim("changed", "2025-03-09"))
    )
    batch_df = loads(
        claim("changed", "2025-03-11", status=None),
        claim("new", "2025-03-11"),
        claim("at the mark", "2025-03-10"),
        claim("unstamped", None),
    )
    fact.merge_new_loads(claims, batch_df)
    assert values(
        claims.read(), "claim_id", "status", "inserted_run", "written_run"
    ) == [
        ("changed", None, 1, 2),
        ("kept", "PAID", 1, 1),
        ("new", "PAID", 2, 2),
    ]


def test_noop_incremental_run_does_not_read_fact_files(claims, loads, tmp_path):
    source_df = loads(claim("a", "2025-03-10"), claim("b", "2025-03-11 06:00:00.5"))
    fact.merge_new_loads(claims, source_df)
    for path in tmp_path.rglob("*.parquet"):
        path.write_text("deliberately corrupted for the test")
    fact.merge_new_loads(claims, source_df)
    assert (claims.version().number, claims.row_count()) == (1, 2)


def test_full_refresh_overwrites_fact_table(claims, loads):
    fact.merge_new_loads(claims, loads(claim("old")))
    fact.refresh_fact(claims, loads(claim("new", "2020-01-01")))
    assert values(claims.read(), "claim_id") == ["new"]


def test_repair_merges_late_loads_without_overwriting_newer_rows(claims, loads):
    on_time_rows = [claim("stale", "2025-05-01"), claim("fine", "2025-07-01")]
    fact.refresh_fact(claims, loads(*on_time_rows))
    late_rows = [
        claim(claim_id, "2025-06-01") for claim_id in ("stale", "fine", "missing")
    ]
    repairs_df = fact.merge_late_loads(claims, loads(*on_time_rows, *late_rows))
    assert values(repairs_df, "claim_id", "problem") == [
        ("missing", "MISSING"),
        ("stale", "STALE"),
    ]


def test_repair_raises_when_fact_claim_is_missing_from_source(claims, loads):
    fact.refresh_fact(claims, loads(claim("a"), claim("stray")))
    with pytest.raises(ValueError, match="differs"):
        fact.merge_late_loads(claims, loads(claim("a")))


def test_daily_mart_matches_rebuild_after_merges_and_full_refresh(
    spark, tmp_path, claims, loads
):
    mart = marts.member_day_table(spark, str(tmp_path / "mart"))

    def sync_and_verify_mart():
        marts.MEMBER_DAY_AGGREGATE.follow(mart, claims)
        rebuilt_df = marts.member_claims_daily(claims.read())
        assert values(mart.read(), *marts.MEMBER_DAY_COLUMNS) == values(rebuilt_df)

    initial_rows = [claim("a"), claim("b", amount=None), claim("c", claim_ts=None)]
    fact.merge_loads(
        claims, loads(*initial_rows, claim("quiet", claim_ts="2024-01-01"))
    )
    sync_and_verify_mart()
    unchanged_partition_files = mart.read(["year=2024/month=1"]).inputFiles()
    fact.merge_loads(claims, loads(claim("a", "2025-04-01", member_id=2)))
    fact.merge_loads(
        claims, loads(claim("a", "2025-04-02", member_id=3), claim("c", "2025-04-02"))
    )
    sync_and_verify_mart()
    assert mart.read(["year=2024/month=1"]).inputFiles() == unchanged_partition_files
    fact.refresh_fact(claims, loads(claim("z")))
    sync_and_verify_mart()


def test_provider_dimension_keeps_providers_with_no_claims_or_conflicting_attributes(
    spark, loads
):
    providers = [
        provider(10),
        provider(10),
        provider(10, city="OLM"),
        provider(11),
        provider(None),
    ]
    source_df = loads(
        claim("a"), claim("b", provider_id=None), claim("c", provider_id=9)
    )
    fact_df = fact.build_fact_rows(source_df)
    dimension_df = marts.build_provider_dimension(
        input_frame(spark, "provider_loads", *providers), fact_df
    )
    assert values(dimension_df, "provider_id", *marts.PROVIDER_METRICS) == [
        (10, 1, 4.0, "LOW_RISK"),
        (10, 1, 4.0, "LOW_RISK"),
        (11, 0, None, "LOW_RISK"),
        (None, 0, None, "LOW_RISK"),
    ]


def test_provider_aggregate_prunes_unused_columns(spark, sample_dir):
    metrics_df = marts.PROVIDER_AGGREGATE.of(
        fact.build_fact_rows(read_claims(spark, sample_dir))
    )
    plan = get_executed_plan(metrics_df)
    assert "provider_id" in plan and "diagnosis" not in plan and "paid_amt" not in plan


class TestMemberHistory:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return history_table(spark, str(tmp_path))

    def apply(self, table, *rows):
        MEMBER_HISTORY.advance(table, input_frame(table.spark, "member_loads", *rows))

    def periods(self, table):
        return values(
            table.read(), "member_id", "month(dbt_valid_from)", "month(dbt_valid_to)"
        )

    def test_only_state_or_age_change_creates_new_version(self, table):
        self.apply(table, member(1), member(2), member(3, state=None), member(4))
        feb_member = partial(member, loaded="2025-02-01")
        changes = [
            feb_member(1, age=41),
            feb_member(2, member_name="Ula Tor"),
            feb_member(3),
        ]
        self.apply(table, *changes, feb_member(5), feb_member(None))
        closed = [(1, 1, 2), (3, 1, 2)]
        unchanged = [(2, 1, None), (4, 1, None)]
        opened = [(1, 2, None), (3, 2, None), (5, 2, None)]
        assert self.periods(table) == sorted(closed + unchanged + opened, key=repr)
        assert set(values(table.read(), "member_name")) == {"Ula Brin"}

    def test_ignores_loads_at_or_before_watermark_set_by_noop_load(self, table):
        self.apply(table, member(1))
        self.apply(table, member(1, "2025-03-01"))
        self.apply(
            table, member(1, "2025-03-01", age=50), member(1, "2025-02-01", age=41)
        )
        assert self.periods(table) == [(1, 1, None)]
        assert table.version().number == 2

    def test_closed_versions_are_not_rewritten(self, table):
        self.apply(table, member(1), member(1, "2025-02-01", age=41))
        closed_files = table.read(["is_current=N"]).inputFiles()
        self.apply(table, member(1, "2025-03-01"))
        assert self.periods(table) == [(1, 1, 2), (1, 2, 3), (1, 3, None)]
        assert set(closed_files) < set(table.read().inputFiles())


class TestPeriodExtract:
    MARCH = (date(2025, 3, 1), date(2025, 3, 1))

    def test_prunes_partitions_outside_period(self, tmp_path, loads):
        df = loads(claim("march"), claim("april", claim_ts="2025-04-01"))
        stored_df = write_partitioned(
            df.withColumns(claim_month()), str(tmp_path), CLAIM_MONTH_PARTITION_COLUMNS
        )
        for path in tmp_path.glob("year=2025/month=4/*.parquet"):
            path.write_text("deliberately corrupted for the test")
        assert values(extract_period(stored_df, *self.MARCH), "claim_id") == ["march"]

    def test_raises_on_row_in_wrong_partition(self, tmp_path, loads):
        df = loads(claim("stray", claim_ts=None)).selectExpr(
            "*", "2025 AS year", "3 AS month"
        )
        stored_df = write_partitioned(df, str(tmp_path), CLAIM_MONTH_PARTITION_COLUMNS)
        with pytest.raises(PySparkException, match="stray is misplaced"):
            extract_period(stored_df, *self.MARCH).collect()
