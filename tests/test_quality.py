"""Tests that data quality checks detect each failure type, even those a correct build avoids."""

from pyspark.sql import functions as F

from claimflow.models.fact import build_fact_rows
from claimflow.models.marts import member_claims_daily, build_provider_dimension
from claimflow.models.snapshots import MEMBER_HISTORY, build_member_dimension
from claimflow.quality import deliveries, warehouse
from claimflow.quality.audit import audit_models
from claimflow.quality.checks import verdict
from claimflow.warehouse import Warehouse
from tests.rows import (
    claim,
    frame,
    input_frame,
    member,
    provider,
    make_raw_claim,
    values,
)


def fact_of(spark, *claims):
    return build_fact_rows(input_frame(spark, "claim_loads", *claims))


def test_every_fact_check_detects_invalid_rows(spark):
    invalid_df = fact_of(
        spark,
        claim(None),
        claim(None, member_id=None, amount=None),
        *[claim("thrice")] * 3,
        claim("overpaid", paid_amt=100.01),
        claim("unpaid", paid_amt=None),
        claim("unflagged", amount=50_000.0),
    ).withColumn("high_value_flag", F.lit("0"))
    results = warehouse.FACT_TESTS.run(invalid_df)
    assert dict(values(results, "test_name", "failures")) == {
        "not_null_claim_id": 2,
        "not_null_member_id": 1,
        "not_null_amount": 1,
        "unique_claim_id": 1,
        "paid_within_amount": 1,
        "high_value_flagged": 1,
    }
    assert verdict(results) == ("FAIL", 7)
    assert verdict(results, "warn") == ("WARN", 7)
    failing_df = warehouse.FACT_TESTS.failing_rows(invalid_df).where(
        "claim_id IS NOT NULL"
    )
    assert values(failing_df, "claim_id") == [
        "overpaid",
        "thrice",
        "thrice",
        "thrice",
        "unflagged",
    ]


def test_valid_fact_passes_all_checks(spark):
    assert verdict(warehouse.FACT_TESTS.run(fact_of(spark, claim("")))) == ("PASS", 0)


def test_storing_failures_overwrites_previous_run(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("fct_claims_test_failures")
    warehouse.store_fact_failures(table, fact_of(spark, claim("a", amount=None)))
    warehouse.store_fact_failures(table, fact_of(spark, claim("b", paid_amt=500.0)))
    assert values(table.read(), "test_name", "claim_id") == [
        ("paid_within_amount", "b")
    ]


def test_finds_history_violations_in_any_scd2_table(spark):
    periods_by_key = {
        "sound": [(1, 2), (2, None)],
        "gap": [(1, 2), (3, None)],
        "covered": [(1, 9), (2, 3), (5, 9), (9, None)],
        "twice open": [(1, None), (2, 3), (4, None)],
        "closed": [(1, 2)],
        "copied": [(1, 2), (1, 2), (1, 2), (2, None)],
    }
    rows = [
        (key, *period) for key, periods in periods_by_key.items() for period in periods
    ]
    history_df = frame(spark, "plan string, since int, until int", rows)
    assert values(
        warehouse.find_history_violations(history_df, "plan", "since", "until")
    ) == [
        ("closed", 1, 0, 0, 0),
        ("copied", 4, 1, 2, 0),
        ("covered", 4, 1, 2, 0),
        ("gap", 2, 1, 0, 1),
        ("twice open", 3, 2, 2, 0),
    ]


def test_mart_reconciliation_fails_on_one_cent_difference(spark):
    fact_df = fact_of(spark, claim("a"))
    drifted_df = fact_of(spark, claim("a", paid_amt=80.01))
    providers_df = build_provider_dimension(
        input_frame(spark, "provider_loads", provider(10)), fact_df
    )
    report = warehouse.reconcile_marts(
        fact_df, member_claims_daily(drifted_df), providers_df
    )
    assert values(report.where("NOT reconciled"), "model") == [
        "fct_member_claims_daily"
    ]


def test_audit_detects_duplicate_keys_and_invalid_values_in_marts(spark):
    fact_df = fact_of(spark, claim("a"), claim("undated", claim_ts=None))
    members_df = build_member_dimension(
        MEMBER_HISTORY.versions(input_frame(spark, "member_loads", member(1)))
    )
    providers_df = build_provider_dimension(
        input_frame(spark, "provider_loads", provider(10)), fact_df
    )
    daily_df = member_claims_daily(fact_df)
    report = audit_models(
        fact_df,
        members_df.withColumn("is_current", F.lit("yes")),
        providers_df.withColumn("provider_risk_flag", F.lit("")),
        daily_df.union(daily_df),
    )
    assert values(
        report.where("status = 'FAIL'"), "model", "test_name", "failures"
    ) == [
        ("dim_members", "accepted_is_current", 1),
        ("dim_providers", "accepted_provider_risk_flag", 1),
        ("fct_member_claims_daily", "adds_up_to_fact", 1),
        ("fct_member_claims_daily", "unique_member_day", 2),
    ]


def test_quarantine_preserves_raw_values(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("claims_quarantine")
    records = [make_raw_claim(" 1", member_id="n/a"), *[make_raw_claim("2 ")] * 3]
    deliveries.quarantine_claims(table, input_frame(spark, "raw_claims", *records))
    assert values(table.read(), "reason", "raw.claim_id", "raw.member_id") == [
        ("BAD_MEMBER_ID", " 1", "n/a"),
        ("DUPLICATE", "2 ", "1"),
        ("DUPLICATE", "2 ", "1"),
    ]
