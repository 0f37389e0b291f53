"""Warehouse audit report covering per-model tests and relationships between models.

A build runs only the fact table's tests, since those determine whether the marts can be refreshed.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.money import zero_if_null
from claimflow.models.marts import MEMBER_DAY_KEYS
from claimflow.operators.frames import union_with_label, union_all
from claimflow.operators.history import VALID_FROM, VALID_TO
from claimflow.quality.checks import (
    RowCheck,
    CheckSuite,
    accepted_values,
    not_null,
    pass_or_fail,
)
from claimflow.quality.loads import find_orphan_keys
from claimflow.quality.warehouse import (
    FACT_TESTS,
    find_history_violations,
    reconcile_marts,
)
from claimflow.rules import STATUSES

FACT_AUDIT = replace(
    FACT_TESTS,
    checks=(
        *FACT_TESTS.checks,
        accepted_values("status", STATUSES),
        accepted_values("claim_value_bucket", ("HIGH", "NORMAL")),
        accepted_values("high_value_flag", ("1", "0")),
    ),
)
MEMBER_TESTS = CheckSuite(
    "version",
    [
        not_null("member_id"),
        not_null(VALID_FROM),
        accepted_values("is_current", ("Y", "N")),
    ],
)
PROVIDER_TESTS = CheckSuite(
    "provider_id",
    [
        not_null("provider_id"),
        accepted_values("provider_risk_flag", ("HIGH_RISK", "LOW_RISK")),
    ],
)
MEMBER_DAY_TESTS = CheckSuite(
    "member_day", [not_null("member_id"), RowCheck("has_claims", "total_claims > 0")]
)


def audit_models(
    fact: DataFrame, members: DataFrame, providers: DataFrame, member_days: DataFrame
) -> DataFrame:
    """Return one row per ``model`` and test, with its ``failures`` and ``status``.

    In addition to uniqueness and row-level checks, counts claims whose member or provider is
    missing from its dimension, and members whose validity periods overlap or have gaps. A mart
    that doesn't reconcile with the fact table counts as one failure.
    """
    dimensions = {"member_id": members, "provider_id": providers}
    orphan_counts = {
        f"known_{key}": zero_if_null(
            F.sum(F.when(F.col("column_name") == key, F.col("claims")))
        )
        for key in dimensions
    }
    foreign_key_results = _count_failures(
        find_orphan_keys(fact, dimensions), **orphan_counts
    )
    history_violations = find_history_violations(
        members, "member_id", VALID_FROM, VALID_TO
    )
    history_results = _count_failures(history_violations, valid_periods=F.count("*"))
    keyed_members = members.withColumn("version", F.struct("member_id", VALID_FROM))
    keyed_member_days = member_days.withColumn("member_day", F.struct(*MEMBER_DAY_KEYS))
    model_results = {
        "fct_claims": union_all([FACT_AUDIT.run(fact), foreign_key_results]),
        "dim_members": union_all([MEMBER_TESTS.run(keyed_members), history_results]),
        "dim_providers": PROVIDER_TESTS.run(providers),
        "fct_member_claims_daily": MEMBER_DAY_TESTS.run(keyed_member_days),
    }
    reconciliation_results = (
        reconcile_marts(fact, member_days, providers)
        .where("model != 'fct_claims'")
        .selectExpr(
            "model",
            "'adds_up_to_fact' AS test_name",
            "bigint(NOT reconciled) AS failures",
        )
    )
    results = union_all(
        [union_with_label("model", model_results), reconciliation_results]
    )
    return results.withColumn("status", pass_or_fail(F.col("failures")))


def _count_failures(violations: DataFrame, **failure_counts: Column) -> DataFrame:
    """Return one ``test_name``, ``failures`` row per named aggregate."""
    agg_exprs = [count.alias(test_name) for test_name, count in failure_counts.items()]
    return violations.agg(*agg_exprs).unpivot([], None, "test_name", "failures")
