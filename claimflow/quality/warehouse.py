"""Warehouse model checks: fact validation, SCD Type 2 integrity and mart reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.money import zero_if_null, to_cents, total
from claimflow.operators.frames import union_all
from claimflow.operators.ordered import previous_max, add_running_aggregates
from claimflow.quality.checks import RowCheck, CheckSuite, not_null
from claimflow.rules import HIGH_VALUE_AMOUNT
from claimflow.sources.table import Table

FACT_TESTS = CheckSuite(
    key="claim_id",
    checks=(
        not_null("claim_id"),
        not_null("member_id"),
        not_null("amount"),
        RowCheck("paid_within_amount", "paid_amt <= amount"),
        RowCheck(
            "high_value_flagged",
            f"amount < {HIGH_VALUE_AMOUNT} OR high_value_flag = '1'",
        ),
    ),
)

# Columns needed to investigate and correct a failing claim.
_FAILURE_COLUMNS = (
    "claim_id",
    "member_id",
    "provider_id",
    "amount",
    "paid_amt",
    "status",
    "ingestion_ts",
)


def store_fact_failures(table: Table, fact: DataFrame) -> None:
    """Overwrite ``table`` with the fact rows that currently fail a check."""
    table.overwrite(
        FACT_TESTS.failing_rows(fact).select("test_name", *_FAILURE_COLUMNS)
    )


def find_history_violations(
    history: DataFrame, key: str, valid_from: str, valid_to: str
) -> DataFrame:
    """Return SCD Type 2 keys with overlaps, gaps or an open version count other than one.

    A version overlaps if it starts before an earlier one ends or at the same time as another. It
    leaves a gap if it starts after all earlier versions have ended. Open versions are unbounded.
    """
    periods = history.groupBy(key, F.col(valid_from).alias("start")).agg(
        F.count("*").alias("versions"),
        F.count_if(F.col(valid_to).isNull()).alias("open_versions"),
        F.max(valid_to).alias("end"),
    )
    aggregates = {
        "earlier_end": previous_max("end"),
        "earlier_open": previous_max("open_versions"),
    }
    overlaps = F.expr("(earlier_open > 0 OR start < earlier_end) IS TRUE")
    return (
        add_running_aggregates(periods, [key], ["start"], aggregates)
        .groupBy(key)
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("open_versions").alias("open_versions"),
            F.sum(F.col("versions") - 1 + overlaps.cast("int")).alias("overlap_count"),
            F.count_if(F.expr("earlier_open = 0 AND start > earlier_end")).alias(
                "gap_count"
            ),
        )
        .where("overlap_count > 0 OR gap_count > 0 OR open_versions != 1")
    )


def reconcile_marts(
    fact: DataFrame, member_daily: DataFrame, providers: DataFrame
) -> DataFrame:
    """Reconcile each model's claim count and amounts against the fact table, to the cent.

    The provider dimension has no amounts, and undercounts if claims reference missing providers.
    """

    def summarise_model(model: str, df: DataFrame, **metrics) -> DataFrame:
        agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
        return df.agg(
            F.lit(model).alias("model"), F.count("*").alias("row_count"), *agg_exprs
        )

    claim_count = zero_if_null(F.sum("total_claims"))
    model_totals = union_all(
        [
            summarise_model(
                "fct_claims",
                fact,
                total_claims=F.count("*"),
                total_amount=total("amount"),
                total_paid=total("paid_amt"),
            ),
            summarise_model(
                "fct_member_claims_daily",
                member_daily,
                total_claims=claim_count,
                total_amount=total("total_claimed_amount"),
                total_paid=total("total_paid_amount"),
            ),
            summarise_model("dim_providers", providers, total_claims=claim_count),
        ]
    )
    totals_struct = F.struct(*model_totals.columns)
    with_fact_totals = model_totals.agg(
        F.collect_list(totals_struct).alias("three_models"),
        F.max(F.when(F.col("model") == "fct_claims", totals_struct)).alias("fact"),
    ).select(F.inline("three_models"), "fact")

    count_diff = F.col("total_claims") - F.col("fact.total_claims")
    reconciled = count_diff == 0
    for column in ("total_amount", "total_paid"):
        reconciled &= F.col(column).isNull() | (
            to_cents(column) == to_cents(f"fact.{column}")
        )
    report = with_fact_totals.withColumns(
        {"claims_gap": count_diff, "reconciled": reconciled}
    )
    return report.drop("fact")
