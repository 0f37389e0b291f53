"""Payment integrity reports: claims outside coverage and recoverable overpayments."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.analytics.screening import SERVICE_KEY, find_duplicate_billings
from claimflow.functions.claims import has_status
from claimflow.functions.dates import timestamp_ntz_literal
from claimflow.functions.money import difference
from claimflow.operators.joins import as_of_join, lookup_join
from claimflow.operators.latest import get_latest_per_key, deduplicate_per_load
from claimflow.rules import PAID, REFUSED_STATUSES
from claimflow.sources.scratch import materialize


def coverage_periods(loads: DataFrame, terminations: DataFrame, key: str) -> DataFrame:
    """Return each member's or provider's coverage periods, ``covered_from`` to ``covered_until``.

    Every load is a full extract, so each run of consecutive extracts containing the id forms one
    period. It ends at the first extract missing the id, or at the ``end_ts`` of the id's latest
    termination notice if that is earlier. The first period starts at the last known ``join_ts``;
    later periods start no earlier than their first extract. ``answers_from`` to ``answers_until``
    is the validity range for as-of joins: it matches claims from the start of a period to the start
    of the next. The first period also matches all earlier claims.
    """
    load_ts = F.col("ingestion_ts")
    # Each window partition has at most one row per load, so it stays small at any data volume.
    next_load = F.lead(load_ts).over(Window.orderBy(load_ts))
    extracts = loads.select(load_ts).distinct().withColumn("next_load", next_load)
    key_window = Window.partitionBy(key).orderBy(load_ts)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reinstated_ts = F.when(F.lag("next_load").over(key_window) != load_ts, load_ts)
    period_ends = (
        lookup_join(
            deduplicate_per_load(loads, key).select(key, load_ts, "join_ts"),
            extracts,
            ["ingestion_ts"],
        )
        .withColumn("returns", reinstated_ts)
        .select(
            key,
            "next_load",
            F.last("join_ts").over(unbounded_window).alias("joined"),
            F.max("returns").over(key_window).alias("returned"),
            F.lead(load_ts).over(key_window).alias("answers_until"),
        )
        .where("answers_until IS NULL OR answers_until > next_load")
    )
    return lookup_join(
        period_ends, get_latest_per_key(terminations, key).select(key, "end_ts"), [key]
    ).select(
        key,
        F.greatest("joined", "returned").alias("covered_from"),
        F.least("next_load", "end_ts").alias("covered_until"),
        F.coalesce("returned", timestamp_ntz_literal(datetime.min)).alias(
            "answers_from"
        ),
        "answers_until",
    )


def uncovered_claims(
    claims: DataFrame, members: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return one row per claim and ``party`` whose coverage had not started or had already ended.

    ``members`` and ``providers`` are coverage periods. A claim made during a coverage gap is
    reported with the preceding period. Unknown ids and dates produce no rows.
    """
    coverage_by_party = {
        "MEMBER": (members, "member_id"),
        "PROVIDER": (providers, "provider_id"),
    }
    claim_cols = ("claim_id", "member_id", "provider_id", "claim_ts", "paid_amt")
    validity = {"valid_from": "answers_from", "valid_to": "answers_until"}
    df = claims.select(*claim_cols)
    for party, (periods, key) in coverage_by_party.items():
        coverage = F.struct(
            F.lit(party).alias("party"), "covered_from", "covered_until"
        ).alias(party)
        versions = periods.select(key, coverage, *validity.values())
        df = as_of_join(df, versions, key, event_time="claim_ts", **validity).drop(
            *validity.values()
        )

    claim_ts = F.col("claim_ts")
    coverage_issue = F.when(claim_ts < F.col("covered_from"), "NOT_YET_COVERED").when(
        claim_ts >= F.col("covered_until"), "NO_LONGER_COVERED"
    )
    checked = df.select(*claim_cols, F.inline(F.array(*coverage_by_party))).withColumn(
        "problem", coverage_issue
    )
    return checked.where("problem IS NOT NULL")


def overpayments(claims: DataFrame) -> DataFrame:
    """Return overpaid claims with the first matching ``reason`` and the recoverable amount.

    The full payment is recoverable for a refused claim or a duplicate of a paid claim, regardless
    of any unpaid duplicates in between. Otherwise only the excess over the billed amount is.
    """
    projected = claims.select(
        "claim_id", *SERVICE_KEY, "claim_ts", "amount", "paid_amt", "status"
    )
    materialized = materialize(projected, "claims")
    paid_claims = materialized.where(has_status(PAID))
    duplicates = find_duplicate_billings(paid_claims).select(
        "claim_id", "previous_claim_id"
    )
    reason = (
        F.when(has_status(*REFUSED_STATUSES), "PAID_THOUGH_REFUSED")
        .when(F.col("previous_claim_id").isNotNull(), "PAID_TWICE")
        .when(F.col("paid_amt") > F.col("amount"), "PAID_ABOVE_BILL")
    )
    return (
        materialized.where("paid_amt > 0")
        .join(duplicates, "claim_id", "left")
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .withColumn("owed", _outstanding_amount())
        .select(
            "claim_id",
            "provider_id",
            "reason",
            "previous_claim_id",
            "amount",
            "paid_amt",
            difference("paid_amt", "owed").alias("recoverable"),
        )
    )


def _outstanding_amount() -> Column:
    """Return the amount the provider is entitled to on an overpaid claim, or null if none."""
    is_bill_payable = (F.col("reason") == "PAID_ABOVE_BILL") & (F.col("amount") > 0)
    return F.when(is_bill_payable, F.col("amount"))
