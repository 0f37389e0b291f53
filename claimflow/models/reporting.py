"""Claim-level tables for reporting tools, which expect denormalised attributes and keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import date_key
from claimflow.functions.keys import surrogate_key
from claimflow.operators.history import VALID_FROM, VALID_TO
from claimflow.operators.joins import as_of_join, lookup_join


def with_speciality(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the ``speciality`` of each row's provider, or null if the provider is unmatched."""
    return lookup_join(
        df, providers.select("provider_id", "speciality"), ["provider_id"]
    )


def with_member_state(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add the ``state`` of each row's member, or null if the member is unmatched."""
    return lookup_join(df, members.select("member_id", "state"), ["member_id"])


def enrich_claims(
    claims: DataFrame, members: DataFrame, providers: DataFrame
) -> DataFrame:
    """Left join member and provider attributes onto claims, with a match flag for each join.

    Members and providers must have one row per non-null ID.
    """
    member_lookup = members.selectExpr(
        "member_id",
        "member_name",
        "age",
        "gender",
        "state AS member_state",
        "1 AS _member",
    )
    provider_lookup = providers.selectExpr(
        "provider_id",
        "provider_name",
        "speciality",
        "city",
        "state AS provider_state",
        "1 AS _provider",
    )
    enriched = lookup_join(
        lookup_join(claims, member_lookup, ["member_id"]),
        provider_lookup,
        ["provider_id"],
    )
    match_flags = {
        "member_found": F.isnotnull("_member"),
        "provider_found": F.isnotnull("_provider"),
    }
    return enriched.withColumns(match_flags).drop(
        "adjudicated_ts", "ingestion_ts", "_member", "_provider"
    )


def with_attributes_as_of(
    claims: DataFrame, history: DataFrame, join_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Join claims to member or provider attributes as of ``claim_ts``, with nulls if unmatched."""
    return as_of_join(
        claims.select("claim_id", join_key, "claim_ts", "paid_amt"),
        history.select(join_key, *attributes, VALID_FROM, VALID_TO),
        join_key,
        event_time="claim_ts",
        valid_from=VALID_FROM,
        valid_to=VALID_TO,
    ).drop(VALID_TO)


def build_keyed_claims(loads: DataFrame) -> DataFrame:
    """Return one row per claim with its surrogate keys and audit columns.

    ``claim_sk`` identifies the claim, and ``visit_sk`` its member, provider and date combination.
    """
    claims = loads.groupBy("claim_id").agg(
        F.max_by("member_id", "ingestion_ts").alias("member_id"),
        F.max_by("provider_id", "ingestion_ts").alias("provider_id"),
        date_key(F.max_by("claim_ts", "ingestion_ts")).alias("date_key"),
        F.min("ingestion_ts").alias("first_loaded_ts"),
        F.max("ingestion_ts").alias("last_loaded_ts"),
    )
    visit_keys = ("member_id", "provider_id", "date_key")
    return claims.select(
        "claim_id",
        *visit_keys,
        surrogate_key("claim_id").alias("claim_sk"),
        surrogate_key(*visit_keys).alias("visit_sk"),
        "first_loaded_ts",
        "last_loaded_ts",
    )
