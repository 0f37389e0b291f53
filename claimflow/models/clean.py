"""Cleaning rules for raw claim, member and provider records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.claims import claim_measures, join_month
from claimflow.functions.dates import (
    timestamp_ntz_literal,
    parse_midnight,
    parse_timestamp,
)
from claimflow.functions.money import to_cents
from claimflow.functions.text import (
    empty_to_null,
    parse_id,
    proper_name,
    trimmed,
    upper_code,
)
from claimflow.operators.frames import add_missing_columns, move_columns_to_front
from claimflow.operators.latest import greatest_per_key

# The leading columns of a clean claim. Any other source columns follow them.
CLEAN_CLAIM_COLUMNS = (
    "claim_id",
    "member_id",
    "provider_id",
    "diagnosis",
    "claim_ts",
    "amount",
    "paid_amt",
    "status",
    "adjudicated_ts",
    "reimbursement_ratio",
    "turnaround_days",
    "high_value_flag",
    "ingestion_ts",
    "year",
    "month",
)

# When a claim's records share a landing time, the greatest by these columns is kept. They cover
# every declared field, so deduplication never depends on row order.
TIE_BREAK_COLUMNS = (
    "amount",
    "provider_id",
    "paid_amt",
    "diagnosis",
    "member_id",
    "status",
    "claim_date",
    "adjudicated_date",
)
DEDUP_ORDER_COLUMNS = ("landed_ts", *TIE_BREAK_COLUMNS)

_OPTIONAL_CLAIM_FIELDS = {"adjudicated_date": "string", "landed_ts": "timestamp_ntz"}

_CLAIM_RULES = {
    "claim_id": trimmed,
    "member_id": parse_id,
    "provider_id": parse_id,
    "diagnosis": upper_code,
    "claim_date": empty_to_null,
    "amount": to_cents,
    "paid_amt": to_cents,
    "status": upper_code,
    "adjudicated_date": empty_to_null,
}
_MEMBER_RULES = {
    "member_id": parse_id,
    "member_name": proper_name,
    "gender": upper_code,
    "state": upper_code,
    "join_date": empty_to_null,
}
_PROVIDER_RULES = {
    "provider_id": parse_id,
    "provider_name": proper_name,
    "speciality": proper_name,
    "city": upper_code,
    "state": upper_code,
    "join_date": empty_to_null,
}


def standardise_claims(raw: DataFrame) -> DataFrame:
    """Standardise the fields of raw claim records without dropping any rows."""
    return _standardise(add_missing_columns(raw, _OPTIONAL_CLAIM_FIELDS), _CLAIM_RULES)


def has_required_ids() -> Column:
    """Check that a standardised record has the mandatory ``claim_id`` and ``member_id``."""
    return F.col("claim_id").isNotNull() & F.col("member_id").isNotNull()


def finalise_claims(df: DataFrame, ingestion_ts: Column) -> DataFrame:
    """Add timestamps and derived columns to standardised claims, and apply the final column order."""
    timestamps = {
        "claim_ts": parse_timestamp("claim_date"),
        "adjudicated_ts": parse_timestamp("adjudicated_date"),
        "ingestion_ts": ingestion_ts,
    }
    enriched_claims = df.withColumns(timestamps).withColumns(claim_measures())
    return move_columns_to_front(enriched_claims.drop("landed_ts"), CLEAN_CLAIM_COLUMNS)


def clean_claims(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Clean and deduplicate claims, keeping each claim's last-landed record with the required ids.

    An invalid date, provider id or amount becomes null, and the claim is retained.
    """
    valid_claims = standardise_claims(raw).where(has_required_ids())
    return finalise_claims(
        greatest_per_key(valid_claims, ["claim_id"], DEDUP_ORDER_COLUMNS),
        timestamp_ntz_literal(run_time),
    )


def clean_members(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Standardise the member extract without filtering or deduplicating rows."""
    return _finalise_extract(_standardise(raw, _MEMBER_RULES), run_time)


def clean_providers(raw: DataFrame, run_time: datetime) -> DataFrame:
    """Standardise the provider extract without filtering or deduplicating rows."""
    return _finalise_extract(_standardise(raw, _PROVIDER_RULES), run_time)


def _standardise(raw: DataFrame, rules: dict) -> DataFrame:
    return raw.withColumns({name: rule(name) for name, rule in rules.items()})


def _finalise_extract(df: DataFrame, run_time: datetime) -> DataFrame:
    timestamps = {
        "join_ts": parse_midnight("join_date"),
        "ingestion_ts": timestamp_ntz_literal(run_time),
    }
    return df.drop("landed_ts").withColumns(timestamps).withColumns(join_month())
