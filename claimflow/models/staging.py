"""Staging models: the warehouse sources with the derived columns used by downstream models."""

from pyspark.sql import DataFrame, SparkSession

from claimflow.functions.claims import claim_measures, join_month, value_bucket
from claimflow.operators.latest import greatest_per_key, get_latest_per_key
from claimflow.schemas import MEMBER_LOADS_SCHEMA, PROVIDER_LOADS_SCHEMA
from claimflow.sources.inputs import read_input

# The columns of a staged claim.
STAGED_CLAIM_COLUMNS = (
    "claim_id",
    "member_id",
    "provider_id",
    "diagnosis",
    "claim_ts",
    "amount",
    "paid_amt",
    "status",
    "reimbursement_ratio",
    "turnaround_days",
    "claim_value_bucket",
    "high_value_flag",
    "ingestion_ts",
    "year",
    "month",
)


def current_claims(loads: DataFrame) -> DataFrame:
    """Return the latest record for each claim. Duplicates within a load must be identical."""
    return greatest_per_key(loads, ["claim_id"], ["ingestion_ts"])


def stage_claims(source: DataFrame) -> DataFrame:
    """Add the derived columns and value bucket to each source claim row."""
    derived_columns = {**claim_measures(), "claim_value_bucket": value_bucket()}
    return source.withColumns(derived_columns).select(*STAGED_CLAIM_COLUMNS)


def stage_members(source: DataFrame) -> DataFrame:
    """Add the year and month of enrolment to each source member row."""
    return source.select(*MEMBER_LOADS_SCHEMA).withColumns(join_month())


def stage_providers(source: DataFrame) -> DataFrame:
    """Add the year and month of joining to each source provider row."""
    return source.select(*PROVIDER_LOADS_SCHEMA).withColumns(join_month())


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest record for each claim from ``data_dir``."""
    return current_claims(read_input(spark, data_dir, "claim_loads"))


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest record for each member from ``data_dir``."""
    return get_latest_per_key(read_input(spark, data_dir, "member_loads"), "member_id")


def read_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest record for each provider from ``data_dir``."""
    return get_latest_per_key(
        read_input(spark, data_dir, "provider_loads"), "provider_id"
    )
