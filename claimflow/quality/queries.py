"""Queries that run data quality checks and audits against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimflow import rules
from claimflow.models import marts
from claimflow.models.clean import clean_claims
from claimflow.models.fact import build_fact_rows
from claimflow.models.snapshots import MEMBER_HISTORY, build_member_dimension
from claimflow.models.staging import read_claims
from claimflow.operators.frames import union_with_label
from claimflow.operators.latest import get_latest_load
from claimflow.quality import audit, deliveries, loads, preview, warehouse
from claimflow.sources.inputs import LOAD_TABLES, read_input
from claimflow.sources.scratch import materialize
from claimflow.warehouse import scratch_warehouse


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivered file for header drift and short, long or blank lines."""
    return deliveries.audit_files(read_input(spark, data_dir, "landing_lines"))


def raw_claims_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, padded and unparseable values in each string column of the raw claims."""
    return deliveries.profile_claims(read_input(spark, data_dir, "raw_claims"))


def nonpositive_amount_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clean claims bill nothing or less, with ten examples."""
    return deliveries.sample_nonpositive_amounts(_delivered_claims(spark, data_dir))


def claims_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw claims dropped during cleaning and return them with the reason."""
    table = scratch_warehouse(spark).table("claims_quarantine")
    deliveries.quarantine_claims(table, read_input(spark, data_dir, "raw_claims"))
    return table.read().select(
        "reason", "claim_id", "member_id", "amount", "status", "landed_ts"
    )


def delivery_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the delivery's merge and report inserts, updates and changed columns."""
    return preview.preview_merge(
        _delivered_claims(spark, data_dir), read_claims(spark, data_dir)
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure status, diagnosis, timing and amount drift between delivered and loaded claims."""
    return preview.measure_drift(
        _delivered_claims(spark, data_dir), read_claims(spark, data_dir)
    )


def source_key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each member and provider load for null, duplicate and conflicting keys."""
    keys = {"member_loads": "member_id", "provider_loads": "provider_id"}
    reports = {
        name: loads.check_keys(read_input(spark, data_dir, name), key)
        for name, key in keys.items()
    }
    return union_with_label("table_name", reports)


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid claim statuses and member genders; an empty result means the check passed."""
    domains = {
        "claim_loads": ("status", rules.STATUSES),
        "member_loads": ("gender", rules.GENDERS),
    }
    reports = {
        name: loads.find_unaccepted_values(
            read_input(spark, data_dir, name), column, accepted
        )
        for name, (column, accepted) in domains.items()
    }
    return union_with_label("table_name", reports)


def source_freshness(
    spark: SparkSession, data_dir: str, check_time: datetime = datetime(2025, 11, 1, 12)
) -> DataFrame:
    """Report each source's 24-hour freshness status and longest load gap as of ``check_time``."""
    sources = {name: read_input(spark, data_dir, name) for name in LOAD_TABLES}
    return loads.check_freshness(sources, check_time)


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily claim row counts with a baseline to detect missing or duplicate deliveries."""
    return loads.detect_volume_anomalies(read_input(spark, data_dir, "claim_loads"))


def claims_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member and provider IDs referenced by claims but missing from the dimensions.

    The member history retains every member ever loaded; the provider dimension uses only the
    latest load.
    """
    dimensions = {
        "member_id": read_input(spark, data_dir, "member_loads"),
        "provider_id": get_latest_load(read_input(spark, data_dir, "provider_loads")),
    }
    return loads.find_orphan_keys(read_claims(spark, data_dir), dimensions)


def merge_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inserted, updated and unchanged rows and the paid amount change per claim load."""
    return loads.summarise_merge_effects(read_input(spark, data_dir, "claim_loads"))


def member_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List member name, age, gender and state changes, even those that create no SCD version."""
    members = read_input(spark, data_dir, "member_loads")
    return loads.detect_attribute_changes(
        members, "member_id", ("member_name", "age", "gender", "state")
    )


def fct_claims_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the claims fact table checks and report the failures and status of each."""
    return warehouse.FACT_TESTS.run(build_fact_rows(read_claims(spark, data_dir)))


def fct_claims_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the fact rows that fail a check so they can be corrected."""
    table = scratch_warehouse(spark).table("fct_claims_test_failures")
    warehouse.store_fact_failures(table, build_fact_rows(read_claims(spark, data_dir)))
    return table.read()


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily mart and provider dimension against the claims fact table."""
    fact = build_fact_rows(read_claims(spark, data_dir)).select(
        *marts.REQUIRED_FACT_COLUMNS
    )
    fact = materialize(fact, "fct_claims")
    providers = get_latest_load(read_input(spark, data_dir, "provider_loads"))
    return warehouse.reconcile_marts(
        fact,
        marts.member_claims_daily(fact),
        marts.build_provider_dimension(providers, fact),
    )


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every model's keys, business rules, referential integrity and totals in one report."""
    fact = materialize(build_fact_rows(read_claims(spark, data_dir)), "fct_claims")
    history = MEMBER_HISTORY.versions(read_input(spark, data_dir, "member_loads"))
    providers = get_latest_load(read_input(spark, data_dir, "provider_loads"))
    return audit.audit_models(
        fact,
        materialize(build_member_dimension(history), "dim_members"),
        materialize(marts.build_provider_dimension(providers, fact), "dim_providers"),
        materialize(marts.member_claims_daily(fact), "fct_member_claims_daily"),
    )


def _delivered_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery's raw claims and clean them as of the current time."""
    return clean_claims(read_input(spark, data_dir, "raw_claims"), datetime.now())
