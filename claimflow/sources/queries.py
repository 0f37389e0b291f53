"""Queries that read delivered files from a data directory's landing archive."""

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators.frames import add_missing_columns
from claimflow.sources import landing, raw_zone
from claimflow.sources.inputs import read_input
from claimflow.sources.scratch import create_scratch_dir
from claimflow.sources.table import Table


def read_claims_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claims CSV files by column position, including malformed records."""
    return _restore_and_read(spark, data_dir, "claims")


def read_members_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the members CSV files by column position, including malformed records."""
    return _restore_and_read(spark, data_dir, "members")


def read_providers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the providers CSV files by column position, including malformed records."""
    return _restore_and_read(spark, data_dir, "providers")


def claims_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load claims files with different schemas into one table by column name and read it back."""
    schema = landing.EVOLVED_CLAIM_FIELDS
    table = Table(spark, create_scratch_dir(spark, "claim_records"))
    lines = read_input(spark, data_dir, "landing_lines").where("dataset = 'claims'")
    landing.append_by_name(table, lines, schema)
    return add_missing_columns(table.read(), schema).select("file_name", *schema)


def _restore_and_read(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    raw_dir = create_scratch_dir(spark, "raw")
    raw_zone.restore_files(
        read_input(spark, data_dir, "landing_lines"), raw_dir, dataset
    )
    return raw_zone.read_dataset(spark, raw_dir, dataset).drop("landed_ts")
