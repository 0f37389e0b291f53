"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``.

A warehouse that archives its loads can also be used as a data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from claimflow import schemas
from claimflow.sources import files
from claimflow.sources.table import Table

LOAD_TABLES = ("claim_loads", "member_loads", "provider_loads")

INPUT_SCHEMAS = {
    "landing_lines": schemas.LANDING_LINES_SCHEMA,
    "raw_claims": schemas.RAW_CLAIMS_SCHEMA,
    "raw_members": schemas.MEMBER_FIELDS,
    "raw_providers": schemas.PROVIDER_FIELDS,
    "claim_loads": schemas.CLAIM_LOADS_SCHEMA,
    "member_loads": schemas.MEMBER_LOADS_SCHEMA,
    "provider_loads": schemas.PROVIDER_LOADS_SCHEMA,
    "member_terminations": schemas.MEMBER_TERMINATIONS_SCHEMA,
    "provider_terminations": schemas.PROVIDER_TERMINATIONS_SCHEMA,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    archive_table = Table(spark, f"{data_dir}/{name}")
    if archive_table.exists():
        return archive_table.read().select(*INPUT_SCHEMAS[name])
    return spark.read.schema(schemas.to_ddl(INPUT_SCHEMAS[name])).parquet(
        input_path(data_dir, name)
    )


def read_terminations(
    spark: SparkSession, data_dir: str, entity_type: str
) -> DataFrame:
    """Read ``member`` or ``provider`` termination notices; a missing table yields no rows."""
    name = f"{entity_type}_terminations"
    if files.exists(spark, input_path(data_dir, name)):
        return read_input(spark, data_dir, name)
    return spark.read.schema(schemas.to_ddl(INPUT_SCHEMAS[name])).parquet()


def read_delivery(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the raw delivered records for ``claims``, ``members`` or ``providers``."""
    return read_input(spark, data_dir, f"raw_{dataset}")
