"""The warehouse: a directory of tables shared by the batch and streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.claims import (
    CLAIM_MONTH_PARTITION_COLUMNS,
    LOAD_MONTH_PARTITION_COLUMNS,
)
from claimflow.functions.keys import KEY_BUCKET_PARTITION_COLUMNS
from claimflow.models import fact, marts, snapshots
from claimflow.operators.history import HISTORY_PARTITION_COLUMNS
from claimflow.sources.inputs import LOAD_TABLES, read_input
from claimflow.sources.scratch import create_scratch_dir
from claimflow.sources.table import Table


@dataclass(frozen=True)
class StorageSpec:
    """A table's storage options and the transform that hides its internal columns from readers."""

    partition_by: Sequence[str] = ()
    published: Callable[[DataFrame], DataFrame] = lambda df: df
    track_changes: bool = False
    clock: str | None = None


SOURCE_TABLES = ("CLAIMS", "MEMBERS", "PROVIDERS")

# Partition append-only tables by load month so that compaction skips historical partitions.
_BY_LOAD_MONTH = StorageSpec(
    LOAD_MONTH_PARTITION_COLUMNS, lambda df: df.drop(*LOAD_MONTH_PARTITION_COLUMNS)
)

# Partition streaming state by key bucket so that a few late rows scan only their own buckets.
_BY_KEY = StorageSpec(
    KEY_BUCKET_PARTITION_COLUMNS, lambda df: df.drop(*KEY_BUCKET_PARTITION_COLUMNS)
)

TABLES = {
    **dict.fromkeys(SOURCE_TABLES, StorageSpec()),
    # Model tables.
    "fct_claims": StorageSpec(
        CLAIM_MONTH_PARTITION_COLUMNS,
        lambda df: df.select(*fact.FACT_COLUMNS),
        track_changes=True,
        clock="ingestion_ts",
    ),
    "fct_claims_tests": StorageSpec(),
    "fct_member_claims_daily": StorageSpec(
        CLAIM_MONTH_PARTITION_COLUMNS, lambda df: df.select(*marts.MEMBER_DAY_COLUMNS)
    ),
    "members_snapshot": StorageSpec(HISTORY_PARTITION_COLUMNS, snapshots.snapshot_rows),
    "providers_snapshot": StorageSpec(
        HISTORY_PARTITION_COLUMNS, snapshots.snapshot_rows
    ),
    "dim_members": StorageSpec(),
    "dim_providers": StorageSpec(),
    # Tables maintained by the archive job and the scheduled run.
    **dict.fromkeys(LOAD_TABLES, _BY_LOAD_MONTH),
    "taken_files": StorageSpec(),
    # Audit failures that need manual correction.
    "claims_quarantine": StorageSpec(["reason"]),
    "fct_claims_test_failures": StorageSpec(["test_name"]),
    # Tables maintained only by streaming jobs.
    "clean_claims": StorageSpec(CLAIM_MONTH_PARTITION_COLUMNS),
    "provider_risk": StorageSpec(
        published=lambda df: df.select(
            "provider_id", "speciality", *marts.PROVIDER_METRICS
        )
    ),
    "received_members": _BY_KEY,
    "claim_alerts": _BY_LOAD_MONTH,
    "load_windows": StorageSpec(),
    "decision_states": _BY_KEY,
    "overdue_claims": StorageSpec(
        ["stage"], lambda df: df.where("stage != 'WAITING'").drop("stage")
    ),
}


class Sources(NamedTuple):
    """Source DataFrames for the models, each holding one or more loads of a dataset."""

    claims: DataFrame
    members: DataFrame
    providers: DataFrame


def read_all_loads(spark: SparkSession, data_dir: str) -> Sources:
    """Read all loads from a data directory."""
    return Sources(*[read_input(spark, data_dir, name) for name in LOAD_TABLES])


@dataclass(frozen=True)
class Warehouse:
    """The tables under one ``location``. Tables not in ``TABLES`` use the default storage spec."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        spec = TABLES.get(name, StorageSpec())
        path = f"{self.location}/{name}"
        return Table(
            self.spark, path, spec.partition_by, spec.track_changes, spec.clock
        )

    def read(self, name: str) -> DataFrame:
        """Read the published view of a table."""
        return TABLES.get(name, StorageSpec()).published(self.table(name).read())

    def names(self) -> list[str]:
        """Return the names of the tables in ``TABLES`` that exist."""
        return [name for name in TABLES if self.table(name).exists()]

    def publish(self, *names: str) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def source(self, name: str) -> DataFrame:
        """Read a loaded source table, lowercasing its column names to match the models."""
        df = self.read(name)
        return df.toDF(*map(str.lower, df.columns))

    def sources(self) -> Sources:
        """Read all three loaded source tables."""
        return Sources(*map(self.source, SOURCE_TABLES))

    def null_counts(self, name: str) -> DataFrame:
        """Return one row per column, with the table's row count and the column's null count."""
        df = self.read(name)
        null_count_exprs = [
            F.count_if(F.col(column).isNull()).alias(column) for column in df.columns
        ]
        return (
            df.agg(F.count("*").alias("row_count"), *null_count_exprs)
            .unpivot("row_count", None, "column_name", "null_count")
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                "row_count",
                "null_count",
            )
        )


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory, kept until application exit."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))
