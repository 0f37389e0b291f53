"""The clean zone: one plain, Hive-partitioned Parquet directory per dataset."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimflow.sources import files
from claimflow.sources.parquet import read_back, write_observed

# Spark skips names with a leading underscore, so dataset readers ignore the unpartitioned copy.
LATEST = "_latest"


def write_dataset(df: DataFrame, path: str, partition_by: Sequence[str]) -> int:
    """Overwrite a partitioned dataset and its unpartitioned copy, and return the row count.

    The copy supports tools without partition discovery. It is staged first in a sibling directory,
    so ``df`` is computed only once and the existing dataset is preserved if that computation fails.
    """
    spark = df.sparkSession
    zone_dir = posixpath.dirname(path.rstrip("/")) or "."
    staging_dir = files.make_temporary_folder(spark, zone_dir, "_draft")
    staging_path = f"{staging_dir}/rows"
    row_count = write_observed(df, staging_path)["count"]
    _overwrite(read_back(df, staging_path), path, partition_by)
    if files.renames_in_place(spark, path):
        files.rename(spark, staging_path, f"{path}/{LATEST}")
    else:
        read_back(df, staging_path).write.parquet(f"{path}/{LATEST}")
    files.remove_temporary_folder(spark, staging_dir)
    return row_count


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite a partitioned dataset and read it back, without writing an unpartitioned copy."""
    _overwrite(df, path, partition_by)
    return read_back(df, path)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet directory with an inferred schema, including partition columns."""
    latest_path = f"{path}/{LATEST}"
    if not files.count_matching(spark, f"{path}/[^_.]*") and files.exists(
        spark, latest_path
    ):
        # An empty dataset has no partitions, so take the schema from the unpartitioned copy.
        return spark.read.parquet(latest_path).limit(0)
    return spark.read.parquet(path)


def _overwrite(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the entire directory.

    Rebalancing writes a small partition as one file and splits a large one across tasks. Static
    overwrite mode removes stale partitions regardless of the session configuration.
    """
    writer = df.hint("rebalance", *partition_by).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
