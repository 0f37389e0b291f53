"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from claimflow.sources import files
from claimflow.sources.parquet import read_back, write_observed

# Track each materialized DataFrame's directory, and the DataFrames in the active short_lived block.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_frames: ContextVar[list[DataFrame]] = ContextVar("in_block")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose executors share this machine, gets a temporary folder when the
    setting is missing.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_root = Path(tempfile.gettempdir()).as_uri()
    sc.setCheckpointDir(files.make_temporary_folder(spark, temp_root, "claimflow"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage, retained until the application exits."""
    return files.make_temporary_folder(spark, shared_folder(spark), label)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage, so later actions don't recompute the result, even after executor
    loss. It also gives Spark accurate size statistics for choosing broadcast joins.
    """
    scratch_dir = create_scratch_dir(df.sparkSession, label)
    df.write.parquet(f"{scratch_dir}/rows")
    return _write_and_read_back(df, scratch_dir)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return the row ``count`` and the aggregates in ``metrics``."""
    scratch_dir = create_scratch_dir(df.sparkSession, label)
    observed = write_observed(df, f"{scratch_dir}/rows", **metrics)
    return _write_and_read_back(df, scratch_dir), observed


def release_materialized(df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result; a no-op for other DataFrames.

    Call this only when nothing still reads the DataFrame.
    """
    if scratch_dir := _materialized_paths.pop(df, None):
        files.remove_temporary_folder(df.sparkSession, scratch_dir)


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, release all DataFrames that this thread materialized within the block."""
    token = _scoped_frames.set([])
    try:
        yield
    finally:
        materialized_dfs = _scoped_frames.get()
        _scoped_frames.reset(token)
        for df in materialized_dfs:
            release_materialized(df)


def _write_and_read_back(df: DataFrame, scratch_dir: str) -> DataFrame:
    materialized_df = read_back(df, f"{scratch_dir}/rows")
    _materialized_paths[materialized_df] = scratch_dir
    _scoped_frames.get([]).append(materialized_df)
    return materialized_df
