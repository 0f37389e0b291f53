"""Helpers for writing Parquet with observed metrics and reading it back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def write_observed(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: Column
) -> dict:
    """Write ``df`` to a new directory and return its row ``count`` and aggregate ``metrics``.

    The write tasks collect the metrics, so no extra pass is needed. Spark counts each task's
    metrics only once, even if the task is retried.
    """
    observation = Observation()
    agg_exprs = [
        expr.alias(name) for name, expr in {"count": F.count("*"), **metrics}.items()
    ]
    df.observe(observation, *agg_exprs).write.partitionBy(*partition_by).parquet(path)
    return observation.get


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read ``path`` with the schema and column order of ``df``, even if it has no data files."""
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.selectExpr(*[f"`{name}`" for name in df.columns])
