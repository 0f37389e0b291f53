"""Deduplication and load filters for keys or whole extracts that were delivered more than once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import timestamp_ntz_literal

# The minimum support that DataFrame.freqItems accepts.
_MIN_HOT_KEY_SHARE = 1e-4


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the top row per key, ranked by the ``order`` columns descending with nulls last.

    Spark plans this as a window group limit before and after the shuffle. Each input task emits at
    most one row per key, so a heavily skewed key costs no more than any other.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[F.desc_nulls_last(name) for name in order]
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def deduplicate_hot_keys(
    df: DataFrame, key: str, order: Sequence[str], support: float
) -> DataFrame:
    """Keep only the top row by ``order`` for keys whose fraction of all rows exceeds ``support``.

    Some less frequent keys may be deduplicated too. All others pass through with no sort or shuffle.
    """
    (hot_keys,) = df.freqItems([key], max(support, _MIN_HOT_KEY_SHARE)).first()
    is_hot_key = F.isnull(key) | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    deduplicated = greatest_per_key(df.where(is_hot_key), [key], order)
    return df.where(~is_hot_key).unionByName(deduplicated)


def deduplicate_per_load(loads: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null key and ``ingestion_ts``, ranked by other columns descending."""
    tiebreakers = [name for name in loads.columns if name not in (key, "ingestion_ts")]
    return greatest_per_key(
        loads.where(F.col(key).isNotNull()), [key, "ingestion_ts"], tiebreakers
    )


def get_latest_per_key(loads: DataFrame, key: str) -> DataFrame:
    """Return the latest row per non-null key, breaking ties by the other columns descending."""
    tiebreakers = [name for name in loads.columns if name not in (key, "ingestion_ts")]
    return greatest_per_key(
        loads.where(F.col(key).isNotNull()), [key], ["ingestion_ts", *tiebreakers]
    )


def get_latest_load(loads: DataFrame) -> DataFrame:
    """Return all rows with the latest ``ingestion_ts``."""
    return loads.where(
        F.col("ingestion_ts") == loads.agg(F.max("ingestion_ts")).scalar()
    )


def filter_loaded_between(
    loads: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return rows ingested from ``start`` (inclusive) to ``end`` (exclusive); None is unbounded."""
    if start is not None:
        loads = loads.where(F.col("ingestion_ts") >= timestamp_ntz_literal(start))
    if end is not None:
        loads = loads.where(F.col("ingestion_ts") < timestamp_ntz_literal(end))
    return loads
