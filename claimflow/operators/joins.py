"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.keys import hash_bucket


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join to a lookup table with at most one match per row, using null-safe key equality.

    There is no broadcast hint because dimensions grow with the data. Spark broadcasts the lookup
    table if it is small enough, and otherwise shuffles both sides and splits skewed partitions.
    Skew handling only applies if the join doesn't share its partitioning with an adjacent aggregate
    or window. The null-safe condition guarantees this, because it hashes the keys differently.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    *,
    event_time: str,
    valid_from: str,
    valid_to: str,
) -> DataFrame:
    """Left join each event to the version of its key that was valid at the event time.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), and versions of
    a key must not overlap. Validity is part of the join condition, so non-matching versions produce
    no intermediate rows. A history has at most one version per key and load at any data volume.
    """
    event_ts = F.col(event_time)
    end_ts = F.col(valid_to)
    is_valid = (F.col(valid_from) <= event_ts) & (end_ts.isNull() | (event_ts < end_ts))
    return lookup_join(
        events, versions.where(F.col(key).isNotNull()), [key], where=is_valid
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, size_col: str, rows_per_salt: int = 128
) -> DataFrame:
    """Inner join two DataFrames with salting, where both may have many rows per key.

    Both sides need ``size_col``, an upper bound on the key's right-side row count. Right rows are
    hashed into salt buckets and left rows are replicated for every salt, so each shuffled row
    matches at most about ``rows_per_salt`` rows and a hot key's output is spread over many tasks.
    """
    num_salts = F.ceil(F.col(size_col) / rows_per_salt).cast("int")
    salted_right = right.withColumn(
        "_salt", hash_bucket(num_salts, *right.columns)
    ).drop(size_col)
    salted_left = left.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop(size_col)
    return salted_left.join(salted_right, [key, "_salt"]).drop("_salt")
