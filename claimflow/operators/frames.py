"""DataFrame utilities for renaming, reordering and casting columns, unions and comparison."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType

from claimflow.schemas import Schema, to_ddl


def normalise_column_names(df: DataFrame) -> DataFrame:
    """Upper-case column names and replace dots with underscores. Raise if any names collide."""
    names = [name.replace(".", "_").upper() for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(
            f"column names collide once normalised: {', '.join(collisions)}"
        )
    return df.toDF(*names)


def cast_void_columns(df: DataFrame, data_type: str = "int") -> DataFrame:
    """Cast NullType columns, such as all-null partition columns, to ``data_type``."""
    void_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NullType)
    ]
    return df.withColumns(dict.fromkeys(void_columns, F.lit(None).cast(data_type)))


def add_missing_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add any columns in ``schema`` that are missing from ``df`` as typed nulls."""
    existing = set(df.columns)
    missing = {
        name: F.lit(None).cast(data_type)
        for name, data_type in schema.items()
        if name not in existing
    }
    return df.withColumns(missing)


def move_columns_to_front(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move ``columns`` to the front, preserving the order of the remaining columns."""
    return df.select(
        *columns, *[f"`{name}`" for name in df.columns if name not in columns]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a ``label_column`` with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames have the same rows, including duplicates, using a checksum.

    The checksum is a sum of 64-bit row hashes. Unlike ``exceptAll``, it shuffles no input rows.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*left.columns, *[F.isnull(name) for name in left.columns])
    decimal_hash = row_hash.cast("decimal(20,0)")
    signed_hashes = [
        left.select(decimal_hash.alias("hash")),
        right.select((-decimal_hash).alias("hash")),
    ]
    return not union_all(signed_hashes).agg(F.sum("hash")).first()[0]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it needs no Python worker."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
