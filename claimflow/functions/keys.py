"""Deterministic surrogate keys and hash buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName, as_column

KEY_BUCKET_PARTITION_COLUMNS = ("bucket",)

# Determines the partition layout of stored tables, so changing it requires rebuilding them.
_NUM_KEY_BUCKETS = 16


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return a hex-encoded SHA-256 hash of the column values.

    Values are length-prefixed and nulls are encoded with a sentinel, so (1, 23) differs from
    (12, 3), and null differs from every string.
    """
    string_cols = [as_column(col).cast("string") for col in cols]
    encoded_cols = [
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in string_cols
    ]
    return F.sha2(F.concat(*encoded_cols), 256)


def hash_bucket(num_buckets: Column | int, *cols: ColumnOrName) -> Column:
    """Return a uniformly distributed bucket in ``[0, num_buckets)``, stable across task retries."""
    return F.pmod(F.xxhash64(*cols), F.lit(num_buckets)).cast("int")


def key_bucket(key: str) -> dict[str, Column]:
    """Return the partition column name and expression for a table looked up by ``key``."""
    return dict.fromkeys(
        KEY_BUCKET_PARTITION_COLUMNS, hash_bucket(_NUM_KEY_BUCKETS, key)
    )
