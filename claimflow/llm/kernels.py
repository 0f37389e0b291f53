"""Run Python, NumPy and Arrow kernels over a column in size-bounded chunks."""

import gc
import pickle
from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Maps an input array to output columns of the same length: Arrow arrays, NumPy arrays or lists.
Kernel = Callable[[pa.Array], Sequence]

MAX_SLICE_BYTES = 1 << 20


def sanitise_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD.

    All operators read text columns this way.
    """
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def append_columns(
    df: DataFrame,
    source: Column,
    kernel: Kernel,
    schema_ddl: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Append the ``schema_ddl`` columns that a kernel computes from ``source``, without a shuffle.

    Columns with the same names are replaced. Other columns pass through and never reach Python.
    """
    temp_col = temp_column_name()
    # Wrap the UDF in a generator so the optimiser can't inline it into each filter and projection.
    result_col = F.explode(
        F.array(kernel_column(df, source, kernel, schema_ddl, max_bytes))
    )
    result_df = df.withColumn(temp_col, result_col).drop(
        *StructType.fromDDL(schema_ddl).names
    )
    return result_df.select("*", f"{temp_col}.*").drop(temp_col)


def kernel_column(
    df: DataFrame,
    source: Column,
    kernel: Kernel,
    schema_ddl: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Return a struct column of the ``schema_ddl`` fields that a kernel computes from ``source``.

    The kernel receives at most ``max_bytes`` per call, or a single value if that is larger. It is
    broadcast, so its size must be bounded, and its caches persist across tasks.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))
    broadcast_kernel = df.sparkSession.sparkContext.broadcast(_PickleWithCode(kernel))

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A reused worker may still hold earlier jobs' kernels, whose caches form reference cycles.
        gc.collect()
        for batch in batches:
            for chunk in slice_by_bytes(batch, max_bytes):
                columns = zip(broadcast_kernel.value(chunk), arrow_fields, strict=True)
                arrays = [_as_array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(run_kernel, schema)(source)


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    if len(values) <= 1 or values.nbytes <= max_bytes:
        yield values
    else:
        mid = len(values) // 2
        yield from slice_by_bytes(values[:mid], max_bytes)
        yield from slice_by_bytes(values[mid:], max_bytes)


class WordCache(dict):
    """Cache for a per-word function. Skips words longer than ``longest`` and clears when full."""

    def __init__(self, function: Callable, capacity: int = 300_000, longest: int = 64):
        super().__init__()
        self.function = function
        self.capacity = capacity
        self.longest = longest

    def __missing__(self, word):
        result = self.function(word)
        if len(self) >= self.capacity:
            self.clear()
        if len(word) <= self.longest:
            self[word] = result
        return result


class _PickleWithCode:
    """Wrapper that uses cloudpickle so its value unpickles where its classes are not installed."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _as_array(values, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
