"""Store a benchmark of any size as blocks that tasks build, write and read one at a time."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from claimflow.llm.decontamination.matcher import Block, search_shard
from claimflow.llm.kernels import MAX_SLICE_BYTES, slice_by_bytes, sanitise_text
from claimflow.sources import files
from claimflow.sources.scratch import create_scratch_dir

_LOCAL_FILE_SCHEME = "file:"


class StoredMatcher(NamedTuple):
    """Kernel that runs ``search_shard`` against blocks stored in Parquet, one block per row."""

    paths: list[str]

    def __call__(self, texts: pa.Array) -> list:
        vocabularies = (
            words.cast(pa.large_string()) for (words,) in self._rows(["vocabulary"])
        )
        return search_shard(texts, vocabularies, self.blocks())

    def blocks(self) -> Iterator[Block]:
        """Yield the stored blocks one at a time."""
        for item_ids, vocabulary, *numeric_cols in self._rows(Block._fields):
            arrays = [column.to_numpy() for column in numeric_cols]
            yield Block(
                item_ids.to_pylist(), vocabulary.cast(pa.large_string()), *arrays
            )

    def _rows(self, columns: Sequence[str]) -> Iterator[list[pa.Array]]:
        for path in self.paths:
            with pq.ParquetFile(
                _local_path(path), coerce_int96_timestamp_unit="us"
            ) as reader:
                for row in reader.iter_batches(
                    1, columns=list(columns), use_threads=False
                ):
                    yield [row[name].flatten() for name in columns]


def store_benchmark(
    benchmark: DataFrame, window: int, block_chars: int
) -> StoredMatcher:
    """Write the benchmark to the shared scratch directory as blocks and return a matcher for them.

    Each block holds at most ``block_chars`` characters plus one item. Only the benchmark size and
    the file paths are collected to the driver. Tasks read a mounted directory in place; for any
    other storage, Spark downloads the files to each node's local disk.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = benchmark.sparkSession
    items_df = benchmark.select("item_id", sanitise_text("text")).toDF(
        "item_id", "text"
    )
    dtypes = {"item_ids": items_df.schema[0].dataType, "vocabulary": StringType()}
    fields = [
        StructField(name, ArrayType(dtypes.get(name, LongType())))
        for name in Block._fields
    ]
    arrow_schema = to_arrow_schema(StructType(fields))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item_ids, texts in _iter_blocks(batches, block_chars):
            typed_fields = zip(
                Block.of(item_ids, texts, window), arrow_schema.types, strict=True
            )
            columns = [
                pa.array(values, list_type.value_type)
                for values, list_type in typed_fields
            ]
            row = [
                pa.ListArray.from_arrays([0, len(column)], column) for column in columns
            ]
            yield pa.record_batch(row, schema=arrow_schema)

    total_chars = items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    blocks_df = items_df.repartition(total_chars // block_chars + 1).mapInArrow(
        build_blocks, StructType(fields)
    )
    output_dir = f"{create_scratch_dir(spark, 'benchmark')}/blocks"
    blocks_df.write.parquet(output_dir, compression="snappy")
    paths = files.list_matching_paths(
        spark, f"{files.escape_glob(output_dir)}/*.parquet"
    )
    for path in paths:
        if not path.startswith(_LOCAL_FILE_SCHEME):
            spark.sparkContext.addFile(path)
    return StoredMatcher(paths)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_chars: int
) -> Iterator[tuple[list, list]]:
    item_ids, texts, n_chars = [], [], 0
    for chunk in (
        chunk for batch in batches for chunk in slice_by_bytes(batch, MAX_SLICE_BYTES)
    ):
        for item in chunk.to_pylist():
            item_ids.append(item["item_id"])
            texts.append(item["text"])
            n_chars += len(item["text"]) + 1
            if n_chars >= block_chars:
                yield item_ids, texts
                item_ids, texts, n_chars = [], [], 0
    if texts:
        yield item_ids, texts


def _local_path(path: str) -> str:
    if path.startswith(_LOCAL_FILE_SCHEME):
        return path.removeprefix(_LOCAL_FILE_SCHEME)
    return SparkFiles.get(path.rpartition("/")[2])
