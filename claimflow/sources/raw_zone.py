"""Raw zone ingestion: one directory of as-delivered CSV files, with headers, per dataset."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from claimflow.functions.text import is_blank, parse_field, split_fields, unquote
from claimflow.schemas import DATASET_FIELDS, Schema
from claimflow.sources import files

# Only files with this extension are read; in-progress uploads use a different one.
SUFFIX = ".csv"


def read_records(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], schema: Schema
) -> DataFrame:
    """Read CSV files with headers, adding each file's arrival time as ``landed_ts``.

    Empty and space-only lines are skipped, and each file's first remaining line is its header.
    Fields map to the schema by position, regardless of the header. Missing fields are null and
    extra fields are dropped. Numbers are read as strings first, so a malformed value affects only
    its own field.

    Uses the text reader because Spark's CSV reader fails on lines with very many fields and drops
    lines that contain only tabs.
    """
    file_marker = F.expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0)"
    )
    landed_ts = _arrival_time(
        F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    )
    lines = (
        reader.text(paths, recursiveFileLookup=True)
        .where(~is_blank("value"))
        .select("value", landed_ts.alias("landed_ts"), file_marker.alias("opened_file"))
    )
    records_df = _drop_headers(lines).withColumn("fields", split_fields("value"))
    string_cols = [
        unquote(F.get("fields", index)).alias(name) for index, name in enumerate(schema)
    ]
    typed_cols = [
        parse_field(name, data_type).alias(name) for name, data_type in schema.items()
    ]
    return records_df.select(*string_cols, "landed_ts").select(*typed_cols, "landed_ts")


def validate_no_hidden_uploads(spark: SparkSession, directory: str) -> None:
    """Raise if an upload's name starts with ``_`` or ``.``, since Spark would silently skip it."""
    if hidden := files.list_matching_paths(spark, f"{directory}/[_.]*{SUFFIX}"):
        raise ValueError(
            f"rename these uploads, whose names hide them from Spark: {hidden}"
        )


def get_completed_uploads_glob(spark: SparkSession, directory: str) -> str:
    """Return the glob for a directory's completed uploads, after checking that none are hidden."""
    validate_no_hidden_uploads(spark, directory)
    return f"{directory}/*{SUFFIX}"


def has_completed_uploads(spark: SparkSession, raw_dir: str, dataset: str) -> bool:
    """Return whether a dataset has any completed uploads. Raise if its directory is missing."""
    dataset_dir = f"{raw_dir}/{dataset}"
    if not files.exists(spark, dataset_dir):
        raise FileNotFoundError(dataset_dir)
    return (
        files.count_matching(spark, get_completed_uploads_glob(spark, dataset_dir)) > 0
    )


def read_dataset(spark: SparkSession, raw_dir: str, dataset: str) -> DataFrame:
    """Read the raw ``claims``, ``members`` or ``providers`` dataset with its declared schema.

    Raises if the directory is missing. A directory without CSV files yields an empty DataFrame.
    """
    uploads_glob = get_completed_uploads_glob(spark, f"{raw_dir}/{dataset}")
    paths = [uploads_glob] if has_completed_uploads(spark, raw_dir, dataset) else []
    return read_records(spark.read, paths, DATASET_FIELDS[dataset])


def list_uploads(spark: SparkSession, raw_dir: str, dataset: str) -> DataFrame:
    """List the name (``upload``) and ``landed_ts`` of each completed upload for a dataset.

    All chunks of a restored file share the latest arrival time among them.
    """
    dataset_dir = f"{raw_dir}/{dataset}"
    paths = (
        [get_completed_uploads_glob(spark, dataset_dir)]
        if has_completed_uploads(spark, raw_dir, dataset)
        else []
    )
    files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    upload = F.regexp_extract("path", rf"([^/]*\{SUFFIX})(/[^/]*(?<!\{SUFFIX}))*\z", 1)
    source_file = F.regexp_replace(upload, r"\Alanded=.*~", "")
    landed_ts = F.max(_arrival_time(F.col("path"), F.col("modificationTime")))
    return files_df.select(
        upload.alias("upload"),
        landed_ts.over(Window.partitionBy(source_file)).alias("landed_ts"),
    ).distinct()


def restore_files(
    lines: DataFrame, raw_dir: str, dataset: str, lines_per_piece: int = 250_000
) -> None:
    """Restore a dataset's archived lines to files so a past delivery can be reprocessed.

    Large files are split into chunks that each repeat the header, so no single task processes a
    whole large file. Spark controls output file names, so each chunk is a directory named
    ``landed=<arrival time>~<chunk number>~<file name hash>``, ending in ``SUFFIX`` if the original
    file did.
    """
    extension = F.when(F.col("file_name").endswith(SUFFIX), SUFFIX).otherwise("")
    chunk_name = F.concat_ws(
        "~",
        F.translate(F.col("landed_ts").cast("string"), " :", "T_"),
        F.floor(F.col("line_no") / lines_per_piece),
        F.concat(F.sha1("file_name"), extension),
    )
    chunked_df = lines.where(F.col("dataset") == dataset).select(
        "file_name", chunk_name.alias("landed"), "line_no", "line"
    )
    repeated_headers_df = (
        chunked_df.where(~is_blank("line"))
        .groupBy("file_name", "landed")
        .agg(F.min(F.struct("line_no", "line")).alias("first"))
        .withColumn("header", F.min("first").over(Window.partitionBy("file_name")))
        .where("first.line_no > header.line_no")
        .select("landed", "header.*")
    )
    (
        chunked_df.drop("file_name")
        .unionByName(repeated_headers_df)
        .repartition("landed")
        .sortWithinPartitions("landed", "line_no")
        .drop("line_no")
        .write.partitionBy("landed")
        .text(f"{raw_dir}/{dataset}")
    )


def _drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file. ``opened_file`` is 0 outside a file's first split.

    A task reads a split's lines in order, but no built-in function can access the previous line
    without a shuffle or a second scan.
    """

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_markers = np.zeros(1, np.int64)
        for batch in batches:
            file_markers = np.append(file_markers[-1], batch["opened_file"].to_numpy())
            yield batch.filter(
                (file_markers[1:] == file_markers[:-1]) | (file_markers[1:] == 0)
            )

    return lines.mapInArrow(drop_headers, lines.schema)


def _arrival_time(path: Column, modified_ts: Column) -> Column:
    """Parse the arrival time from a restored file's path, falling back to the modification time."""
    ts_string = F.substring_index(F.substring_index(path, "/landed=", -1), "~", 1)
    parsed_ts = F.translate(ts_string, "T_", " :").try_cast("timestamp_ntz")
    return F.coalesce(
        F.when(path.contains("/landed="), parsed_ts), modified_ts.cast("timestamp_ntz")
    )
