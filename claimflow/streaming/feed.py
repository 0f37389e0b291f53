"""Streaming file source over a landing directory."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from claimflow.schemas import Schema, to_ddl
from claimflow.sources import files, raw_zone
from claimflow.sources.inputs import input_path, read_input
from claimflow.sources.scratch import create_scratch_dir, short_lived
from claimflow.sources.table import Table

# Target number of micro-batches for a backfill.
BACKFILL_BATCHES = 3


@dataclass(frozen=True)
class Feed:
    """A source directory (``inbox``) and the ``checkpoint`` tracking one job's processed files.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs indefinitely. Without one, it
    stops after processing the available files, which suits scheduled runs. Only files matching the
    ``names`` glob are read.

    The inbox is listed on every trigger. To keep the listing small, set ``archive`` to a directory
    outside the inbox on the same file system: files are moved there some time after their batch
    commits. With archiving enabled, no other job may read the same inbox.
    """

    spark: SparkSession
    inbox: str
    checkpoint: str
    files_per_batch: int = 10_000
    interval: str | None = None
    archive: str | None = None
    names: str = "*"

    def read(self, schema: Schema) -> DataFrame:
        """Stream new Parquet files with the given schema.

        Partition columns come from ``column=value`` directories if the inbox has any at job start.
        """
        is_partitioned = files.count_matching(self.spark, f"{self.inbox}/*=*/*") > 0
        reader = self._reader().schema(to_ddl(schema))
        return reader.parquet(
            self.inbox, recursiveFileLookup=not is_partitioned
        ).select(*schema)

    def read_csv(self, schema: Schema) -> DataFrame:
        """Stream new CSV files using the raw zone's parsing rules."""
        uploads_glob = raw_zone.get_completed_uploads_glob(self.spark, self.inbox)
        return raw_zone.read_records(self._reader(), uploads_glob, schema)

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, passing each micro-batch to ``write_batch``.

        ``write_batch`` must be idempotent, as the last batch may be replayed after a failure.
        """

        @short_lived()
        def process_batch(batch_df: DataFrame, _: int) -> None:
            write_batch(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def _reader(self) -> DataStreamReader:
        archive_options = {"cleanSource": "archive", "sourceArchiveDir": self.archive}
        return self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            pathGlobFilter=self.names,
            # By default, Spark ignores files over a week older than the newest one it has seen.
            maxFileAge="36500d",
            **(archive_options if self.archive else {}),
        )


def append_once(table: Table, df: DataFrame) -> None:
    """Append ``df`` idempotently, once per micro-batch. Call only from a feed's batch writer."""
    get_property = df.sparkSession.sparkContext.getLocalProperty
    batch_key = [
        get_property("sql.streaming.queryId"),
        get_property("streaming.sql.batchId"),
    ]
    if None in batch_key:
        raise RuntimeError("this thread is not storing a batch of a stream")
    if table.version().notes.get("last_batch") != batch_key:
        table.append(df, {"last_batch": batch_key})


def create_backfill_feed(spark: SparkSession, inbox: str, file_count: int) -> Feed:
    """Create a feed with a new checkpoint that reads the ``inbox`` backlog in a few batches."""
    files_per_batch = max(1, math.ceil(file_count / BACKFILL_BATCHES))
    return Feed(spark, inbox, create_scratch_dir(spark, "checkpoint"), files_per_batch)


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[[Feed], StreamingQuery],
) -> None:
    """Backfill a streaming job from all rows of an input table.

    The job processes the first file and stops, then resumes from its checkpoint to process the
    rest in a few batches. This surfaces write or recovery failures before the bulk of the table is
    read.
    """
    inbox = _prepare_stream_source_dir(spark, data_dir, table_name)
    files_df = spark.read.format("binaryFile").load(inbox, recursiveFileLookup=True)
    first_file, count = files_df.agg(
        F.min(F.substring_index("path", "/", -1)), F.count("*")
    ).first()
    feed = create_backfill_feed(spark, inbox, count)
    for pattern in (files.escape_glob(first_file), "*"):
        job(replace(feed, names=pattern)).awaitTermination()


def _prepare_stream_source_dir(
    spark: SparkSession, data_dir: str, table_name: str
) -> str:
    """Return a directory to stream a table from, using its own path if that is a plain directory.

    Single files and versioned warehouse tables can't be streamed, so they are copied to a scratch
    directory.
    """
    path = input_path(data_dir, table_name)
    if files.count_matching(spark, f"{path}/[^_.]*"):
        return path
    df = read_input(spark, data_dir, table_name)
    inbox = f"{create_scratch_dir(spark, 'replay')}/inbox"
    rows_per_file = math.ceil(df.count() / BACKFILL_BATCHES)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(inbox)
    return inbox
