"""Versioned Parquet tables that can be updated safely during concurrent reads.

Spark can't overwrite a Parquet directory from a plan that reads it, and a failed write leaves the
directory corrupt. Each write therefore goes to a new subdirectory, and is then committed by a small
JSON manifest listing the directories, or individual files, that make up the table::

    fct_claims/write=1-9f2c/year=2025/month=9/part-....parquet
    fct_claims/write=2-07ab/year=2025/month=10/part-....parquet
    fct_claims/_versions/0000000002.json

Files are never modified in place or deleted. Concurrent writers are not supported.
"""

import posixpath
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import cached_property, reduce
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.session import compute_task_count
from claimflow.sources import files
from claimflow.sources.parquet import write_observed

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Row location columns: the file path relative to the table, and the row index within that file.
FILE, ROW = PLACE = ("_file", "_row")


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot. Version 0 means the table doesn't exist yet."""

    number: int = 0
    schema: dict | None = None
    # Write directory -> partition directory -> whether it is still live, or the names of its live
    # files if only some of them are.
    writes: dict[str, dict[str, bool | list[str]]] = field(default_factory=dict)
    # Directories holding this version's change data; None if changes weren't recorded.
    changes: Sequence[str] | None = None
    # Job metadata committed along with the data, such as the last load applied.
    notes: dict = field(default_factory=dict)
    # The row count, and the maximum timestamp written to the table's ``clock`` column. Both are
    # collected during writes; None means unknown.
    row_count: int | None = None
    latest: str | None = None


class StagedWrite(NamedTuple):
    """A data directory that has been written but not yet committed."""

    name: str
    schema: StructType
    row_count: int
    latest: datetime | None


@dataclass(frozen=True)
class Table:
    """A versioned table. Partition columns must hold low-cardinality numbers or simple strings.

    With ``track_changes``, each merge also records change data for incremental mart updates.
    ``clock`` names a timestamp column whose high-water mark is stored with each version.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    track_changes: bool = False
    clock: str | None = None

    def version(self, number: int | None = None) -> Version:
        """Return the given version's metadata, defaulting to the current version."""
        return Version(
            **self._log.read(self._log.last_number() if number is None else number)
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._log.last_number() > 0

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later writes."""
        snapshot = self.version(version)
        return self._scan(snapshot, self._paths(snapshot, partitions))

    def located(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given partitions with the row location columns (``PLACE``)."""
        snapshot = self.version()
        return self._scan(snapshot, self._paths(snapshot, partitions), with_places=True)

    def located_in(self, file_names: Collection[str]) -> DataFrame:
        """Read the given files with the row location columns (``PLACE``)."""
        paths = [f"{self.path}/{name}" for name in file_names]
        return self._scan(self.version(), paths, with_places=True)

    def row_count(self) -> int:
        """Return the row count from metadata, scanning the table only if it is unknown."""
        recorded_count = self.version().row_count
        return self.read().count() if recorded_count is None else recorded_count

    def changes(self, after_version: int, end_version: int) -> DataFrame | None:
        """Return the row changes between two versions as ``before`` and ``after`` structs.

        ``before`` is null for inserts and ``after`` is null for deletes. Returns None if any
        version in the range didn't record its changes.
        """
        snapshots = [
            self.version(number) for number in range(after_version + 1, end_version + 1)
        ]
        if any(snapshot.changes is None for snapshot in snapshots):
            return None
        schema = StructType.fromJson(self.version(end_version).schema)
        reader = self.spark.read.schema(
            StructType().add("before", schema).add("after", schema)
        )
        change_dirs = [name for snapshot in snapshots for name in snapshot.changes]
        return reader.parquet(*[f"{self.path}/{name}" for name in change_dirs])

    def data_files(self) -> DataFrame:
        """Return one row per data file, with its partition columns and ``length`` in bytes."""
        paths = self._paths(self.version(), None)
        empty_df = self.read([])
        if not paths:
            return empty_df.select(
                *self.partition_by, F.lit(0).cast("bigint").alias("length")
            )
        files_df = (
            self.spark.read.format("binaryFile")
            .option("basePath", self.path)
            .load(paths)
        )
        typed_cols = [
            F.col(name).cast(empty_df.schema[name].dataType)
            for name in self.partition_by
        ]
        return files_df.select(*typed_cols, "length")

    def unused_paths(self) -> list[str]:
        """List paths that the current version doesn't reference, for use by a retention policy.

        The retention period must cover the longest query, write and downstream mart lag.
        """
        snapshot = self.version()

        def list_names(pattern: str) -> list[str]:
            paths = files.list_matching_paths(self.spark, f"{self.path}/{pattern}")
            return [path.rpartition("/")[2] for path in paths]

        dirs = [
            *list_names("write=*"),
            *(f"_changes/{name}" for name in list_names("_changes/*")),
        ]
        unused = set(dirs) - {*snapshot.writes, *(snapshot.changes or ())}
        for write_dir, parts in snapshot.writes.items():
            unused |= {
                f"{write_dir}/{part}" for part, live in parts.items() if not live
            }
            for part, live in parts.items():
                if isinstance(live, list):
                    dropped = set(
                        list_names(_join_path(write_dir, part, "*.parquet"))
                    ) - set(live)
                    unused |= {_join_path(write_dir, part, name) for name in dropped}
        return sorted(f"{self.path}/{relative_path}" for relative_path in unused)

    def partition_name(self) -> Column:
        """Build an expression for each row's partition name, e.g. ``year=2025/month=9``."""
        segments = [
            F.expr(f"'{name}=' || ifnull(string({name}), '{NULL_PARTITION}')")
            for name in self.partition_by
        ]
        return F.concat_ws("/", *segments)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names of the rows in ``df``."""
        return {
            name for (name,) in df.select(self.partition_name()).distinct().collect()
        }

    def laid_out(self, df: DataFrame, row_count: int = 0) -> DataFrame:
        """Repartition for writing, so small partitions produce one file and large ones many.

        Each task sorts everything it writes. Pass ``row_count``, or a bound on it, to
        range-partition large inputs evenly regardless of partition skew.
        """
        if not self.partition_by:
            return df
        if (task_count := compute_task_count(row_count)) > 1:
            row_hash = F.xxhash64(*[f"`{name}`" for name in df.columns])
            return df.repartitionByRange(task_count, *self.partition_by, row_hash)
        return df.hint("rebalance", *self.partition_by)

    def stage_changes(self, changes: DataFrame) -> str:
        """Write change data before it is applied, and return its path relative to the table."""
        change_dir = f"_changes/{uuid4().hex}"
        changes.write.parquet(f"{self.path}/{change_dir}")
        return change_dir

    def overwrite(
        self, df: DataFrame, notes: Mapping | None = None, *, rebalance: bool = True
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        return self.replace(df, None, notes, rebalance=rebalance)

    def append(self, df: DataFrame, notes: Mapping | None = None) -> int:
        """Append ``df`` and return its row count. New columns are added; no files are rewritten."""
        return self.replace(df, (), notes)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None,
        notes: Mapping | None = None,
        *,
        changes: Sequence[str] | None = None,
        rebalance: bool = True,
    ) -> int:
        """Atomically drop ``partitions`` (None for all) and add ``df``; return its row count.

        ``changes`` lists the staged change data for this operation. ``rebalance`` repartitions the
        rows first. That costs a shuffle, so disable it if they are already partitioned for writing,
        or evenly distributed over just two partitions.
        """
        staged = self.write(self.laid_out(df) if rebalance else df)
        self.commit([staged], partitions, notes=notes, changes=changes)
        return staged.row_count

    def write(self, df: DataFrame) -> StagedWrite:
        """Stage ``df`` for a later ``commit``, without repartitioning it."""
        write_dir = f"write={self._log.last_number() + 1}-{uuid4().hex[:8]}"
        metrics = {"latest": F.max(self.clock)} if self.clock else {}
        observed = write_observed(
            df, f"{self.path}/{write_dir}", self.partition_by, **metrics
        )
        return StagedWrite(
            write_dir, df.schema, observed["count"], observed.get("latest")
        )

    def commit(
        self,
        staged: Sequence[StagedWrite],
        partitions: Collection[str] | None = (),
        file_names: Collection[str] = (),
        *,
        dropped_rows: int | None = None,
        notes: Mapping | None = None,
        changes: Sequence[str] | None = None,
    ) -> None:
        """Atomically add staged writes and drop ``partitions`` (None for all) and ``file_names``.

        Pass ``dropped_rows``, if known, so the table's row count can be maintained in metadata.
        """
        current = self.version()
        base = (
            Version(row_count=0)
            if partitions is None or not current.number
            else current
        )
        writes = self._without(base, partitions or (), file_names)
        writes |= {
            new.name: dict.fromkeys(self._partitions_in(new.name), True)
            for new in staged
        }

        dropped_rows = dropped_rows if partitions or file_names else 0
        row_count = None
        if base.row_count is not None and dropped_rows is not None:
            row_count = (
                base.row_count - dropped_rows + sum(new.row_count for new in staged)
            )
        timestamps = [
            base.latest,
            *(new.latest and new.latest.isoformat() for new in staged),
        ]
        version = Version(
            current.number + 1,
            reduce(_merge_schemas, [new.schema for new in staged], base.schema),
            {
                write_dir: parts
                for write_dir, parts in writes.items()
                if any(parts.values())
            },
            changes,
            {**base.notes, **(notes or {})},
            row_count,
            max(filter(None, timestamps), default=None),
        )
        self._log.write(version.number, asdict(version))

    @cached_property
    def _log(self) -> files.RecordLog:
        return files.RecordLog(self.spark, f"{self.path}/_versions")

    def _partitions_in(self, write_dir: str) -> list[str]:
        pattern = "/".join(
            [self.path, write_dir, *(f"{name}=*" for name in self.partition_by)]
        )
        paths = files.list_matching_paths(self.spark, pattern)
        return [path.rpartition(write_dir)[2].lstrip("/") for path in paths]

    def _without(
        self,
        snapshot: Version,
        partitions: Collection[str],
        file_names: Collection[str],
    ) -> dict[str, dict[str, bool | list[str]]]:
        """Return a snapshot's writes, excluding the given partitions and files."""
        writes = {
            write_dir: {
                part: part not in partitions and live for part, live in parts.items()
            }
            for write_dir, parts in snapshot.writes.items()
        }
        for directory, names in groupby(sorted(file_names), posixpath.dirname):
            write_dir, _, part = directory.partition("/")
            live = writes[write_dir][part]
            if live is True:
                paths = files.list_matching_paths(
                    self.spark, f"{self.path}/{directory}/*.parquet"
                )
                live = map(posixpath.basename, paths)
            remaining_files = set(live or ()) - set(map(posixpath.basename, names))
            writes[write_dir][part] = sorted(remaining_files) or False
        return writes

    def _paths(
        self, snapshot: Version, partitions: Collection[str] | None
    ) -> list[str]:
        """Return the minimal list of directories and files covering exactly these partitions."""
        paths = []
        for write_dir, parts in snapshot.writes.items():
            selected = {
                part: parts[part]
                for part in parts
                if partitions is None or part in partitions
            }
            if selected == dict.fromkeys(parts, True):
                selected = {"": True}
            for part, live in selected.items():
                names = [""] if live is True else live or []
                paths += [
                    _join_path(self.path, write_dir, part, name) for name in names
                ]
        return paths

    def _scan(
        self, snapshot: Version, paths: list[str], with_places: bool = False
    ) -> DataFrame:
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(snapshot.schema)
        columns = [f"`{name}`" for name in schema.names]
        if with_places:
            file_expr = f"substring_index(_metadata.file_path, '/', -{len(self.partition_by) + 2})"
            columns += [f"{file_expr} AS {FILE}", f"_metadata.row_index AS {ROW}"]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*columns)


def _join_path(*parts: str) -> str:
    return "/".join(filter(None, parts))


def _merge_schemas(stored: dict | None, incoming: StructType) -> dict:
    """Append new columns to the stored schema. Raise if an existing column changes type."""
    schema = StructType.fromJson(stored) if stored else StructType()
    for column in incoming:
        if column.name not in schema.names:
            schema.add(column.name, column.dataType)
        elif (
            schema[column.name].dataType.simpleString()
            != column.dataType.simpleString()
        ):
            raise ValueError(
                f"column {column.name} is stored as {schema[column.name].dataType}"
            )
    return schema.jsonValue()
