"""Copy-on-write row replacement, whose cost scales with the affected rows instead of the table.

Rows are located using only their key columns, and only the files containing them are read in full.
Those files are rewritten with a broadcast anti join on the row locations, so unchanged rows are
never shuffled. All other files are left untouched.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.frames import union_all
from claimflow.operators.joins import lookup_join
from claimflow.session import run_concurrently
from claimflow.sources.scratch import materialize
from claimflow.sources.table import FILE, PLACE, ROW, Table, StagedWrite

# Files are rewritten in batches ("waves") that each broadcast at most this many row locations,
# unless a single file has more.
WAVE_PLACES = 4_000_000


class Patch:
    """The table rows to replace, identified by their ``locations`` (file and row index).

    A broadcast can't spill, and each of its rows takes over a hundred bytes in every executor, so
    locations are encoded as one bitmask per affected block of 64 rows.
    """

    def __init__(self, table: Table, locations: DataFrame):
        self._table = table
        self._masks = materialize(_to_bitmasks(locations), "places")
        self._counts = dict(
            self._masks.groupBy(FILE).agg(F.sum(F.bit_count("_mask"))).collect()
        )
        self._waves: list[list[str]] = []
        remaining_capacity = 0
        for file_name, count in sorted(self._counts.items()):
            if count > remaining_capacity:
                self._waves.append([])
                remaining_capacity = WAVE_PLACES
            self._waves[-1].append(file_name)
            remaining_capacity -= count

    @classmethod
    def of_keys(cls, table: Table, keys_df: DataFrame, existing: DataFrame) -> "Patch":
        """Create a patch of the ``Table.located`` rows that match ``keys_df`` on all its columns."""
        return cls(
            table, lookup_join(existing, keys_df.distinct(), keys_df.columns, "semi")
        )

    def rows(self) -> DataFrame:
        """Return the affected rows with their locations.

        All batches but the last are materialized, so that only one is broadcast at a time.
        """
        *earlier_dfs, last_df = [
            self._wave(names, "semi") for names in self._waves or [[]]
        ]
        return union_all([*(materialize(df, "patched") for df in earlier_dfs), last_df])

    def replace_with(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        notes: Mapping | None = None,
        changes: DataFrame | None = None,
        row_count: int = 0,
    ) -> None:
        """Delete the patch's rows, drop any ``partitions`` and insert ``df`` in a single commit.

        The patch must have no rows in those partitions. ``changes`` are recorded with the version.
        ``row_count`` is the number of rows in ``df``, if known, and is used to size the write tasks.
        """
        table = self._table
        tasks = [
            partial(table.write, table.laid_out(df, row_count)),
            self._copy_other_rows,
            lambda: None if changes is None else [table.stage_changes(changes)],
        ]
        added, rewrites, staged_changes = run_concurrently(table.spark, tasks)
        dropped_rows = sum(self._counts.values()) + sum(
            rewrite.row_count for rewrite in rewrites
        )
        table.commit(
            [added, *rewrites],
            partitions,
            self._counts,
            dropped_rows=None if partitions else dropped_rows,
            notes=notes,
            changes=staged_changes,
        )

    def _copy_other_rows(self) -> list[StagedWrite]:
        return [
            self._table.write(self._wave(names, "anti").drop(*PLACE))
            for names in self._waves
        ]

    def _wave(self, file_names: Sequence[str], how: str) -> DataFrame:
        """Read the affected (``semi``) or unaffected (``anti``) rows from a batch of files."""
        in_batch = F.col(FILE).between(
            min(file_names, default=""), max(file_names, default="")
        )
        masks = self._masks.where(in_batch).drop(FILE)
        is_patched = (_block() == F.col("_block")) & (
            _bit().bitwiseAND(F.col("_mask")) != 0
        )
        return self._table.located_in(file_names).join(
            F.broadcast(masks), is_patched, how
        )


def _to_bitmasks(locations: DataFrame) -> DataFrame:
    # Locations come from joins by key, which scatter each block across tasks, so repartition first.
    bits = locations.select(
        FILE, _block().alias("_block"), _bit().alias("_bit")
    ).repartition("_block")
    return bits.groupBy(FILE, "_block").agg(F.bit_or("_bit").alias("_mask"))


def _block() -> Column:
    return F.struct(F.xxhash64(FILE).alias(FILE), F.expr(f"{ROW} DIV 64").alias(ROW))


def _bit() -> Column:
    return F.expr(f"shiftleft(1L, int({ROW} % 64))")
