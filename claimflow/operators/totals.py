"""Aggregates maintained incrementally from a source table's change feed, without a full scan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.merge import get_added_rows, get_replaced_rows
from claimflow.operators.patch import Patch
from claimflow.sources.scratch import short_lived
from claimflow.sources.table import Table


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate built from exact sums, so that a row's contribution can be retracted.

    ``contribute`` maps each source row to its ``keys`` and its additive integer or decimal measures.
    These include the ``row_count`` column, which is 1 for every row. ``finish`` adds the derived
    metrics, such as means, to the sums.
    """

    keys: Sequence[str]
    row_count: str
    contribute: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]

    def of(self, df: DataFrame) -> DataFrame:
        """Compute the aggregate of ``df`` from scratch."""
        return self._add_up(self.contribute(df))

    @short_lived()
    def follow(self, target: Table, source: Table) -> None:
        """Incrementally refresh the target aggregate to the source's current version.

        The source version is committed atomically with the target's rows, so each change is applied
        exactly once even if a run is interrupted. Empty groups are deleted, and only files with a
        changed group are rewritten. The aggregate is fully rebuilt if the source was overwritten
        rather than merged into, or if the target is missing a sum column. The target's partition
        columns must be a subset of the keys.
        """
        applied_version = target.version().notes.get("source_version")
        current_version = source.version().number
        if applied_version == current_version:
            return
        notes = {"source_version": current_version}
        changes = (
            source.changes(applied_version, current_version)
            if applied_version
            else None
        )
        if changes is None or not self._has_all_sums(target, get_added_rows(changes)):
            target.overwrite(self.of(source.read(version=current_version)), notes)
            return

        added = self.contribute(get_added_rows(changes))
        replaced = self.contribute(get_replaced_rows(changes))
        retractions = replaced.withColumns(
            {name: -F.col(name) for name in self._sums(added)}
        )
        deltas = added.unionByName(retractions)
        existing = target.located(target.partitions_of(deltas))
        patch = Patch.of_keys(target, deltas.select(*self.keys), existing)
        previous_sums = patch.rows().select(*deltas.columns)
        patch.replace_with(self._add_up(previous_sums.unionByName(deltas)), notes=notes)

    def _has_all_sums(self, target: Table, df: DataFrame) -> bool:
        return set(self.contribute(df).columns) <= set(target.read([]).columns)

    def _sums(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in self.keys]

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in self._sums(df)]
        return self.finish(
            df.groupBy(*self.keys).agg(*sums).where(F.col(self.row_count) != 0)
        )
