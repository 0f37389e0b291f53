"""SCD Type 2 history: one row per key and period in which its tracked columns didn't change."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import timestamp_ntz_literal
from claimflow.functions.keys import surrogate_key
from claimflow.operators.joins import lookup_join
from claimflow.operators.latest import filter_loaded_between, deduplicate_per_load
from claimflow.operators.patch import Patch
from claimflow.sources.table import Table

# SCD2 metadata columns, using the dbt snapshot names that downstream reports expect.
VERSION_ID = "dbt_scd_id"
UPDATED_AT = "dbt_updated_at"
VALID_FROM = "dbt_valid_from"
VALID_TO = "dbt_valid_to"

# Closed versions have their own partition, so that a new load neither reads nor rewrites them.
HISTORY_PARTITION_COLUMNS = ("is_current",)
_OPEN_PARTITION = "is_current=Y"
_CLOSED_PARTITION = "is_current=N"


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the history table at ``path``."""
    return Table(spark, path, HISTORY_PARTITION_COLUMNS)


def last_load(table: Table) -> datetime | None:
    """Return the timestamp of the last load applied to a table, even if it changed nothing."""
    last_load_iso = table.version().notes.get("last_load")
    return datetime.fromisoformat(last_load_iso) if last_load_iso else None


def get_new_loads(table: Table, loads: DataFrame) -> tuple[DataFrame, dict]:
    """Return the loads newer than the last applied load, and any metadata to commit with them."""
    if last_applied_ts := last_load(table):
        loads = loads.where(
            F.col("ingestion_ts") > timestamp_ntz_literal(last_applied_ts)
        )
    (latest_ts,) = loads.agg(F.max("ingestion_ts")).first()
    return loads, {"last_load": latest_ts.isoformat()} if latest_ts else {}


@dataclass(frozen=True)
class Scd2History:
    """An SCD2 definition: a business ``key`` and ``tracked`` columns whose changes open a version.

    Loads are identified by ``ingestion_ts``. Null keys are ignored, and duplicate keys within a
    load resolve to the row that sorts highest. A version keeps the values of the row that opened
    it, and stays open if its key is absent from later loads.
    """

    key: str
    tracked: Sequence[str]

    def versions(self, loads: DataFrame) -> DataFrame:
        """Build the SCD2 versions for any number of loads in a single pass.

        Rows are deduplicated before the window, so each key has at most one row per load.
        """
        key_window = Window.partitionBy(self.key).orderBy("ingestion_ts")
        tracked_values = F.struct(*self.tracked)
        changed_rows = (
            deduplicate_per_load(loads, self.key)
            .withColumn(
                "_unchanged",
                tracked_values.eqNullSafe(F.lag(tracked_values).over(key_window)),
            )
            .where("NOT _unchanged")
            .drop("_unchanged")
        )
        metadata_columns = {
            VERSION_ID: surrogate_key(self.key, "ingestion_ts"),
            UPDATED_AT: F.col("ingestion_ts"),
            VALID_FROM: F.col("ingestion_ts"),
            VALID_TO: F.lead("ingestion_ts").over(key_window),
        }
        is_current = F.when(F.col(VALID_TO).isNull(), "Y").otherwise("N")
        return changed_rows.withColumns(metadata_columns).withColumn(
            "is_current", is_current
        )

    def advance(self, table: Table, loads: DataFrame) -> None:
        """Apply the loads newer than the last applied load, creating the table if absent."""
        loads, commit_metadata = get_new_loads(table, loads)
        if not table.exists():
            table.overwrite(self.versions(loads), commit_metadata, rebalance=False)
        elif commit_metadata:
            # An open version retains its source row, so earlier loads need not be reprocessed.
            open_versions = table.read([_OPEN_PARTITION]).select(*loads.columns)
            table.replace(
                self.versions(open_versions.unionByName(loads)),
                [_OPEN_PARTITION],
                commit_metadata,
                rebalance=False,
            )

    def restate(
        self, table: Table, late_rows: DataFrame, received_rows: DataFrame
    ) -> None:
        """Rebuild the versions of the keys in ``late_rows``, which may predate applied loads.

        A late-arriving row can split or remove a version, so ``received_rows`` must hold the rows
        received so far, including the late ones. Stored versions substitute for loads that predate
        the retained rows. Only files with a potentially affected version are rewritten. Late rows
        are usually additional files of the latest load, which affect no closed versions and need
        no earlier loads.
        """
        earliest_ts, latest_ts = late_rows.agg(
            F.min("ingestion_ts"), F.max("ingestion_ts")
        ).first()
        if not latest_ts:
            return
        affected_keys = late_rows.select(self.key).distinct()
        may_be_affected = F.isnull(VALID_TO) | (
            F.col(VALID_TO) >= timestamp_ntz_literal(earliest_ts)
        )
        patch = Patch.of_keys(
            table, affected_keys, table.located().where(may_be_affected)
        )
        # Each key's earliest affected version substitutes for all of its earlier loads.
        replay_rows = lookup_join(
            filter_loaded_between(received_rows, start=earliest_ts),
            affected_keys,
            [self.key],
            "semi",
        )
        rebuilt_versions = self.versions(
            replay_rows.unionByName(patch.rows().select(*received_rows.columns))
        )
        commit_metadata = {
            "last_load": max(latest_ts, last_load(table) or latest_ts).isoformat()
        }
        patch.replace_with(rebuilt_versions, notes=commit_metadata)
