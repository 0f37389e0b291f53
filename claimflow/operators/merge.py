"""Idempotent upserts, appends and compaction for stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import timestamp_ntz_literal
from claimflow.functions.keys import hash_bucket
from claimflow.operators.frames import union_all
from claimflow.operators.latest import greatest_per_key, deduplicate_hot_keys
from claimflow.operators.patch import Patch
from claimflow.session import compute_task_count
from claimflow.sources.scratch import materialize_with_metrics, short_lived
from claimflow.sources.table import FILE, PLACE, Table

TARGET_FILE_BYTES = 128 * 2**20

# The maximum batch size, in rows, for which a merge broadcasts the batch's keys.
BROADCAST_KEYS = 250_000


@short_lived()
def merge(
    table: Table,
    batch: DataFrame,
    key: str,
    order: Sequence[str],
    keep: Sequence[str] = (),
) -> None:
    """Upsert a batch into a table with one row per key, creating the table if it doesn't exist.

    For each key, the existing or incoming row that ranks highest by ``order`` is retained, and ties
    go to the existing row. An update replaces all columns except ``keep``, which retain their
    originally inserted values. Keys must not be null, and nothing is deleted.

    The batch is joined only to the existing keys, order columns and row locations. Only files with
    a replaced row are rewritten, and upserted rows go to new files. Unchanged rows are never
    shuffled at full width, whatever the batch size. The shuffle join is on unique keys, so it has
    no skew. Join and write task counts scale with the table and batch, keeping task size bounded.
    """
    batch_size = batch.count()
    if not table.exists():
        incoming = _deduplicate_batch(batch, key, order, compute_task_count(batch_size))
        table.overwrite(table.laid_out(incoming, batch_size), rebalance=False)
        return

    existing_struct = F.struct(*dict.fromkeys([*order, *keep])).alias("_rival")
    existing = table.located().select(key, existing_struct, *PLACE)
    # Pre-filtering existing rows only helps if the batch keys are broadcast. A shuffled semi join
    # would save nothing, and each task would hold the keys in addition to both sides of the join.
    if batch_size <= BROADCAST_KEYS:
        existing = existing.join(F.broadcast(batch.select(key)), key, "semi")
        num_tasks = compute_task_count(2 * batch_size)
    else:
        num_tasks = compute_task_count(batch_size + table.row_count())
    incoming = _deduplicate_batch(batch, key, order, num_tasks)
    existing = _spread(existing, num_tasks, key)
    is_newer = F.struct(*order) > F.struct(*[f"_rival.{name}" for name in order])
    # The hint stops Spark from broadcasting the existing rows based on their compressed size.
    upserts = (
        incoming.join(existing.hint("merge"), key, "left")
        .where(F.isnull("_rival") | is_newer)
        .withColumns({name: F.coalesce(f"_rival.{name}", name) for name in keep})
    )
    apply_changes(
        table, upserts.select(F.struct(*batch.columns).alias("after"), *PLACE)
    )


@short_lived()
def apply_changes(
    table: Table, changes: DataFrame, notes: Mapping | None = None
) -> None:
    """Replace the row at each ``PLACE`` location with its ``after`` struct, in a single commit.

    A null location is an insert and a null struct is a delete. Nothing is written if there are no
    changes and no notes.
    """
    changes, metrics = materialize_with_metrics(
        changes, "changes", placed=F.count(FILE)
    )
    if not metrics["count"] and not notes:
        return
    matched = changes.where(F.isnotnull(FILE))
    patch, change_feed = Patch(table, matched), None
    added = get_added_rows(changes)
    if table.track_changes:
        replaced = patch.rows().select(F.struct(*added.columns).alias("before"), *PLACE)
        num_tasks = compute_task_count(2 * metrics["placed"])
        matched = _spread(matched, num_tasks, *PLACE)
        replaced = _spread(replaced, num_tasks, *PLACE)
        before_after = matched.join(replaced, list(PLACE), "left").select(
            "before", "after"
        )
        # Inserts bypass the join, where their null location would send them all to one task.
        change_feed = union_all(
            [before_after, changes.where(F.isnull(FILE)).select("after")]
        )
    patch.replace_with(
        added, notes=notes, changes=change_feed, row_count=metrics["count"]
    )


def get_added_rows(changes: DataFrame) -> DataFrame:
    """Return the after images of the inserts and updates in a change feed."""
    return changes.where("after IS NOT NULL").select("after.*")


def get_replaced_rows(changes: DataFrame) -> DataFrame:
    """Return the before images of the updates and deletes in a change feed."""
    return changes.where("before IS NOT NULL").select("before.*")


def append_new(
    table: Table, df: DataFrame, keys: Sequence[str], load_time_col: str
) -> None:
    """Append rows that aren't in the table yet, deduplicating on ``keys`` and ``load_time_col``.

    None of these columns may be null. Duplicates share a partition and a load, so only the batch's
    partitions and time range are scanned. If the batch is newer than all previous ones, Parquet
    statistics let the scan skip every existing row.
    """
    dedup_keys = [*keys, load_time_col]
    new_rows = greatest_per_key(df, dedup_keys, [load_time_col])
    if table.exists():
        partitions, min_ts, max_ts = df.agg(
            F.collect_set(table.partition_name()),
            F.min(load_time_col),
            F.max(load_time_col),
        ).first()
        if not partitions:
            return
        in_range = F.col(load_time_col).between(
            timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
        )
        existing = table.read(partitions).where(in_range).select(*dedup_keys)
        new_rows = new_rows.join(existing, dedup_keys, "anti").select(*df.columns)
    table.append(new_rows)


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact partitions with at least twice their target file count, leaving rows unchanged."""
    file_counts = _file_counts(table, target_file_bytes)
    target_counts = {
        name: target for name, current, target in file_counts if current >= 2 * target
    }
    if target_counts:
        staged = table.write(_repartition_into_files(table, target_counts))
        table.commit([staged], target_counts, dropped_rows=staged.row_count, changes=[])


def _deduplicate_batch(
    batch: DataFrame, key: str, order: Sequence[str], num_tasks: int
) -> DataFrame:
    """Keep the top row per key, with parallelism set by ``num_tasks`` instead of input file size."""
    if num_tasks > 1:
        # Spark doesn't deduplicate before an explicit shuffle, so a hot key would overload its task.
        batch = deduplicate_hot_keys(batch, key, order, 1 / num_tasks)
    return greatest_per_key(_spread(batch, num_tasks, key), [key], order)


def _spread(df: DataFrame, num_tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into at least ``num_tasks`` partitions, unless one task is enough."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_tasks, parallelism), *keys) if num_tasks > 1 else df


def _file_counts(table: Table, target_file_bytes: int) -> list[tuple[str, int, int]]:
    """Return each partition's name, current file count and target file count."""
    target_count = F.ceil(F.sum("length") / target_file_bytes)
    return (
        table.data_files()
        .groupBy(table.partition_name())
        .agg(F.count("*"), target_count)
        .collect()
    )


def _repartition_into_files(
    table: Table, target_counts: Mapping[str, int]
) -> DataFrame:
    """Read the given table partitions and repartition each evenly into its target file count."""
    df = table.read(target_counts)
    count_map = F.create_map(
        *[F.lit(value) for entry in target_counts.items() for value in entry]
    )
    bucket = hash_bucket(count_map[table.partition_name()], *df.columns)
    return df.repartition(sum(target_counts.values()), *table.partition_by, bucket)
