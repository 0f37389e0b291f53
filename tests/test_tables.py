"""Tests for stored tables: atomic writes, merges, appends, compaction, and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimflow.functions.claims import CLAIM_MONTH_PARTITION_COLUMNS, claim_month
from claimflow.operators.latest import greatest_per_key
from claimflow.operators.merge import append_new, compact, merge
from claimflow.operators.patch import Patch
from claimflow.sources.files import RecordLog, remove_temporary_folder
from claimflow.sources.parquet import write_observed
from claimflow.sources.scratch import (
    release_materialized,
    materialize,
    shared_folder,
    short_lived,
)
from claimflow.sources.table import Table
from tests.compare import get_executed_plan
from tests.rows import (
    claim,
    get_file_mtimes,
    frame,
    input_frame,
    largest_file_share,
    values,
)

INITIAL_ROWS = [("a", 1, 1), ("b", 1, 2), ("c", 1, None)]


@pytest.fixture
def rows(spark):
    return lambda *records: frame(spark, "id string, load int, month int", records)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"), ["month"], track_changes=True)
    table.overwrite(rows(*INITIAL_ROWS))
    return table


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_failed_write_preserves_existing_rows(table):
    with pytest.raises(PySparkException, match="disk on fire"):
        table.overwrite(
            table.read().withColumn("load", F.raise_error("disk on fire").cast("int"))
        )
    assert values(table.read()) == INITIAL_ROWS


def test_retried_task_writes_and_counts_rows_exactly_once(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = Table(spark, str(tmp_path))
    ids_df = spark.range(50_000, numPartitions=2)
    assert (
        table.overwrite(ids_df.mapInArrow(fail_on_first_attempt, "id bigint")) == 50_000
    )
    assert table.read().selectExpr("count(*)", "count(DISTINCT id)").first() == (
        50_000,
        50_000,
    )


def test_overwriting_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.overwrite(table.read().where("id = 'a'"))
    assert values(table.read(), "id") == ["a"]
    assert values(snapshot_df) == values(table.read(version=1)) == INITIAL_ROWS


def test_append_allows_new_column_but_rejects_type_change(table, rows):
    table.append(rows(("d", 1, 1)).withColumn("channel", F.lit("paper")))
    assert values(table.read(), "channel") == ["paper", None, None, None]
    with pytest.raises(ValueError, match="load"):
        table.append(rows(("e", 1, 1)).withColumn("load", F.lit("one")))


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    log = RecordLog(spark, str(tmp_path))
    log.write(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        log.write(1, {"by": "second"})
    assert log.read(log.last_number()) == {"by": "first"}


def test_long_lived_table_sees_external_commits_without_listing_versions(
    table, monkeypatch
):
    for _ in range(2):
        Table(table.spark, table.path, ["month"]).overwrite(table.read())
    monkeypatch.delattr("claimflow.sources.files.count_matching")
    assert table.version().number == 3


def test_merge_rewrites_only_changed_partitions(table, rows):
    untouched_files = table.read(["month=2"]).inputFiles()
    mtimes = get_file_mtimes(table.path)
    merge(table, rows(("a", 2, 3), ("d", 1, 3)), "id", ["load"])
    assert values(table.read()) == [
        ("a", 2, 3),
        ("b", 1, 2),
        ("c", 1, None),
        ("d", 1, 3),
    ]
    assert table.read(["month=2"]).inputFiles() == untouched_files
    assert table.read(["month=1"]).inputFiles() == []
    assert mtimes.items() <= get_file_mtimes(table.path).items()
    unused = [Path(path) for path in table.unused_paths()]
    assert [path.name for path in unused if any(path.rglob("*.parquet"))] == ["month=1"]


def test_insert_only_merge_keeps_existing_files(table, rows):
    files_before = set(table.read().inputFiles())
    merge(table, rows(("d", 1, 1)), "id", ["load"])
    assert values(table.read()) == [*INITIAL_ROWS, ("d", 1, 1)]
    assert files_before < set(table.read().inputFiles())


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_merge_ignores_stale_row_when_newer_row_is_in_untouched_partition(
    request, table, session
):
    spark = request.getfixturevalue(session)
    batch = frame(
        spark,
        "id string, load int, month int",
        [("a", 2, 1), ("b", 0, 1), ("c", 1, None)],
    )
    merge(Table(spark, table.path, ["month"]), batch, "id", ["load"])
    assert values(table.read()) == [("a", 2, 1), ("b", 1, 2), ("c", 1, None)]


def make_sequential_rows(spark, start, end, step=1, load=1, month="1"):
    rows = spark.range(start, end, step, numPartitions=8)
    return rows.selectExpr(
        "id", f"{load} AS load", f"'{load}:' || id AS wide", f"{month} AS month"
    )


@pytest.fixture
def many_files(strained_spark, tmp_path):
    """A table with eight files in one month partition, with automatic broadcast joins disabled."""
    table = Table(strained_spark, str(tmp_path / "many"), ["month"], track_changes=True)
    table.overwrite(make_sequential_rows(strained_spark, 0, 800), rebalance=False)
    return table


def test_single_row_update_rewrites_one_file_in_partition(many_files):
    for updated_id in (5, 705):
        files_before = set(many_files.read().inputFiles())
        merge(
            many_files,
            make_sequential_rows(many_files.spark, updated_id, updated_id + 1, load=2),
            "id",
            ["load"],
        )
        (replaced_file,) = files_before - set(many_files.read().inputFiles())
        assert any(replaced_file.endswith(path) for path in many_files.unused_paths())
    assert values(many_files.read().where("load = 2"), "id") == [5, 705]
    assert many_files.version().row_count == many_files.read().count() == 800
    assert values(many_files.changes(1, 2), "before.wide", "after.wide") == [
        ("1:5", "2:5")
    ]


@pytest.mark.parametrize(("wave_places", "waves"), [(120, 4), (10_000, 1)])
def test_merge_never_shuffles_full_width_target_rows(
    many_files, monkeypatch, wave_places, waves
):
    plans = []

    def capture_plan_and_write(rows, *args, **kwargs):
        plans.append(get_executed_plan(rows).partition("Initial Plan")[2])
        return write_observed(rows, *args, **kwargs)

    monkeypatch.setattr(
        "claimflow.sources.table.write_observed", capture_plan_and_write
    )
    monkeypatch.setattr(
        "claimflow.sources.scratch.write_observed", capture_plan_and_write
    )
    monkeypatch.setattr("claimflow.operators.patch.WAVE_PLACES", wave_places)
    batch = make_sequential_rows(
        many_files.spark, 0, 1_000, 2, load=2, month="int(id % 3)"
    )
    merge(many_files, batch, "id", ["load"])

    unchanged_df = make_sequential_rows(many_files.spark, 1, 800, 2)
    assert values(many_files.read()) == values(batch.union(unchanged_df))
    assert many_files.version().row_count == 900
    assert (
        many_files.changes(1, 2).where("before.wide = '1:' || after.id").count() == 400
    )
    lookup_plan, *write_plans = plans
    assert "wide" not in lookup_plan.partition("FileScan")[2].partition("\n")[0]
    rewrite_plans = [plan for plan in write_plans if "LeftAnti" in plan]
    assert len(rewrite_plans) == waves
    assert not any("Exchange hashpartitioning" in plan for plan in rewrite_plans)


def test_merge_distributes_insert_change_records_across_tasks(spread_spark, tmp_path):
    table = Table(spread_spark, str(tmp_path), ["month"], track_changes=True)
    table.overwrite(make_sequential_rows(spread_spark, 0, 20))
    merge(table, make_sequential_rows(spread_spark, 10, 800, load=2), "id", ["load"])
    changes = table.changes(1, 2)
    expected = [
        (f"1:{key}" if key < 20 else None, f"2:{key}") for key in range(10, 800)
    ]
    assert values(changes, "before.wide", "after.wide") == sorted(expected, key=repr)
    assert largest_file_share(changes) < 0.75


@pytest.mark.parametrize(("size", "broadcasts"), [(1_000, 1), (300_000, 0)])
def test_merge_shuffles_batch_once(many_files, stored_plans, size, broadcasts):
    merge(
        many_files,
        make_sequential_rows(many_files.spark, 700, size, load=2),
        "id",
        ["load"],
    )
    assert values(many_files.read().groupBy("load").count()) == [
        (1, 700),
        (2, size - 700),
    ]
    (lookup_plan,) = stored_plans
    assert lookup_plan.count("SortMergeJoin") == 1
    assert lookup_plan.count("BroadcastHashJoin") == broadcasts
    assert "HashAggregate" not in lookup_plan


@pytest.fixture
def fullest_files(monkeypatch) -> list[int]:
    """Record the maximum rows per file for each observed write, targeting 100 rows per task."""
    max_rows = []

    def write_and_measure(rows, folder, *args, **kwargs):
        metrics = write_observed(rows, folder, *args, **kwargs)
        paths = Path(urlparse(folder).path).rglob("*.parquet")
        max_rows.append(
            max((pq.read_metadata(path).num_rows for path in paths), default=0)
        )
        return metrics

    monkeypatch.setattr("claimflow.sources.table.write_observed", write_and_measure)
    monkeypatch.setattr("claimflow.sources.scratch.write_observed", write_and_measure)
    monkeypatch.setattr("claimflow.session.TASK_ROWS", 100)
    monkeypatch.setattr("claimflow.operators.merge.BROADCAST_KEYS", 50)
    return max_rows


@pytest.fixture
def cramped_table(spark, tmp_path):
    """An unwritten table, in a session with one shuffle partition and no automatic broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Table(session, str(tmp_path), ["month"], track_changes=True)


def test_large_merge_scales_task_count_instead_of_task_size(
    cramped_table, fullest_files
):
    table, spark = cramped_table, cramped_table.spark
    batch = make_sequential_rows(spark, 200, 1_200, load=2)
    for rows in (make_sequential_rows(spark, 0, 1_000), batch):
        merge(table, rows, "id", ["load"])
    assert values(table.read()) == values(
        make_sequential_rows(spark, 0, 200).union(batch)
    )
    assert table.version().row_count == 1_200
    updates_df = table.changes(1, 2).where("before.wide = '1:' || after.id")
    assert updates_df.count() == 800
    assert max(fullest_files) < 200
    assert largest_file_share(updates_df) < 0.25


@pytest.mark.parametrize("frequent", [7, None])
def test_hot_key_does_not_skew_large_merge(
    cramped_table, fullest_files, monkeypatch, frequent
):
    partition_sizes = []

    def count_and_deduplicate(rows, keys, order):
        partition_sizes.extend(
            values(rows.groupBy(F.spark_partition_id()).count(), "count")
        )
        return greatest_per_key(rows, keys, order)

    monkeypatch.setattr(
        "claimflow.operators.merge.greatest_per_key", count_and_deduplicate
    )
    unique_rows = [(key, 1, None) for key in range(10, 610)]
    hot_key_rows = [(frequent, load // 2, 1) for load in range(600)]
    batch = frame(
        cramped_table.spark, "id int, load int, month int", unique_rows + hot_key_rows
    )
    merge(cramped_table, batch, "id", ["load"])
    assert values(cramped_table.read()) == sorted(
        [*unique_rows, (frequent, 299, 1)], key=repr
    )
    assert max(partition_sizes) < 200 and max(fullest_files) < 200


def test_merge_is_idempotent(table, rows):
    for _ in range(2):
        merge(table, rows(("c", 2, 1), ("c", 3, None), ("c", 3, None)), "id", ["load"])
    assert table.version().number == 2
    assert values(table.changes(1, 2), "before.load", "after.load") == [(1, 3)]


def test_patch_broadcasts_one_row_per_block_of_row_positions(many_files, monkeypatch):
    broadcast_row_counts = []

    def count_and_broadcast(rows):
        broadcast_row_counts.append(rows.count())
        return rows.hint("broadcast")

    monkeypatch.setattr(F, "broadcast", count_and_broadcast)
    patch = Patch(many_files, many_files.located().where("id % 3 != 0"))
    assert sorted(values(patch.rows(), "id")) == [key for key in range(800) if key % 3]
    patch.replace_with(many_files.read([]))
    assert sorted(values(many_files.read(), "id")) == list(range(0, 800, 3))
    assert many_files.version().row_count == 267
    assert broadcast_row_counts == [16, 16], "each of the eight files has two blocks"


def test_changes_are_unavailable_across_overwrite(table, rows):
    table.overwrite(rows(("z", 1, 1)))
    assert table.changes(1, 2) is None


def test_append_new_is_idempotent_and_keeps_existing_files(spark, tmp_path):
    def append(*rows):
        loads = input_frame(spark, "claim_loads", *rows).withColumns(claim_month())
        append_new(table, loads, ["claim_id"], "ingestion_ts")

    table = Table(spark, str(tmp_path), CLAIM_MONTH_PARTITION_COLUMNS)
    undated = claim("b", claim_ts=None)
    append(claim("a"), undated)
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        append(claim("a", "2025-03-11"), claim("a", "2025-03-11"), undated)
    append()
    versions = values(table.read(), "claim_id", "day(ingestion_ts)")
    assert versions == [("a", 10), ("a", 11), ("b", 10)]
    assert files_before < set(table.read().inputFiles())


def test_compaction_approaches_target_file_size_and_preserves_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["month"])
    for start in range(0, 6_000, 1_000):
        table.append(spark.range(start, start + 1_000).selectExpr("id", "1 AS month"))
    total_bytes = sum(values(table.data_files(), "length"))
    compact(table, total_bytes // 5 + 1)
    assert table.version().number == 6, "one file too many isn't worth a rewrite"
    compact(table, total_bytes // 3 + 1)
    assert 1 < table.data_files().count() <= 3
    compact(table, total_bytes)
    assert table.data_files().count() == 1
    assert sorted(values(table.read(), "id")) == list(range(6_000))


def test_compaction_failure_before_commit_preserves_rows(table, rows, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    table.append(rows(("d", 1, 1)))
    monkeypatch.setattr(RecordLog, "write", fail_commit)
    with pytest.raises(OSError, match="stopped"):
        compact(table, 2**30)
    assert values(table.read()) == [*INITIAL_ROWS, ("d", 1, 1)]


def test_cleanup_removes_only_scratch_files(spark, table):
    with short_lived():
        (scratch_file,) = materialize(
            spark.range(1, numPartitions=1), "copy"
        ).inputFiles()
        assert Path(urlparse(scratch_file).path).exists()
    assert not Path(urlparse(scratch_file).path).exists()
    release_materialized(table.read())
    remove_temporary_folder(spark, table.path)
    assert values(table.read()) == INITIAL_ROWS


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_checkpoint_dir_on_cluster():
    assert (
        shared_folder(make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:/work"}))
        == "hdfs:/work"
    )


def test_shared_folder_does_not_fall_back_to_local_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_cluster_session({}))
