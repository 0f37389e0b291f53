"""Tests for batch and streaming reads of CSV files on disk. The corrupt records are synthetic."""

import pytest

from claimflow.schemas import CLAIM_FIELDS
from claimflow.sources import raw_zone
from claimflow.sources.queries import read_claims_csv
from claimflow.streaming.feed import Feed
from tests.rows import values, write_data_dir

SELECTED_COLUMNS = ("claim_id", "member_id", "amount")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "claims").mkdir()
    return tmp_path / "claims"


@pytest.fixture(params=["batch", "stream"])
def read(request, spark, folder):
    def read_batch():
        return values(
            raw_zone.read_dataset(spark, str(folder.parent), "claims"),
            *SELECTED_COLUMNS,
        )

    def read_stream():
        feed = Feed(spark, str(folder), str(folder.parent / "checkpoint"))
        rows = []
        stream_df = feed.read_csv(CLAIM_FIELDS)
        feed.start(
            stream_df, lambda batch_df: rows.extend(values(batch_df, *SELECTED_COLUMNS))
        ).awaitTermination()
        return rows

    return read_batch if request.param == "batch" else read_stream


def test_read_tolerates_malformed_lines_and_skips_only_blank_lines(folder, read):
    wide_line = "1,2,,,,5" + ",x" * 25_000
    quoted_line = '"3,4",5' + ',"x"' * 25_000
    (folder / "a.csv").write_text(
        "\r\n".join(["", "  ", "header", wide_line, "\t", "   ", quoted_line])
    )
    (folder / "b.csv").write_text("\t\nheader\n")
    (folder / "c.csv").write_text("")
    assert read() == [
        ("1", "2", 5.0),
        ("3,4", "5", None),
        ("\t", None, None),
        ("header", None, None),
    ]


@pytest.mark.parametrize("name", ["_x.csv", ".x.csv"])
def test_raises_on_hidden_file_that_spark_would_skip(folder, read, name):
    (folder / name).write_text("header\n1,2")
    with pytest.raises(ValueError, match=name):
        read()
    (folder / name).rename(folder / "x.csv")
    assert read() == [("1", "2", None)]


def test_drops_only_header_when_file_spans_splits_and_arrow_batches(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    row_counts = {"long": 1_000, "a": 2, "b": 2, "c": 0, "d": 5}
    for name, row_count in row_counts.items():
        (folder / f"{name}.csv").write_text(
            "\n".join(["id", *[f"{name}{n}" for n in range(row_count)]])
        )
    claim_ids = values(
        raw_zone.read_dataset(session, str(folder.parent), "claims"), "claim_id"
    )
    assert sorted(claim_ids) == sorted(
        f"{name}{n}" for name, row_count in row_counts.items() for n in range(row_count)
    )


@pytest.mark.parametrize("name", ["n" * 230 + ".csv", "_x.csv"])
def test_restores_archived_file_with_long_or_hidden_name(spark, tmp_path, name):
    file_metadata = {"dataset": "claims", "file_name": name, "landed_ts": "2025-11-01"}
    lines = [
        {**file_metadata, "line_no": n, "line": line}
        for n, line in enumerate(["header", "1,2", "\t"])
    ]
    claims_df = read_claims_csv(spark, write_data_dir(tmp_path, landing_lines=lines))
    assert values(claims_df, *SELECTED_COLUMNS) == [
        ("1", "2", None),
        ("\t", None, None),
    ]
