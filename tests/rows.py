"""Helpers for building small test inputs. All names, IDs and amounts are synthetic."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimflow.operators.frames import create_literal_df
from claimflow.sources.inputs import INPUT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(value: str | datetime | None) -> datetime | None:
    """Parse an ISO timestamp string; return other values unchanged."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def claim(claim_id: str, loaded: str = "2025-03-10", **columns) -> dict:
    """Build a ``claim_loads`` row for a paid claim, with optional column overrides."""
    defaults = {
        "member_id": 1,
        "provider_id": 10,
        "diagnosis": "A1",
        "claim_ts": "2025-03-01 09:00",
        "amount": 100.0,
        "paid_amt": 80.0,
        "status": "PAID",
        "adjudicated_ts": "2025-03-05 09:00",
    }
    return {"claim_id": claim_id, "ingestion_ts": loaded, **defaults, **columns}


def member(member_id: int | None, loaded: str = "2025-01-01", **columns) -> dict:
    """Build a ``member_loads`` row with optional column overrides."""
    defaults = {"member_name": "Ula Brin", "age": 40, "gender": "F", "state": "AV"}
    return {"member_id": member_id, "ingestion_ts": loaded, **defaults, **columns}


def provider(provider_id: int | None, loaded: str = "2025-01-01", **columns) -> dict:
    """Build a ``provider_loads`` row with optional column overrides."""
    defaults = {
        "provider_name": "Tor Rooms",
        "speciality": "Imaging",
        "city": "ELY",
        "state": "AV",
    }
    return {"provider_id": provider_id, "ingestion_ts": loaded, **defaults, **columns}


def make_raw_claim(claim_id: str | None, landed: str = "2025-11-01", **columns) -> dict:
    """Build a ``raw_claims`` row with optional column overrides."""
    defaults = {
        "member_id": "1",
        "provider_id": "10",
        "diagnosis": "a1",
        "claim_date": "2025-03-01 09:00:00",
        "amount": 100.0,
        "paid_amt": 80.0,
        "status": "paid",
        "adjudicated_date": "2025-03-05",
    }
    return {"claim_id": claim_id, "landed_ts": landed, **defaults, **columns}


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the input table's schema. Omitted columns are null."""
    columns = {}
    for name, dtype in INPUT_SCHEMAS[table].items():
        values = [
            at(row.get(name)) if dtype == "timestamp_ntz" else row.get(name)
            for row in rows
        ]
        columns[name] = pa.array(values, ARROW_TYPES[dtype])
    return pa.table(columns)


def input_frame(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame from rows using the input table's schema."""
    values = [tuple(row.values()) for row in make_arrow_table(table, rows).to_pylist()]
    return create_literal_df(spark, values, INPUT_SCHEMAS[table])


def frame(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a schema string such as ``"id int, name string"``."""
    return create_literal_df(
        spark, rows, dict(column.split() for column in schema.split(", "))
    )


def write_data_dir(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect columns as tuples in deterministic order, or as scalars if one column is given."""
    sorted_rows = sorted(
        map(tuple, rows.selectExpr(*columns or "*").collect()), key=repr
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def largest_file_share(rows: DataFrame) -> float:
    """Return the largest fraction of rows stored in one file, and thus written by one task."""
    counts = Counter(values(rows, "input_file_name()"))
    return max(counts.values()) / counts.total()


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
