"""Jobs that load the clean zone into the warehouse and export tables to a Spark catalog."""

from collections.abc import Mapping, Sequence
from functools import partial

from claimflow.operators.frames import normalise_column_names, cast_void_columns
from claimflow.plans.cleaning import empty_clean_dataset
from claimflow.plans.journal import BUILT, NOT_DELIVERED, Outcome, run_independent_steps
from claimflow.sources.clean_zone import read_folder
from claimflow.sources.table import Table
from claimflow.warehouse import SOURCE_TABLES, Warehouse


def clean_folders(clean_dir: str) -> dict[str, str]:
    """Map each source table to the clean zone folder it is loaded from."""
    return {table: f"{clean_dir}/{table.lower()}" for table in SOURCE_TABLES}


def load_folder(folder: str, table: Table) -> Outcome:
    """Overwrite a table with the contents of a Parquet folder, accepting any schema.

    Partition columns become regular columns, column names are normalised, and void columns are
    cast to integers.
    """
    df = cast_void_columns(normalise_column_names(read_folder(table.spark, folder)))
    return Outcome(BUILT, table.overwrite(df), {"columns": df.columns})


def load_warehouse(
    warehouse: Warehouse, folders: Mapping[str, str]
) -> dict[str, Outcome]:
    """Run the load stage: overwrite each table from its folder and return per-table outcomes.

    A failed load leaves that table's existing rows intact and doesn't stop the other loads.
    """
    load_steps = {
        name: partial(load_folder, folder, warehouse.table(name))
        for name, folder in folders.items()
    }
    return run_independent_steps(warehouse.spark, load_steps)


def ensure_source_table(warehouse: Warehouse, name: str) -> Outcome:
    """Create an empty source table if it doesn't exist, and return a NOT_DELIVERED outcome."""
    table = warehouse.table(name)
    if not table.exists():
        table.overwrite(
            normalise_column_names(empty_clean_dataset(table.spark, name.lower()))
        )
    return Outcome(NOT_DELIVERED)


def export_tables(
    warehouse: Warehouse, names: Sequence[str], database: str
) -> dict[str, Outcome]:
    """Export warehouse tables to a database in overwrite mode and return per-table outcomes.

    Intended for tools that read from a metastore or SQL warehouse rather than from files. The
    database must already exist and can be in any catalog available to the session.
    """

    def export(name: str) -> Outcome:
        warehouse.read(name).write.mode("overwrite").saveAsTable(f"{database}.{name}")
        return Outcome(BUILT, warehouse.spark.table(f"{database}.{name}").count())

    return run_independent_steps(
        warehouse.spark, {name: partial(export, name) for name in names}
    )
