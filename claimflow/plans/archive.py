"""The archive job: retain every load, since each delivery overwrites the source tables.

The archive uses the same layout as a data folder's loads, so reports can run on the warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame

from claimflow.functions.claims import load_month
from claimflow.operators.history import get_new_loads
from claimflow.plans.journal import BUILT, Outcome, run_independent_steps
from claimflow.sources.inputs import INPUT_SCHEMAS, LOAD_TABLES
from claimflow.sources.table import Table
from claimflow.warehouse import Sources, Warehouse


def archive_loads(warehouse: Warehouse, sources: Sources) -> dict[str, Outcome]:
    """Append the loads that are newer than the latest archived load."""
    steps = {
        name: partial(
            _append, warehouse.table(name), loads.select(*INPUT_SCHEMAS[name])
        )
        for name, loads in zip(LOAD_TABLES, sources, strict=True)
    }
    return run_independent_steps(warehouse.spark, steps)


def _append(archive: Table, loads: DataFrame) -> Outcome:
    new_loads, notes = get_new_loads(archive, loads.withColumns(load_month()))
    return Outcome(
        BUILT, archive.append(new_loads, notes) if notes or not archive.exists() else 0
    )
