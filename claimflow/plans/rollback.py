"""Roll back bad loads from the warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.models import fact, marts
from claimflow.operators.patch import Patch
from claimflow.sources.scratch import materialize_with_metrics, short_lived
from claimflow.sources.table import PLACE, Table
from claimflow.warehouse import Warehouse


def roll_back(
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Roll back the claim loads in a date range and return the action taken for each claim.

    The fact table, daily mart and archive are left as if those loads had never been ingested.
    Previous versions come from ``loads``, the full load history (the archive by default). Each
    table is updated atomically and at most once, so the rollback is idempotent and safe to retry.

    A claim is DELETED if it is in no other load, KEPT if it is in a later load, else RESTORED.
    """
    claims, mart = map(warehouse.table, ("fct_claims", "fct_member_claims_daily"))
    loads = warehouse.read("claim_loads") if loads is None else loads
    withdrawal = fact.roll_back_loads(claims, loads, first_day, last_day)
    if mart.exists():
        marts.MEMBER_DAY_AGGREGATE.follow(mart, claims)
    _remove_from_archive(warehouse.table("claim_loads"), withdrawal)

    affected_claims = loads.where(withdrawal.covers()).groupBy("claim_id")
    before_df = claims.read(version=withdrawal.version_before)
    report_columns = (
        "member_id",
        "claim_ts",
        "amount",
        "paid_amt",
        "status",
        "ingestion_ts",
    )
    action = (
        F.when(F.isnull("ingestion_ts"), "DELETED")
        .when(F.to_date("ingestion_ts") > last_day, "KEPT")
        .otherwise("RESTORED")
    )
    return (
        affected_claims.agg(
            F.count_distinct("ingestion_ts").alias("withdrawn_versions")
        )
        .join(
            before_df.selectExpr("claim_id", "paid_amt AS paid_before"),
            "claim_id",
            "left",
        )
        .join(claims.read().select("claim_id", *report_columns), "claim_id", "left")
        .select(
            "claim_id",
            action.alias("action"),
            "withdrawn_versions",
            "paid_before",
            *report_columns
        )
    )


@short_lived()
def _remove_from_archive(archive: Table, withdrawal: fact.LoadRollback) -> None:
    if archive.exists():
        rows_to_delete = archive.located().where(withdrawal.covers()).select(*PLACE)
        row_locations, metrics = materialize_with_metrics(rows_to_delete, "places")
        if metrics["count"]:
            Patch(archive, row_locations).replace_with(archive.read([]))
