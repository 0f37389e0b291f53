"""SCD2 snapshots of members and providers, and the member dimension built on member history."""

from pyspark.sql import DataFrame

from claimflow.operators.history import VALID_FROM, VALID_TO, Scd2History

MEMBER_HISTORY = Scd2History("member_id", tracked=("state", "age"))
PROVIDER_HISTORY = Scd2History("provider_id", tracked=("speciality", "city", "state"))


def snapshot_rows(history: DataFrame) -> DataFrame:
    """Return the published snapshot: the staged columns and the SCD2 metadata columns."""
    return history.drop("is_current")


def build_member_dimension(history: DataFrame) -> DataFrame:
    """Return member versions with their validity periods; ``is_current`` is Y for the latest."""
    return history.select(
        "member_id", "member_name", "age", "state", VALID_FROM, VALID_TO, "is_current"
    )
