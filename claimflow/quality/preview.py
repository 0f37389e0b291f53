"""Pre-load checks of a cleaned delivery: merge preview and distribution drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.claims import turnaround_days
from claimflow.functions.money import net_total
from claimflow.operators.frames import union_with_label
from claimflow.schemas import CLAIM_LOADS_SCHEMA

# Conventional population stability index (PSI) thresholds, as exclusive upper bounds.
STABLE_BELOW, SHIFTED_BELOW = 0.1, 0.25

# Additive smoothing of both counts keeps the PSI finite when a value occurs on only one side.
_SMOOTHING = 0.5


def preview_merge(delivered: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return claim counts and net amount changes by ``effect`` and ``changed_columns``.

    Each delivered claim is an INSERT, UPDATE or UNCHANGED. Both inputs must have one row per claim.
    """
    value_cols = [
        name for name in CLAIM_LOADS_SCHEMA if name not in ("claim_id", "ingestion_ts")
    ]
    stored = F.col("stored")
    diff_exprs = [
        F.when(~stored[name].eqNullSafe(F.col(name)), name) for name in value_cols
    ]
    changes = F.when(stored.isNotNull(), F.concat_ws(",", *diff_exprs))
    effect = (
        F.when(stored.isNull(), "INSERT")
        .when(changes != "", "UPDATE")
        .otherwise("UNCHANGED")
    )
    return (
        delivered.join(
            loaded.select("claim_id", F.struct(*value_cols).alias("stored")),
            "claim_id",
            "left",
        )
        .groupBy(effect.alias("effect"), changes.alias("changed_columns"))
        .agg(
            F.count("*").alias("claims"),
            net_total("amount", "stored.amount").alias("amount_change"),
            net_total("paid_amt", "stored.paid_amt").alias("paid_change"),
        )
    )


def measure_drift(delivered: DataFrame, loaded: DataFrame) -> DataFrame:
    """Measure distribution drift between delivered and loaded claims for each attribute.

    This catches errors that pass row-level checks, such as swapped columns or changed units. The
    metric is the population stability index (PSI), with null treated as its own category.
    """
    attributes = {
        "status": F.col("status"),
        "diagnosis": F.col("diagnosis"),
        "weekday": F.dayofweek("claim_ts"),
        "amount": _signed_bit_length(F.col("amount")),
        "paid_amt": _signed_bit_length(F.col("paid_amt")),
        "turnaround": _signed_bit_length(turnaround_days()),
    }
    string_cols = [expr.cast("string").alias(name) for name, expr in attributes.items()]
    sides = {"delivered": delivered, "loaded": loaded}
    counts = (
        union_with_label(
            "side", {side: df.select(*string_cols) for side, df in sides.items()}
        )
        .unpivot("side", None, "attribute", "value")
        .groupBy("attribute", "value")
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in sides])
    )
    # Computing PSI as a difference of two weighted means avoids a second pass for the proportions.
    actual, expected = (F.col(side) + _SMOOTHING for side in sides)
    log_ratio = F.log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    status = F.when(psi < STABLE_BELOW, "STABLE").when(psi < SHIFTED_BELOW, "SHIFTED")
    return counts.groupBy("attribute").agg(
        F.count_if(F.col("loaded") == 0).alias("new_values"),
        F.count_if(F.col("delivered") == 0).alias("absent_values"),
        psi.alias("stability_index"),
        status.otherwise("DRIFTED").alias("status"),
    )


def _signed_bit_length(number: Column) -> Column:
    """Return the bit length of the integer part, negated for negative numbers."""
    bit_length = F.length(F.bin(F.floor(F.abs(number))))
    return F.when(number == 0, 0).when(number > 0, bit_length).otherwise(-bit_length)
