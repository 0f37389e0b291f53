"""Claim lifecycle reports: status transitions, pending backlog and time to decision."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.analytics.measures import claim_count
from claimflow.functions.claims import has_status, turnaround_days
from claimflow.functions.money import net_total, ratio, total
from claimflow.models.reporting import with_speciality
from claimflow.rules import ADJUDICATED_STATUSES, PAID, PENDING, REFUSED_STATUSES


def status_transitions(loads: DataFrame) -> DataFrame:
    """Return transition counts and elapsed days for each pair of from and to statuses.

    Rows are deduplicated before the window, leaving at most one row per claim and load.
    """
    claim_window = Window.partitionBy("claim_id").orderBy("ingestion_ts")
    changes = (
        loads.where("status IS NOT NULL")
        .select("claim_id", "ingestion_ts", F.col("status").alias("to_status"))
        .distinct()
        .withColumn("from_status", F.lag("to_status").over(claim_window))
        .where("from_status IS DISTINCT FROM to_status")
    )
    return (
        changes.withColumn(
            "days", F.datediff("ingestion_ts", F.lag("ingestion_ts").over(claim_window))
        )
        .where("from_status IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("claim_id").alias("claims"),
            F.avg("days").alias("avg_days"),
            F.max("days").alias("max_days"),
        )
    )


def claim_lifecycles(loads: DataFrame) -> DataFrame:
    """Return one row per claim with its filing lag, status path, first decision and reversal flags.

    A claim is reopened if it is pending after a decision, and overturned if it is paid after a
    refusal. The set collected per claim has one entry per load, even if a load contains duplicates.
    """

    def load_ts_if_status(*statuses: str) -> Column:
        return F.when(has_status(*statuses), F.col("ingestion_ts"))

    first_decided_ts = F.min(load_ts_if_status(*ADJUDICATED_STATUSES))
    claims = loads.groupBy("claim_id").agg(
        F.sort_array(F.collect_set(F.struct("ingestion_ts", "status"))).alias("loads"),
        F.min("ingestion_ts").alias("first_loaded_ts"),
        F.max_by("claim_ts", "ingestion_ts").alias("claim_ts"),
        first_decided_ts.alias("first_decided_ts"),
        (F.max(load_ts_if_status(PENDING)) > first_decided_ts).alias("reopened"),
        (
            F.max(load_ts_if_status(PAID)) > F.min(load_ts_if_status(*REFUSED_STATUSES))
        ).alias("overturned"),
    )
    changes = F.filter(
        "statuses", lambda status, i: ~status.eqNullSafe(F.get("statuses", i - 1))
    )
    return (
        claims.withColumn("statuses", F.array_compact("loads.status"))
        .fillna(False, ["reopened", "overturned"])
        .select(
            "claim_id",
            F.size("loads").cast("bigint").alias("versions"),
            "first_loaded_ts",
            F.datediff("first_loaded_ts", "claim_ts").alias("filing_lag_days"),
            F.array_join(changes, ">").alias("status_path"),
            "first_decided_ts",
            "reopened",
            "overturned",
        )
    )


def pending_backlog(claims: DataFrame, report_date: date) -> DataFrame:
    """Aggregate pending claims and their billed but unpaid amounts by provider and age band."""
    age_days = F.datediff(F.lit(report_date), "claim_ts")
    age = F.col("age")
    age_band = (
        F.when(age <= 15, "0-15")
        .when(age <= 30, "16-30")
        .when(age <= 90, "31-90")
        .when(age > 90, "91+")
        .otherwise("UNKNOWN")
    )
    return (
        claims.where(has_status(PENDING))
        .withColumn("age", F.when(age_days >= 0, age_days))
        .groupBy("provider_id", age_band.alias("age_band"))
        .agg(
            claim_count(),
            net_total("amount", "paid_amt").alias("outstanding"),
            F.max("age").alias("oldest_days"),
        )
    )


def inventory_roll_forward(loads: DataFrame) -> DataFrame:
    """Return the opening, received, reopened, resolved and closing pending claim counts per load.

    This shows whether adjudication keeps up with intake. Inventory is the running sum of the net
    changes, which avoids replicating a claim for every load in which it stays pending. Both windows
    have at most one row per load in each partition.
    """
    claim_window = Window.partitionBy("claim_id").orderBy("ingestion_ts")
    versions = loads.select(
        "claim_id",
        "ingestion_ts",
        F.col("status").eqNullSafe(PENDING).alias("is_pending"),
        F.when(has_status(PENDING), F.col("amount")).alias("held"),
    )
    lag_exprs = {"was_pending": F.lag("is_pending"), "was_held": F.lag("held")}
    movements = (
        versions.distinct()
        .withColumns(
            {name: expr.over(claim_window) for name, expr in lag_exprs.items()}
        )
        .groupBy("ingestion_ts")
        .agg(
            F.expr("count_if(is_pending AND was_pending IS NULL) AS received"),
            F.expr("count_if(is_pending AND NOT was_pending) AS reopened"),
            F.expr("count_if(was_pending AND NOT is_pending) AS resolved"),
            net_total("held", "was_held").alias("amount_change"),
        )
    )
    running_window = Window.orderBy("ingestion_ts")
    net_change = F.expr("received + reopened - resolved")
    closing = F.sum(net_change).over(running_window)
    return movements.select(
        "ingestion_ts",
        (closing - net_change).alias("opening"),
        "received",
        "reopened",
        "resolved",
        closing.alias("closing"),
        total("amount_change", over=running_window).alias("closing_amount"),
    )


def decision_survival(
    claims: DataFrame, providers: DataFrame, report_date: date
) -> DataFrame:
    """Estimate the share of claims still undecided, by speciality and elapsed days.

    Mean turnaround is biased low because it excludes pending claims. This uses the Kaplan-Meier
    estimator, treating pending claims as right-censored at ``report_date``. Each window partition
    has one row per distinct duration.
    """
    is_pending = has_status(PENDING)
    age_days = F.datediff(F.lit(report_date), "claim_ts")
    durations = claims.select(
        "provider_id",
        is_pending.alias("is_pending"),
        F.when(is_pending, age_days)
        .when(has_status(*ADJUDICATED_STATUSES), turnaround_days())
        .alias("days"),
    )
    survival_window = Window.partitionBy("speciality").orderBy("days")
    at_risk_window = Window.partitionBy("speciality").orderBy(F.desc("days"))
    return (
        with_speciality(durations.where("days >= 0"), providers)
        .groupBy("speciality", "days")
        .agg(
            F.count_if(~F.col("is_pending")).alias("decided"),
            F.count_if("is_pending").alias("pending"),
        )
        .withColumn(
            "waiting", F.sum(F.col("decided") + F.col("pending")).over(at_risk_window)
        )
        .withColumn(
            "undecided_share",
            F.product(1 - ratio("decided", "waiting")).over(survival_window),
        )
    )
