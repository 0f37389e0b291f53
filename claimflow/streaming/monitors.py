"""Streaming monitors for claim loads: alerts, load volumes and overdue decisions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.analytics.measures import sum_measures
from claimflow.functions.claims import has_status, is_high_value, load_month
from claimflow.functions.dates import timestamp_ntz_literal
from claimflow.functions.keys import KEY_BUCKET_PARTITION_COLUMNS, key_bucket
from claimflow.functions.money import total
from claimflow.operators.frames import union_all
from claimflow.operators.merge import append_new
from claimflow.operators.patch import Patch
from claimflow.rules import ADJUDICATED_STATUSES, PENDING, SLOW_TURNAROUND_DAYS
from claimflow.schemas import CLAIM_LOADS_SCHEMA
from claimflow.sources.scratch import materialize
from claimflow.sources.table import FILE, PLACE
from claimflow.streaming.feed import Feed
from claimflow.warehouse import Warehouse

# A row is late if it is ingested more than this many days after the claim date.
LATE_FILING_DAYS = 30

# Watchlist partitions: undecided claims age with every batch, while late decisions don't.
_UNDECIDED_PARTITIONS = ("stage=WAITING", "stage=OVERDUE")
_DECIDED_LATE_PARTITION = "stage=DECIDED_LATE"


def raise_alerts(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Log claim versions with high or invalid amounts to ``claim_alerts``, once per alert.

    The table is partitioned by load month, so deduplication scans only the matching month.
    """
    alerts_table = warehouse.table("claim_alerts")
    rules = {
        "HIGH_VALUE": is_high_value(),
        "MISSING_AMOUNT": F.col("amount").isNull(),
        "NON_POSITIVE_AMOUNT": F.col("amount") <= 0,
        "OVERPAID": F.col("paid_amt") > F.col("amount"),
    }
    triggered_alerts = F.array(
        *[F.when(condition, alert) for alert, condition in rules.items()]
    )
    alerts_df = feed.read(CLAIM_LOADS_SCHEMA).select(
        "claim_id",
        "ingestion_ts",
        F.explode(triggered_alerts).alias("alert"),
        "member_id",
        "provider_id",
        "amount",
        "paid_amt",
    )
    return feed.start(
        alerts_df.where("alert IS NOT NULL").withColumns(load_month()),
        lambda batch_df: append_new(
            alerts_table, batch_df, ["claim_id", "alert"], "ingestion_ts"
        ),
    )


def monitor_loads(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Maintain seven-day sliding-window load metrics in ``load_windows``.

    Tracks the row count, total amount, and late and incomplete row counts. The state store holds
    one row per calendar day, so it can accept arbitrarily late data. Windows are rolled up from
    those daily aggregates to avoid aggregating each input row seven times.
    """
    is_late = F.datediff("ingestion_ts", "claim_ts") > LATE_FILING_DAYS
    is_incomplete = (
        "provider_id IS NULL OR claim_ts IS NULL OR amount IS NULL OR status IS NULL"
    )
    metrics = {
        "row_count": F.count("*"),
        "total_amount": total("amount"),
        "late_rows": F.count_if(is_late),
        "incomplete_rows": F.count_if(F.expr(is_incomplete)),
    }

    def write_batch(batch_df: DataFrame) -> None:
        sliding_window = F.window(F.col("day").cast("timestamp_ntz"), "7 days", "1 day")
        # The row count is bounded by the number of days, so write a single file. Coalescing the
        # result instead would make its task build a hash table for every shuffle partition.
        by_window = (
            batch_df.withColumn("window", sliding_window)
            .repartition(1)
            .groupBy("window")
        )
        windows_df = by_window.agg(*sum_measures(*metrics)).selectExpr(
            "window.start AS window_start", "window.end AS window_end", *metrics
        )
        warehouse.table("load_windows").overwrite(windows_df)

    by_day = feed.read(CLAIM_LOADS_SCHEMA).groupBy(
        F.to_date("ingestion_ts").alias("day")
    )
    daily_df = by_day.agg(*[metric.alias(name) for name, metric in metrics.items()])
    return feed.start(daily_df, write_batch, "complete")


def watch_decisions(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Track claims that take too long from first pending to decision in ``overdue_claims``.

    ``decision_states`` holds one compact row per claim, with all the state needed for late data.
    Only claims whose state changes in a batch are re-evaluated, and only their files are
    rewritten. Wait times for undecided claims are measured up to the latest load seen, so each
    batch also recomputes that backlog.
    """
    state_table = warehouse.table("decision_states")
    watchlist = warehouse.table("overdue_claims")

    def write_batch(batch_df: DataFrame) -> None:
        previous_as_of = watchlist.version().notes.get(
            "clock", datetime.min.isoformat()
        )
        affected_partitions = F.collect_set(state_table.partition_name())
        latest_ts, buckets = batch_df.agg(
            F.max("ingestion_ts"), affected_partitions
        ).first()
        as_of = max(datetime.fromisoformat(previous_as_of), latest_ts or datetime.min)

        incoming_df = _to_claim_states(batch_df)
        if not state_table.exists():
            watchlist.overwrite(
                _classify_waits(_get_pending_periods(incoming_df), as_of).limit(0)
            )
            state_table.overwrite(incoming_df.limit(0))
        changed_df = materialize(
            _get_changed_states(state_table.located(buckets), incoming_df), "states"
        )

        # Commit the watchlist before the state, so a retry in between still finds the same changes.
        keys_df = changed_df.select("claim_id")
        backlog_df = watchlist.read(_UNDECIDED_PARTITIONS).join(
            keys_df, "claim_id", "anti"
        )
        classified_df = _classify_waits(
            union_all([_get_pending_periods(changed_df), backlog_df]), as_of
        )
        patch = Patch.of_keys(
            watchlist, keys_df, watchlist.located([_DECIDED_LATE_PARTITION])
        )
        patch.replace_with(
            classified_df, _UNDECIDED_PARTITIONS, {"clock": as_of.isoformat()}
        )
        Patch(state_table, changed_df.dropna(subset=FILE)).replace_with(
            changed_df.drop(*PLACE)
        )

    loads_df = feed.read(CLAIM_LOADS_SCHEMA).select(
        "claim_id", "ingestion_ts", "provider_id", "status"
    )
    return feed.start(loads_df.withColumns(key_bucket("claim_id")), write_batch)


def _to_claim_states(loads_df: DataFrame) -> DataFrame:
    """Convert each pending or adjudicated row to a partial claim state based on that row alone."""
    is_pending = has_status(PENDING)
    ingestion_ts = F.col("ingestion_ts")
    return loads_df.where(has_status(PENDING, *ADJUDICATED_STATUSES)).select(
        "claim_id",
        F.when(
            is_pending, F.struct(ingestion_ts.alias("pending_ts"), "provider_id")
        ).alias("first_pending"),
        F.array_compact(F.array(F.when(~is_pending, ingestion_ts))).alias("decisions"),
        *KEY_BUCKET_PARTITION_COLUMNS,
    )


def _get_changed_states(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge existing and incoming states; return those that changed, with their old row locations.

    Late data can only move the first pending timestamp earlier. Of the decisions after it, only
    the first can ever matter, so the rest are pruned.
    """
    state = F.struct("first_pending", "decisions")
    decisions = F.col("decisions")
    matched_df = existing_df.join(
        incoming_df.select("claim_id").distinct(), "claim_id", "semi"
    )
    old_state = F.when(F.isnotnull(FILE), F.struct(*PLACE, state.alias("state")))
    relevant_decisions = F.filter(
        decisions, lambda ts: ts <= F.coalesce("decided_ts", ts)
    )
    return (
        union_all([matched_df, incoming_df])
        .groupBy("claim_id", *KEY_BUCKET_PARTITION_COLUMNS)
        .agg(
            F.min("first_pending").alias("first_pending"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(decisions)))).alias(
                "decisions"
            ),
            F.max(old_state).alias("old"),
        )
        .withColumn("decided_ts", _next_decision())
        .withColumn("decisions", relevant_decisions)
        .where(~state.eqNullSafe(F.col("old.state")))
        .select(*incoming_df.columns, *[f"old.{name}" for name in PLACE])
    )


def _next_decision() -> Column:
    return F.array_min(
        F.filter("decisions", lambda ts: ts > F.col("first_pending.pending_ts"))
    )


def _classify_waits(periods_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``days_waited`` and ``stage``, filtering out claims that were decided on time."""
    days = F.datediff(
        F.coalesce("decided_ts", timestamp_ntz_literal(as_of)), "pending_ts"
    )
    is_late = days > SLOW_TURNAROUND_DAYS
    undecided_stage = F.when(is_late, "OVERDUE").otherwise("WAITING")
    stage = F.when(F.isnull("decided_ts"), undecided_stage).when(
        is_late, "DECIDED_LATE"
    )
    return periods_df.withColumns({"days_waited": days, "stage": stage}).where(
        "stage IS NOT NULL"
    )


def _get_pending_periods(states_df: DataFrame) -> DataFrame:
    """Return the first pending and next decision times of each claim that was ever pending."""
    return states_df.where("first_pending IS NOT NULL").select(
        "claim_id",
        "first_pending.provider_id",
        "first_pending.pending_ts",
        _next_decision().alias("decided_ts"),
    )
