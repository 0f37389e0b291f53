"""Streaming jobs that maintain the warehouse models, as an alternative to the daily batch run."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow import schemas
from claimflow.functions.keys import key_bucket
from claimflow.models import clean, fact, marts
from claimflow.models.reporting import with_speciality
from claimflow.models.snapshots import MEMBER_HISTORY
from claimflow.models.staging import stage_members
from claimflow.operators.history import last_load
from claimflow.operators.latest import get_latest_per_key
from claimflow.operators.merge import merge
from claimflow.operators.totals import IncrementalAggregate
from claimflow.session import run_concurrently
from claimflow.sources import raw_zone
from claimflow.streaming.feed import Feed, append_once
from claimflow.warehouse import Warehouse

# Aggregates that are updated along with the fact table, keyed by target table name.
DownstreamMarts = Mapping[str, IncrementalAggregate]

DAILY_MART: DownstreamMarts = {"fct_member_claims_daily": marts.MEMBER_DAY_AGGREGATE}


def provider_risk(providers_df: DataFrame) -> DownstreamMarts:
    """Define the mart of claim count, turnaround, risk flag and speciality per billing provider."""

    def finalise(totals_df: DataFrame) -> DataFrame:
        return with_speciality(marts.PROVIDER_AGGREGATE.finish(totals_df), providers_df)

    return {"provider_risk": replace(marts.PROVIDER_AGGREGATE, finish=finalise)}


def pick_up_claim_files(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Clean incoming claims CSV files and upsert the records into ``clean_claims``.

    The job fails on any upload that Spark treats as a hidden file, until that upload is renamed.
    """

    def write_batch(batch_df: DataFrame) -> None:
        raw_zone.validate_no_hidden_uploads(feed.spark, feed.inbox)
        upsert_clean_claims(warehouse, batch_df)

    return feed.start(feed.read_csv(schemas.CLAIM_FIELDS), write_batch)


def pick_up_claims(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Clean raw claims from incoming Parquet files and upsert them into ``clean_claims``."""
    return feed.start(
        feed.read(schemas.RAW_CLAIMS_SCHEMA), partial(upsert_clean_claims, warehouse)
    )


def upsert_clean_claims(warehouse: Warehouse, raw: DataFrame) -> None:
    """Clean one batch of raw records and merge it into ``clean_claims``.

    A claim's ``ingestion_ts`` is its record's arrival time. Existing and incoming records are
    ranked using the cleaning job's precedence, so a record processed late can't overwrite a
    higher-ranked one.
    """
    valid_df = clean.standardise_claims(raw).where(clean.has_required_ids())
    claims_df = clean.finalise_claims(valid_df, F.col("landed_ts"))
    merge(
        warehouse.table("clean_claims"),
        claims_df,
        "claim_id",
        ["ingestion_ts", *clean.TIE_BREAK_COLUMNS],
    )


def maintain_fact(
    feed: Feed, warehouse: Warehouse, followers: DownstreamMarts | None = None
) -> StreamingQuery:
    """Merge incoming claim loads into ``fct_claims``; only a later load replaces a claim.

    After each batch, the downstream marts in ``followers`` are updated incrementally from the
    changed claims.
    """
    fact_table = warehouse.table("fct_claims")
    mart_updates = [
        partial(aggregate.follow, warehouse.table(name), fact_table)
        for name, aggregate in (followers or {}).items()
    ]

    def write_batch(batch_df: DataFrame) -> None:
        fact.merge_loads(fact_table, batch_df)
        run_concurrently(warehouse.spark, mart_updates)

    return feed.start(feed.read(schemas.CLAIM_LOADS_SCHEMA), write_batch)


def maintain_fact_and_marts(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Update the fact table, daily mart and provider risk mart from incoming claim loads.

    When a provider's metrics change, its speciality is looked up in ``PROVIDERS`` as of job start.
    """
    providers_df = get_latest_per_key(warehouse.source("PROVIDERS"), "provider_id")
    return maintain_fact(feed, warehouse, {**DAILY_MART, **provider_risk(providers_df)})


def maintain_member_history(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Update ``members_snapshot`` from incoming member extracts.

    A batch newer than all applied loads is compared only with the open versions. Any other batch
    may change history, so its members are rebuilt from ``received_members``, which keeps every row.
    """
    received = warehouse.table("received_members")
    history = warehouse.table("members_snapshot")

    def write_batch(batch_df: DataFrame) -> None:
        bucketed_df = batch_df.withColumns(key_bucket("member_id"))
        append_once(received, bucketed_df)
        affected_partitions = F.collect_set(received.partition_name())
        earliest_ts, buckets = bucketed_df.agg(
            F.min("ingestion_ts"), affected_partitions
        ).first()
        if earliest_ts and earliest_ts <= (last_load(history) or datetime.min):
            MEMBER_HISTORY.restate(
                history, batch_df, received.read(buckets).select(*batch_df.columns)
            )
        else:
            MEMBER_HISTORY.advance(history, batch_df)

    return feed.start(
        stage_members(feed.read(schemas.MEMBER_LOADS_SCHEMA)), write_batch
    )
