"""Provider network analysis: shared members and member transitions between providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.graph import symmetrise_edges, connected_components, page_rank
from claimflow.operators.ordered import previous_non_null, add_running_aggregates
from claimflow.operators.similarity import find_overlapping_sets
from claimflow.sources.scratch import materialize

MIN_SHARED_MEMBERS = 3


def shared_members(
    claims: DataFrame, min_shared: int = MIN_SHARED_MEMBERS
) -> DataFrame:
    """Return provider pairs with at least ``min_shared`` members in common, and their overlap."""
    return find_overlapping_sets(_provider_member_sets(claims), min_shared).toDF(
        "provider_id_a",
        "provider_id_b",
        "shared_members",
        "members_a",
        "members_b",
        "overlap",
    )


def provider_groups(
    claims: DataFrame, min_shared: int = MIN_SHARED_MEMBERS, min_overlap: float = 0.25
) -> DataFrame:
    """Assign every billing provider to its connected component in the shared-member graph.

    Two providers are linked if they share at least ``min_shared`` members and their member sets
    have a Jaccard similarity of at least ``min_overlap``. A group's id is its lowest provider id.
    """
    member_sets = _provider_member_sets(claims)
    linked_pairs = find_overlapping_sets(member_sets, min_shared, min_overlap)
    edges = materialize(
        linked_pairs.selectExpr("owner_a AS source", "owner_b AS target"), "links"
    )
    degrees = symmetrise_edges(edges).groupBy(F.col("source").alias("node")).count()
    return (
        member_sets.selectExpr("owner AS node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .selectExpr(
            "node AS provider_id",
            "coalesce(component, node) AS group_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(count, 0) AS links",
        )
    )


def member_moves(claims: DataFrame, within_days: int = 30) -> DataFrame:
    """Count provider changes between members' consecutive claims at most ``within_days`` apart."""
    visits = claims.select("member_id", "claim_ts", "claim_id", "provider_id").dropna()
    previous_visit = {"last": previous_non_null(F.struct("provider_id", "claim_ts"))}
    return (
        add_running_aggregates(
            visits, ["member_id"], ["claim_ts", "claim_id"], previous_visit
        )
        .where(F.datediff("claim_ts", "last.claim_ts") <= within_days)
        .selectExpr("last.provider_id AS source", "provider_id AS target")
        .where("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def provider_pagerank(claims: DataFrame) -> DataFrame:
    """Return each provider's inbound and outbound member moves and its PageRank, accurate to 1%."""
    return page_rank(member_moves(claims)).toDF(
        "provider_id", "moves_in", "moves_out", "score"
    )


def _provider_member_sets(claims: DataFrame) -> DataFrame:
    """Return distinct provider-member pairs as ``owner`` and ``element`` columns."""
    pairs = (
        claims.selectExpr("provider_id AS owner", "member_id AS element")
        .dropna()
        .distinct()
    )
    return materialize(pairs, "patients")
