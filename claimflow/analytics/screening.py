"""Fraud and error screening: duplicate bills and members, outliers, resubmissions and audits."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.claims import has_status, value_bucket
from claimflow.functions.money import ordinary, ratio
from claimflow.operators.frames import union_all
from claimflow.operators.itemsets import find_frequent_itemsets
from claimflow.operators.joins import lookup_join
from claimflow.operators.ordered import (
    previous_non_null,
    running_sum,
    add_running_aggregates,
)
from claimflow.operators.quantiles import compute_distribution, percentile
from claimflow.operators.similarity import find_pairs_within_one_edit
from claimflow.rules import PAID, REFUSED_STATUSES
from claimflow.sources.scratch import materialize

SERVICE_KEY = ("member_id", "provider_id", "diagnosis")

# The audit samples one in every N claims, with N set per value bucket.
AUDIT_SAMPLING_INTERVALS = {"HIGH": 10, "NORMAL": 100}


def find_duplicate_billings(claims: DataFrame, within_days: int = 3) -> DataFrame:
    """Find claims that repeat an earlier claim's service key and amount within ``within_days``."""
    billed_claims = (
        claims.where("amount > 0")
        .dropna(subset=[*SERVICE_KEY, "claim_ts"])
        .select(
            *SERVICE_KEY,
            "amount",
            "claim_ts",
            "claim_id",
            has_status(PAID).alias("paid"),
        )
    )
    claims_with_previous = add_running_aggregates(
        billed_claims,
        [*SERVICE_KEY, "amount"],
        ["claim_ts", "claim_id"],
        {"twin": previous_non_null(F.struct("claim_id", "claim_ts", "paid"))},
    )
    return claims_with_previous.selectExpr(
        "claim_id",
        "twin.claim_id AS previous_claim_id",
        "member_id",
        "provider_id",
        "amount",
        "datediff(claim_ts, twin.claim_ts) AS days_apart",
        "(paid AND twin.paid) IS TRUE AS paid_twice",
    ).where(F.col("days_apart") <= within_days)


def find_amount_outliers(
    claims: DataFrame, min_claims: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find claims whose billed amount exceeds ``Q3 + iqr_multiplier * IQR`` for their diagnosis.

    Quartiles are computed exactly over positive amounts, for diagnoses with at least ``min_claims``.
    """
    billed_claims = claims.where("amount > 0 AND diagnosis IS NOT NULL")
    billed_claims = materialize(
        billed_claims.select("claim_id", "provider_id", "diagnosis", "amount"), "billed"
    )
    quartiles = [(ordinary("q1"), ordinary("q3")), (F.col("q1"), F.col("q3"))]
    upper_fence = F.coalesce(
        *[(q3 + (q3 - q1) * iqr_multiplier).cast("double") for q1, q3 in quartiles]
    )
    thresholds = (
        compute_distribution(billed_claims, ["diagnosis"], "amount")
        .where(F.col("total") >= min_claims)
        .groupBy("diagnosis")
        .agg(percentile("amount", 25).alias("q1"), percentile("amount", 75).alias("q3"))
        .withColumn("fence", upper_fence)
    )
    return lookup_join(billed_claims, thresholds, ["diagnosis"], "inner").where(
        "amount > fence"
    )


def find_resubmission_chains(claims: DataFrame, within_days: int = 60) -> DataFrame:
    """Find claims resubmitted within ``within_days`` of a refused claim, with parent and root IDs.

    The parent is the latest earlier refused claim for the same service, and a longer gap starts a
    new chain. The root is the first claim in the chain, and the depth is the number of preceding
    refusals in it. Both are computed in one ordered pass, without recursive joins.
    """
    valid_claims = claims.dropna(subset=[*SERVICE_KEY, "claim_ts"])
    submissions = materialize(
        valid_claims.select(*SERVICE_KEY, "claim_ts", "claim_id", "status"), "filed"
    )
    # Add one marker row per service and timestamp with refusals. Markers sort after claims with
    # the same timestamp, so a claim's parent is always strictly earlier.
    refusal_markers = (
        submissions.where(has_status(*REFUSED_STATUSES))
        .groupBy(*SERVICE_KEY, "claim_ts")
        .agg(F.max("claim_id").alias("claim_id"), F.lit(1).alias("marker"))
    )
    is_marker = F.col("marker") == 1
    has_parent = F.expr(
        f"(datediff(claim_ts, parent.claim_ts) <= {within_days}) IS TRUE"
    )
    refusal = F.struct("claim_id", "claim_ts")
    chain_start = F.when(
        is_marker & ~has_parent, F.struct("claim_id", "claim_ts", "refusals")
    )
    timeline = add_running_aggregates(
        union_all([submissions.withColumn("marker", F.lit(0)), refusal_markers]),
        SERVICE_KEY,
        ["claim_ts", "marker", "claim_id"],
        {
            "parent": previous_non_null(F.when(is_marker, refusal)),
            "refusals": running_sum("marker"),
        },
        {"root": previous_non_null(chain_start)},
    )
    return timeline.where(~is_marker & has_parent).selectExpr(
        "claim_id",
        "parent.claim_id AS parent_claim_id",
        "root.claim_id AS root_claim_id",
        "int(refusals - root.refusals + 1) AS depth",
        "datediff(claim_ts, root.claim_ts) AS days_since_root",
        "status",
    )


def find_duplicate_members(members: DataFrame) -> DataFrame:
    """Find member pairs with the same age, gender and state, and names within edit distance 1."""
    blocking_keys = ("age", "gender", "state")
    normalized_members = (
        members.dropna(subset=blocking_keys)
        .select(
            "member_id",
            "member_name",
            *blocking_keys,
            F.lower(F.trim("member_name")).alias("name"),
        )
        .where("name != ''")
    )
    return find_pairs_within_one_edit(
        normalized_members, "member_id", "name", blocking_keys
    ).selectExpr(
        "a.member_id AS member_id_a",
        "b.member_id AS member_id_b",
        "a.member_name AS name_a",
        "b.member_name AS name_b",
        "edits",
    )


def frequent_diagnosis_sets(
    claims: DataFrame,
    max_size: int = 4,
    min_support: Fraction = Fraction(1, 100),
    min_members: int = 5,
) -> DataFrame:
    """Find frequent itemsets of two or more diagnoses across members, with support and lift."""
    baskets = claims.where("diagnosis != ''").selectExpr(
        "member_id AS basket", "diagnosis AS item"
    )
    itemsets = find_frequent_itemsets(
        baskets, max_size, min_support, min_members
    ).where("size >= 2")
    return itemsets.withColumnsRenamed(
        {"items": "diagnoses", "size": "set_size", "baskets": "members"}
    )


def audit_sample(claims: DataFrame, seed: str = "audit:") -> DataFrame:
    """Draw a sample stratified by status and value bucket, with a sampling weight per claim.

    Each stratum contributes the claims with the lowest SHA-256 digests of ``seed`` and claim ID, so
    an auditor can reproduce the sample. Digests are uniformly distributed, so their prefixes split
    a stratum into evenly sized hash buckets (``cell``). Cumulative counts identify the buckets that
    contain sampled claims, and only those are ranked, each in its own window partition.
    """
    stratum_keys = ["status", "claim_value_bucket"]
    digest = F.sha2(F.concat(F.lit(seed), "claim_id"), 256)
    bucketed_claims = claims.withColumns(
        {"claim_value_bucket": value_bucket(), "cell": digest.substr(1, 4)}
    )
    bucketed_claims = materialize(
        bucketed_claims.select("claim_id", *stratum_keys, "amount", "cell"), "strata"
    )

    stratum_window = Window.partitionBy(*stratum_keys)
    sampling_interval = _lookup_by_bucket(AUDIT_SAMPLING_INTERVALS)
    sampled_buckets = (
        bucketed_claims.groupBy(*stratum_keys, "cell")
        .count()
        .withColumn("stratum_claims", F.sum("count").over(stratum_window))
        .withColumn(
            "stratum_sampled", F.ceil(F.col("stratum_claims") / sampling_interval)
        )
        .withColumn(
            "ahead",
            F.sum("count").over(stratum_window.orderBy("cell")) - F.col("count"),
        )
        .where("ahead < stratum_sampled")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*stratum_keys, "cell").orderBy(digest)
    )
    return (
        lookup_join(bucketed_claims, sampled_buckets, [*stratum_keys, "cell"], "inner")
        .withColumn("place", F.col("ahead") + rank_in_bucket)
        .where("place <= stratum_sampled")
        .select(
            "claim_id", *stratum_keys, "amount", "stratum_claims", "stratum_sampled"
        )
        .withColumn("weight", ratio("stratum_claims", "stratum_sampled"))
    )


def _lookup_by_bucket(values_by_bucket: dict[str, int]) -> Column:
    map_literals = [F.lit(item) for entry in values_by_bucket.items() for item in entry]
    return F.create_map(*map_literals)[F.col("claim_value_bucket")]
