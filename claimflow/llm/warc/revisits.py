"""Reconstruct the full response for each "304 Not Modified" revisit record.

The as-of join is a running "last response" aggregate over each URL's captures, with skewed URLs
split into time ranges. Payloads are excluded from it and joined afterwards in a single shuffle.
"""

import hashlib
from base64 import b16encode, b32encode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.keys import hash_bucket
from claimflow.llm.urls import canonical_url
from claimflow.llm.warc.headers import etags_match, header, merge_headers
from claimflow.operators.frames import get_shuffle_partitions
from claimflow.operators.joins import lookup_join
from claimflow.operators.ordered import previous_non_null, add_running_aggregates
from claimflow.sources.scratch import materialize, materialize_with_metrics

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Some crawlers record the digest of the 304's own empty body, which can't be used for validation.
_EMPTY_DIGESTS = [
    f"{algorithm}:{encode(hashlib.new(algorithm).digest()).decode().lower().rstrip('=')}"
    for algorithm in ("sha1", "sha256")
    for encode in (b16encode, b32encode)
]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the parsed records, with its ``outcome``.

    Each revisit is matched to the latest strictly earlier full response for its canonical URL.
    A full response has status 200 and is neither truncated nor corrupt. Timestamp ties are broken
    by the greatest record id. ``response_id`` and ``response_date`` identify the match.
    Outcomes are:

    - ``resolved``: the validators match, or neither side has any. Only this outcome populates
      ``http_headers`` (the stored headers, updated with the revisit's) and ``payload``.
    - ``validator_mismatch``: the payload digests or ETags differ or, if the ETags can't be compared,
      the Last-Modified dates do. The revisit refers to a version other than the last one captured.
    - ``unverified``: validators exist, but none is present on both sides.
    - ``no_earlier_response``, and ``incomplete_record`` for a revisit without a URL or a date.

    Duplicate revisits are preserved, duplicate responses count once, and other columns are ignored.
    """
    captures = materialize(_select_captures(records), "captures")
    revisits, metrics = materialize_with_metrics(_match_revisits(captures), "revisits")
    payloads = records.where(_is_full_response()).select(_payload_key(), "payload")
    return _join_payloads(revisits, metrics["count"], payloads)


def _is_full_response() -> Column:
    return F.expr(
        "warc_type = 'response' AND http_status = 200"
        " AND truncated IS NULL AND problem IS NULL AND payload IS NOT NULL"
    )


def _payload_key() -> Column:
    return F.unhex(F.sha2("payload", 256)).alias("payload_key")


def _select_captures(records: DataFrame) -> DataFrame:
    """Select the revisits and full responses, replacing each payload with its hash as a join key."""
    is_not_modified = F.col("profile").endswith(NOT_MODIFIED_PROFILE) | (
        F.col("http_status") == 304
    )
    is_revisit = (F.col("warc_type") == "revisit") & is_not_modified
    digest = F.btrim(F.lower("payload_digest"), F.lit("="))
    validators = F.struct(
        F.coalesce(header("http_headers", "ETag"), "warc_etag").alias("etag"),
        header("http_headers", "Last-Modified").alias("modified"),
        F.when(~(is_revisit & digest.isin(_EMPTY_DIGESTS)), digest).alias("digest"),
    )
    captures = records.where(is_revisit | _is_full_response()).select(
        "record_id",
        "target_uri",
        canonical_url("target_uri").alias("canonical_url"),
        "warc_date",
        (F.col("warc_type") == "response").alias("is_response"),
        validators.alias("validators"),
        "http_headers",
        _payload_key(),
    )
    return captures.withColumn("capture", F.xxhash64(*captures.columns))


def _match_revisits(captures: DataFrame) -> DataFrame:
    """Return each revisit with its outcome and, if resolved, its merged headers and payload key."""
    is_candidate = F.expr(
        "is_response AND canonical_url IS NOT NULL AND warc_date IS NOT NULL"
    )
    response = F.struct(
        "record_id", "warc_date", "validators", "http_headers", "payload_key"
    )
    order_cols = ["warc_date", "is_response", "record_id", "capture"]
    aggregates = {"stored": previous_non_null(F.when(is_candidate, response))}
    revisits = add_running_aggregates(
        captures, ["canonical_url"], order_cols, aggregates
    ).where("NOT is_response")

    is_resolved = F.col("outcome") == "resolved"
    return revisits.withColumn("outcome", _classify_outcome()).select(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        "outcome",
        F.col("stored.record_id").alias("response_id"),
        F.col("stored.warc_date").alias("response_date"),
        F.when(is_resolved, merge_headers("stored.http_headers", "http_headers")).alias(
            "http_headers"
        ),
        F.when(is_resolved, F.col("stored.payload_key")).alias("payload_key"),
    )


def _classify_outcome() -> Column:
    incoming = F.col("validators")
    stored = F.col("stored.validators")
    digests_match = _digests_match(stored["digest"], incoming["digest"])
    validators_match = F.coalesce(
        etags_match(stored["etag"], incoming["etag"]),
        incoming["modified"] == stored["modified"],
        digests_match,
    )
    any_validator = F.coalesce(
        incoming["etag"], incoming["modified"], stored["etag"], stored["modified"]
    )
    return (
        F.when(F.isnull("canonical_url") | F.isnull("warc_date"), "incomplete_record")
        .when(F.isnull("stored"), "no_earlier_response")
        .when(~digests_match | ~validators_match, "validator_mismatch")
        .when(validators_match | any_validator.isNull(), "resolved")
        .otherwise("unverified")
    )


def _digests_match(stored: Column, incoming: Column) -> Column:
    """Compare two digests; null unless they share an algorithm and encoding (inferred from length)."""
    same_algorithm = F.substring_index(stored, ":", 1) == F.substring_index(
        incoming, ":", 1
    )
    return F.when(
        same_algorithm & (F.length(stored) == F.length(incoming)), stored == incoming
    )


def _join_payloads(
    revisits: DataFrame, revisit_count: int, payloads: DataFrame
) -> DataFrame:
    """Join payloads to revisits, salting hot keys and replicating their payloads to avoid skew.

    A key is hot only if it has more revisits than an average partition, so the broadcast table has
    fewer rows than there are partitions.
    """
    rows_per_partition = max(revisit_count / get_shuffle_partitions(revisits), 1)
    salt_counts = revisits.groupBy("payload_key").agg(
        F.ceil(F.count("*") / rows_per_partition).alias("salts")
    )
    hot_keys = F.broadcast(salt_counts.where("salts > 1"))
    num_salts = F.coalesce("salts", F.lit(1)).cast("int")

    salted_revisits = lookup_join(revisits, hot_keys, ["payload_key"])
    salted_revisits = salted_revisits.withColumn(
        "salt", hash_bucket(num_salts, "record_id", "target_uri", "warc_date")
    )
    salted_payloads = (
        lookup_join(payloads, hot_keys, ["payload_key"])
        .select(
            "payload_key",
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
            "payload",
        )
        .dropDuplicates(["payload_key", "salt"])
    )
    return salted_revisits.join(salted_payloads, ["payload_key", "salt"], "left").drop(
        "payload_key", "salt", "salts"
    )
