"""Delivery audits: file structure, raw value profiling, suspicious amounts and rejected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import parse_timestamp
from claimflow.functions.money import zero_if_null
from claimflow.functions.text import is_blank, parse_id, split_fields
from claimflow.models.clean import (
    DEDUP_ORDER_COLUMNS,
    has_required_ids,
    standardise_claims,
)
from claimflow.operators.frames import create_literal_df, union_all
from claimflow.operators.joins import lookup_join
from claimflow.operators.latest import greatest_per_key
from claimflow.schemas import CLAIM_FIELDS, DATASET_FIELDS
from claimflow.sources.landing import (
    FILE_KEYS,
    extract_file_headers,
    is_completed_csv_upload,
)
from claimflow.sources.scratch import materialize
from claimflow.sources.table import Table


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate each delivered file's header against its schema and count malformed lines.

    Positional parsing silently accepts swapped columns and missing or extra fields, so this audit
    reports them. Lines are pre-aggregated by field count so that it scales to large files.
    """
    field_count = F.when(~is_blank("line"), F.size(split_fields("line")))
    line_counts = lines.groupBy(*FILE_KEYS, field_count.alias("width")).count()

    header_matches = F.lit(False)
    for dataset, schema in DATASET_FIELDS.items():
        prefix_matches = F.slice("names", 1, len(schema)).eqNullSafe(
            F.lit(list(schema))
        )
        header_matches |= (F.col("dataset") == dataset) & prefix_matches

    def count_lines(condition: str) -> Column:
        return zero_if_null(F.sum(F.when(F.expr(condition), F.col("count"))))

    return (
        lookup_join(line_counts, extract_file_headers(lines), FILE_KEYS)
        .withColumns(
            {"picked_up": is_completed_csv_upload(), "header_matches": header_matches}
        )
        .groupBy(*FILE_KEYS, "picked_up", "header", "header_matches")
        .agg(
            F.greatest(count_lines("width IS NOT NULL") - 1, F.lit(0)).alias("records"),
            count_lines("width < size(names)").alias("short_records"),
            count_lines("width > size(names)").alias("long_records"),
            count_lines("width IS NULL").alias("blank_lines"),
        )
    )


def profile_claims(raw_df: DataFrame) -> DataFrame:
    """Count missing, padded, distinct and unparseable values in each raw claim string column.

    Rows are pre-aggregated by value, so each distinct value is evaluated only once.
    """
    string_columns = [name for name, dtype in CLAIM_FIELDS.items() if dtype == "string"]
    counts = (
        raw_df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count placeholder rows keep every column in the profile when the delivery is empty.
    schema = {"column_name": "string", "count": "bigint"}
    placeholders = create_literal_df(
        raw_df.sparkSession, [(name, 0) for name in string_columns], schema
    )

    field = F.col("column_name")
    is_present = ~is_blank("value")
    is_unparseable = F.when(
        field.isin("member_id", "provider_id"), parse_id("value").isNull()
    ).when(
        field.isin("claim_date", "adjudicated_date"), parse_timestamp("value").isNull()
    )

    def count_rows(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("count"))))

    return (
        union_all([counts, placeholders])
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows(~is_present).alias("missing"),
            count_rows(is_present & (F.trim("value") != F.col("value"))).alias(
                "padded"
            ),
            F.count_if(is_present).alias("distinct_values"),
            count_rows(is_present & is_unparseable).alias("unparseable"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def sample_nonpositive_amounts(claims: DataFrame, sample_size: int = 10) -> DataFrame:
    """Return the first clean claims by ID with ``amount <= 0``, plus the total count of matches."""
    nonpositive_df = claims.where("amount <= 0").select("claim_id", "amount")
    total_count = nonpositive_df.agg(F.count("*")).scalar()
    return (
        nonpositive_df.orderBy("claim_id")
        .limit(sample_size)
        .withColumn("suspect_claims", total_count)
    )


def quarantine_claims(table: Table, raw_df: DataFrame) -> None:
    """Write each record rejected by cleaning with its ``reason``, cleaned and ``raw`` fields.

    Rejected records are found by an anti join on a generated row ID, because window ranking would
    send all rows of a heavily duplicated claim to one task and cause skew. Raises ``ValueError``
    if the retained and rejected counts don't sum to the delivered count.
    """
    records = standardise_claims(raw_df.withColumn("raw", F.struct("*")))
    records = materialize(
        records.withColumn("record", F.monotonically_increasing_id()), "records"
    )
    valid_df = records.where(has_required_ids())
    deduplicated_df = greatest_per_key(
        valid_df, ["claim_id"], [*DEDUP_ORDER_COLUMNS, "record"]
    )
    reason = (
        F.when(F.col("claim_id").isNull(), "MISSING_CLAIM_ID")
        .when(is_blank("raw.member_id"), "MISSING_MEMBER_ID")
        .when(F.col("member_id").isNull(), "BAD_MEMBER_ID")
        .otherwise("DUPLICATE")
    )
    rejected_df = records.join(deduplicated_df.select("record"), "record", "anti").drop(
        "record"
    )
    rejected_count = table.overwrite(rejected_df.select(reason.alias("reason"), "*"))

    delivered_count, retained_count = records.agg(
        F.count("*"), F.count_distinct(F.when(has_required_ids(), F.col("claim_id")))
    ).first()
    if retained_count + rejected_count != delivered_count:
        raise ValueError(
            f"{retained_count} kept and {rejected_count} discarded of {delivered_count} records"
        )
