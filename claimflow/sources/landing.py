"""Header-based parsing of the landing archive, which stores delivered files as one row per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import parse_csv_line, is_blank, parse_field
from claimflow.operators.joins import lookup_join
from claimflow.schemas import CLAIM_FIELDS, Schema
from claimflow.sources.raw_zone import SUFFIX
from claimflow.sources.scratch import materialize_with_metrics
from claimflow.sources.table import Table

FILE_KEYS = ("dataset", "file_name")

# The declared claim fields plus columns added later by senders.
EVOLVED_CLAIM_FIELDS = {
    **CLAIM_FIELDS,
    "ingestion_ts": "string",
    "year": "string",
    "month": "string",
    "channel": "string",
}


def is_completed_csv_upload() -> Column:
    """Return a predicate matching the file names of completed CSV uploads."""
    return F.col("file_name").endswith(SUFFIX)


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each non-blank file's ``header``, its line number ``header_no`` and column ``names``.

    The header is the first non-blank line. Column names are trimmed and lowercased.
    """
    return (
        lines.where(~is_blank("line"))
        .groupBy(*FILE_KEYS)
        .agg(
            F.min_by("line", "line_no").alias("header"),
            F.min("line_no").alias("header_no"),
        )
        .withColumn(
            "names", F.transform(parse_csv_line("header"), lambda n: F.lower(F.trim(n)))
        )
    )


def append_by_name(table: Table, lines: DataFrame, schema: Schema) -> None:
    """Append records from one dataset's new files to a table, matching fields by header name.

    Files may reorder or omit columns; columns not in ``schema`` are ignored. Only columns present
    in at least one file are written, and the table schema evolves to include any new ones. Files
    already in the table are skipped, so retries are idempotent.
    """
    lines = lines.where(is_completed_csv_upload())
    headers = extract_file_headers(lines)
    if table.exists():
        headers = headers.join(
            table.read().select("file_name").distinct(), "file_name", "anti"
        )

    has_column = {name: F.bool_or(F.array_contains("names", name)) for name in schema}
    headers, is_present = materialize_with_metrics(headers, "headers", **has_column)
    columns = [name for name in schema if is_present[name]]

    positions = F.array(
        *[(F.array_position("names", name) - 1).cast("int") for name in columns]
    )
    file_layouts = headers.select(*FILE_KEYS, "header_no", positions.alias("places"))
    records = (
        lookup_join(lines.where(~is_blank("line")), file_layouts, FILE_KEYS, "inner")
        .where("line_no > header_no")
        .select("file_name", "places", parse_csv_line("line").alias("fields"))
    )
    parsed_cols = [
        parse_field(F.get("fields", F.get("places", index)), schema[name]).alias(name)
        for index, name in enumerate(columns)
    ]
    table.append(records.select("file_name", *parsed_cols))
