"""Helpers for HTTP headers, stored as ordered name/value arrays, and RFC 9111 caching rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName

HEADERS_TYPE = "array<struct<name: string, value: string>>"

# Headers that apply to a single connection and so do not describe a stored response.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# Headers needed to interpret the stored payload. A response without a body must not change them.
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def header(headers: ColumnOrName, name: str) -> Column:
    """Return the first non-empty value of a header, or null. The name is case-insensitive."""
    return F.get(F.array_remove(_get_header_values(headers, name), ""), 0)


def merge_headers(stored: ColumnOrName, incoming: ColumnOrName) -> Column:
    """Update a stored response's headers with the allowed headers of a 304 response.

    An incoming header replaces all stored headers of the same name and is appended after the rest.
    """
    connection_options = F.split(
        F.lower(F.array_join(_get_header_values(incoming, "Connection"), ",")),
        r"\s*,\s*",
    )
    excluded_names = F.concat(
        F.lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), connection_options
    )
    updates = _without(incoming, excluded_names)
    updated_names = F.transform(updates, lambda field: F.lower(field["name"]))
    return F.coalesce(F.concat(_without(stored, updated_names), updates), stored)


def etags_match(stored: Column, incoming: Column) -> Column:
    """Check whether a 304's ETag matches the stored one. A strong ETag requires an exact match."""
    return (incoming == stored) | (incoming == F.concat(F.lit("W/"), stored))


def _get_header_values(headers: ColumnOrName, name: str) -> Column:
    return F.filter(headers, lambda field: F.lower(field["name"]) == name.lower())[
        "value"
    ]


def _without(headers: ColumnOrName, names: Column) -> Column:
    """Drop the headers listed in ``names``, which must be lower case and is evaluated once per row."""

    def filter_headers(excluded_names: Column) -> Column:
        return F.filter(
            headers,
            lambda field: ~F.array_contains(excluded_names, F.lower(field["name"])),
        )

    return F.transform(F.array(names), filter_headers)[0]
