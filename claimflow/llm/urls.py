"""Column expressions for parsing and canonicalising URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName, as_column

# Query parameters that track the traffic source and never affect the content.
_TRACKING_PARAM = (
    r"^(utm_[a-z]+|gclid|dclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)(=|\z)"
)
_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"
# Escapes of unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE = "(?i)%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return F.translate(text, _UPPER, _UPPER.lower())


def host(url: ColumnOrName) -> Column:
    """Extract the lower-cased text from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, r"://([^/?#]*)"))


def path(url: ColumnOrName) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def canonical_url(url: ColumnOrName) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Scheme and host are lower-cased. Credentials, default ports, the host's trailing dot, the fragment
    and tracking parameters are removed. Remaining parameters are sorted, and an empty path becomes
    ``/``. Percent-encoding and the segments ``.`` and ``..`` are normalised per RFC 3986.
    """
    url = F.trim(as_column(url))
    origin = F.concat(
        ascii_lower(F.substring_index(url, "://", 1)),
        F.lit("://"),
        F.regexp_replace(F.substring_index(host(url), "@", -1), r"\.(?=(:\d*)?\z)", ""),
    )
    origin = F.regexp_replace(
        origin, r"^(?:(http://.*):(?:80)?|(https://.*):(?:443)?)\z", "$1$2"
    )
    params = F.split(
        _normalise_percent_encoding(_extract_url_part(url, r"://[^?#]*\?([^#]*)")), "&"
    )
    content_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM)
    )
    query = F.nullif(F.array_join(F.sort_array(content_params), "&"), F.lit(""))
    resolved_path = _remove_dot_segments(_normalise_percent_encoding(path(url)))
    base_url = F.concat(origin, F.regexp_replace(resolved_path, r"^\z", "/"))
    return F.when(host(url) != "", F.concat_ws("?", base_url, query))


def _normalise_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and upper-case the remaining escapes."""

    def normalise_escape(part: Column) -> Column:
        hex_digits = F.substring(part, 2, 2)
        suffix = F.substr(part, F.lit(4))
        return (
            F.when(~part.rlike(f"^{_PERCENT_ESCAPE}"), part)
            .when(
                ~part.rlike(f"^{_UNRESERVED_ESCAPE}"),
                F.concat(F.lit("%"), F.upper(hex_digits), suffix),
            )
            .otherwise(F.concat(F.unhex(hex_digits).cast("string"), suffix))
        )

    parts = F.transform(F.split(text, f"(?={_PERCENT_ESCAPE})"), normalise_escape)
    return F.when(text.contains("%"), F.array_join(parts, "")).otherwise(text)


def _remove_dot_segments(url_path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of a path without going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        last_segment = F.substring_index(acc, "/", -1)
        parent = F.left(acc, F.length(acc) - F.length(last_segment) - 1)
        child = F.concat_ws("/", acc, segment)
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    relative_path = F.substr(F.regexp_replace(url_path, r"/\.\.?\z", "$0/"), F.lit(2))
    resolved_path = F.aggregate(F.split(relative_path, "/"), F.lit(""), apply_segment)
    return F.when(url_path.contains("/."), resolved_path).otherwise(url_path)


def _extract_url_part(url: ColumnOrName, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
