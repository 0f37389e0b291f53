"""Extract alias edges (``source``, ``target``) between URLs that resolve to the same content."""

import re
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.kernels import append_columns, sanitise_text
from claimflow.llm.markup import EndTag, StartTag, tokenize_html
from claimflow.llm.warc.headers import header

REDIRECT_STATUSES = (301, 302, 303, 307, 308)

_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.I
)
# Browsers ignore tags nested inside these elements.
_INERT_TAGS = frozenset("iframe noembed noframes template textarea title xmp".split())


def extract_html_aliases(pages: DataFrame) -> DataFrame:
    """Return edges from each ``url`` to its HTML head's canonical link and any meta refresh target."""
    candidates = pages.where(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    page = F.struct(
        sanitise_text("url").alias("url"), sanitise_text("html").alias("html")
    )
    with_targets = append_columns(
        candidates.select("url", "html"),
        page,
        _extract_targets_batch,
        "targets array<string>",
    )
    return with_targets.select(
        F.col("url").alias("source"), F.explode("targets").alias("target")
    )


def extract_http_redirects(records: DataFrame) -> DataFrame:
    """Return an edge from each WARC redirect record's URL to its resolved ``Location`` header."""
    location = header("http_headers", "Location").alias("location")
    redirects = records.where(F.col("http_status").isin(*REDIRECT_STATUSES))
    redirects = redirects.select(F.col("target_uri").alias("source"), location).dropna()
    resolved = append_columns(
        redirects,
        F.struct("source", "location"),
        _resolve_locations_batch,
        "target string",
    )
    return resolved.select("source", "target").dropna()


def _extract_targets_batch(pages: pa.Array) -> list:
    return [[_extract_alias_targets(**page) for page in pages.to_pylist()]]


def _resolve_locations_batch(moves: pa.Array) -> list:
    return [
        [
            _resolve_url(redirect["source"], redirect["location"])
            for redirect in moves.to_pylist()
        ]
    ]


def _extract_alias_targets(url: str, html: str) -> list[str]:
    base_url, references, tokens = None, [], tokenize_html(html)
    for tag, attrs in (token for token in tokens if isinstance(token, StartTag)):
        if tag == "body":
            break
        if tag == "base":
            base_url = base_url or _resolve_url(url, attrs.get("href", ""))
        elif tag == "link" and "canonical" in attrs.get("rel", "").lower().split():
            references.append(attrs.get("href", ""))
        elif tag == "meta":
            references.append(_parse_meta_refresh(attrs))
    targets = {_resolve_url(base_url or url, reference) for reference in references}
    # Browsers also follow a meta refresh in the body, but canonical links there are ignored.
    for tag, attrs in _iter_active_tags(tokens):
        if tag == "base":
            base_url = base_url or _resolve_url(url, attrs.get("href", ""))
        elif tag == "meta":
            targets.add(_resolve_url(base_url or url, _parse_meta_refresh(attrs)))
    return sorted(targets - {None})


def _iter_active_tags(tokens: Iterator[StartTag | EndTag | str]) -> Iterator[StartTag]:
    inert_stack = []
    for token in tokens:
        if isinstance(token, EndTag) and inert_stack[-1:] == [token.name]:
            inert_stack.pop()
        elif isinstance(token, StartTag):
            # Only <template> can contain nested elements; the other inert tags contain raw text.
            if token.name in _INERT_TAGS and inert_stack[-1:] in ([], ["template"]):
                inert_stack.append(token.name)
            elif not inert_stack:
                yield token


def _parse_meta_refresh(attrs: dict[str, str]) -> str:
    match = _REFRESH_PATTERN.match(attrs.get("content", ""))
    return (
        match[1] if match and attrs.get("http-equiv", "").lower() == "refresh" else ""
    )


def _resolve_url(base_url: str, reference: str) -> str | None:
    """Resolve a reference to an absolute URL, or return None if it is empty or malformed."""
    try:
        return urljoin(base_url, reference.strip()) if reference.strip() else None
    except ValueError:
        return None
