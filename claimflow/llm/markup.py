"""Linear-time HTML tokenizer.

The standard library parser takes quadratic time on unclosed tags, fails on very long character
references, and handles malformed markup differently across Python releases. A single such page in a
crawl would stall the whole job.
"""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Once its prefix matches, each alternative succeeds (at end of input if needed), avoiding rescans.
_MARKUP_PATTERN = re.compile(
    r"""
    < (?P<ends>/?) (?P<name>[A-Za-z][^\s/>]*+)
      (?P<attributes>(?: [^=/>]++ | =\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+) | /(?!>) )*+)
      (?P<closing>/?>|\Z)
    | <!-- (?: -?> | .*?(?:--!?>|\Z) )
    | <[!?/] [^>]*+ >?
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for name in ("script", "style")
}
# Eight significant digits already exceed the Unicode range, so the rest can safely be truncated.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class StartTag(NamedTuple):
    """An opening tag. Names are lowercased, and duplicate attributes keep their first value."""

    name: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    """A closing tag, which may have no matching opening tag."""

    name: str


def tokenize_html(page: str) -> Iterator[StartTag | EndTag | str]:
    """Yield tags and decoded text, skipping comments, declarations, and script and style content.

    A self-closing tag yields both a start and an end tag. As in a browser, an unterminated tag,
    comment or script consumes the rest of the page, and a ``<`` that opens none of these is text.
    """
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        if position < match.start():
            yield _decode_entities(page[position : match.start()])
        position = match.end()
        if not match["closing"]:
            continue
        name = match["name"].lower()
        if not match["ends"]:
            yield StartTag(name, _parse_attributes(match["attributes"]))
        if match["ends"] or match["closing"] == "/>":
            yield EndTag(name)
        elif name in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).start()
    if position < len(page):
        yield _decode_entities(page[position:])


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    pairs = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    return {name.lower(): _decode_entities("".join(values)) for name, *values in pairs}


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
