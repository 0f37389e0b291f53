"""License signature rules and a parser for their text format."""

import re
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

# Signature kind for plain phrases that are always counted and labelled, even when suppressed.
BASE = "base"

_PATTERN_MACROS = {
    "<v>": "(version |v ?)?",
    "<lic>": "licen[cs]e",
    "<later>": "or (any )?(later|newer)",
    "<gap>": r"(\S{1,40} ){0,8}?",
}


class Signature(NamedTuple):
    """A pattern over lowercase words that can only match texts containing ``keyword``."""

    label: str
    keyword: str
    pattern: str
    kind: str
    confidence: float


def load_default_signatures() -> list[Signature]:
    """Load the bundled signatures in descending priority order."""
    return list(
        parse_signatures((files(__package__) / "signatures.txt").read_text("utf-8"))
    )


def parse_signatures(content: str) -> Iterator[Signature]:
    """Parse signatures in the format documented in the header of ``signatures.txt``."""
    kind, confidence = "name", "0.8"
    for line in map(str.strip, content.splitlines()):
        if line.startswith("["):
            kind, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            label, keyword, pattern = line.split(" : ", 2)
            pattern = re.sub(r"<\w+>", lambda match: _PATTERN_MACROS[match[0]], pattern)
            yield Signature(label, keyword, pattern, kind, float(confidence))
