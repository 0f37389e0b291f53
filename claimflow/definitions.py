"""Reference SQL definitions of the expected query results.

Each package stores its definitions in its ``sql`` directory, in the DuckDB dialect. They favour
readability over scalability, and the tests validate every query against its definition. A
``${name}`` placeholder references another definition.
"""

import re
from pathlib import Path


def list_definitions() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_find_sql_files())


def load_definition(name: str) -> str:
    """Load a definition's SQL with all placeholders expanded."""
    return expand_definitions(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Replace each ``${name}`` placeholder with that definition's SQL, in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
