"""Expressions for normalising raw strings and parsing numbers and CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName, as_column

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    text = as_column(text)
    return F.when(text != "", text)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return F.trim(empty_to_null(text))


def upper_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a code, such as a status or state."""
    return F.upper(trimmed(text))


def proper_name(text: ColumnOrName) -> Column:
    """Trim a name and capitalise each space-separated word."""
    return F.initcap(trimmed(text))


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast text to ``data_type``, or return null if it doesn't fully match ``pattern`` or can't be cast.

    Spark's casts are more lenient than the input format allows. For example, they accept ``1d`` as
    a number and a bare year as a timestamp.
    """
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_id(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer as a 64-bit ID, ignoring surrounding whitespace."""
    return cast_if_matches(text, rf"\s*+{_INTEGER_PATTERN}\s*+", "bigint")


def parse_field(text: ColumnOrName, data_type: str) -> Column:
    """Parse a CSV field as its declared type: ``string``, ``int`` or ``double``."""
    if data_type == "string":
        return empty_to_null(text)
    return cast_if_matches(
        text,
        {"int": _INTEGER_PATTERN, "double": f" *+{_DECIMAL_PATTERN} *+"}[data_type],
        data_type,
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line on commas outside double quotes, preserving the quotes."""
    line = as_column(line)
    field_pattern = r'((?:[^,"]++|"[^"]*+"|")*+),'
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(field_pattern)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def parse_csv_line(line: ColumnOrName) -> Column:
    """Parse a CSV line into unquoted fields. Most lines have no quotes and only need a split."""
    unquoted_fields = F.transform(split_fields(line), lambda field: unquote(field))
    return F.when(as_column(line).contains('"'), unquoted_fields).otherwise(
        F.split(line, ",")
    )


def unquote(field: ColumnOrName) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape the doubled quotes inside."""
    field = as_column(field)
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)
