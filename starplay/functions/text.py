"""Cleaning and strict parsing of string columns. Invalid input yields null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder that the player extract writes for blank strings.
NULL_LITERAL = "null"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or all Unicode whitespace, including no-break spaces."""
    return is_full_match(text, r"\p{IsWhite_Space}*+")


def replace_blank(text: Column, replacement: str | None = NULL_LITERAL) -> Column:
    """Replace blank strings. Nulls are preserved, and other values are not trimmed."""
    return F.when(is_blank(text), replacement).otherwise(text)


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def missing_to_null(text: Column) -> Column:
    """Convert both missing-value placeholders, the empty string and ``NULL_LITERAL``, to null."""
    return F.when(~text.isin("", NULL_LITERAL), text)


def capitalize_boolean(text: Column) -> Column:
    """Capitalize ``true`` and ``false`` to match the CSV files; other values are unchanged."""
    return F.when(text == "true", "True").when(text == "false", "False").otherwise(text)


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return F.when(is_full_match(text, "(?i)true|false"), text.try_cast("boolean"))


def extract_integer(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group as a 32-bit integer, returning null if there is no match."""
    # A failed try_cast costs a JVM exception, so convert the common no-match case to null first.
    return empty_to_null(F.regexp_extract(text, pattern, group)).try_cast("int")


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer. Accepts ``12.0`` because exports write nullable integers that way."""
    return extract_integer(text, r"\A([+-]?[0-9]+)(?:\.0)?\z")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(
        is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string column as ``data_type``. Empty strings become null."""
    parsers = {
        "string": empty_to_null,
        "int": parse_integer,
        "date": parse_date,
        "boolean": parse_boolean,
    }
    return parsers[data_type](text)


def first_matching_reason(reasons: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(*(F.when(condition, name) for name, condition in reasons.items()))
