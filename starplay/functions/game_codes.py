"""Game code parsing. A code is yyyyMMdd, a slash, then the visitor and home team tricodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starplay.functions.text import is_full_match, parse_date


def has_game_code_format(code: Column) -> Column:
    """Return whether the code is exactly eight digits, a slash and six uppercase letters."""
    return is_full_match(code, "[0-9]{8}/[A-Z]{6}")


def code_date(code: Column) -> Column:
    """Return the date in the code, or null if the code is malformed or the date is invalid."""
    iso_date = F.concat_ws("-", code.substr(1, 4), code.substr(5, 2), code.substr(7, 2))
    return F.when(has_game_code_format(code), parse_date(iso_date))


def visitor_tricode(code: Column) -> Column:
    return code.substr(10, 3)


def home_tricode(code: Column) -> Column:
    return code.substr(13, 3)
