"""Parsers for numbers, times and dates in feed text. Malformed input yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, try_url_decode, when

INTEGER_PATTERN = r"\s*[+-]?[0-9]+\s*"
DECIMAL_PATTERN = r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"
TIME_PATTERN = rf"{INTEGER_PATTERN}:{INTEGER_PATTERN}:{INTEGER_PATTERN}(?s::.*)?"
STRICT_TIME_PATTERN = "[0-9]{1,2}:[0-9]{2}:[0-9]{2}"
DATE_PATTERN = "(?!0000)[0-9]{8}"

# CSV values treated as null.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def null_if_missing_sql(expr: str) -> str:
    """Return SQL that evaluates to the SQL expression ``expr``, or to null if its value is in ``MISSING_VALUES``."""
    return f"if({expr} IN {MISSING_VALUES}, NULL, {expr})"


def parse_int(column: str) -> Column:
    """Parse a signed 32-bit integer, ignoring surrounding whitespace."""
    return F.expr(_parse_integer_sql(column))


def parse_decimal(column: str) -> Column:
    """Parse a number in plain or scientific notation. Decimal commas and literals such as ``NaN`` yield null."""
    return F.expr(
        f"if({_full_match_sql(column, DECIMAL_PATTERN)}, try_cast({column} AS double), NULL)"
    )


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in ``YYYYMMDD`` format."""
    iso_date = f"concat_ws('-', substr({column}, 1, 4), substr({column}, 5, 2), substr({column}, 7, 2))"
    return F.expr(
        f"if({_full_match_sql(column, DATE_PATTERN)}, try_cast({iso_date} AS date), NULL)"
    )


def parse_service_hour(column: str) -> Column:
    """Parse the hour of an ``H:MM:SS`` time. The hour may exceed 24, and the other parts are not validated."""
    return F.expr(_parse_integer_sql(f"substring_index({column}, ':', 1)"))


def parse_service_seconds(column: str) -> Column:
    """Parse a time as seconds since midnight of the service day; null if hours, minutes or seconds are missing."""
    hours, minutes, seconds = (
        f"try_cast(substring_index(substring_index({column}, ':', {position}), ':', -1) AS int)"
        for position in (1, 2, 3)
    )
    return F.expr(
        f"if({_full_match_sql(column, TIME_PATTERN)}, 3600L * {hours} + 60L * {minutes} + {seconds}, NULL)"
    )


def has_invalid_time_part(column: str) -> Column:
    """Check whether the hours, minutes or seconds part of a time is non-empty but not a valid integer."""
    any_invalid = f"exists(slice(split({column}, ':', 4), 1, 3), piece -> piece != '' AND {_parse_integer_sql('piece')} IS NULL)"
    return F.expr(
        f"NOT {_full_match_sql(column, STRICT_TIME_PATTERN)} AND {any_invalid}"
    )


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path component, preserving plus signs."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def _parse_integer_sql(expr: str) -> str:
    return (
        f"if({_full_match_sql(expr, INTEGER_PATTERN)}, try_cast({expr} AS int), NULL)"
    )
