"""Strict parsers for raw strings. Invalid values become null instead of failing the job.

Spark's built-in casts are lenient: they accept padding, a bare year as a date and so on. These
functions validate the format first, so that such values are detected rather than silently coerced.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrace.functions import ColumnOrName, as_column
from terrace.functions.text import WHITESPACE_CHARS, trimmed

# A CSV field and its trailing comma. Possessive quantifiers avoid stack overflow on long fields.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this allows no trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return F.when(matches_fully(text, pattern), as_column(text).try_cast(data_type))


def strict_date(text: ColumnOrName) -> Column:
    """Parse a valid date formatted exactly as yyyy-MM-dd."""
    return _cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def written_date(text: ColumnOrName) -> Column:
    """Parse a user-entered date (yyyy-MM-dd or MM/dd/yyyy), ignoring surrounding whitespace."""
    us_date_pattern = "^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
    return strict_date(
        F.regexp_replace(trimmed(text, WHITESPACE_CHARS), us_date_pattern, "$3-$1-$2")
    )


def strict_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optional sign and ASCII digits as an integer within the range of `data_type`."""
    return _cast_if_matches(text, "[+-]?[0-9]+", data_type)


def strict_id(text: ColumnOrName) -> Column:
    """Parse an unsigned numeric ID of 1 to 18 ASCII digits."""
    return _cast_if_matches(text, "[0-9]{1,18}", "bigint")


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def split_raw_csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of raw fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1)


def csv_value(raw_field: Column) -> Column:
    """Unquote a raw CSV field and unescape doubled quotes. Return null if it is empty."""
    inner = raw_field.substr(F.lit(2), F.length(raw_field) - 2)
    unquoted = F.when(raw_field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"')))
    return F.nullif(unquoted.otherwise(raw_field), F.lit(""))
