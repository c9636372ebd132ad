"""Text cleaning and normalization."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrace.functions import ColumnOrName, as_column

# Padding characters used by source systems: space, tab, line feed, carriage return, no-break space.
WHITESPACE_CHARS = " \t\n\r\N{NO-BREAK SPACE}"

# Lowercase Latin, Greek and Cyrillic letters that decompose into a base letter and combining marks.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0x00C0, 0x0500))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only spaces. Return null for null input."""
    return F.trim(text) == ""


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null. Other values are not trimmed."""
    return F.when(~is_blank(text), as_column(text))


def trimmed(text: ColumnOrName, padding: str = " ") -> Column:
    """Trim `padding` characters from both ends. Return null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(padding)), F.lit(""))


def code_word(text: ColumnOrName) -> Column:
    """Normalize a code, such as a status, by trimming and uppercasing. Return null if empty."""
    return F.upper(trimmed(text))


def concat_non_blank(*columns: ColumnOrName) -> Column:
    """Concatenate trimmed, non-blank values with single spaces. Return null if there are none."""
    return F.nullif(F.concat_ws(" ", *map(trimmed, columns)), F.lit(""))


def plain_letters(text: ColumnOrName) -> Column:
    """Lowercase a name and strip accents and non-letters. Return null if no letters remain."""
    unaccented = F.translate(F.lower(text), _ACCENTED, _UNACCENTED)
    return F.nullif(F.regexp_replace(unaccented, r"\P{L}+", ""), F.lit(""))


def message_signature(message: ColumnOrName) -> Column:
    """Return an error message's signature: its first line, with each number replaced by `#`."""
    first_line = F.substring_index(message, "\n", 1)
    return F.coalesce(F.regexp_replace(first_line, "[0-9]+", "#"), F.lit("(none)"))
