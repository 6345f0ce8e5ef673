"""Parse numbers and dates from raw feed strings. Unparseable values become null.

Each parser validates the format before casting. Spark's casts alone are too permissive
(``1.5f``, ``2023``, ``Infinity``), and in ANSI mode they reject ``4.0`` as an integer.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDING_PATTERN = r"[ \t\r\n]*+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _anchor_with_padding(pattern: str) -> str:
    return rf"\A{_PADDING_PATTERN}{pattern}{_PADDING_PATTERN}\z"


INTEGER_PATTERN = _anchor_with_padding(r"[+-]?[0-9]++(?:\.[0-9]*+)?")
FLOAT_PATTERN = _anchor_with_padding(
    r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)
DATE_PATTERN = _anchor_with_padding(rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?")
MIDNIGHT_PATTERN = _anchor_with_padding(rf"{_DATE_PATTERN}(?:[ T]00:00:00)?")
BARE_DATE_PATTERN = rf"\A{_DATE_PATTERN}\z"


def read_text(text: Column) -> Column:
    """Return the string unchanged."""
    return text


def parse_key(text: Column) -> Column:
    """Trim leading and trailing spaces from an ID. Tabs and non-breaking spaces are preserved."""
    return F.trim(text)


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction: ``4.0`` is 4 and ``-3.7`` is -3."""
    return F.when(
        text.rlike(INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("int")
    )


def parse_float(text: Column) -> Column:
    """Parse to the nearest 32-bit float. Overflow returns null rather than infinity."""
    number = F.when(text.rlike(FLOAT_PATTERN), text.try_cast("float"))
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_date_column(text: Column, shape: str = DATE_PATTERN) -> Column:
    """Parse a valid year-month-day date. By default, a trailing time is accepted and dropped."""
    return F.when(text.rlike(shape), text.try_cast("date"))


def strip_noise(text: Column, noise: str) -> Column:
    """Remove every occurrence of ``noise`` from the string."""
    return F.replace(text, F.lit(noise))
