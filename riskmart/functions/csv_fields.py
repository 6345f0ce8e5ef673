"""Split CSV lines with an unknown number of fields and infer the field types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmart.functions.text import FLOAT_PATTERN, parse_date_column

# Matches one field and its trailing comma: a quoted string, or anything up to the next comma.
_FIELD_PATTERN = r'("(?:[^"\\]++|\\"?)*+"|[^,]*+),'

VALUE_TYPES = ("int", "bigint", "double", "date", "timestamp", "string")
"""Inferable types, ordered narrowest to widest within the numeric and datetime families."""


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('\\"'), F.lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted strings, preserving whitespace."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def field_at(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of bounds."""
    return F.nullif(F.get(fields, index), F.lit(""))


def narrowest_type(value: Column) -> Column:
    """Return the ``VALUE_TYPES`` index of the narrowest type that fits; null for null input."""
    as_bigint = F.when(value.rlike(r"\A[+-]?[0-9]++\z"), value.try_cast("bigint"))
    as_date = parse_date_column(value)
    type_checks = (
        as_bigint.between(-(2**31), 2**31 - 1),
        as_bigint.isNotNull(),
        value.rlike(FLOAT_PATTERN) | (value == "NaN"),
        as_date.cast("string") == value,
        as_date.isNotNull(),
        value.isNotNull(),
    )
    return F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(type_checks))
    )


def common_type(min_index: Column, max_index: Column) -> Column:
    """Return the name of the narrowest type covering a range of ``narrowest_type`` indices."""
    date_index = VALUE_TYPES.index("date")
    is_same_family = (max_index < date_index) | (min_index >= date_index)
    return F.when(is_same_family, F.get(F.lit(list(VALUE_TYPES)), max_index)).otherwise(
        "string"
    )
