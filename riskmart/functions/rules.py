"""Data cleaning rules. Each rule is a validity predicate; values that fail it are set to null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = Callable[[Column], Column]


def in_range(min_value: float, max_value: float) -> Rule:
    """Accept values between ``min_value`` and ``max_value``, inclusive."""
    return lambda value: value.between(min_value, max_value)


def at_least(min_value: float) -> Rule:
    """Accept values greater than or equal to ``min_value``."""
    return lambda value: value >= min_value


def not_equal_to(placeholder: str | float) -> Rule:
    """Accept any value except the given placeholder or sentinel."""
    return lambda value: value != placeholder


def matching(pattern: str) -> Rule:
    """Accept strings that contain a match for the regular expression."""
    return lambda value: value.rlike(pattern)


def not_matching(pattern: str) -> Rule:
    """Accept strings that contain no match for the regular expression."""
    return lambda value: ~value.rlike(pattern)


def null_if_invalid(rule: Rule, value: Column) -> Column:
    """Return the value if it passes the rule, otherwise null."""
    return F.when(rule(value), value)
