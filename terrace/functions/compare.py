"""Null-safe comparisons and comparisons with configurable operators."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operators allowed in checks. They are resolved by lookup and never evaluated as code.
SCALAR_OPERATORS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
LIST_OPERATORS = {
    "in": lambda value, choices: value.isin(list(choices)),
    "not in": lambda value, choices: ~value.isin(list(choices)),
}
OPERATORS = SCALAR_OPERATORS | LIST_OPERATORS


def null_as_false(condition: Column) -> Column:
    """Coalesce null to false, so that the condition and its negation cover every row."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def fields_differ(left: str, right: str, field_names: Iterable[str]) -> Column:
    """Check whether two structs or aliased tables differ in any given field (null-safe)."""
    return any_of(
        ~F.equal_null(f"{left}.{name}", f"{right}.{name}") for name in field_names
    )


def evaluate_comparison(observed: Column, op: str, expected: Any) -> Column:
    """Evaluate `observed <op> expected`. Return false if `observed` is null."""
    return null_as_false(observed.isNotNull() & OPERATORS[op](observed, expected))
