"""Primitives that provide a common API over Spark columns, NumPy arrays and scalars."""

from __future__ import annotations

import operator
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Value = Column | np.ndarray | float


def case_when(*cases: tuple[Value, Any], otherwise: Any) -> Value:
    """Return the result of the first matching ``(condition, result)`` pair, like SQL ``CASE WHEN``."""
    first_condition = cases[0][0]
    if isinstance(first_condition, Column):
        expr = F.when(*cases[0])
        for case in cases[1:]:
            expr = expr.when(*case)
        return expr.otherwise(otherwise)
    if isinstance(first_condition, np.ndarray):
        for condition, result in reversed(cases):
            otherwise = np.where(condition, result, otherwise)
        return otherwise
    for condition, result in cases:
        if condition:
            return result
    return otherwise


def fill(value: Value, default: Any) -> Value:
    """Replace missing values (null in a column, NaN in an array) with a default."""
    if isinstance(value, Column):
        return F.coalesce(value, F.lit(default))
    return np.where(np.isnan(value), default, value)


def null_unless(condition: Value, value: Value) -> Value:
    """Return ``value`` where the condition is true, and null (NaN for arrays) elsewhere."""
    return (
        F.when(condition, value)
        if isinstance(condition, Column)
        else np.where(condition, value, np.nan)
    )


def clip_lower(value: Value, lower: Value) -> Value:
    """Clip a value to a lower bound."""
    return (
        F.greatest(value, F.lit(lower))
        if isinstance(value, Column)
        else np.maximum(value, lower)
    )


def clip_upper(value: Value, upper: Value) -> Value:
    """Clip a value to an upper bound."""
    return (
        F.least(value, F.lit(upper))
        if isinstance(value, Column)
        else np.minimum(value, upper)
    )


def ceil_int(value: Value) -> Value:
    """Round a value up and cast it to an integer."""
    return (
        F.ceil(value).cast("int")
        if isinstance(value, Column)
        else np.ceil(value).astype(int)
    )


def sqrt(value: Value) -> Value:
    """Return the square root."""
    return F.sqrt(value) if isinstance(value, Column) else np.sqrt(value)


def comparable(value: Value) -> Value:
    """Return a sort key with nine decimal places of precision, so floating-point error does not break ties."""
    return F.rint(value * 1e9) if isinstance(value, Column) else np.rint(value * 1e9)


def ratio_or_zero(total: Column, count: Column) -> Column:
    """Return ``total / count``, or 0 if ``count`` is 0 or either input is null."""
    return fill(F.try_divide(total, count), 0.0)


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array as a double, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def empty_slot_array() -> Column:
    """Return an empty integer array for slots or hours."""
    return F.array().cast("array<int>")


class Bands:
    """A step function defined as ``{upper bound: result}`` in ascending order.

    A value maps to the first band whose upper bound is greater than it, or equal to it if ``inclusive``.
    """

    def __init__(self, steps: dict[float, Any], beyond: Any, inclusive: bool = False):
        self.steps = steps
        self.beyond = beyond
        self.inclusive = inclusive
        self._edges = np.array(list(steps))
        self._results = np.array([*steps.values(), beyond])

    def __call__(self, value: Value) -> Value:
        if isinstance(value, np.ndarray):
            return self._results[
                self._edges.searchsorted(value, "left" if self.inclusive else "right")
            ]
        compare = operator.le if self.inclusive else operator.lt
        cases = [(compare(value, edge), result) for edge, result in self.steps.items()]
        return case_when(*cases, otherwise=self.beyond)
