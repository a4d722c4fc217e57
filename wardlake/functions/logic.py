"""Helpers for combining boolean conditions and for exact integer arithmetic."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    labels = F.array(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )
    return F.array_except(labels.cast("array<string>"), F.array(F.lit(None)))


def ratio_rounded_up(numerator: Column, denominator: Column | int) -> Column:
    """Compute the ceiling division of two positive integers without using floating point."""
    return F.call_function("div", numerator + denominator - 1, F.lit(denominator))
