"""Row-level check constraints.

A constraint is violated only when it evaluates to false. ``broken()`` is true for those rows, and false
or null for all others, so it can be passed directly to ``where`` or ``when``.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions import has_code, has_prefix, is_plausible_pressure


@dataclass(frozen=True)
class Check(ABC):
    """Base class for named row-level constraints."""

    name: str

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for rows that violate the constraint."""


@dataclass(frozen=True)
class OneOf(Check):
    """Check that a column's value is one of the allowed codes."""

    column: str
    codes: tuple[str, ...]

    def broken(self) -> Column:
        return ~has_code(self.column, *self.codes)


@dataclass(frozen=True)
class Prefix(Check):
    """Check that a column's value starts with the given prefix."""

    column: str
    prefix: str

    def broken(self) -> Column:
        return ~has_prefix(self.column, self.prefix)


@dataclass(frozen=True)
class Bounds(Check):
    """Check that a column's value is within inclusive bounds."""

    column: str
    low: int
    high: int | None = None

    def broken(self) -> Column:
        value = F.col(self.column)
        return (
            value < self.low
            if self.high is None
            else ~value.between(self.low, self.high)
        )


@dataclass(frozen=True)
class ValidPeriod(Check):
    """Check that a period does not end before it starts. Zero-length and open-ended periods are valid."""

    start: str
    end: str

    def broken(self) -> Column:
        return F.col(self.end) < F.col(self.start)


@dataclass(frozen=True)
class ValidTimeSlot(ValidPeriod):
    """Check that start and end are either both null, or both set with the end after the start."""

    def broken(self) -> Column:
        start, end = F.col(self.start), F.col(self.end)
        return (start.isNull() != end.isNull()) | (end <= start)


@dataclass(frozen=True)
class AmountWithinTotal(Check):
    """Check that ``part`` is between zero and ``whole``, inclusive."""

    part: str
    whole: str

    def broken(self) -> Column:
        return ~F.col(self.part).between(0, F.col(self.whole))


@dataclass(frozen=True)
class ValidBloodPressure(Check):
    """Check that the systolic and diastolic values form a plausible blood pressure reading."""

    systolic: str
    diastolic: str

    def broken(self) -> Column:
        return ~is_plausible_pressure(self.systolic, self.diastolic)
