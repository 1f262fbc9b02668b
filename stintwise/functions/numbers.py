"""Lenient parsing, range checks and rounding. Invalid values become null instead of raising, even in ANSI mode."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintwise.functions.common import (
    ColumnOrName,
    all_of,
    as_column,
    evaluate_once,
    quoted,
)
from stintwise.functions.text import WHITE_SPACE_CLASS, strip

# Stricter than Spark's built-in casts, which also accept values such as '1d', 'NaN' and '2020-1'.
_DECIMAL_NUMBER = r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)"
_MINUTES_AND_SECONDS = r"(?:(\d++):)?(\d++(?:\.\d++)?)"
_ISO_DATE = r"((?!0000)\d{4}-\d\d-\d\d)"


@dataclass(frozen=True)
class Range:
    """An inclusive range; a bound of None leaves that side unbounded."""

    low: float | None = None
    high: float | None = None

    def contains(self, value: ColumnOrName) -> Column:
        """Check whether the value is within the range; null for a null value."""
        value = as_column(value)
        conditions = []
        if self.low is not None:
            conditions.append(value >= self.low)
        if self.high is not None:
            conditions.append(value <= self.high)
        return all_of(conditions)

    def keep(self, value: ColumnOrName) -> Column:
        """Return the value if it is within the range, otherwise null."""
        value = as_column(value)
        return F.when(self.contains(value), value)


def finite_sql(name: str) -> str:
    """Build SQL that replaces NaN and infinite values in a column with null. Spark orders NaN above infinity."""
    return f"IF(abs(double({quoted(name)})) < double('inf'), {quoted(name)}, NULL)"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return (
        F.expr(finite_sql(value))
        if isinstance(value, str)
        else F.when(F.abs(value) < math.inf, value)
    )


def _part(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from a full match, ignoring padding; otherwise return null, which is cheap to cast."""
    padding = f"[{WHITE_SPACE_CLASS}]*+"
    return F.nullif(
        F.regexp_extract(text, rf"^{padding}{pattern}{padding}\z", group), F.lit("")
    )


def _cast_if_simple_decimal(text: ColumnOrName, otherwise: Column) -> Column:
    """Cast directly to double as a fast path for the common case: a few digits with an optional fraction."""
    text = as_column(text)
    return F.when(
        text.rlike(r"^\d{1,15}+(?:\.\d++)?\z"), text.cast("double")
    ).otherwise(otherwise)


def coerce_number(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional sign, fraction and exponent as a finite double."""
    return _cast_if_simple_decimal(
        text, otherwise=finite(_part(text, _DECIMAL_NUMBER).cast("double"))
    )


def coerce_integer(text: ColumnOrName) -> Column:
    """Parse an integer-valued number as a bigint: '3.0' and '3e1' are valid, while '12.5' is null."""

    def cast_if_integral(numeric_text: Column) -> Column:
        value = numeric_text.cast("double")
        # Cast integer strings directly, because a double has only 15 digits of precision.
        exact_cast = F.when(
            numeric_text.rlike(r"^[+-]?\d++\z"), numeric_text.try_cast("bigint")
        )
        return exact_cast.when(value % 1 == 0, value.try_cast("bigint"))

    text = as_column(text)
    fast_path = F.when(text.rlike(r"^\d{1,18}+\z"), text.try_cast("bigint"))
    return fast_path.otherwise(
        evaluate_once(_part(text, _DECIMAL_NUMBER), cast_if_integral)
    )


def coerce_timestamp(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a valid calendar date, formatted as YYYY-MM-DD or with the given pattern, as a ``timestamp_ntz``."""
    date = F.try_to_date(strip(text), pattern) if pattern else _part(text, _ISO_DATE)
    return date.try_cast("timestamp_ntz")


def duration_seconds(text: ColumnOrName) -> Column:
    """Parse ``[minutes:]seconds[.fraction]`` as seconds: '1:02.5' is 62.5, while '-3' and '.5' are null."""
    minutes, seconds = (
        _part(text, _MINUTES_AND_SECONDS, group).cast("double") for group in (1, 2)
    )
    return _cast_if_simple_decimal(
        text, otherwise=F.coalesce(minutes * 60, F.lit(0.0)) + seconds
    )


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Scale, round half to even and scale back, as NumPy does: 1.015 gives 1.01 where ``bround`` gives 1.02."""
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale


def round_to_integer(value: ColumnOrName) -> Column:
    """Round half to even and return a bigint."""
    return F.rint(value).try_cast("bigint")


def clamp(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp the value to the given bounds. Unlike plain ``greatest`` and ``least``, this preserves nulls."""
    value = clamped = as_column(value)
    if low is not None:
        clamped = F.greatest(clamped, F.lit(low))
    if high is not None:
        clamped = F.least(clamped, F.lit(high))
    return F.when(F.isnotnull(value), clamped)
