"""Aggregate functions with fixed-size buffers, which allow partial aggregation before the shuffle."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from stintwise.functions.common import ColumnOrName, quoted


def nulls_last_sort_key(*order_cols: ColumnOrName) -> Column:
    """Build a composite ascending sort key with nulls last; a plain struct sorts nulls first."""
    return F.struct(
        *[field for column in order_cols for field in (F.isnull(column), column)]
    )


def first_by(
    value: ColumnOrName, sort_key: Column, where: Column | None = None
) -> Column:
    """Return ``value`` from the row with the smallest ``sort_key`` among the rows matching ``where``."""
    return F.min_by(value, sort_key if where is None else F.when(where, sort_key))


def last_by(
    value: ColumnOrName, sort_key: Column, where: Column | None = None
) -> Column:
    """Return ``value`` from the row with the largest ``sort_key`` among the rows matching ``where``."""
    return F.max_by(value, sort_key if where is None else F.when(where, sort_key))


def within(agg_expr: Column, window: WindowSpec | None) -> Column:
    """Apply the aggregate over ``window``, or return it unchanged if ``window`` is None."""
    return agg_expr if window is None else agg_expr.over(window)


def deterministic_mean(
    value_sql: str,
    decimals: int = 12,
    window: WindowSpec | None = None,
    weight: str | None = None,
) -> Column:
    """Compute the mean of a SQL expression, with a bit-identical result for any row order.

    Floating-point sums depend on summation order. Those rounding differences would change the hashes
    used to split and lay out training rows, so values are summed in fixed point with ``decimals`` decimal
    places. A value may have up to 18 digits, including those decimals. ``weight`` names an integer column
    of frequency weights.
    """
    scaled_sql, count_sql = (
        f"CAST(bigint(rint(({value_sql}) * 1e{decimals})) AS decimal(20, 0))",
        f"count({value_sql})",
    )
    if weight:
        scaled_sql += f" * CAST({quoted(weight)} AS decimal(17, 0))"
        count_sql = f"sum(IF(({value_sql}) IS NULL, 0, {quoted(weight)}))"
    total, count = (
        within(F.expr(agg_sql), window) for agg_sql in (f"sum({scaled_sql})", count_sql)
    )
    return F.try_divide(total.cast("double"), count) / float(f"1e{decimals}")
