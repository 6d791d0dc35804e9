"""Integer arithmetic and checked conversions of log tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

BIGINT_LIMIT = 2.0**63
# Wide enough to sum bigints without overflow for any row count that fits in a bigint.
WIDE_INTEGER = "decimal(38, 0)"


def as_column(value: Column | str | int) -> Column:
    """Convert a name to a column reference or a number to a literal; pass columns through."""
    return col(value) if isinstance(value, str) else lit(value)


def quotient(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", as_column(dividend), as_column(divisor))


def floor_quotient(dividend: Column | str, divisor: int) -> Column:
    """Perform floor division; exact for any epoch seconds within the timestamp range."""
    return floor(as_column(dividend) / divisor)


def ceil_quotient(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Perform exact ceiling division of non-negative integers."""
    return quotient(as_column(dividend) + as_column(divisor) - 1, divisor)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: sum the values, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Aggregate: sum over the rows matching ``condition``, defaulting to 0."""
    return sum_or_zero(when(condition, as_column(value)))


def exact_stddev(value: Column) -> Column:
    """Aggregate: compute the sample standard deviation of integers.

    Uses exact sums, so the result is independent of row order and is 0 for equal values. The sum
    of squares must fit in a bigint.
    """
    count, total, sum_squares = (
        agg_expr.cast("decimal(19, 0)")
        for agg_expr in (F.count(value), F.sum(value), F.sum(value * value))
    )
    numerator = (count * sum_squares - total * total).cast("double")
    return sqrt(try_divide(numerator, (count * (count - 1)).cast("double")))


def fits_bigint(value: Column | str) -> Column:
    """Check whether a double can be truncated to a bigint. False for NaN and infinities."""
    value = as_column(value)
    return (value >= -BIGINT_LIMIT) & (value < BIGINT_LIMIT)


def parse_integer(token: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if invalid or out of range."""
    token = as_column(token)
    return when(token.rlike(r"\A[+-]?[0-9]+\z"), token.try_cast("bigint"))
