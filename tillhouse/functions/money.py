"""Exact money arithmetic.

Amounts are stored as doubles with at most two decimal places. Summing doubles depends on row order
and rounding them mishandles ties, so all arithmetic uses integer cents and converts back at the
end. This matches decimal arithmetic at the speed of 64-bit integers, for individual amounts below
10^13 and totals below 9 * 10^16.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    lit,
    nullif,
    rint,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert an amount with at most two decimal places to integer cents."""
    return rint(_to_column(amount) * 100).cast("bigint")


def to_thousandths(fraction: Column | str) -> Column:
    """Convert a fraction with at most three decimal places to integer thousandths."""
    return rint(_to_column(fraction) * 1000).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to an amount, as the nearest double."""
    return _to_column(cents) / 100


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def divide_half_up(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide and round to the nearest integer, ties away from zero; ``divisor`` must be positive."""
    dividend = _to_column(dividend)
    half = integer_divide(lit(divisor), 2)
    return integer_divide(dividend + when(dividend < 0, -half).otherwise(half), divisor)


def multiply_half_up(amount: Column, rate_thousandths: Column) -> Column:
    """Multiply an integer amount by a rate and round half-up, dividing first to avoid overflow."""
    scaled_remainder = divide_half_up(amount % 1000 * rate_thousandths, 1000)
    return integer_divide(amount, 1000) * rate_thousandths + scaled_remainder


def mean_half_up(values: Column | str) -> Column:
    """Aggregate integers to their exact mean, rounded half-up to an integer; null if no values."""
    return divide_half_up(F.sum(values), greatest(count(values), lit(1)))


def ratio_half_up(
    dividend: Column | str, divisor: Column | int, decimals: int
) -> Column:
    """Divide integers of any size with exact half-up rounding; return null if ``divisor`` is 0."""
    scale = 10**decimals
    scaled = _to_column(dividend).cast("decimal(20,0)") * scale
    return divide_half_up(scaled, nullif(lit(divisor), lit(0))) / scale
