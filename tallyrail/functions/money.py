"""Arithmetic on monetary amounts, stored as 64-bit integers in minor units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, floor, lit, sign


def round_half_ceiling(value: Column) -> Column:
    """Round a double to the nearest integer, breaking ties toward positive infinity.

    Spark's ``round`` maps -0.5 to -1, ``bround`` maps 0.5 to 0, and ``floor(value + 0.5)`` is
    wrong when the addition loses precision, so the fractional part is compared instead.
    """
    floored = floor(value)
    return floored + (value - floored >= 0.5).cast("long")


def apply_rate(amount: Column, rate: float) -> Column:
    """Compute the booked value of ``amount * rate`` in double precision, rounded to an integer."""
    return round_half_ceiling(amount * float(rate))


def exact_sum(amount: Column | str) -> Column:
    """Sum a column, overflowing only if the final result does, regardless of row order.

    The high and low 32-bit parts are summed separately. Before they are recombined, the low part
    borrows 2^32 from the high part, so that both have the sign of the result.
    """
    amount = expr(amount) if isinstance(amount, str) else amount
    base = lit(2**32)
    low_sum = F.sum(amount % base)
    high_sum = F.sum(call_function("div", amount, base)) + call_function(
        "div", low_sum, base
    )
    borrow = sign(high_sum).cast("long")
    return (high_sum - borrow) * base + (low_sum % base + borrow * base)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the ``exact_sum`` of the non-null amounts, or 0 if there are none."""
    return coalesce(exact_sum(amount), lit(0))
