"""Ratios of counts, computed with integer arithmetic to avoid floating-point rounding errors."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, lit, nullif


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, or null if the divisor is zero."""
    return call_function("div", dividend, nullif(lit(divisor), lit(0)))


def percent(count: Column, total: Column) -> Column:
    """Return `count / total` as an integer percentage rounded half up, or null if `total` is zero."""
    return integer_divide(count.cast("long") * 200 + total, total.cast("long") * 2)


def rounded_ratio(count: Column, total: Column) -> Column:
    """Return `count / total` rounded half up to two decimal places, so 57/200 is 0.29."""
    return percent(count, total) / 100


def min_count_for_ratio(total: Column, ratio: float) -> Column:
    """Return the smallest positive count that is at least `ratio` of `total`."""
    fraction = Fraction(ratio).limit_denominator(1_000_000)
    scaled = total.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return greatest(integer_divide(scaled, fraction.denominator), lit(1))
