"""Ratios that handle division by zero, and strict parsers for numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_decimal(value: Column) -> Column:
    """Cast a bigint to decimal to avoid overflow and precision loss when multiplying."""
    return value.cast("decimal(19,0)")


def rate(numerator: Column, denominator: Column, multiplier: int) -> Column:
    """Return the ratio times ``multiplier``; null if an input is null or ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double") * multiplier, denominator)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``."""
    return rate(numerator, denominator, 100)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integer-valued decimals, truncating toward zero; null if the divisor is 0."""
    return F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)


def rounded_percent(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Compute a percentage from two counts, rounding the exact quotient half away from zero.

    Doubles can round ties incorrectly: 23 of 160 is 14.375%, which they round to 14.37. Instead,
    the quotient is truncated to one extra digit, which determines the rounding direction.
    """
    scale = 10 ** (decimal_places + 1)
    scaled_percent = integer_divide(
        to_decimal(numerator) * (100 * scale), to_decimal(denominator)
    )
    return F.round(scaled_percent, -1).cast("double") / scale


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def null_if_not_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def whole_number(text: Column) -> Column:
    """Parse a string of 1 to 12 digits as a bigint; return null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{1,12}\z"), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse digits with an optional fractional part as a double; return null for anything else."""
    return F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def money(text: Column) -> Column:
    """Parse an amount such as ``$1,200`` as a bigint; null if non-numeric, signed or fractional."""
    for char in "$, ":
        text = F.replace(text, F.lit(char))
    return whole_number(text)
