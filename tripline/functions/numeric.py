"""Small numeric expressions shared by the operators."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, exp, lit, try_divide, when

# Magnitudes below this are floating-point noise and are reported as zero.
EPSILON = 1e-9


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def snap_to_zero(value: Column, tolerance: float = EPSILON) -> Column:
    """Replace magnitudes below `tolerance` with 0, leaving other values and nulls unchanged."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def to_major_units(amount: Column) -> Column:
    """Convert an amount from minor currency units, such as cents or pence, to major units."""
    return amount / 100


def clip_upper(value: Column, upper_bound: int) -> Column:
    """Cap values at `upper_bound`, preserving nulls."""
    return when(value > upper_bound, upper_bound).otherwise(value)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers without converting to floating point."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def mixed_radix(digits: Iterable[tuple[Column, Column | int]]) -> Column:
    """Encode (digit, radix) pairs, most significant first, as a single integer."""
    encoded = lit(0).cast("long")
    for digit, radix in digits:
        encoded = encoded * radix + digit
    return encoded
