"""Exact numeric operations that avoid floating-point precision loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

_LONG_DIVISION_BASE = 10**18


def to_bigint_or_null(value: Column) -> Column:
    """Cast to ``bigint``. NaN, infinite, non-integer and out-of-range values become null."""
    in_range = (value >= -(2.0**63)) & (value < 2.0**63)
    return F.when(in_range & (value == F.rint(value)), value.cast("long"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def exact_ratio_key(numerator: Column, denominator: Column) -> Column:
    """Return a sort key that orders integer ratios exactly, so that only equal ratios tie.

    The key holds the ratio to 36 decimal places, computed by long division. Distinct ratios with
    denominators below 10^18 always differ at that precision.
    """
    digits = [integer_divide(numerator, denominator)]
    remainder = numerator % denominator
    for _ in range(2):
        scaled = remainder.cast("decimal(18, 0)") * F.lit(_LONG_DIVISION_BASE).cast(
            "decimal(19, 0)"
        )
        digits.append(integer_divide(scaled, denominator))
        remainder = scaled % denominator
    return F.array(*digits)
