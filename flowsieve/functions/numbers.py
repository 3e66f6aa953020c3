"""Arithmetic that safely handles nulls, NaN, infinities and zero denominators."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integers and half-integers below this magnitude are exact in a double, with precision to spare.
_MAX_EXACT_SCALED_VALUE = 1e14


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def finite_or_zero(value: Column | str) -> Column:
    """Cast to double, replacing null, NaN and infinities with 0."""
    number = as_column(value).cast("double")
    return F.when(is_finite(number), number).otherwise(0.0)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or 0 if undefined."""
    return ratio(as_column(numerator) * 100.0, denominator)


def round_half_away(value: Column | str, decimals: int) -> Column:
    """Round half away from zero like `F.round`, avoiding its per-row BigDecimal allocation.

    The value is compared with the double nearest to the decimal midpoint, so 0.15 rounds up and
    the double just below it rounds down. Negative zero is normalized to zero.
    """
    scale = 10.0**decimals
    magnitude = F.abs(value)
    scaled_floor = F.floor(magnitude * scale)
    scaled_rounded = scaled_floor + (magnitude >= (scaled_floor + 0.5) / scale).cast(
        "long"
    )
    rounded = F.signum(value) * scaled_rounded / scale + 0.0
    return F.when(magnitude < _MAX_EXACT_SCALED_VALUE / scale, rounded).otherwise(
        F.round(value, decimals)
    )


def floor_to_multiple(value: Column | str, step: float) -> Column:
    """Round down to a multiple of `step`, normalizing negative zero to zero."""
    number = as_column(value)
    remainder = number % step
    return number - remainder + F.when(remainder < 0, -step).otherwise(0.0)


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic, pseudorandom 64-bit hash of the seed and key columns."""
    return F.xxhash64(F.lit(seed), *key_cols)
