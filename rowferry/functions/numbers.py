"""Exact integer division over the full 64-bit range, where `/` would lose precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
INT_MAX = 2**31 - 1


def truncating_divide(value: Column, divisor: Column | int) -> Column:
    """Return the quotient, truncated toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def floor_divide(value: Column, divisor: int) -> Column:
    """Return the floor of `value / divisor`. The divisor must be positive."""
    if divisor < 1:
        raise ValueError(f"the divisor must be positive, not {divisor}")
    return truncating_divide(value, divisor) - (value % divisor < 0).cast("int")
