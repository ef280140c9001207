"""Helpers for exact integer sums and means. Summing just a few million epoch timestamps overflows 64 bits."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit


def widen_to_decimal(column: str) -> Column:
    """Cast an integer column to ``decimal(38,0)`` so that sums do not overflow."""
    return col(column).cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))
