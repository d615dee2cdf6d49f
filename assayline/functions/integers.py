"""Integer arithmetic that is missing from ``pyspark.sql.functions``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Apply exact integer floor division, so timestamps before 1970 are bucketed correctly."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def shift_left(value: Column, num_bits: Column) -> Column:
    """Left-shift a 64-bit integer by a per-row number of bits."""
    return F.call_function("shiftleft", value.cast("long"), num_bits.cast("int"))
