"""Exact arithmetic on counts, whose products can overflow a bigint or lose precision as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_product(*factors: Column | str | int) -> Column:
    """Multiply integers, given as columns, column names or literals, as ``decimal(38, 0)``."""
    product = F.lit(1).cast("decimal(38, 0)")
    for factor in factors:
        product *= F.col(factor) if isinstance(factor, str) else factor
    return product


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return the ceiling of ``dividend / divisor`` as a bigint, for positive integers."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))
