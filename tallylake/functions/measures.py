"""Numeric column helpers shared by the models and data quality checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, try_divide, when

from tallylake.functions import ColumnOrName, as_column

THRESHOLD_DECIMALS = 6


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), as_column(value))


def settled(value: ColumnOrName) -> Column:
    """Round off floating-point error so that threshold comparisons do not depend on summation order."""
    return F.round(value, THRESHOLD_DECIMALS)


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``(new - old) / old`` as a fraction, or null if ``old`` is null or 0."""
    return try_divide(as_column(new) - as_column(old), old)


def sum_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum a value over the rows that match a condition, returning 0 if none match."""
    return coalesce(F.sum(when(as_column(condition), as_column(value))), lit(0))


def whole_number_text(value: ColumnOrName) -> Column:
    """Format a number as a plain integer string, rounding half to even and avoiding negative zero."""
    return bround(value).cast("decimal(38,0)").cast("string")
