"""Sum and division helpers with consistent handling of nulls, zeros and rounding for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def safe_divide_rounded(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Divide integers or decimals, rounding half away from zero; return null for a zero divisor.

    Rounding uses integer arithmetic because floating-point error can round an exact tie, such as
    57 / 800 at four decimal places, in either direction.
    """
    dividend = as_column(numerator)
    divisor = as_column(denominator)
    scale = 10**places
    half_units = integer_divide(
        dividend * lit(2 * scale).cast("long"), when(divisor != 0, divisor)
    )
    return (half_units - integer_divide(half_units, 2)) / scale
