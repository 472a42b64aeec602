"""Exact decimal arithmetic for monetary amounts.

The feeds contain doubles with floating-point error, such as 59.970000000000006. Amounts are rounded
to cents once and handled as decimals from then on, so sums do not depend on row order and a
one-cent difference compares the same at any price.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullifzero, try_divide, when
from pyspark.sql.types import DecimalType

# Holds amounts below 1e26, leaving room for the ten digits of precision that Spark adds for a sum.
MONEY = DecimalType(28, 2)
ONE_CENT = Decimal("0.01")


def to_money(amount: Column | str) -> Column:
    """Cast to `MONEY`, rounding half away from zero to the nearest cent."""
    return _to_column(amount).cast(MONEY)


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the rows matching `where`, returning 0 instead of null if there are none."""
    return coalesce_zero(
        F.sum(value if where is None else when(where, _to_column(value)))
    )


def divide_and_round(dividend: Column, count: Column, places: int = 2) -> Column:
    """Divide by a count and round once, half away from zero. Return null if the count is 0.

    Decimal division rounds its own result, and double rounding can be off by a cent for large
    counts. Subtracting the remainder first makes the division exact.
    """
    numerator = 2 * F.abs(dividend) * 10**places + count
    divisor = 2 * nullifzero(count)
    units = (numerator - numerator % divisor).cast(DecimalType(38, 0)) / divisor
    signed_units = when(dividend < 0, -units).otherwise(units)
    return (signed_units * lit(Decimal(1).scaleb(-places))).cast(
        DecimalType(MONEY.precision, places)
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio as a double, or null when `denominator` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, as the last step before presenting a result."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
