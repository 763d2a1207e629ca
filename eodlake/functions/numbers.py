"""Expressions for prices and volumes that may be null, NaN, infinite or non-numeric."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnan,
    isnull,
    lit,
    regexp_extract,
    substring_index,
    when,
)

_DECIMAL_NUMBER = r"\A\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"


def is_missing(name: str) -> Column:
    """Check whether a floating-point column is null or NaN. The result is never null."""
    return isnull(name) | isnan(name)


def is_finite(name: str) -> Column:
    """Check whether a column is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(name) < math.inf


def is_positive(name: str) -> Column:
    """Check whether a column is finite and positive, using two comparisons to allow Parquet predicate pushdown."""
    return (col(name) > 0) & (col(name) < math.inf)


def nan_to_null(name: str) -> Column:
    """Replace NaN with null."""
    return when(~isnan(name), col(name))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(name), col(name))


def traded_volume() -> Column:
    """Return a bar's volume, clamping negative feed values to 0."""
    return greatest("volume", lit(0))


def whole_volume(text: Column) -> Column:
    """Parse a decimal string and truncate toward zero, returning 0 if it is missing, unparsable or overflows bigint.

    The result is never converted through a double, so volumes above 2^53 stay exact.
    """
    number = regexp_extract(text, _DECIMAL_NUMBER, 1)
    has_exponent = number.contains("e") | number.contains("E")
    # Check the magnitude first so extreme exponents such as 1e-999999999 never reach the decimal parser.
    decimal_value = when(
        F.abs(number.try_cast("double")).between(1, 1e19),
        number.try_cast("decimal(38,19)"),
    )
    integer_part = substring_index(number, ".", 1)
    return coalesce(
        when(has_exponent, decimal_value.try_cast("bigint")).otherwise(
            integer_part.try_cast("bigint")
        ),
        lit(0),
    )
