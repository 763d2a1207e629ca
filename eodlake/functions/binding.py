"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches or inside lambdas.
    """
    return transform(array(value), body)[0]
