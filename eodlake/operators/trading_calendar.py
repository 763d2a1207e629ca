"""Date range operations on the trading calendar.

A calendar has one row per trading day, so its size is independent of data volume: a century is 25,000 rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)


def calendar_bounds(calendar: DataFrame) -> Column:
    """Return a scalar subquery with the calendar's ``first`` and ``last`` dates as a struct."""
    return calendar.agg(
        struct(F.min("date").alias("first"), F.max("date").alias("last"))
    ).scalar()


def explode_trading_days(
    ranges: DataFrame, calendar: DataFrame, first_date: Column, last_date: Column
) -> DataFrame:
    """Explode each row into one per trading ``day`` in [``first_date``, ``last_date``], adding the calendar's columns.

    Enumerating the days in each range turns a range join into an equi-join on date.
    """
    bounds = calendar_bounds(calendar)
    ranges = ranges.withColumns({"_first": first_date, "_last": last_date}).filter(
        col("_first") <= col("_last")
    )
    start = unix_date(greatest("_first", bounds["first"]))
    stop = unix_date(least("_last", bounds["last"]))
    exploded = ranges.withColumn(
        "day", explode(when(start <= stop, sequence(start, stop)))
    ).drop("_first", "_last")
    return exploded.withColumn("day", date_from_unix_date("day")).join(
        calendar.withColumnRenamed("date", "day"), "day"
    )


def with_day_number(calendar: DataFrame) -> DataFrame:
    """Add ``day_no``, which numbers the trading days consecutively."""
    return calendar.withColumn("day_no", row_number().over(Window.orderBy("date")))


def missing_days(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return (ticker, day) for each trading day with no bar between a ticker's first and last bars."""
    bar_dates = bars.select("ticker", "date").distinct()
    next_date = lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    return explode_trading_days(
        bar_dates, calendar, date_add("date", 1), date_sub(next_date, 1)
    ).drop("date")
