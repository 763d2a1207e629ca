"""Current daily bars from the append-only warehouse, the basis for all price analysis.

The warehouse may hold any number of rows per symbol. ``get_current_bars`` deduplicates them to one per day,
aggregating before the shuffle. Each symbol's row count is then bounded by the calendar, so per-symbol windows
and arrays are safe regardless of skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    isnotnull,
    lag,
    log,
    sort_array,
    struct,
    unix_date,
    when,
)

from eodlake.functions.numbers import is_positive
from eodlake.operators.selection import select_max_per_key
from eodlake.schemas import BAR_KEY

# Minimum history required to estimate a symbol's statistics (about one quarter).
MIN_RETURNS = 60


def get_current_bars(gold: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest valid (ticker, date, close) for each bar, plus ``value_cols``, which also break ties."""
    order_cols = ["load_ts", "close", *value_cols]
    valid_bars = gold.filter(is_positive("close")).select(*BAR_KEY, *order_cols)
    return select_max_per_key(valid_bars, BAR_KEY, order_cols).drop("load_ts")


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date."""
    return Window.partitionBy("ticker").orderBy("date")


def cumulative_window() -> WindowSpec:
    """Return a window over a ticker's bars up to and including the current row."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def previous(column: Column | str, offset: int = 1) -> Column:
    """Lag ``column`` by ``offset`` bars, ignoring gaps in the dates."""
    return lag(column, offset).over(ticker_window())


def log_return() -> Column:
    """Compute the close-to-close log return, which stays finite even if the ratio overflows or underflows a double."""
    ratio = col("close") / previous("close")
    return when(ratio.between(1e-300, 1e300), log(ratio)).otherwise(
        log("close") - log(previous("close"))
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``simple_return`` relative to the previous bar; null for a symbol's first bar."""
    return bars.withColumn("simple_return", col("close") / previous("close") - 1)


def compute_returns(gold: DataFrame) -> DataFrame:
    """Compute (ticker, date, close, simple_return) for every current bar with a non-null return."""
    return with_returns(get_current_bars(gold)).filter(isnotnull("simple_return"))


def collect_series(df: DataFrame, value_col: str) -> DataFrame:
    """Aggregate to one row per ticker, with date-ordered arrays of epoch ``days`` and their ``values``."""
    points = sort_array(
        collect_list(
            struct(unix_date("date").alias("day"), col(value_col).alias("value"))
        )
    )
    series = df.groupBy("ticker").agg(points.alias("points"))
    return series.select(
        "ticker", col("points.day").alias("days"), col("points.value").alias("values")
    )


def collect_return_series(gold: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Collect the return series of symbols with at least ``min_returns`` returns, excluding all-zero series."""
    series = collect_series(compute_returns(gold), "simple_return")
    has_nonzero_return = (array_min("values") != 0) | (array_max("values") != 0)
    return series.filter((array_size("values") >= min_returns) & has_nonzero_return)
