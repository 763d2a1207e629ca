"""Per-symbol time series metrics."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    stddev_samp,
    struct,
    try_sum,
    unix_date,
    when,
)

from eodlake.functions.dates import period_starts
from eodlake.functions.numbers import finite_or_null
from eodlake.operators.bars import (
    ticker_window,
    get_current_bars,
    log_return,
    previous,
    cumulative_window,
    with_returns,
)
from eodlake.operators.ordering import get_parallelism
from eodlake.operators.trading_calendar import explode_trading_days

TRADING_DAYS_PER_YEAR = 252
# The sorts for the rolling metrics hold five copies of each bar at once, so this many rows use a few hundred MB.
ROLLING_ROWS_PER_TASK = 400_000


def return_history(gold: DataFrame) -> DataFrame:
    """Compute bar-over-bar simple and log returns, and cumulative growth since the symbol's first bar."""
    return get_current_bars(gold).withColumns(
        {
            "previous_date": previous("date"),
            "simple_return": col("close") / previous("close") - 1,
            "log_return": log_return(),
            "growth": col("close") / first("close").over(cumulative_window()),
        }
    )


def forward_fill_closes(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return a close for every trading day from a symbol's first bar to its last, forward-filling missing days."""
    fill_end_date = coalesce(date_sub(lead("date").over(ticker_window()), 1), "date")
    return explode_trading_days(
        get_current_bars(gold), calendar, col("date"), fill_end_date
    ).select(
        "ticker",
        col("day").alias("date"),
        "close",
        col("date").alias("source_date"),
        (col("date") < col("day")).alias("filled"),
    )


def resampled(gold: DataFrame) -> DataFrame:
    """Resample daily bars to weekly and monthly bars.

    A volume total that overflows 64 bits is null, so a single outlier bar cannot fail the job.
    The daily bars are shuffled by symbol once, before being exploded into one row per interval.
    """
    cleaned = gold.withColumns(
        {name: finite_or_null(name) for name in ("open", "high", "low")}
    )
    return (
        get_current_bars(cleaned, "volume", "open", "high", "low")
        .repartition("ticker")
        .select("*", explode(period_starts()).alias("bar_interval", "period_start"))
        .groupBy("ticker", "bar_interval", "period_start")
        .agg(
            min_by("open", when(isnotnull("open"), col("date"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            try_sum("volume").alias("volume"),
            count("*").alias("bars"),
        )
    )


def crossovers(gold: DataFrame) -> DataFrame:
    """Compute the 50-bar and 200-bar simple moving averages of the close, and flag their crossovers.

    Spark recomputes a sliding window sum for every row. Building long sums from shorter ones takes 16 additions
    instead of 250 and, unlike subtracting cumulative sums, loses no precision after a very large price.
    """

    def sum_lags(column: str, num_terms: int, stride: int) -> Column:
        return sum(
            (previous(column, i * stride) for i in range(1, num_terms)), col(column)
        )

    # The tolerance prevents floating-point error between equal averages from registering as a crossover.
    is_above = col("sma_50") > col("sma_200") * (1 + 1e-9)
    crossover = when(col("above") > previous("above"), "up").when(
        col("above") < previous("above"), "down"
    )
    return (
        get_current_bars(gold)
        .withColumn("sum_10", sum_lags("close", 10, 1))
        .withColumn("sma_50", sum_lags("sum_10", 5, 10) / 50)
        .withColumn("sma_200", sum_lags("sma_50", 4, 50) / 4)
        .withColumn("above", is_above)
        .select(
            "ticker", "date", "close", "sma_50", "sma_200", crossover.alias("crossover")
        )
    )


def rolling_risk(gold: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute annualised volatility over the last ``window_size`` returns, and the 52-week high and low close.

    Partitions are sized by row count, because adaptive query execution uses compressed size and would oversize them.
    """
    num_partitions = max(
        get_parallelism(gold.sparkSession),
        math.ceil(gold.count() / ROLLING_ROWS_PER_TASK),
    )
    rolling_window = ticker_window().rowsBetween(1 - window_size, 0)
    volatility = stddev_samp("simple_return").over(rolling_window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    has_full_window = row_number().over(ticker_window()) > window_size
    bars = get_current_bars(gold).repartition(num_partitions, "ticker")
    bars = with_returns(bars).withColumn(
        "volatility", when(has_full_window, volatility)
    )
    return _with_rolling_high_low(
        bars.drop("simple_return"), 52 * 7 + 1, "high_52w", "low_52w"
    )


def max_drawdowns(gold: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with the earliest dates of its peak, trough and recovery."""
    drawdown = 1 - col("close") / col("peak")
    trough = F.min(when(drawdown > 0, struct(-drawdown, "date", "peak"))).over(
        Window.partitionBy("ticker")
    )
    at_peak = col("close") >= col("trough.peak")
    return (
        get_current_bars(gold)
        .withColumn("peak", F.max("close").over(cumulative_window()))
        .withColumn("trough", trough)
        .groupBy("ticker")
        .agg(
            F.max(drawdown).alias("max_drawdown"),
            F.min(when(at_peak, col("date"))).alias("peak_date"),
            F.min("trough.date").alias("trough_date"),
            F.min(
                when(at_peak & (col("date") > col("trough.date")), col("date"))
            ).alias("recovery_date"),
        )
    )


def _with_rolling_high_low(
    bars: DataFrame, window_days: int, high_col: str, low_col: str
) -> DataFrame:
    """Add the rolling high and low close over ``window_days`` calendar days, at a cost independent of window size.

    The calendar is split into blocks of ``window_days``, so every window is a suffix of one block plus a prefix of
    the next. Each bar is also copied into the following block, so that two running min/max scans cover the window.
    """
    epoch_day = unix_date("date")
    is_original = col("carried") == 0
    replicated = bars.withColumn("carried", explode(lit([0, 1]))).withColumns(
        {
            "block": floor(epoch_day / window_days) + col("carried"),
            "day_in_block": pmod(epoch_day, window_days),
        }
    )
    block_window = Window.partitionBy("ticker", "block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_window = block_window.orderBy("day_in_block")
    suffix_window = block_window.orderBy(desc("day_in_block"), "carried")
    prefix_close = when(is_original, col("close"))
    suffix_close = when(~is_original, col("close"))
    extremes = {
        high_col: greatest(
            F.max(prefix_close).over(prefix_window),
            F.max(suffix_close).over(suffix_window),
        ),
        low_col: least(
            F.min(prefix_close).over(prefix_window),
            F.min(suffix_close).over(suffix_window),
        ),
    }
    return (
        replicated.withColumns(extremes)
        .filter(is_original)
        .select(*bars.columns, high_col, low_col)
    )
