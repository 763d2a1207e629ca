"""Anomaly detection for published prices that passed validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lead, sort_array

from eodlake.operators.bars import (
    ticker_window,
    get_current_bars,
    previous,
    cumulative_window,
)


def price_spikes(
    gold: DataFrame, min_ratio: float = 0.8, max_ratio: float = 1.25
) -> DataFrame:
    """Return bars whose close is an outlier relative to the median of a centered five-bar window.

    A persistent level shift, such as after a split, also shifts the median and is not flagged.
    """
    window_closes = array(
        *(lead("close", offset).over(ticker_window()) for offset in range(-2, 3))
    )
    closes = col("closes")
    return (
        get_current_bars(gold)
        .withColumn("closes", window_closes)
        .filter(closes[0].isNotNull() & closes[4].isNotNull())
        .withColumn("median_close", sort_array(closes)[2])
        .withColumn("ratio", col("close") / col("median_close"))
        .filter(~col("ratio").between(min_ratio, max_ratio))
        .drop("closes")
    )


def stale_price_runs(gold: DataFrame, min_bars: int = 5) -> DataFrame:
    """Return runs of at least ``min_bars`` consecutive bars with an identical close."""
    return (
        get_current_bars(gold, "volume")
        .withColumn("moved", col("close") != previous("close"))
        .withColumn("run", count_if("moved").over(cumulative_window()))
        .groupBy("ticker", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("bars"),
            F.min("close").alias("close"),
            count_if(col("volume") == 0).alias("zero_volume_bars"),
        )
        .filter(col("bars") >= min_bars)
        .drop("run")
    )
