"""Corporate actions (dividends and splits) and adjustments for the price discontinuities they cause across loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_distinct,
    isnotnull,
    last,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from eodlake.functions.dates import extract_load_day, utc_day
from eodlake.functions.numbers import is_positive
from eodlake.operators.bars import ticker_window, get_current_bars
from eodlake.operators.feed import select_daily_rows
from eodlake.schemas import BAR_KEY


def reported_actions(bronze: DataFrame) -> DataFrame:
    """Return one row per dividend or split, with its latest amount and whether the amount was ever revised."""
    actions = (
        bronze.filter(
            isnotnull("date") & (is_positive("dividends") | is_positive("stock_splits"))
        )
        .withColumns(
            {
                "date": utc_day("date"),
                "dividend": col("dividends"),
                "split": col("stock_splits"),
            }
        )
        .unpivot(
            [*BAR_KEY, "load_date", "load_ts"],
            ["dividend", "split"],
            "action_type",
            "amount",
        )
        .filter(is_positive("amount"))
    )
    return actions.groupBy(*BAR_KEY, "action_type").agg(
        F.max(struct("load_date", "load_ts", "amount"))["amount"].alias("amount"),
        F.min("load_date").alias("first_load_date"),
        count_distinct("load_date").alias("loads"),
        (F.min("amount") < F.max("amount")).alias("revised"),
    )


def split_adjusted_history(gold: DataFrame, feed: DataFrame) -> DataFrame:
    """Adjust each bar's close and volume for later splits that were not yet known at load time."""
    split_rows = select_daily_rows(feed).filter(is_positive("stock_splits"))
    splits = split_rows.groupBy(*BAR_KEY).agg(F.max("stock_splits").alias("ratio"))
    return _with_adjustment_factor(gold, splits).select(
        *BAR_KEY,
        "factor",
        try_divide("close", "factor").alias("adjusted_close"),
        (col("volume") * col("factor")).alias("adjusted_volume"),
    )


def fully_adjusted_history(gold: DataFrame, feed: DataFrame) -> DataFrame:
    """Adjust closes for splits and dividends, reproducing the provider's current closes without a reload.

    Splits are handled as in ``split_adjusted_history``. A dividend reduces all earlier prices by the fraction
    dividend / previous close. It is ignored if there is no previous close or it is at least as large as that close.
    """
    quote = when(is_positive("close"), struct(-unix_micros("instant"), "close"))
    amounts = (
        F.max(when(is_positive(name), col(name))).alias(name)
        for name in ("dividends", "stock_splits")
    )
    daily_bars = (
        select_daily_rows(feed)
        .groupBy(*BAR_KEY)
        .agg(F.max(quote)["close"].alias("close"), *amounts)
    )
    prev_close = last("close", ignorenulls=True).over(
        ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    dividend_ratio = when(
        col("dividends") < prev_close, prev_close / (prev_close - col("dividends"))
    ).otherwise(1.0)
    events = daily_bars.withColumn(
        "ratio", coalesce("stock_splits", lit(1.0)) * dividend_ratio
    ).filter(col("ratio") != 1)
    adjusted_close = try_divide("close", "factor").alias("adjusted_close")
    return _with_adjustment_factor(gold, events).select(
        *BAR_KEY, "close", "factor", adjusted_close
    )


def _with_adjustment_factor(gold: DataFrame, events: DataFrame) -> DataFrame:
    """Return the current bars with ``factor``, the product of ``ratio`` over all events not yet applied to each bar.

    Assumes at most one event per ticker and date.
    """

    def apply_event(factor: Column, event: Column) -> Column:
        is_pending = (event["date"] > col("date")) & (
            event["date"].cast("string") >= col("load_day")
        )
        return when(is_pending, factor * event["ratio"]).otherwise(factor)

    sorted_events = sort_array(collect_list(struct("date", "ratio"))).alias("events")
    return (
        get_current_bars(
            gold.withColumn("load_day", extract_load_day()), "volume", "load_day"
        )
        .join(events.groupBy("ticker").agg(sorted_events), "ticker", "left")
        .withColumn(
            "factor", coalesce(aggregate("events", lit(1.0), apply_event), lit(1.0))
        )
    )
