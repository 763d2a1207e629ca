"""Coverage audits for symbols that have gaps, are stale or no longer return data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from eodlake.functions.dates import extract_load_day, utc_day
from eodlake.functions.numbers import is_missing
from eodlake.operators.curation import list_load_dates
from eodlake.operators.manifests import has_reported_uploads, parse_manifests
from eodlake.operators.trading_calendar import (
    calendar_bounds,
    missing_days,
    with_day_number,
    explode_trading_days,
)
from eodlake.workspace import materialize


def missing_ranges(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Group each symbol's consecutive missing trading days into ranges to backfill. ``end_date`` is exclusive."""
    missing = missing_days(gold, with_day_number(calendar))
    gap_id = col("day_no") - row_number().over(
        Window.partitionBy("ticker").orderBy("day_no")
    )
    return (
        missing.withColumn("run", gap_id)
        .groupBy("ticker", "run")
        .agg(
            F.min("day").alias("start_date"),
            date_add(F.max("day"), 1).alias("end_date"),
            count("*").alias("missing_days"),
        )
        .drop("run")
    )


def freshness(bronze: DataFrame, calendar: DataFrame) -> DataFrame:
    """Report how many loads each symbol has missed, and by how many trading days its last bar lags the latest load."""
    load_dates = lit(list_load_dates(bronze)[::-1]).cast("array<date>")
    latest_by_symbol = materialize(
        bronze.groupBy("ticker").agg(
            F.max("load_date").alias("last_load_date"),
            utc_day(F.max(when(~is_missing("close"), col("date")))).alias(
                "last_bar_date"
            ),
        )
    )
    last_bar_dates = latest_by_symbol.select("last_bar_date").distinct()
    elapsed_days = explode_trading_days(
        last_bar_dates,
        calendar,
        date_add("last_bar_date", 1),
        date_sub(get(load_dates, 0), 1),
    )
    # Small enough to broadcast: at most one row per calendar day, regardless of the number of symbols.
    lags = broadcast(elapsed_days.groupBy("last_bar_date").agg(count("*").alias("lag")))
    return latest_by_symbol.join(lags, "last_bar_date", "left").select(
        "ticker",
        "last_load_date",
        (array_position(load_dates, col("last_load_date")) - 1).alias("loads_missed"),
        "last_bar_date",
        when(isnotnull("last_bar_date"), coalesce("lag", lit(0))).alias("days_behind"),
    )


def missed_delivery_streaks(objects: DataFrame) -> DataFrame:
    """Count each symbol's days requested, days delivered and misses since its last delivery, from stored manifests."""
    manifest_entries = (
        parse_manifests(objects)
        .filter(has_reported_uploads())
        .select(
            extract_load_day().alias("day"),
            "tickers",
            array_intersect("tickers", "uploaded").alias("delivered"),
        )
        .unpivot("day", ["tickers", "delivered"], "list", "symbols")
        .withColumn("ticker", explode("symbols"))
        .filter(isnotnull("ticker"))
    )
    daily_status = manifest_entries.groupBy("ticker", "day").agg(
        bool_or(col("list") == "delivered").alias("delivered")
    )
    last_delivered = F.max(when(col("delivered"), col("day"))).over(
        Window.partitionBy("ticker")
    )
    in_miss_streak = isnull("last_delivered") | (col("day") > col("last_delivered"))
    return (
        daily_status.withColumn("last_delivered", last_delivered)
        .groupBy("ticker")
        .agg(
            count("*").alias("days_requested"),
            count_if("delivered").alias("days_delivered"),
            F.max("last_delivered").alias("last_delivered"),
            count_if(in_miss_streak).alias("miss_streak"),
        )
    )


def find_non_trading_day_bars(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find symbols that have bars on non-trading days.

    ``dated_early`` is true if every such bar falls on the day before a trading day, as happens when midnight in a
    time zone ahead of UTC is read in UTC. Bars before the calendar's first day, or on or after its last day, cannot
    be validated and are excluded.
    """
    bounds = calendar_bounds(calendar)
    in_range_bars = gold.filter(
        (col("date") >= bounds["first"]) & (col("date") < bounds["last"])
    )
    open_today = calendar.select("date", lit(True).alias("open_today"))
    open_tomorrow = calendar.select(
        date_sub("date", 1).alias("date"), lit(True).alias("open_tomorrow")
    )
    return (
        in_range_bars.select("ticker", "date")
        .distinct()
        .join(open_today, "date", "left")
        .join(open_tomorrow, "date", "left")
        .groupBy("ticker")
        .agg(
            count("*").alias("days"),
            count_if(isnull("open_today")).alias("closed_days"),
            bool_and(isnotnull("open_today") | isnotnull("open_tomorrow")).alias(
                "dated_early"
            ),
        )
        .filter(col("closed_days") > 0)
    )
