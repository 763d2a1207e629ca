"""Select requested bars from the provider's feed table and convert them to the bronze schema."""

import re
from collections.abc import Container
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from eodlake.functions.dates import cut_to_millis, utc_day, utc_midnight
from eodlake.operators.joins import lookup
from eodlake.operators.requests import DAILY, SERIES_KEY, IngestRun
from eodlake.schemas import BRONZE_SCHEMA, FEED_SCHEMA
from eodlake.workspace import materialize_as_parquet

# Maps provider column names to stored column names.
PROVIDER_COLUMN_MAPPING = {
    "Date": "date",
    "Datetime": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
}


def standardize_column_names(feed: DataFrame) -> DataFrame:
    """Rename known provider columns to their stored names. Other columns pass through."""
    return feed.toDF(
        *(PROVIDER_COLUMN_MAPPING.get(name, name) for name in feed.columns)
    )


def stored_name(name: str) -> str:
    """The name under which any column of the provider is stored: ``Capital Gains`` becomes ``capital_gains``."""
    return (
        PROVIDER_COLUMN_MAPPING.get(name)
        or re.sub(r"[\W_]+", "_", name.lower()).strip("_")
        or "column"
    )


def make_unique_name(name: str, used_names: Container[str]) -> str:
    """Return the first of ``name``, ``name_2``, ``name_3``, ... that is not in ``used_names``."""
    return next(
        candidate
        for candidate in chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        if candidate not in used_names
    )


def pack_extra_columns(feed: DataFrame) -> DataFrame:
    """Select the standard feed columns and nest extras in ``further`` to avoid collisions with intermediate columns."""
    names = dict.fromkeys(range(len(feed.columns)))
    for index in sorted(
        names,
        key=lambda index: feed.columns[index]
        not in (*FEED_SCHEMA.names, *PROVIDER_COLUMN_MAPPING),
    ):
        names[index] = make_unique_name(
            stored_name(feed.columns[index]), {*names.values(), "load_ts", "load_date"}
        )
    extra_cols = [name for name in names.values() if name not in FEED_SCHEMA.names]
    return feed.toDF(*names.values()).select(
        *FEED_SCHEMA.names,
        *([struct(*extra_cols).alias("further")] if extra_cols else []),
    )


def select_daily_rows(feed: DataFrame) -> DataFrame:
    """Select daily rows with a non-null date, with the source timestamp as ``instant`` and its UTC date as ``date``."""
    daily_bars = standardize_column_names(feed).filter(
        (col("bar_interval") == DAILY) & col("date").isNotNull()
    )
    return daily_bars.withColumns({"instant": col("date"), "date": utc_day("date")})


def select_run_bars(feed: DataFrame, symbols: DataFrame, run: IngestRun) -> DataFrame:
    """Select feed rows for ``symbols`` in the run's interval and range. Both filters are pushed down to the scan."""
    run_cols = run.columns()
    in_scope = (col("bar_interval") == run.interval) & _in_range(
        run_cols["start_date"], run_cols["end_date"]
    )
    filtered_feed = standardize_column_names(feed).filter(in_scope)
    return lookup(
        filtered_feed,
        symbols.select("ticker"),
        ["ticker"],
        spread="date",
        how="left_semi",
    )


def select_requested_bars(feed: DataFrame, requested_ranges: DataFrame) -> DataFrame:
    """Join each requested range to the feed rows it covers, keeping the request's columns."""
    joined = lookup(
        standardize_column_names(feed), requested_ranges, SERIES_KEY, spread="date"
    )
    return joined.filter(_in_range(col("start_date"), col("end_date")))


def select_new_bars(feed: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Select feed rows after each ticker's latest stored date, and all rows for new tickers. Null dates are dropped."""
    watermarks = stored_bars.groupBy("ticker").agg(F.max("date").alias("_mark"))
    joined = lookup(
        standardize_column_names(feed).filter(col("date").isNotNull()),
        watermarks,
        ["ticker"],
        spread="date",
        how="left",
    )
    return joined.filter(col("_mark").isNull() | (utc_day("date") > col("_mark"))).drop(
        "_mark"
    )


def with_load_metadata(bars: DataFrame, run: IngestRun) -> DataFrame:
    """Add the run's load timestamp and load date to each bar."""
    return bars.withColumns(
        {"load_ts": lit(run.load_ts), "load_date": lit(run.load_date)}
    )


def to_bronze(bars: DataFrame) -> DataFrame:
    """Convert bars with load metadata to bronze, truncating timestamps to milliseconds and flattening ``further``."""
    extra_cols = ["further.*"] if "further" in bars.columns else []
    return bars.withColumn("date", cut_to_millis("date")).select(
        *BRONZE_SCHEMA.names, *extra_cols
    )


def compute_symbol_coverage(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Add each symbol's bar count (``bars``), ``first_date`` and ``last_date``."""
    bar_stats = bars.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        utc_day(F.min("date")).alias("first_date"),
        utc_day(F.max("date")).alias("last_date"),
    )
    return symbols.join(bar_stats, "ticker", "left").fillna(0, "bars")


def range_coverage(requested_ranges: DataFrame, feed: DataFrame) -> DataFrame:
    """Add each requested range's bar count (``bars``), ``first_date`` and ``last_date``,
    and whether its series exists in the feed (``served``).

    A popular symbol has both many requests and many bars, so the two are never joined directly. A range's count is
    the difference between the series' running totals at its end and start.
    """
    totals = materialize_as_parquet(
        _running_totals(requested_ranges, standardize_column_names(feed)),
        "running-totals",
    )
    joined = requested_ranges
    for boundary in ("start", "end"):
        boundary_totals = totals.withColumnsRenamed(
            {"day": f"{boundary}_date", "totals": boundary}
        )
        joined = lookup(
            joined,
            boundary_totals,
            [*SERIES_KEY, f"{boundary}_date"],
            spread="request_id",
        )
    bar_count = greatest(col("end.bars_before") - col("start.bars_before"), lit(0))
    return joined.select(
        *requested_ranges.columns,
        bar_count.alias("bars"),
        when(bar_count > 0, col("start.next_traded")).alias("first_date"),
        when(bar_count > 0, col("end.last_traded")).alias("last_date"),
        ((col("start.bars_before") > 0) | isnotnull("start.next_traded")).alias(
            "served"
        ),
    )


def with_skip_reason(coverage: DataFrame, feed: DataFrame) -> DataFrame:
    """Add a ``status`` to the output of ``range_coverage``, explaining why a symbol without bars would be skipped."""
    known_tickers = feed.select("ticker", lit(True).alias("known")).distinct()
    status = (
        when(col("bars") > 0, "uploaded")
        .when(col("known").isNull(), "unknown_symbol")
        .when(~col("served"), "no_interval")
        .otherwise("out_of_range")
    )
    joined = lookup(
        coverage, known_tickers, ["ticker"], spread="request_id", how="left"
    )
    return joined.select(*coverage.columns, status.alias("status"))


def _running_totals(requested_ranges: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each series' running totals at the range boundaries. The window runs over one row per day.

    Null dates sort first, so they count toward both boundaries of every range and cancel out.
    """
    feed_days = feed.select(
        *SERIES_KEY, utc_day("date").alias("day"), lit(False).alias("asked")
    )
    boundary_days = requested_ranges.select(
        *SERIES_KEY, explode(array("start_date", "end_date")), lit(True)
    )
    daily_counts = (
        feed_days.union(boundary_days)
        .groupBy(*SERIES_KEY, "day")
        .agg(count_if(~col("asked")).alias("bars"), F.max("asked").alias("asked"))
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(asc_nulls_first("day"))
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    traded_day = when(col("bars") > 0, col("day"))
    totals = struct(
        coalesce(F.sum("bars").over(preceding_window), lit(0)).alias("bars_before"),
        F.max(traded_day).over(preceding_window).alias("last_traded"),
        coalesce(
            traded_day,
            expr("lead(if(bars > 0, day, NULL)) IGNORE NULLS").over(series_window),
        ).alias("next_traded"),
    )
    return (
        daily_counts.withColumn("totals", totals)
        .filter("asked")
        .select(*SERIES_KEY, "day", "totals")
    )


def _in_range(start: Column, end: Column) -> Column:
    return (col("date") >= utc_midnight(start)) & (col("date") < utc_midnight(end))
