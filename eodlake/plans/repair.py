"""Build ingest requests that repair the issues found by audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    date_add,
    lit,
    sort_array,
)

from eodlake.audits.coverage import find_non_trading_day_bars, missing_ranges
from eodlake.audits.reconciliation import feed_drift
from eodlake.operators.ordering import with_position
from eodlake.operators.requests import DAILY
from eodlake.workspace import materialize

SYMBOLS_PER_REQUEST = 500


def build_repair_requests(
    gold: DataFrame,
    calendar: DataFrame,
    feed: DataFrame,
    symbols_per_request: int = SYMBOLS_PER_REQUEST,
) -> DataFrame:
    """Build requests to reload the full history of drifted symbols and backfill gaps for all other symbols.

    Symbols whose bars are dated one day early appear to be missing every Friday, so their gaps are excluded. Symbols
    with the same ``reason`` and date range are batched into requests numbered by ``part``.
    """
    date_ranges = gold.groupBy("ticker").agg(
        F.min("date").alias("start_date"), date_add(F.max("date"), 1).alias("end_date")
    )
    reload_ranges = materialize(
        date_ranges.join(
            feed_drift(gold, feed).filter(col("drifted") > 0), "ticker", "left_semi"
        )
    )
    excluded_symbols = reload_ranges.select("ticker").union(
        find_non_trading_day_bars(gold, calendar).filter("dated_early").select("ticker")
    )
    gaps = (
        missing_ranges(gold, calendar)
        .join(excluded_symbols, "ticker", "left_anti")
        .select(*date_ranges.columns)
    )
    repair_ranges = reload_ranges.withColumn("reason", lit("drift")).union(
        gaps.withColumn("reason", lit("gap"))
    )

    group_columns = ["reason", "start_date", "end_date"]
    batch_number = ceil(col("position") / symbols_per_request).alias("part")
    tickers = array_join(sort_array(collect_list("ticker")), ",").alias("tickers")
    requests = (
        with_position(repair_ranges, group_columns, ["ticker"])
        .groupBy(*group_columns, batch_number)
        .agg(tickers)
    )
    return requests.withColumn("bar_interval", lit(DAILY))
