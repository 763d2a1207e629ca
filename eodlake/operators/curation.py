"""Transform raw bronze rows into silver daily bars, without filtering or deduplication."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import TimestampType

from eodlake.functions.dates import is_zone_name, local_day, utc_day
from eodlake.operators.joins import lookup
from eodlake.schemas import SILVER_SCHEMA


def list_load_dates(df: DataFrame) -> list[date]:
    """Return a tier's distinct load dates, oldest first. There is at most one per calendar day."""
    return sorted(row.load_date for row in df.select("load_date").distinct().collect())


def get_latest_load_date(df: DataFrame) -> date | None:
    """Return the latest load date, or None if ``df`` is empty."""
    return df.agg(F.max("load_date")).first()[0]


def filter_by_load_date(df: DataFrame, load_date: date | None) -> DataFrame:
    """Filter to one load, comparing against a literal to enable partition pruning. None matches no rows."""
    return df.filter(col("load_date") == lit(load_date))


def trading_date(bars: DataFrame) -> Column:
    """Convert the ``date`` column to a date, using UTC for timestamps and ``try_cast`` for other types."""
    if isinstance(bars.schema["date"].dataType, TimestampType):
        return utc_day("date")
    return col("date").try_cast("date")


def to_silver(bronze: DataFrame) -> DataFrame:
    """Convert bronze timestamps to UTC dates and select the silver columns."""
    return bronze.withColumn("date", trading_date(bronze)).select(*SILVER_SCHEMA.names)


def with_exchange_dates(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Convert raw bar timestamps to exchange-local dates, keeping the UTC date as ``utc_date``.

    Midnight in a time zone ahead of UTC falls on the previous UTC date. Tickers without a valid zone default to UTC.
    """
    time_zones = listings.filter(is_zone_name(col("exchange_zone"))).select(
        "ticker", "exchange_zone"
    )
    bars_with_zone = lookup(bars, time_zones, ["ticker"], spread="date", how="left")
    date_exprs = {
        "date": local_day("date", coalesce("exchange_zone", lit("UTC"))),
        "utc_date": utc_day("date"),
    }
    return bars_with_zone.withColumns(date_exprs).drop("exchange_zone")
