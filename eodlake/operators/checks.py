"""Data quality checks run before publishing: required columns, missing values and duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import IntegralType

from eodlake.functions.numbers import is_missing, nan_to_null, whole_volume
from eodlake.operators.curation import trading_date
from eodlake.operators.selection import flag_max_per_key
from eodlake.schemas import (
    BAR_KEY,
    PRICE_COLUMNS,
    REQUIRED_COLUMNS,
    SILVER_SCHEMA,
    VERSION_ORDER,
)

LOAD_KEY = ("load_date", *BAR_KEY)

# Error messages for the metrics that fail a load when nonzero, in reporting order.
FAILURE_MESSAGES = {
    "null_tickers": "Nulls in ticker",
    "null_dates": "Nulls in date",
    "null_closes": "Nulls in close",
    "duplicate_rows": "Duplicate rows on (ticker,date)",
}


def missing_columns(df: DataFrame) -> list[str]:
    """Return the required columns missing from ``df``. Matching is case-sensitive, and extra columns are allowed."""
    return [name for name in REQUIRED_COLUMNS if name not in df.columns]


def get_missing_columns_error(df: DataFrame) -> str | None:
    """Return an error message listing the missing columns, or None if there are none."""
    missing = missing_columns(df)
    return f"Missing columns: {missing}" if missing else None


def count_nulls(silver: DataFrame) -> DataFrame:
    """Count the missing tickers, dates and closes in each load."""
    null_checks = {
        "null_tickers": isnull("ticker"),
        "null_dates": isnull("date"),
        "null_closes": is_missing("close"),
    }
    return (
        _cast_for_checks(silver)
        .groupBy("load_date")
        .agg(*(count_if(null_checks[name]).alias(name) for name in null_checks))
    )


def count_rows_by_key(silver: DataFrame) -> DataFrame:
    """Count the rows and missing closes per key in each load."""
    counts = count("*").alias("row_count"), count_if(is_missing("close")).alias(
        "null_closes"
    )
    return _cast_for_checks(silver).groupBy(*LOAD_KEY).agg(*counts)


def run_load_checks(silver: DataFrame) -> DataFrame:
    """Check each load for missing values and duplicate keys in one scan; report ``passed`` and the first ``error``."""
    row_count = col("row_count")
    metrics = (
        count_rows_by_key(silver)
        .groupBy("load_date")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(isnull("ticker"), row_count).otherwise(0)).alias("null_tickers"),
            F.sum(when(isnull("date"), row_count).otherwise(0)).alias("null_dates"),
            F.sum("null_closes").alias("null_closes"),
            F.sum(row_count - 1).alias("duplicate_rows"),
        )
    )
    error = coalesce(
        *(
            when(col(metric) > 0, format_string(f"{message}: %d", metric))
            for metric, message in FAILURE_MESSAGES.items()
        )
    )
    return metrics.withColumns({"passed": error.isNull(), "error": error})


def with_final_types(silver: DataFrame) -> DataFrame:
    """Select the silver columns, casting ``date`` to date, prices to double and volume to an integer (0 if missing)."""
    if isinstance(silver.schema["volume"].dataType, IntegralType):
        volume = coalesce(col("volume").cast("bigint"), lit(0))
    else:
        volume = whole_volume(col("volume").cast("string"))
    prices = {name: col(name).try_cast("double") for name in PRICE_COLUMNS}
    return silver.withColumns(
        {"date": trading_date(silver), **prices, "volume": volume}
    ).select(*SILVER_SCHEMA.names)


def normalize_missing_values(bars: DataFrame) -> DataFrame:
    """Apply the warehouse convention for missing values: null for prices, 0 for volume."""
    return bars.withColumns(
        {
            **{name: nan_to_null(name) for name in PRICE_COLUMNS},
            "volume": coalesce("volume", lit(0)),
        }
    )


def flag_invalid_rows(silver: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to rows that fail row-level validation; null for valid rows."""
    reason = (
        when(isnull("ticker"), "null_ticker")
        .when(isnull("date"), "null_date")
        .when(is_missing("close"), "null_close")
    )
    return silver.withColumn("reason", reason)


def flag_rejected_rows(silver: DataFrame) -> DataFrame:
    """Apply ``flag_invalid_rows``, then mark all but the top-ranked valid row per load and key as ``duplicate``."""
    ranked = flag_max_per_key(
        flag_invalid_rows(silver), [*LOAD_KEY, "reason"], VERSION_ORDER, "_chosen"
    )
    return ranked.withColumn(
        "reason", coalesce("reason", when(~col("_chosen"), "duplicate"))
    ).drop("_chosen")


def _cast_for_checks(silver: DataFrame) -> DataFrame:
    """Cast date and close to their downstream types, so the checks count unparseable values as missing."""
    return silver.withColumns(
        {"date": trading_date(silver), "close": col("close").try_cast("double")}
    )
