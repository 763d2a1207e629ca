"""Summaries and data quality audits for bronze and silver loads."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from eodlake.functions.dates import utc_day
from eodlake.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive,
    nan_to_null,
)
from eodlake.operators.checks import LOAD_KEY
from eodlake.schemas import PRICE_COLUMNS
from eodlake.workspace import materialize

NUMERIC_COLUMNS = (*PRICE_COLUMNS, "volume")


def load_summary(silver: DataFrame) -> DataFrame:
    """Return the row count, symbol count and date range of each silver load."""
    return silver.groupBy("load_date").agg(
        count("*").alias("row_count"),
        count_distinct("ticker").alias("tickers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def bronze_inventory(bronze: DataFrame) -> DataFrame:
    """Summarize each (ticker, load_date) partition in bronze, and flag those in the latest load.

    The totals are materialized before looking up the latest load, so the many small files are scanned only once.
    Each partition's days are collected into a set, whose size is bounded by the calendar. A distinct count would
    shuffle one row per day instead.
    """
    distinct_days = collect_set(utc_day("date"))
    totals = materialize(
        bronze.groupBy("ticker", "load_date").agg(
            count("*").alias("row_count"),
            size(distinct_days).cast("bigint").alias("day_count"),
            array_min(distinct_days).alias("first_date"),
            array_max(distinct_days).alias("last_date"),
            F.max("load_ts").alias("load_ts"),
        )
    )
    return totals.withColumn(
        "is_latest", col("load_date") == totals.agg(F.max("load_date")).scalar()
    )


def column_profile(silver: DataFrame) -> DataFrame:
    """Profile the completeness and range of every numeric column per load, in a single scan."""

    def build_profile(name: str) -> Column:
        finite_value = finite_or_null(name)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("nulls"),
            count_if(~is_finite(name)).alias("not_finite"),
            count_if(finite_value <= 0).alias("not_positive"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
        )

    bars = silver.withColumn("volume", col("volume").cast("double"))
    profiles = bars.groupBy("load_date").agg(
        array(*map(build_profile, NUMERIC_COLUMNS)).alias("profiles")
    )
    return profiles.select("load_date", inline("profiles"))


def duplicate_keys(bronze: DataFrame) -> DataFrame:
    """Find duplicate keys within each load. ``variants`` is 1 when all rows for a key are exact duplicates."""
    bars = bronze.filter(isnotnull("date")).withColumns(
        {"date": utc_day("date"), **{name: nan_to_null(name) for name in PRICE_COLUMNS}}
    )
    return (
        bars.groupBy(*LOAD_KEY, *NUMERIC_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(*LOAD_KEY)
        .agg(
            (F.sum("copies") - 1).alias("surplus_rows"),
            count("*").alias("variants"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .filter(col("surplus_rows") > 0)
    )


def range_rules() -> dict[str, Column]:
    """Map each range rule name to its violation predicate. A missing value alone is not a violation."""
    open_price, high, low, close = map(nan_to_null, PRICE_COLUMNS)
    return {
        "bad_price": reduce(
            or_, (~is_positive(name) & ~isnan(name) for name in PRICE_COLUMNS)
        ),
        "high_below_low": high < low,
        "open_outside": (open_price < low) | (open_price > high),
        "close_outside": (close < low) | (close > high),
        "negative_volume": col("volume") < 0,
    }


def range_violations(silver: DataFrame) -> DataFrame:
    """Return each invalid row once per range rule it violates."""
    rules = range_rules()
    violated_rules = array_compact(
        array(*(when(predicate, name) for name, predicate in rules.items()))
    )
    return silver.filter(reduce(or_, rules.values())).withColumn(
        "broken_rule", explode(violated_rules)
    )
