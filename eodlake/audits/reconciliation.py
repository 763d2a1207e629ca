"""Reconciliation checks across the manifests, the lake tiers and the provider feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from eodlake.functions.dates import period_starts, extract_load_day, utc_day
from eodlake.functions.numbers import is_positive
from eodlake.operators.bars import get_current_bars
from eodlake.operators.curation import with_exchange_dates
from eodlake.operators.feed import select_daily_rows, standardize_column_names
from eodlake.operators.joins import lookup
from eodlake.operators.manifests import (
    has_reported_uploads,
    parse_manifests,
    explode_reported_uploads,
)
from eodlake.operators.requests import DAILY
from eodlake.operators.selection import select_max_per_key
from eodlake.schemas import BAR_KEY


def unreadable_manifests(objects: DataFrame) -> DataFrame:
    """Return stored manifests from which the run or its uploads cannot be parsed."""
    return (
        parse_manifests(objects)
        .filter(~has_reported_uploads())
        .select(*objects.columns)
    )


def reconcile_manifests(objects: DataFrame, bronze: DataFrame) -> DataFrame:
    """Assign a ``status`` to every (load_ts, ticker) listed in a manifest or present in bronze.

    The status is ``ok`` if it is in both, ``unlisted`` if it is only in bronze (e.g. after an interrupted run),
    ``replaced`` if a later run on the same day overwrote it, and ``lost`` otherwise.
    """
    reported_uploads = explode_reported_uploads(parse_manifests(objects)).withColumn(
        "claimed", lit(True)
    )
    ticker_loads = (
        bronze.select("load_ts", "ticker", lit(False).alias("claimed"))
        .unionByName(reported_uploads)
        .groupBy("load_ts", "ticker")
        .agg(count_if(~col("claimed")).alias("bars"), F.max("claimed").alias("claimed"))
    )
    last_runs = bronze.groupBy("ticker", extract_load_day().alias("day")).agg(
        F.max("load_ts").alias("last_run")
    )
    status = (
        when(~col("claimed"), "unlisted")
        .when(col("bars") > 0, "ok")
        .when(col("last_run") > col("load_ts"), "replaced")
        .otherwise("lost")
    )
    joined = lookup(
        ticker_loads.withColumn("day", extract_load_day()),
        last_runs,
        ["ticker", "day"],
        spread="load_ts",
        how="left",
    )
    return joined.select("load_ts", "ticker", "bars", status.alias("status"))


def reconcile_tiers(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return row counts for each tier and counts of uncurated, unpublished and duplicate gold bars per load day.

    Aggregating over the union of the tiers avoids two outer joins.
    """
    load_day = col("load_date").cast("string")
    tier_rows = (
        bronze.select(load_day, "ticker", utc_day("date"), lit("bronze"))
        .union(silver.select(load_day, "ticker", "date", lit("silver")))
        .union(
            gold.select(
                coalesce(extract_load_day(), lit("unknown")),
                "ticker",
                "date",
                lit("gold"),
            )
        )
        .toDF("load_day", "ticker", "date", "tier")
    )
    tiers = ("bronze", "silver", "gold")
    rows_per_tier = (count_if(col("tier") == tier).alias(tier) for tier in tiers)
    bar_counts = tier_rows.groupBy("load_day", *BAR_KEY).agg(*rows_per_tier)

    def is_in_tier(tier: str) -> Column:
        return isnotnull("ticker") & isnotnull("date") & (col(tier) > 0)

    return bar_counts.groupBy("load_day").agg(
        *(F.sum(tier).alias(f"{tier}_rows") for tier in tiers),
        count_if(is_in_tier("bronze") & ~is_in_tier("silver")).alias("not_curated"),
        count_if(is_in_tier("silver") & ~is_in_tier("gold")).alias("not_published"),
        (F.sum("gold") - count_if(is_in_tier("gold"))).alias("gold_surplus"),
    )


def feed_drift(
    gold: DataFrame,
    feed: DataFrame,
    lower_bound: float = 0.999,
    upper_bound: float = 1.001,
) -> DataFrame:
    """Compare warehouse and provider closes per symbol, counting ratios outside the bounds as drift."""
    quotes = select_daily_rows(feed).filter(is_positive("close"))
    candidates = quotes.select(
        *BAR_KEY,
        (-unix_micros("instant")).alias("earliness"),
        col("close").alias("served"),
    )
    provider_closes = select_max_per_key(candidates, BAR_KEY, ["earliness", "served"])
    ratio = col("close") / col("served")
    drift_date = when(~ratio.between(lower_bound, upper_bound), col("date"))
    return (
        get_current_bars(gold)
        .join(provider_closes, list(BAR_KEY))
        .groupBy("ticker")
        .agg(
            count("*").alias("compared"),
            count(drift_date).alias("drifted"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
            F.min(drift_date).alias("first_drift"),
            F.max(drift_date).alias("last_drift"),
        )
    )


def reconcile_period_closes(
    feed: DataFrame, listings: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Reconcile the provider's weekly and monthly closes with its last daily close in each period.

    For each symbol and interval, count the ``periods`` in the feed, those ``without_daily`` bars, and those
    ``mismatched`` by more than ``tolerance`` relative to the daily close. Periods use exchange-local dates.
    """
    valid_rows = standardize_column_names(feed).filter(
        isnotnull("date") & is_positive("close")
    )
    quotes = with_exchange_dates(
        valid_rows.withColumn("earliness", -unix_micros("date")), listings
    )
    is_daily = col("bar_interval") == DAILY
    quote = struct("date", "earliness", "close")
    periods = (
        quotes.select("*", explode(period_starts()).alias("interval", "period_start"))
        .filter(is_daily | (col("bar_interval") == col("interval")))
        .groupBy("ticker", "interval", "period_start")
        .agg(
            F.max(when(is_daily, quote))["close"].alias("daily"),
            F.max(when(~is_daily, quote.dropFields("date")))["close"].alias("coarse"),
        )
        .filter(isnotnull("coarse"))
    )
    mismatched_period = when(
        F.abs(col("coarse") / col("daily") - 1) > tolerance, col("period_start")
    )
    return periods.groupBy("ticker", col("interval").alias("bar_interval")).agg(
        count("*").alias("periods"),
        count_if(isnull("daily")).alias("without_daily"),
        count(mismatched_period).alias("mismatched"),
        F.min(mismatched_period).alias("first_mismatch"),
    )
