"""Queries that audit the lake's data quality and storage."""

from pyspark.sql import DataFrame, SparkSession

from eodlake.audits import coverage, loads, prices, reconciliation, storage
from eodlake.plans.ingest import restore_bronze
from eodlake.queries.context import new_bronze
from eodlake.sources.folders import write_rejected_rows
from eodlake.sources.tables import read_documents, read_table
from eodlake.workspace import materialize, new_folder_path


def bronze_load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw bars in the bronze layout and summarize the contents of each folder."""
    bronze = new_bronze(spark)
    restore_bronze(bronze, read_table(spark, data_dir, "bronze_bars"))
    return loads.bronze_inventory(
        bronze.read(columns=["ticker", "date", "load_ts", "load_date"])
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and range of every numeric column in each silver load."""
    return loads.column_profile(read_table(spark, data_dir, "silver_bars"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate keys that would cause a bronze load to fail validation."""
    return loads.duplicate_keys(read_table(spark, data_dir, "bronze_bars"))


def check_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver bars with out-of-range prices or volume."""
    return loads.range_violations(read_table(spark, data_dir, "silver_bars"))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the uploads listed in manifests against bronze. Malformed manifests are written as rejected rows."""
    manifests = read_documents(spark, data_dir, "load_manifests")
    write_rejected_rows(
        reconciliation.unreadable_manifests(manifests),
        new_folder_path(spark, "manifests"),
        "unreadable manifests",
    )
    return reconciliation.reconcile_manifests(
        manifests, read_table(spark, data_dir, "bronze_bars")
    )


def tier_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load across bronze, silver and gold."""
    tiers = (
        read_table(spark, data_dir, name)
        for name in ("bronze_bars", "silver_bars", "gold_prices")
    )
    return reconciliation.reconcile_tiers(*tiers)


def gold_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each symbol's warehouse history and the provider's adjusted prices."""
    gold = read_table(spark, data_dir, "gold_prices")
    feed = read_table(spark, data_dir, "price_feed")
    return reconciliation.feed_drift(gold, feed)


def coarse_bar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the provider's weekly and monthly closes and its daily closes."""
    feed = read_table(spark, data_dir, "price_feed")
    listings = read_table(spark, data_dir, "listings")
    return reconciliation.reconcile_period_closes(feed, listings)


def off_calendar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with warehouse bars on non-trading days and flag those dated one day early."""
    gold = read_table(spark, data_dir, "gold_prices")
    calendar = read_table(spark, data_dir, "trading_days")
    return coverage.find_non_trading_day_bars(gold, calendar)


def missing_bar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each symbol's warehouse history as date ranges to backfill."""
    gold = read_table(spark, data_dir, "gold_prices")
    calendar = read_table(spark, data_dir, "trading_days")
    return coverage.missing_ranges(gold, calendar)


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness for each symbol in bronze."""
    return coverage.freshness(
        read_table(spark, data_dir, "bronze_bars"),
        read_table(spark, data_dir, "trading_days"),
    )


def dead_symbol_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that repeatedly return no data when requested."""
    return coverage.missed_delivery_streaks(
        read_documents(spark, data_dir, "load_manifests")
    )


def price_spike_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-day price spikes in the warehouse."""
    return prices.price_spikes(read_table(spark, data_dir, "gold_prices"))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale prices: consecutive bars in which a symbol's close is unchanged."""
    return prices.stale_price_runs(read_table(spark, data_dir, "gold_prices"))


def latest_silver_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's latest silver partition. Buckets with none get a count of 0 and are reported as rejects."""
    buckets = materialize(
        storage.latest_partitions(read_table(spark, data_dir, "lake_objects"))
    )
    write_rejected_rows(
        buckets.filter("partition_count = 0"),
        new_folder_path(spark, "buckets"),
        "buckets without a silver partition",
    )
    return buckets


def check_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each silver file's columns with the required columns."""
    return storage.column_drift(read_table(spark, data_dir, "lake_objects"))


def lake_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts and total bytes per bucket, tier and load."""
    return storage.storage_report(read_table(spark, data_dir, "lake_objects"))
