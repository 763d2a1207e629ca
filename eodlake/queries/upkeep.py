"""Maintenance queries for repair, compaction and retention across the warehouse, silver and bronze."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from eodlake.plans.maintenance import (
    backfill,
    compact,
    compact_silver,
    reload_drifted,
    apply_retention,
    roll_back,
)
from eodlake.plans.repair import build_repair_requests
from eodlake.queries.context import (
    DEFAULT_RUN,
    seed_bronze,
    seed_gold,
    create_empty_table,
    seed_fragmented_silver,
)
from eodlake.schemas import SILVER_SCHEMA
from eodlake.sources.tables import read_table
from eodlake.sources.warehouse import Warehouse
from eodlake.workspace import new_folder_path


def gold_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the warehouse with only the latest version of each bar."""
    return compact(
        read_table(spark, data_dir, "gold_prices"), create_empty_table(spark, Warehouse)
    )


def rollback_published_load(
    spark: SparkSession, data_dir: str, load_day: date | None = None
) -> DataFrame:
    """Roll back one warehouse load (the latest by default) and return the remaining rows."""
    table = seed_gold(spark, data_dir)
    roll_back(table, load_day)
    return table.read()


def backfill_gold_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the warehouse's missing trading days from the feed and return the appended bars."""
    calendar = read_table(spark, data_dir, "trading_days")
    feed = read_table(spark, data_dir, "price_feed")
    return backfill(
        seed_gold(spark, data_dir),
        calendar,
        feed,
        DEFAULT_RUN,
        new_folder_path(spark, "open-gaps"),
    )


def reload_drifted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the history of every symbol that the provider has readjusted, and return the full warehouse table."""
    table = seed_gold(spark, data_dir)
    reload_drifted(table, read_table(spark, data_dir, "price_feed"), DEFAULT_RUN)
    return table.read()


def silver_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the silver partitions that have too many files, and return all rows with their partition's file counts."""
    silver = seed_fragmented_silver(spark, data_dir)
    # Small enough to broadcast: one row per load date.
    file_counts = broadcast(compact_silver(silver))
    return (
        silver.read()
        .join(file_counts, "load_date")
        .select(*SILVER_SCHEMA.names, "files_before", "files_after")
    )


def plan_repair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ingest requests needed to reload drifted symbols and backfill gaps for the other symbols."""
    gold = read_table(spark, data_dir, "gold_prices")
    calendar = read_table(spark, data_dir, "trading_days")
    return build_repair_requests(
        gold, calendar, read_table(spark, data_dir, "price_feed")
    )


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire the bronze files fully superseded by later loads, and return the retention decision for each file."""
    return apply_retention(seed_bronze(spark, data_dir))
