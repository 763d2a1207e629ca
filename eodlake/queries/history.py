"""Queries that track changes to bars across loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eodlake.history import actions, renames, revisions
from eodlake.sources.folders import stored
from eodlake.sources.tables import read_table
from eodlake.workspace import new_folder_path


def bronze_as_of_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = date(2015, 12, 18)
) -> DataFrame:
    """Return a point-in-time snapshot of the price table as of a past load date."""
    return revisions.as_of_snapshot(read_table(spark, data_dir, "bronze_bars"), as_of)


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the revision history of every published bar."""
    versions = revisions.revision_history(read_table(spark, data_dir, "gold_prices"))
    return stored(versions, new_folder_path(spark, "revisions"))


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of inserts, updates and deletes for each bronze load."""
    return revisions.change_feed(read_table(spark, data_dir, "bronze_bars"))


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of the dividends and splits reported in bronze."""
    return stored(
        actions.reported_actions(read_table(spark, data_dir, "bronze_bars")),
        new_folder_path(spark, "actions"),
    )


def split_rebased_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse bars adjusted for stock splits."""
    gold = read_table(spark, data_dir, "gold_prices")
    feed = read_table(spark, data_dir, "price_feed")
    return actions.split_adjusted_history(gold, feed)


def dividend_rebased_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse closing prices adjusted for dividends and splits to the provider's current basis."""
    gold = read_table(spark, data_dir, "gold_prices")
    feed = read_table(spark, data_dir, "price_feed")
    return actions.fully_adjusted_history(gold, feed)


def stitched_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one continuous price series per company across ticker changes."""
    return renames.stitched_history(
        read_table(spark, data_dir, "gold_prices"),
        read_table(spark, data_dir, "listings"),
    )
