"""Queries that publish bars to the warehouse, or export and import them as JSON."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eodlake.errors import NoDataError, ValidationError
from eodlake.operators.requests import symbols_from_table
from eodlake.plans.end_to_end import run_load
from eodlake.plans.handoff import export_loads, import_payloads, load_payloads
from eodlake.plans.publish import (
    publish_load,
    publish_pending,
    publish_valid_rows,
    bootstrap_current_bars,
    upsert_loads,
)
from eodlake.queries.context import (
    DEFAULT_RUN,
    seed_gold,
    new_bronze,
    create_empty_silver,
    create_empty_table,
    read_silver_load,
)
from eodlake.sources.json_export import JsonExport
from eodlake.sources.tables import read_documents, read_table
from eodlake.sources.warehouse import CurrentBars, LoadedBars, Quarantine, Warehouse
from eodlake.workspace import new_folder_path

log = logging.getLogger(__name__)


def feed_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all listed symbols from the feed through bronze and silver, and return the warehouse table."""
    table = create_empty_table(spark, Warehouse)
    feed = read_table(spark, data_dir, "price_feed")
    symbols = symbols_from_table(read_table(spark, data_dir, "listings"))
    try:
        run_load(
            feed,
            symbols,
            DEFAULT_RUN,
            new_bronze(spark),
            create_empty_silver(spark),
            table,
        )
    except (NoDataError, ValidationError) as error:
        log.error("Nothing was published: %s", error)
    return table.read()


def publish_latest_load(
    spark: SparkSession, data_dir: str, load_date: date | None = None
) -> DataFrame:
    """Append one silver load (the latest by default) to the warehouse if it is valid, and return the full table."""
    table = seed_gold(spark, data_dir)
    silver_load, load_date = read_silver_load(spark, data_dir, load_date)
    try:
        publish_load(silver_load, table, load_date)
    except (NoDataError, ValidationError) as error:
        log.error("Nothing was published: %s", error)
    return table.read()


def publish_backlog_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid load's rows that are missing from the warehouse, and count the rows added and skipped."""
    return publish_pending(
        read_table(spark, data_dir, "silver_bars"), seed_gold(spark, data_dir)
    )


def publish_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid rows of every load and quarantine the rest; return both with their outcome."""
    table = create_empty_table(spark, LoadedBars)
    quarantine = create_empty_table(spark, Quarantine)
    publish_valid_rows(read_table(spark, data_dir, "silver_bars"), table, quarantine)
    published = table.read().withColumn("outcome", lit("published"))
    return (
        quarantine.read().withColumnRenamed("reason", "outcome").unionByName(published)
    )


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid silver loads into a table with one current row per symbol and date."""
    table = create_empty_table(spark, CurrentBars)
    bootstrap_current_bars(read_table(spark, data_dir, "gold_prices"), table)
    upsert_loads(read_table(spark, data_dir, "silver_bars"), table)
    return table.read()


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid silver loads as JSON Lines and return the written records."""
    export = JsonExport(spark, new_folder_path(spark, "export"))
    export_loads(read_table(spark, data_dir, "silver_bars"), export)
    return export.read().withColumnRenamed("date", "date_millis")


def import_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all parseable handoff payloads as typed bars."""
    return import_payloads(
        read_documents(spark, data_dir, "handoff_payloads"),
        new_folder_path(spark, "payloads"),
    )


def load_handoff_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the handoff payloads into an empty warehouse table and return the load result for each."""
    return load_payloads(
        read_documents(spark, data_dir, "handoff_payloads"),
        create_empty_table(spark, Warehouse),
    )
