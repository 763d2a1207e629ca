"""Queries that ingest bars into bronze."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from eodlake.history.membership import current_members
from eodlake.operators.feed import compute_symbol_coverage
from eodlake.operators.requests import IngestRun, symbols_from_table
from eodlake.plans.ingest import (
    ingest,
    ingest_new_bars,
    ingest_queue,
    resume_ingest,
    write_queue_manifests,
)
from eodlake.queries.context import (
    DEFAULT_RUN,
    FULL_HISTORY_RUN,
    seed_bronze,
    new_bronze,
    queue,
)
from eodlake.schemas import BAR_KEY
from eodlake.sources.tables import read_documents, read_table
from eodlake.workspace import materialize


def ingest_bronze_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued ingest requests and return the resulting bronze table."""
    bronze = new_bronze(spark)
    ingest_queue(
        bronze, read_table(spark, data_dir, "price_feed"), *queue(spark, data_dir)
    )
    return bronze.read()


def ingest_run_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of every queued run, flagging the one retained for each load date."""
    price_feed = read_table(spark, data_dir, "price_feed")
    return write_queue_manifests(
        new_bronze(spark), price_feed, *queue(spark, data_dir)
    ).select(
        "request_id",
        "load_date",
        "load_ts",
        *(array_join(name, ",").alias(name) for name in ("tickers", "uploaded")),
        *(col(name).cast("string") for name in ("start_date", "end_date")),
        "bar_interval",
        "kept",
    )


def ingest_new_bars_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the daily bars newer than each symbol's latest bar in the warehouse."""
    bronze = new_bronze(spark)
    feed = read_table(spark, data_dir, "price_feed")
    gold = read_table(spark, data_dir, "gold_prices")
    ingest_new_bars(bronze, feed, gold, FULL_HISTORY_RUN)
    return bronze.read()


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listed symbols missing from the latest bronze load and return that load."""
    bronze = seed_bronze(spark, data_dir)
    if load_date := bronze.latest_load():
        run = IngestRun(
            datetime.combine(load_date, time(23, 59, 59), UTC), end=load_date
        )
        symbols = symbols_from_table(read_table(spark, data_dir, "listings"))
        resume_ingest(bronze, read_table(spark, data_dir, "price_feed"), symbols, run)
    return bronze.read(load_date)


def ingest_scraped_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the members from each index's latest parseable page and return bronze bar counts per symbol."""
    members = materialize(
        current_members(read_documents(spark, data_dir, "constituent_pages"))
    )
    bronze = new_bronze(spark)
    ingest_result = ingest(
        bronze, read_table(spark, data_dir, "price_feed"), members, DEFAULT_RUN
    )
    return compute_symbol_coverage(
        members, bronze.read(ingest_result.load_date, BAR_KEY)
    )
