"""Queries that run a single ingest, curation or publishing step so its output can be inspected."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, count, lit, posexplode

from eodlake.errors import NoDataError
from eodlake.functions.dates import cut_to_millis
from eodlake.functions.text import symbol_list, parse_symbols
from eodlake.operators import checks, curation, feed, pages, records
from eodlake.operators.ordering import sort_by_keys
from eodlake.operators.requests import expand_default_symbols, symbols_from_table
from eodlake.plans.ingest import ingest, write_queue_manifests
from eodlake.plans.publish import append_and_verify
from eodlake.plans.validate import validate_loads
from eodlake.queries.context import (
    DEFAULT_RUN,
    FULL_HISTORY_RUN,
    seed_silver,
    new_bronze,
    create_empty_table,
    queue,
)
from eodlake.schemas import BAR_KEY, GOLD_SCHEMA, REQUIRED_COLUMNS, SILVER_SCHEMA
from eodlake.sources.folders import no_rows
from eodlake.sources.footers import find_missing_columns
from eodlake.sources.tables import read_documents, read_table
from eodlake.sources.warehouse import Warehouse, select_warehouse_columns


def default_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered default symbols for each request with a null or empty symbol list."""
    return expand_default_symbols(*queue(spark, data_dir)).select(
        "request_id", "pos", "ticker"
    )


def tokenize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's explicit symbol list into normalized symbols, keeping duplicates."""
    tokens = posexplode(parse_symbols(col("tickers"))).alias("pos", "ticker")
    requests = read_table(spark, data_dir, "ingest_requests")
    return requests.select("request_id", tokens).withColumn("pos", col("pos") + 1)


def dedupe_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each request's explicit symbol list, preserving first-seen order."""
    distinct_tickers = array_join(symbol_list(col("tickers")), ",").alias("tickers")
    return read_table(spark, data_dir, "ingest_requests").select(
        "request_id", distinct_tickers
    )


def html_table_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the Symbol column from each page's first table, in row order."""
    return pages.extract_constituents(
        read_documents(spark, data_dir, "constituent_pages")
    ).select("page_id", "pos", "symbol")


def normalize_share_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct scraped symbol to the provider's ticker format."""
    constituents = pages.extract_constituents(
        read_documents(spark, data_dir, "constituent_pages")
    )
    return constituents.select("symbol", "ticker").dropna().distinct()


def symbols_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page's symbols with commas in row order, preserving case and duplicates; null for an invalid page."""
    symbol_lists = pages.with_request_text(
        read_documents(spark, data_dir, "constituent_pages")
    )
    return symbol_lists.select("page_id", col("symbols").alias("tickers"))


def price_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's daily bars for all listed symbols in the default date range."""
    symbols = read_table(spark, data_dir, "listings")
    return feed.select_run_bars(
        read_table(spark, data_dir, "price_feed"), symbols, DEFAULT_RUN
    )


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a run over the default date range would upload or skip each default symbol."""
    symbols = read_table(spark, data_dir, "default_symbols")
    bars = feed.select_run_bars(
        read_table(spark, data_dir, "price_feed"), symbols, DEFAULT_RUN
    )
    return feed.compute_symbol_coverage(symbols, bars).select(
        "pos", "ticker", "bars", (col("bars") > 0).alias("uploaded")
    )


def stamp_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the default run's load timestamp and load date to the feed rows."""
    return feed.with_load_metadata(
        read_table(spark, data_dir, "price_feed"), DEFAULT_RUN
    )


def truncate_to_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the feed's timestamps to milliseconds, the precision stored in bronze."""
    return read_table(spark, data_dir, "price_feed").withColumn(
        "date", cut_to_millis("date")
    )


def bronze_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily feed to bronze, then the weekly feed an hour later, overwriting only the symbols it contains."""
    bronze = new_bronze(spark)
    price_feed = read_table(spark, data_dir, "price_feed")
    for run in (
        DEFAULT_RUN,
        replace(
            DEFAULT_RUN,
            instant=DEFAULT_RUN.instant + timedelta(hours=1),
            interval="1wk",
        ),
    ):
        bronze.write(
            feed.to_bronze(
                feed.with_load_metadata(
                    price_feed.filter(col("bar_interval") == run.interval), run
                )
            )
        )
    return bronze.read()


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full history of all listed symbols and read the bronze directory back, ignoring its manifest."""
    bronze = new_bronze(spark)
    symbols = symbols_from_table(read_table(spark, data_dir, "listings"))
    ingest(bronze, read_table(spark, data_dir, "price_feed"), symbols, FULL_HISTORY_RUN)
    return bronze.read()


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write JSON manifests for the queued requests and read back the one retained for each load date."""
    bronze = new_bronze(spark)
    write_queue_manifests(
        bronze, read_table(spark, data_dir, "price_feed"), *queue(spark, data_dir)
    )
    csv_columns = {name: array_join(name, ",") for name in ("tickers", "uploaded")}
    return (
        bronze.read_manifests().withColumns(csv_columns).drop("bucket", "symbol_table")
    )


def latest_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and row count of the latest bronze load, which curation uses by default."""
    return (
        select_load(spark, data_dir)
        .groupBy("load_date")
        .agg(count("*").alias("row_count"))
    )


def select_load(
    spark: SparkSession, data_dir: str, load_date: date | None = None
) -> DataFrame:
    """Return the raw rows of one bronze load (the latest by default)."""
    bronze = read_table(spark, data_dir, "bronze_bars")
    return curation.filter_by_load_date(
        bronze, load_date or curation.get_latest_load_date(bronze)
    )


def trading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze row's timestamp and the trading date that curation assigns to it."""
    bronze = read_table(spark, data_dir, "bronze_bars")
    trading_date_col = curation.trading_date(bronze)
    return bronze.select(
        "load_date",
        "ticker",
        col("date").alias("instant"),
        trading_date_col.alias("date"),
    )


def curated_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all bronze rows onto the eight columns of the silver file schema."""
    return curation.to_silver(read_table(spark, data_dir, "bronze_bars")).select(
        *REQUIRED_COLUMNS
    )


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all silver rows into storage order: load date, ticker and date."""
    return sort_by_keys(
        read_table(spark, data_dir, "silver_bars"), "load_date", *BAR_KEY
    )


def silver_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver partition of every bronze load, and return silver with its other partitions unchanged."""
    silver = seed_silver(spark, data_dir)
    silver.write(curation.to_silver(read_table(spark, data_dir, "bronze_bars")))
    return silver.read()


def silver_scan(
    spark: SparkSession, data_dir: str, load_date: date | None = None
) -> DataFrame:
    """Read one silver partition with its stored schema, defaulting to the latest by directory name."""
    try:
        return seed_silver(spark, data_dir).read_as_stored(load_date)
    except NoDataError:
        return no_rows(spark, SILVER_SCHEMA)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each silver load, the required columns missing from any of its files."""
    loads = find_missing_columns(read_table(spark, data_dir, "silver_bars"))
    return loads.withColumns(
        {"missing": array_join("missing", ","), "passed": array_size("missing") == 0}
    )


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing ticker, date and close values in each silver load."""
    return checks.count_nulls(read_table(spark, data_dir, "silver_bars"))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each silver load, with the number of extra rows per key."""
    duplicates = checks.count_rows_by_key(
        read_table(spark, data_dir, "silver_bars")
    ).filter(col("row_count") > 1)
    return duplicates.select(
        *checks.LOAD_KEY, (col("row_count") - 1).alias("surplus_rows")
    )


def coerce_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all silver rows to their final types, filling missing volume with 0."""
    return checks.with_final_types(read_table(spark, data_dir, "silver_bars"))


def json_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every silver row to a JSON string, without validation."""
    return records.to_records(coerce_volume(spark, data_dir)).select(
        "load_date", records.record_json().alias("record")
    )


def json_records_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars from the handoff payloads that the warehouse would accept."""
    parsed_payloads = records.parse_payloads(
        read_documents(spark, data_dir, "handoff_payloads")
    )
    return records.explode_payload_bars(
        parsed_payloads.filter(col("status") == records.LOADED)
    ).select(*GOLD_SCHEMA.names)


def warehouse_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all silver rows to the warehouse's column names, column order and missing-value representation."""
    return select_warehouse_columns(
        checks.normalize_missing_values(read_table(spark, data_dir, "silver_bars"))
    )


def gold_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid silver loads to an empty warehouse table and return the table."""
    table = create_empty_table(spark, Warehouse)
    table.append(
        checks.normalize_missing_values(
            validate_loads(read_table(spark, data_dir, "silver_bars")).bars
        )
    )
    return table.read()


def check_rows_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid silver loads, verify the written row count, and reconcile it with the stored row count."""
    table = create_empty_table(spark, Warehouse)
    valid_bars = validate_loads(read_table(spark, data_dir, "silver_bars")).bars
    expected_count = valid_bars.count()
    append_and_verify(
        table, checks.normalize_missing_values(valid_bars), expected_count
    )
    written_count = lit(expected_count).cast("bigint")
    stored_count = count("*")
    passed = (stored_count == written_count) & (stored_count > 0)
    return table.read().agg(
        written_count.alias("written"),
        stored_count.alias("stored"),
        passed.alias("passed"),
    )
