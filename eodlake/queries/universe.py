"""Queries that resolve the symbol universe from user requests, scraped index pages and ticker changes."""

from pyspark.sql import DataFrame, SparkSession

from eodlake.history.membership import membership_spells
from eodlake.history.renames import resolved_listings
from eodlake.operators.feed import range_coverage, with_skip_reason
from eodlake.operators.pages import extract_constituents
from eodlake.operators.requests import merge_date_ranges, resolve_requested_symbols
from eodlake.plans.scrape import scrape_pages
from eodlake.queries.context import queue, read_queued_symbols
from eodlake.sources.tables import read_documents, read_table


def parse_symbol_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's deduplicated symbols in order, or the default list if it specifies none."""
    return resolve_requested_symbols(*queue(spark, data_dir)).select(
        "request_id", "pos", "ticker", "from_default"
    )


def request_symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's bar count and the skip reason, if any, for each requested symbol."""
    feed = read_table(spark, data_dir, "price_feed")
    coverage = with_skip_reason(
        range_coverage(read_queued_symbols(spark, data_dir), feed), feed
    )
    return coverage.select(
        "request_id", "ticker", "bars", "first_date", "last_date", "status"
    )


def merge_fetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all queued requests into a minimal set of date ranges per symbol and interval."""
    return merge_date_ranges(read_queued_symbols(spark, data_dir))


def scrape_symbol_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored index page into a symbol list for an ingest request; null for an invalid page."""
    return scrape_pages(read_documents(spark, data_dir, "constituent_pages"))


def extract_page_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows of each page's constituents table."""
    return extract_constituents(read_documents(spark, data_dir, "constituent_pages"))


def index_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership periods showing when each symbol joined and left each index."""
    return membership_spells(read_documents(spark, data_dir, "constituent_pages"))


def resolve_symbol_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing to its current symbol across any number of ticker changes."""
    return resolved_listings(read_table(spark, data_dir, "listings"))
