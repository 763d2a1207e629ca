"""Scrape stored index pages into symbol lists for ingest requests."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from eodlake.operators.pages import with_request_text
from eodlake.workspace import materialize

log = logging.getLogger(__name__)


def scrape_pages(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, symbols) for every page. Unparseable pages get null symbols and trigger a warning."""
    symbol_lists = materialize(
        with_request_text(pages).select("page_id", "url", "symbols")
    )
    failed_count, example_page_id = (
        symbol_lists.filter(isnull("symbols")).agg(count("*"), F.min("page_id")).first()
    )
    if failed_count:
        log.warning(
            "Found no symbol list on %d pages, such as page %d",
            failed_count,
            example_page_id,
        )
    return symbol_lists
