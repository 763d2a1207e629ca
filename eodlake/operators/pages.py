"""Extract index members from the first table of stored constituents pages. None of these operations shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    col,
    explode,
    flatten,
    forall,
    posexplode,
    transform,
    upper,
    when,
)

from eodlake.functions.binding import let
from eodlake.functions.markup import first_table_columns
from eodlake.functions.text import to_provider_symbol

# Table headers for the symbol, company and sector columns.
SYMBOL_HEADER = "Symbol"
COMPANY_HEADER = "Security"
SECTOR_HEADER = "Sector"


def extract_constituents(pages: DataFrame) -> DataFrame:
    """Extract the data rows of each page's table, with both the raw symbol and the provider-format ticker."""
    table = first_table_columns(
        col("html"), [SYMBOL_HEADER, COMPANY_HEADER, SECTOR_HEADER]
    )
    cells = col("cells")
    return pages.select("page_id", posexplode(table).alias("pos", "cells")).select(
        "page_id",
        (col("pos") + 1).alias("pos"),
        cells[0].alias("symbol"),
        to_provider_symbol(cells[0]).alias("ticker"),
        cells[1].alias("company"),
        cells[2].alias("sector"),
    )


def with_request_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with comma-separated ``symbols`` for an ingest request; null if any symbol is unparseable."""

    def join_symbols(symbols: Column) -> Column:
        return when(
            forall(symbols, lambda symbol: symbol.isNotNull()), array_join(symbols, ",")
        )

    return pages.withColumn(
        "symbols", to_provider_symbol(let(_extract_raw_symbols(), join_symbols))
    ).drop("html")


def extract_member_lists(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``members``, its distinct upper-case tickers, and drop pages without any."""
    tickers = transform(
        array_compact(_extract_raw_symbols()),
        lambda symbol: upper(to_provider_symbol(symbol)),
    )
    # A row filter on the new column would be pushed below the projection and parse every page twice.
    non_empty_lists = F.filter(
        array(array_distinct(tickers)), lambda members: array_size(members) > 0
    )
    return pages.withColumn("members", explode(non_empty_lists)).drop("html")


def _extract_raw_symbols() -> Column:
    return flatten(first_table_columns(col("html"), [SYMBOL_HEADER]))
