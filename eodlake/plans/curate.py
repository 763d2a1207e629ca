"""Curate bronze loads into sorted silver partitions."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eodlake.errors import NoDataError
from eodlake.operators.curation import (
    to_silver,
    get_latest_load_date,
    list_load_dates,
    filter_by_load_date,
    with_exchange_dates,
)
from eodlake.schemas import SILVER_SCHEMA
from eodlake.sources.bronze import Bronze
from eodlake.sources.silver import Silver
from eodlake.workspace import materialize

log = logging.getLogger(__name__)


def curate_load(
    bronze: DataFrame, silver: Silver, load_date: date | None = None
) -> date:
    """Overwrite the silver partition for one load (default: the latest across all symbols) and return its date.

    If bronze has no rows for an explicit ``load_date``, the partition is left empty.
    """
    load_date = load_date or get_latest_load_date(bronze)
    if load_date is None:
        raise NoDataError("No raw data found in bronze")
    silver.write(to_silver(filter_by_load_date(bronze, load_date)), [load_date])
    log.info("Curated the load of %s into %s", load_date, silver.root)
    return load_date


def curate_stored_load(
    bronze: Bronze, silver: Silver, load_date: date | None = None
) -> date:
    """Run ``curate_load`` on bronze storage. Sorting scans twice, so the small files are materialized first."""
    load_date = load_date or bronze.latest_load()
    return curate_load(
        materialize(bronze.read(load_date, SILVER_SCHEMA.names)), silver, load_date
    )


def curate_missing_loads(bronze: DataFrame, silver: Silver) -> list[date]:
    """Curate, in one pass, the bronze loads whose partition is absent, empty or half-written; return their dates."""
    completed_dates = set(silver.finished_loads()).intersection(
        list_load_dates(silver.read())
    )
    missing_dates = [
        load_date
        for load_date in list_load_dates(bronze)
        if load_date not in completed_dates
    ]
    if missing_dates:
        silver.write(
            to_silver(bronze.filter(col("load_date").isin(missing_dates))),
            missing_dates,
        )
    log.info("Curated %d missing loads into %s", len(missing_dates), silver.root)
    return missing_dates


def curate_by_exchange(
    bronze: DataFrame, listings: DataFrame, silver: Silver
) -> DataFrame:
    """Curate the given loads with bar dates in the exchange's time zone and return the stored silver data."""
    bars = with_exchange_dates(bronze, listings).select(
        *SILVER_SCHEMA.names, "utc_date"
    )
    silver.write(bars, list_load_dates(bronze))
    return silver.read(bars.schema)
