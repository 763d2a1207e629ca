"""Queries that curate bronze data into silver and validate the result."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eodlake.audits.loads import load_summary
from eodlake.errors import NoDataError
from eodlake.plans.curate import curate_by_exchange, curate_load, curate_missing_loads
from eodlake.plans.validate import validate_load, validate_loads
from eodlake.queries.context import seed_silver, create_empty_silver, read_silver_load
from eodlake.sources.tables import read_table

log = logging.getLogger(__name__)


def curate_latest_load(
    spark: SparkSession, data_dir: str, load_date: date | None = None
) -> DataFrame:
    """Curate one bronze load (the latest by default) and read it back from silver."""
    silver = create_empty_silver(spark)
    try:
        curate_load(read_table(spark, data_dir, "bronze_bars"), silver, load_date)
    except NoDataError as error:
        log.error("Nothing was curated: %s", error)
    return silver.read()


def recurate_given_load(
    spark: SparkSession, data_dir: str, load_date: date = date(2015, 12, 11)
) -> DataFrame:
    """Reprocess one load, overwriting its stale partition, and return the full silver table."""
    silver = seed_silver(spark, data_dir)
    curate_load(read_table(spark, data_dir, "bronze_bars"), silver, load_date)
    return silver.read()


def curate_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the bronze loads missing from silver and return a summary of every silver load."""
    silver = seed_silver(spark, data_dir)
    curated_dates = curate_missing_loads(
        read_table(spark, data_dir, "bronze_bars"), silver
    )
    is_curated = col("load_date").isin(curated_dates).alias("curated")
    return load_summary(silver.read()).select(
        "load_date", is_curated, "row_count", "tickers", "first_date", "last_date"
    )


def curate_exchange_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all bronze loads, deriving each bar's date in its exchange's time zone."""
    bronze = read_table(spark, data_dir, "bronze_bars")
    listings = read_table(spark, data_dir, "listings")
    return curate_by_exchange(bronze, listings, create_empty_silver(spark))


def validate_latest_load(
    spark: SparkSession, data_dir: str, load_date: date | None = None
) -> DataFrame:
    """Return one silver load (the latest by default) cast to its final types, or no rows if it fails validation."""
    return validate_load(*read_silver_load(spark, data_dir, load_date)).bars


def validate_every_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result, counts and first error for each silver load."""
    return validate_loads(read_table(spark, data_dir, "silver_bars")).verdicts
