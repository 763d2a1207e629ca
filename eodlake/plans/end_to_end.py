"""End-to-end pipeline for a single load, from the feed to the warehouse."""

from pyspark.sql import DataFrame

from eodlake.errors import NoDataError
from eodlake.operators.requests import IngestRun
from eodlake.plans.curate import curate_stored_load
from eodlake.plans.ingest import ingest
from eodlake.plans.publish import publish_load
from eodlake.sources.bronze import Bronze
from eodlake.sources.silver import Silver
from eodlake.sources.warehouse import BarSink


def run_load(
    feed: DataFrame,
    symbols: DataFrame,
    run: IngestRun,
    bronze: Bronze,
    silver: Silver,
    table: BarSink,
) -> int:
    """Ingest, curate, validate and publish the latest load, given by ``run``, and return the published row count.

    Each stage reads the previous stage's stored output, so the remaining stages can run separately after a failure.
    """
    ingest_result = ingest(bronze, feed, symbols, run)
    if not ingest_result.uploaded:
        raise NoDataError(
            f"No raw data found for any of the {ingest_result.requested} requested symbols"
        )
    curate_stored_load(bronze, silver, run.load_date)
    return publish_load(silver.read_as_stored(run.load_date), table, run.load_date)
