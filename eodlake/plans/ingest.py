"""Ingest provider data into bronze. Manifests are written after the data."""

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from eodlake.operators.feed import (
    to_bronze,
    select_requested_bars,
    select_run_bars,
    select_new_bars,
    range_coverage,
    with_load_metadata,
    compute_symbol_coverage,
    pack_extra_columns,
)
from eodlake.operators.manifests import (
    rebuild_manifests,
    build_request_manifests,
    build_run_manifest,
)
from eodlake.operators.requests import (
    IngestRun,
    normalize_default_symbols,
    merge_date_ranges,
    resolve_requested_symbols,
    prepare_requests,
    symbols_from_table,
)
from eodlake.operators.selection import select_max_per_key
from eodlake.schemas import BAR_KEY
from eodlake.sources.bronze import Bronze
from eodlake.sources.folders import write_rejected_rows
from eodlake.sources.provider import FetchPolicy, Provider, fetch_history
from eodlake.workspace import materialize_as_parquet, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Summary of an ingest run. ``coverage`` has one row per requested symbol, with its bar count in ``bars``."""

    load_ts: str
    load_date: date
    requested: int
    uploaded: int
    coverage: DataFrame


def ingest(
    bronze: Bronze,
    feed: DataFrame,
    symbols: DataFrame | None = None,
    run: IngestRun | None = None,
) -> IngestResult:
    """Ingest bars for ``symbols``, which holds distinct tickers and, if order matters, a 1-based ``pos``.

    ``symbols`` defaults to the lake's stored list, and ``run`` to the default date range at the current time. All
    feed columns are preserved. A rerun on the same day overwrites only the symbols it writes.
    """
    symbols = (
        normalize_default_symbols(bronze.default_symbols())
        if symbols is None
        else symbols
    )
    run = run or IngestRun()
    return _finalize_run(bronze, _ingest_bars(bronze, feed, symbols, run), run)


def ingest_from_provider(
    bronze: Bronze,
    provider: Provider,
    symbols: DataFrame,
    run: IngestRun,
    policy: FetchPolicy = FetchPolicy(),
) -> IngestResult:
    """Run ``ingest`` against a remote provider, fetching each symbol once."""
    return ingest(
        bronze,
        _fetch_bars(bronze, symbols.withColumns(run.columns()), provider, policy),
        symbols,
        run,
    )


def ingest_new_bars(
    bronze: Bronze, feed: DataFrame, gold: DataFrame, run: IngestRun
) -> IngestResult:
    """Incrementally ingest every symbol in the feed, loading only bars after its latest bar in the warehouse."""
    feed_bars = feed.filter(col("bar_interval") == run.interval)
    return ingest(
        bronze,
        materialize(select_new_bars(feed_bars, gold)),
        symbols_from_table(feed_bars),
        run,
    )


def resume_ingest(
    bronze: Bronze, feed: DataFrame, symbols: DataFrame, run: IngestRun
) -> IngestResult:
    """Resume ``run`` by ingesting the symbols missing from bronze, then write the manifest for all symbols."""
    prior_coverage = materialize(
        compute_symbol_coverage(symbols, bronze.read(run.load_date, BAR_KEY))
    )
    missing_symbols = prior_coverage.filter(col("bars") == 0).select(*symbols.columns)
    return _finalize_run(
        bronze,
        prior_coverage.filter(col("bars") > 0).unionByName(
            _ingest_bars(bronze, feed, missing_symbols, run)
        ),
        run,
    )


def ingest_queue(
    bronze: Bronze, feed: DataFrame, requests: DataFrame, default_symbols: DataFrame
) -> DataFrame:
    """Ingest all ``requests`` with the same result as running them sequentially, and return a manifest for each.

    ``default_symbols`` (pos, ticker) applies to requests that specify no symbols. A later run on the same day would
    overwrite an earlier one's bars, so only the latest run with bars for each symbol and load date is written.
    """
    runs, coverage = _plan_queue(feed, requests, default_symbols)
    uploads = coverage.filter(col("bars") > 0).drop("pos")
    latest_uploads = materialize_as_parquet(
        select_max_per_key(uploads, ["ticker", "load_date"], ["run_ts", "request_id"]),
        "uploads",
    )
    bronze.write(
        to_bronze(select_requested_bars(pack_extra_columns(feed), latest_uploads)),
        latest_uploads,
    )
    return _save_queue_manifests(bronze, runs, coverage)


def ingest_queue_from_provider(
    bronze: Bronze,
    provider: Provider,
    requests: DataFrame,
    default_symbols: DataFrame,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Run ``ingest_queue`` against a remote provider, fetching each date range only once across all requests."""
    date_ranges = merge_date_ranges(
        resolve_requested_symbols(prepare_requests(requests), default_symbols)
    )
    return ingest_queue(
        bronze,
        _fetch_bars(bronze, date_ranges, provider, policy),
        requests,
        default_symbols,
    )


def write_queue_manifests(
    bronze: Bronze, feed: DataFrame, requests: DataFrame, default_symbols: DataFrame
) -> DataFrame:
    """Run only the manifest step of ``ingest_queue``, for a queue whose bars are already in bronze."""
    return _save_queue_manifests(bronze, *_plan_queue(feed, requests, default_symbols))


def restore_bronze(bronze: Bronze, bars: DataFrame) -> None:
    """Write a flat table of raw bars in the bronze layout, with a manifest for the latest run of each load date."""
    bronze.write(bars)
    bronze.write_manifests(*rebuild_manifests(bars))


def _ingest_bars(
    bronze: Bronze, feed: DataFrame, symbols: DataFrame, run: IngestRun
) -> DataFrame:
    """Write bars and return their coverage, computed in one narrow feed scan for both folder sizes and the manifest."""
    bars = select_run_bars(pack_extra_columns(feed), symbols, run)
    coverage = materialize(compute_symbol_coverage(symbols, bars))
    bronze.write(
        to_bronze(with_load_metadata(bars, run)), with_load_metadata(coverage, run)
    )
    return coverage


def _fetch_bars(
    bronze: Bronze, date_ranges: DataFrame, provider: Provider, policy: FetchPolicy
) -> DataFrame:
    bars, skipped_symbols = fetch_history(date_ranges, provider, policy)
    if not skipped_symbols.isEmpty():
        write_rejected_rows(
            skipped_symbols,
            f"{bronze.root}/_skipped/{uuid.uuid4().hex}",
            "symbols that could not be fetched",
        )
    return bars


def _plan_queue(
    feed: DataFrame, requests: DataFrame, default_symbols: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the runs and coverage. Requested symbols are materialized as counting bars scans them up to four times."""
    runs = prepare_requests(requests)
    coverage = range_coverage(
        materialize_as_parquet(
            resolve_requested_symbols(runs, default_symbols).drop("from_default"),
            "requested",
        ),
        feed,
    )
    return runs, materialize(coverage.drop("first_date", "last_date", "served"))


def _save_queue_manifests(
    bronze: Bronze, runs: DataFrame, coverage: DataFrame
) -> DataFrame:
    _count_uploads(coverage)
    manifests = build_request_manifests(runs, coverage)
    bronze.write_manifests(manifests.filter("kept"))
    return manifests


def _finalize_run(bronze: Bronze, coverage: DataFrame, run: IngestRun) -> IngestResult:
    requested_count, uploaded_count = _count_uploads(coverage)
    bronze.write_manifests(*build_run_manifest(coverage, run))
    return IngestResult(
        run.load_ts, run.load_date, requested_count, uploaded_count, coverage
    )


def _count_uploads(coverage: DataFrame) -> tuple[int, int]:
    """Return the requested and uploaded symbol counts, logging a warning if they differ."""
    skipped_ticker = when(col("bars") == 0, col("ticker"))
    requested_count, skipped_count, example_ticker = coverage.agg(
        count("*"), count(skipped_ticker), F.min(skipped_ticker)
    ).first()
    if skipped_count:
        log.warning(
            "No data for %d of %d requested symbols, such as %s",
            skipped_count,
            requested_count,
            example_ticker,
        )
    return requested_count, requested_count - skipped_count
