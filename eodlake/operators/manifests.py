"""Build and parse manifests, which record the symbols a run requested and uploaded.

The format depends on the input type, never its size. A request produces one document with two lists. A run over
a symbol table produces a header and one row per symbol.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
)

from eodlake.functions.binding import let
from eodlake.functions.json_values import (
    allow_repeated_keys,
    json_string,
    parse_document,
)
from eodlake.operators.joins import lookup
from eodlake.operators.ordering import with_position
from eodlake.operators.requests import IngestRun


def build_request_manifests(requests: DataFrame, coverage: DataFrame) -> DataFrame:
    """Build one manifest per request, with ``kept`` true for the latest run of each load date."""
    latest_request_id = max_by("request_id", struct("run_ts", "request_id")).alias(
        "last_id"
    )
    latest_runs = requests.groupBy("load_date").agg(latest_request_id)
    runs = lookup(
        requests.drop("tickers"), latest_runs, ["load_date"], spread="request_id"
    )
    runs_with_entries = runs.join(
        coverage.groupBy("request_id").agg(_collect_entries()), "request_id", "left"
    )
    return (
        _with_ticker_lists(runs_with_entries)
        .withColumn("kept", col("request_id") == col("last_id"))
        .drop("last_id")
    )


def build_run_manifest(
    coverage: DataFrame, run: IngestRun
) -> tuple[DataFrame, DataFrame | None]:
    """Build a run's manifest and symbol rows (None for text input). Without ``pos``, symbols are ordered by ticker."""
    if "typed" in coverage.columns:
        return (
            _with_ticker_lists(coverage.agg(_collect_entries())).withColumns(
                run.columns()
            ),
            None,
        )
    header = coverage.sparkSession.range(1, numPartitions=1).withColumns(run.columns())
    return header, _to_manifest_symbols(
        coverage.withColumn("load_date", lit(run.load_date))
    )


def rebuild_manifests(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rebuild the header and symbols of each load date's latest run from its bars. Its range cannot be recovered."""
    latest_runs = bars.groupBy("load_date").agg(F.max("load_ts").alias("load_ts"))
    bar_counts = bars.groupBy("load_date", "load_ts", "ticker").agg(
        count("*").alias("bars")
    )
    # Safe to broadcast: one row per day.
    uploads = bar_counts.join(broadcast(latest_runs), ["load_date", "load_ts"])
    null_cols = dict.fromkeys(("start_date", "end_date", "bar_interval"), lit(None))
    return latest_runs.withColumns(null_cols), _to_manifest_symbols(uploads)


def parse_manifests(raw_manifests: DataFrame) -> DataFrame:
    """Add ``load_ts``, ``tickers`` and ``uploaded``, parsed from each stored manifest's ``body``.

    A field is null if the body is not a valid JSON object or the value has the wrong type. Non-string list
    entries become null and keep their position.
    """

    def parse_string_array(value: Column) -> Column:
        return transform(value.try_cast("array<variant>"), json_string)

    def extract_fields(body: Column) -> Column:
        array_fields = (
            parse_string_array(body[name]).alias(name)
            for name in ("tickers", "uploaded")
        )
        return struct(json_string(body["load_ts"]).alias("load_ts"), *array_fields)

    allow_repeated_keys(raw_manifests.sparkSession)
    document = parse_document(
        col("body"), "struct<load_ts:variant,tickers:variant,uploaded:variant>"
    )
    # The generator blocks predicate pushdown, so each body is parsed once regardless of downstream filters.
    return raw_manifests.select("*", inline(array(let(document, extract_fields))))


def has_reported_uploads() -> Column:
    """Check whether a parsed manifest has both a load timestamp and a list of uploaded symbols."""
    return col("load_ts").isNotNull() & col("uploaded").isNotNull()


def explode_reported_uploads(manifests: DataFrame) -> DataFrame:
    """Explode the upload lists of parsed manifests into (load_ts, ticker) rows, keeping duplicates."""
    return (
        manifests.filter(has_reported_uploads())
        .select("load_ts", explode("uploaded").alias("ticker"))
        .dropna()
    )


def _to_manifest_symbols(coverage: DataFrame) -> DataFrame:
    if "pos" not in coverage.columns:
        numbered = with_position(
            coverage.select("load_date", "ticker", "bars"), ["load_date"], ["ticker"]
        )
        coverage = numbered.withColumnRenamed("position", "pos")
    return coverage.select(
        "load_date",
        col("pos").cast("bigint"),
        "ticker",
        (col("bars") > 0).alias("uploaded"),
    )


def _collect_entries() -> Column:
    return sort_array(collect_list(struct("pos", "ticker", "bars"))).alias("entries")


def _with_ticker_lists(manifests: DataFrame) -> DataFrame:
    entries = coalesce("entries", array())
    uploaded = F.filter(entries, lambda entry: entry["bars"] > 0)
    return manifests.withColumns(
        {"tickers": entries["ticker"], "uploaded": uploaded["ticker"]}
    ).drop("entries")
