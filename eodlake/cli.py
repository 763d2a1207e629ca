"""Command-line interface for schedulers, with one subcommand per job. Exits with code 1 on a ``LakeError``."""

import argparse
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eodlake.errors import LakeError, NoDataError
from eodlake.operators import requests
from eodlake.plans import (
    curate,
    end_to_end,
    handoff,
    ingest,
    maintenance,
    publish,
    scrape,
    validate,
)
from eodlake.queries import find_queries
from eodlake.session import build_session
from eodlake.sources.bronze import Bronze
from eodlake.sources.json_export import JsonExport
from eodlake.sources.provider import CsvProvider, FetchPolicy
from eodlake.sources.silver import Silver
from eodlake.sources.warehouse import BarSink, JdbcWarehouse, Warehouse
from eodlake.sources.web_pages import fetch_pages
from eodlake.streaming.curation import start_curation_stream
from eodlake.streaming.runner import StreamSettings

log = logging.getLogger(__name__)

Options = argparse.Namespace
# A command returns either a summary message or an iterator of output lines.
Command = Callable[[SparkSession, Options], str | Iterator[str]]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its output, and return the exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("eodlake").setLevel(logging.INFO)
    try:
        output = options.command(spark or build_session(), options)
        for line in [output] if isinstance(output, str) else output:
            print(line)
    except LakeError as error:
        log.error("%s", error)
        return 1
    return 0


def _scrape(spark: SparkSession, options: Options) -> str:
    """Download one index page and print its symbols as a list for --tickers."""
    urls = spark.range(1).select(lit(options.page).alias("url"))
    symbols = scrape.scrape_pages(fetch_pages(urls, datetime.now(UTC))).first().symbols
    if symbols is None:
        raise NoDataError(f"Failed to fetch a symbol list from {options.page}")
    return symbols


def _store_pages(spark: SparkSession, options: Options) -> str:
    """Download index pages and append them to a snapshot table."""
    fetch_pages(spark.read.parquet(options.urls), datetime.now(UTC)).write.mode(
        "append"
    ).parquet(options.out)
    return f"Stored the pages in {options.out}"


def _ingest(spark: SparkSession, options: Options) -> str:
    """Ingest bars from a feed table into bronze and write the manifest."""
    feed = _read_feed(spark, options)
    return _format_ingest_result(
        ingest.ingest(
            _bronze(spark, options),
            feed,
            _resolve_symbols(spark, options),
            _build_ingest_run(options),
        )
    )


def _fetch(spark: SparkSession, options: Options) -> str:
    """Ingest bars from a remote provider into bronze and write the manifest."""
    bronze = _bronze(spark, options)
    symbols = _resolve_symbols(spark, options)
    provider = CsvProvider(options.url)
    policy = FetchPolicy(options.tasks, options.pause)
    return _format_ingest_result(
        ingest.ingest_from_provider(
            bronze, provider, symbols, _build_ingest_run(options), policy
        )
    )


def _ingest_queue(spark: SparkSession, options: Options) -> str:
    """Process a table of ingest requests in one batch."""
    feed = _read_feed(spark, options)
    queue = spark.read.parquet(options.requests)
    manifests = ingest.ingest_queue(
        _bronze(spark, options), feed, queue, _read_default_symbols(spark, options)
    )
    return f"Carried out {manifests.count()} requests"


def _store_defaults(spark: SparkSession, options: Options) -> str:
    """Store the default symbol list for runs that specify no symbols."""
    bronze = _bronze(spark, options)
    bronze.write_default_symbols(spark.read.parquet(options.symbols))
    return f"Stored {bronze.default_symbols().count()} default symbols"


def _ingest_new(spark: SparkSession, options: Options) -> str:
    """Incrementally ingest daily bars newer than each symbol's latest bar in the warehouse table."""
    feed = _read_feed(spark, options)
    run = requests.IngestRun(start=date.min, end=date.max)
    return _format_ingest_result(
        ingest.ingest_new_bars(
            _bronze(spark, options), feed, _warehouse(spark, options).read(), run
        )
    )


def _resume(spark: SparkSession, options: Options) -> str:
    """Resume an interrupted run, ingesting only the symbols missing from its load."""
    feed = _read_feed(spark, options)
    return _format_ingest_result(
        ingest.resume_ingest(
            _bronze(spark, options),
            feed,
            _resolve_symbols(spark, options),
            _build_ingest_run(options),
        )
    )


def _curate(spark: SparkSession, options: Options) -> str:
    """Curate one bronze load into a silver partition."""
    load_date = curate.curate_stored_load(
        _bronze(spark, options), _silver(spark, options), options.load_date
    )
    return f"Curated the load of {load_date}"


def _curate_missing(spark: SparkSession, options: Options) -> str:
    """Curate every bronze load that is missing from silver."""
    curated_loads = curate.curate_missing_loads(
        _bronze(spark, options).read(), _silver(spark, options)
    )
    return f"Curated {len(curated_loads)} loads"


def _curate_stream(spark: SparkSession, options: Options) -> str:
    """Stream bronze files into silver as they arrive."""
    silver = _silver(spark, options)
    settings = StreamSettings(options.checkpoint, options.every)
    start_curation_stream(
        _bronze(spark, options).stream(options.max_files), silver, settings
    ).awaitTermination()
    return f"Curated all arrived files into {silver.root}"


def _validate(spark: SparkSession, options: Options) -> str:
    """Run pre-publish validation on one silver partition."""
    result = validate.validate_load(
        _silver(spark, options).read_as_stored(options.load_date), options.load_date
    )
    result.raise_if_failed()
    return f"The {result.row_count} rows of the load of {result.load_date} passed"


def _publish(spark: SparkSession, options: Options) -> str:
    """Validate one silver partition and append it to the warehouse table."""
    bars = _silver(spark, options).read_as_stored(options.load_date)
    return f"Published {publish.publish_load(bars, _sink(spark, options), options.load_date)} rows"


def _publish_pending(spark: SparkSession, options: Options) -> str:
    """Append unpublished rows from every valid silver load to the warehouse table. Idempotent."""
    loads = publish.publish_pending(
        _silver(spark, options).read_finished(), _warehouse(spark, options)
    ).collect()
    row_count = sum(load.appended for load in loads)
    rejected_count = sum(not load.passed for load in loads)
    return f"Published {row_count} rows, rejected {rejected_count} loads"


def _run_all(spark: SparkSession, options: Options) -> str:
    """Ingest, curate, validate and publish one load."""
    tiers = _bronze(spark, options), _silver(spark, options), _sink(spark, options)
    row_count = end_to_end.run_load(
        _read_feed(spark, options),
        _resolve_symbols(spark, options),
        _build_ingest_run(options),
        *tiers,
    )
    return f"Published {row_count} rows"


def _export(spark: SparkSession, options: Options) -> str:
    """Export every valid silver load as JSON Lines."""
    handoff.export_loads(
        _silver(spark, options).read_finished(), JsonExport(spark, options.out)
    )
    return f"Exported to {options.out}"


def _load_payloads(spark: SparkSession, options: Options) -> str:
    """Append JSON payloads to the warehouse table and write a receipt for each. Fails if no rows are loaded."""
    receipts = handoff.load_payloads(
        spark.read.parquet(options.payloads), _sink(spark, options)
    )
    receipts.write.mode("append").parquet(options.out)
    if receipts.filter(col("rows_loaded") > 0).isEmpty():
        raise NoDataError(f"No rows were loaded; see the receipts in {options.out}")
    return f"Wrote the receipts to {options.out}"


def _compact(spark: SparkSession, options: Options) -> str:
    """Rewrite the warehouse table with only the latest version of each bar."""
    table = _require_nonempty_warehouse(spark, options)
    return f"Kept {maintenance.compact(table.read(), table).count()} bars"


def _compact_silver(spark: SparkSession, options: Options) -> str:
    """Compact silver partitions that have accumulated small files."""
    file_counts = maintenance.compact_silver(
        _silver(spark, options), options.file_bytes
    )
    return f"Rewrote {file_counts.filter(col('files_after') < col('files_before')).count()} partitions"


def _expire(spark: SparkSession, options: Options) -> str:
    """Expire bronze files whose bars have all been superseded by later loads."""
    return f"Expired {maintenance.apply_retention(_bronze(spark, options)).filter('expired').count()} files"


def _reload_drifted(spark: SparkSession, options: Options) -> str:
    """Reload the warehouse history of symbols that the provider has readjusted."""
    table = _require_nonempty_warehouse(spark, options)
    feed = _read_feed(spark, options)
    return f"Reloaded {maintenance.reload_drifted(table, feed, requests.IngestRun())} symbols"


def _rollback(spark: SparkSession, options: Options) -> str:
    """Roll back one load from the warehouse table."""
    load_day = maintenance.roll_back(
        _require_nonempty_warehouse(spark, options), options.load_date
    )
    return f"Rolled back the load of {load_day}" if load_day else "Nothing to roll back"


def _backfill(spark: SparkSession, options: Options) -> str:
    """Backfill the warehouse table's missing trading days from a feed table and write out the remaining gaps."""
    calendar = spark.read.parquet(options.calendar)
    feed = _read_feed(spark, options)
    bars = maintenance.backfill(
        _require_nonempty_warehouse(spark, options),
        calendar,
        feed,
        requests.IngestRun(),
        options.out,
    )
    return f"Filled {bars.count()} gaps"


def _list_obsolete_paths(spark: SparkSession, options: Options) -> Iterator[str]:
    """List obsolete directories and files in a warehouse table, bronze and silver."""
    if not (options.table or options.bucket):
        raise LakeError("Name a --table, a --bucket or both")
    if options.table:
        yield from _require_nonempty_warehouse(spark, options).retired_folders()
    if options.bucket:
        yield from _silver(spark, options).retired_folders()
        yield from (
            unquote(row.path)
            for row in _bronze(spark, options).retired_files().toLocalIterator()
        )


def _query(spark: SparkSession, options: Options) -> str:
    """Run a named query on a directory of Parquet tables and write the result as Parquet."""
    find_queries()[options.name](spark, options.data).write.parquet(options.out)
    return f"Wrote {options.name} to {options.out}"


def _read_feed(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.parquet(options.feed, mergeSchema=True)


def _bronze(spark: SparkSession, options: Options) -> Bronze:
    return Bronze(spark, options.bucket, options.raw_prefix)


def _silver(spark: SparkSession, options: Options) -> Silver:
    return Silver(spark, options.bucket, options.curated_prefix)


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.table, options.location)


def _require_nonempty_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    """Return the table, raising if it is missing or empty so maintenance cannot succeed on a mistyped name."""
    table = _warehouse(spark, options)
    if (
        not (options.location or spark.catalog.tableExists(table.name))
        or not table.partitions()
    ):
        raise NoDataError(f"No published loads found in {table.name}")
    return table


def _sink(spark: SparkSession, options: Options) -> BarSink:
    if not options.jdbc_url:
        return _warehouse(spark, options)
    lines = (
        options.jdbc_properties.read_text(encoding="utf-8").splitlines()
        if options.jdbc_properties
        else []
    )
    entries = (
        line.partition("=")
        for line in map(str.strip, lines)
        if line and not line.startswith("#")
    )
    properties = {name.strip(): value.strip() for name, _, value in entries}
    return JdbcWarehouse(
        options.jdbc_url, options.table, properties, lower_case=options.jdbc_lower_case
    )


def _build_ingest_run(options: Options) -> requests.IngestRun:
    return requests.IngestRun(
        options.at or datetime.now(UTC), options.start, options.end, options.interval
    )


def _resolve_symbols(spark: SparkSession, options: Options) -> DataFrame:
    if options.symbol_table:
        return requests.symbols_from_table(spark.read.parquet(options.symbol_table))
    if options.tickers:
        return requests.symbols_from_text(spark, options.tickers)
    return requests.normalize_default_symbols(_read_default_symbols(spark, options))


def _read_default_symbols(spark: SparkSession, options: Options) -> DataFrame:
    if options.default_symbols:
        return spark.read.parquet(options.default_symbols)
    return _bronze(spark, options).default_symbols()


def _format_ingest_result(result: ingest.IngestResult) -> str:
    return (
        f"Uploaded {result.uploaded} of {result.requested} symbols at {result.load_ts}"
    )


# Reusable option groups. Each maps a flag to its add_argument keyword arguments.
_OPTIONS = {
    "lake": {
        "--bucket": {"required": True, "help": "path or URI under which the tiers lie"},
        "--raw-prefix": {"default": Bronze.prefix},
        "--curated-prefix": {"default": Silver.prefix},
    },
    "run": {
        "--tickers": {"help": "comma-separated symbols"},
        "--default-symbols": {
            "help": "Parquet table (pos, ticker) to use without --tickers, if not the lake's list"
        },
        "--symbol-table": {
            "help": "Parquet table with a ticker column, in place of a list"
        },
        "--start": {"type": date.fromisoformat, "default": requests.DEFAULT_START},
        "--end": {
            "type": date.fromisoformat,
            "default": requests.DEFAULT_END,
            "help": "exclusive",
        },
        "--interval": {"default": requests.DAILY},
        "--at": {
            "type": datetime.fromisoformat,
            "help": "the run's instant, with an offset; now by default",
        },
    },
    "feed": {
        "--feed": {"required": True, "help": "Parquet table of the provider's bars"}
    },
    "page": {
        "--page": {
            "required": True,
            "help": "address of a page whose first table has a Symbol column",
        }
    },
    "pages": {"--urls": {"required": True, "help": "Parquet table with a url column"}},
    "queue": {
        "--requests": {"required": True, "help": "Parquet table of ingest requests"},
        "--default-symbols": {
            "help": "Parquet table (pos, ticker) for requests that name none, if not the lake's"
        },
    },
    "defaults": {
        "--symbols": {"required": True, "help": "Parquet table (pos, ticker)"}
    },
    "payloads": {
        "--payloads": {
            "required": True,
            "help": "Parquet table (payload_id, load_date, payload)",
        }
    },
    "provider": {
        "--url": {
            "required": True,
            "help": "CSV address with {ticker}, {start}, {end} and {interval}",
        },
        "--tasks": {"type": int, "help": "the most calls at once"},
        "--pause": {
            "type": float,
            "default": 0.0,
            "help": "seconds between the calls of a task",
        },
    },
    "load": {
        "--load-date": {
            "type": date.fromisoformat,
            "help": "the latest load by default",
        }
    },
    "table": {
        "--table": {"required": True, "help": "qualified name of the warehouse table"},
        "--location": {
            "help": "where the table is stored if the catalog does not know it yet"
        },
    },
    "stream": {
        "--checkpoint": {
            "required": True,
            "help": "shared folder in which the stream keeps its progress",
        },
        "--every": {
            "help": "keep running at this interval, such as '1 minute'; by default stop when caught up"
        },
        "--max-files": {"type": int, "help": "the most files per batch"},
    },
    "jdbc": {
        "--jdbc-url": {"help": "append to this database instead of the catalog"},
        "--jdbc-properties": {
            "type": Path,
            "help": "file of name=value lines, such as user, password and role",
        },
        "--jdbc-lower-case": {
            "action": "store_true",
            "help": "the database keeps unquoted names in lower case",
        },
    },
    "files": {
        "--file-bytes": {
            "type": int,
            "default": maintenance.TARGET_FILE_BYTES,
            "help": "the size to aim for",
        }
    },
    "places": {
        "--bucket": {"help": "list the files of this lake's bronze and silver"},
        "--raw-prefix": {"default": Bronze.prefix},
        "--curated-prefix": {"default": Silver.prefix},
        "--table": {"help": "list the folders of this warehouse table"},
        "--location": {
            "help": "where the table is stored if the catalog does not know it yet"
        },
    },
    "calendar": {
        "--calendar": {"required": True, "help": "Parquet table of the trading days"}
    },
    "out": {"--out": {"required": True, "help": "folder to write to"}},
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eodlake", description="An end-of-day price lake on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *option_groups: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for group in option_groups:
            for flag, kwargs in _OPTIONS[group].items():
                subparser.add_argument(flag, **kwargs)
        return subparser

    add_command("run", _run_all, "lake", "feed", "run", "table", "jdbc")
    add_command("scrape", _scrape, "page")
    add_command("store-pages", _store_pages, "pages", "out")
    add_command("store-defaults", _store_defaults, "lake", "defaults")
    add_command("ingest", _ingest, "lake", "feed", "run")
    add_command("fetch", _fetch, "lake", "provider", "run")
    add_command("ingest-queue", _ingest_queue, "lake", "feed", "queue")
    add_command("ingest-new", _ingest_new, "lake", "feed", "table")
    add_command("resume", _resume, "lake", "feed", "run")
    add_command("curate", _curate, "lake", "load")
    add_command("curate-missing", _curate_missing, "lake")
    add_command("curate-stream", _curate_stream, "lake", "stream")
    add_command("validate", _validate, "lake", "load")
    add_command("publish", _publish, "lake", "load", "table", "jdbc")
    add_command("publish-pending", _publish_pending, "lake", "table")
    add_command("export", _export, "lake", "out")
    add_command("load-payloads", _load_payloads, "payloads", "table", "jdbc", "out")
    add_command("compact", _compact, "table")
    add_command("compact-silver", _compact_silver, "lake", "files")
    add_command("expire", _expire, "lake")
    add_command("reload-drifted", _reload_drifted, "table", "feed")
    add_command("rollback", _rollback, "table", "load")
    add_command("backfill", _backfill, "table", "feed", "calendar", "out")
    add_command("retired", _list_obsolete_paths, "places")
    query_parser = add_command("query", _query, "out")
    summaries = {
        name: query_fn.__doc__.splitlines()[0]
        for name, query_fn in sorted(find_queries().items())
    }
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:30} {summary}" for name, summary in summaries.items()
    )
    query_parser.add_argument(
        "name", choices=summaries, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    return parser
