"""Resolve the symbols, date range and run timestamp of ingest requests."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    struct,
)

from eodlake.errors import LakeError
from eodlake.functions.dates import iso_date, load_stamp, utc_day
from eodlake.functions.text import symbol_list, parse_symbols
from eodlake.operators.joins import lookup
from eodlake.operators.ordering import with_position
from eodlake.workspace import materialize_as_parquet

DEFAULT_START = date(2010, 10, 8)
DEFAULT_END = date(2015, 10, 9)
DAILY = "1d"

SERIES_KEY = ("ticker", "bar_interval")

# Requests are joined to the default symbol list in chunks of this size, to distribute a long list across tasks.
_SYMBOLS_PER_CHUNK = 1024


@dataclass(frozen=True)
class IngestRun:
    """Parameters for one ingest run. The timestamp is captured once, so a run that crosses midnight stays in one load."""

    instant: datetime = field(default_factory=lambda: datetime.now(UTC))
    start: date = DEFAULT_START
    end: date = DEFAULT_END
    interval: str = DAILY

    def __post_init__(self) -> None:
        if self.instant.utcoffset() is None:
            raise LakeError(f"The run instant {self.instant} needs a time zone")

    @property
    def load_ts(self) -> str:
        return self.instant.astimezone(UTC).isoformat()

    @property
    def load_date(self) -> date:
        return self.instant.astimezone(UTC).date()

    def columns(self) -> dict[str, Column]:
        """Return the run parameters as literal columns, named to match the output of ``prepare_requests``."""
        return {
            "start_date": lit(self.start.isoformat()).cast("date"),
            "end_date": lit(self.end.isoformat()).cast("date"),
            "bar_interval": lit(self.interval),
            "load_ts": lit(self.load_ts),
            "load_date": lit(self.load_date),
        }


def normalize_default_symbols(defaults: DataFrame) -> DataFrame:
    """Normalize a stored (pos, ticker) list of any size like text input, and renumber it consecutively from 1."""
    tokens = defaults.select(
        "pos", posexplode(parse_symbols(col("ticker"))).alias("place", "ticker")
    )
    first_seen = tokens.groupBy("ticker").agg(
        F.min(struct("pos", "place")).alias("first")
    )
    numbered = with_position(first_seen, [], ["first"]).select(
        col("position").cast("int").alias("pos"), "ticker"
    )
    return materialize_as_parquet(numbered, "default-symbols")


def has_no_symbols() -> Column:
    """Check whether a request's ``tickers`` is null or empty. A string of spaces or commas does not count as empty."""
    return coalesce("tickers", lit("")) == ""


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Fill in the default date range and interval, add load metadata, and drop requests with a malformed date."""
    return requests.withColumns(
        {
            "start_date": iso_date(
                coalesce("start_date", lit(DEFAULT_START.isoformat()))
            ),
            "end_date": iso_date(coalesce("end_date", lit(DEFAULT_END.isoformat()))),
            "bar_interval": coalesce("bar_interval", lit(DAILY)),
            "load_ts": load_stamp("run_ts"),
            "load_date": utc_day("run_ts"),
        }
    ).dropna(subset=["start_date", "end_date"])


def parse_request_symbols(requests: DataFrame) -> DataFrame:
    """Explode the ``tickers`` string into one row per distinct symbol, with a 1-based ``pos`` in first-seen order."""
    exploded = requests.select(
        "*", posexplode(symbol_list(col("tickers"))).alias("pos", "ticker")
    )
    return exploded.withColumn("pos", col("pos") + 1).drop("tickers")


def expand_default_symbols(requests: DataFrame, defaults: DataFrame) -> DataFrame:
    """Expand each request without symbols into one row per (pos, ticker) in the stored ``defaults`` list."""
    chunked_symbols = normalize_default_symbols(defaults).withColumn(
        "_stretch", floor(col("pos") / _SYMBOLS_PER_CHUNK)
    )
    chunk_ids = explode(
        sequence(
            lit(0).cast("bigint"), lit(chunked_symbols.count() // _SYMBOLS_PER_CHUNK)
        )
    )
    request_chunks = (
        requests.filter(has_no_symbols())
        .drop("tickers")
        .withColumn("_stretch", chunk_ids)
    )
    return lookup(
        request_chunks, chunked_symbols, ["_stretch"], spread="request_id"
    ).drop("_stretch")


def resolve_requested_symbols(requests: DataFrame, defaults: DataFrame) -> DataFrame:
    """Return one row per request and symbol, with its ``pos`` and a ``from_default`` flag."""
    flagged = requests.withColumn("from_default", has_no_symbols())
    return parse_request_symbols(flagged).unionByName(
        expand_default_symbols(flagged, defaults)
    )


def symbols_from_text(spark: SparkSession, tickers: str) -> DataFrame:
    """Parse a string into (pos, ticker) rows. The ``typed`` column marks them as a list that fits in a single value."""
    request = spark.range(1, numPartitions=1).select(lit(tickers).alias("tickers"))
    return parse_request_symbols(request).withColumn("typed", lit(True))


def symbols_from_table(df: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers from a table of any size, without normalizing them."""
    return df.select("ticker").dropna().distinct()


def merge_date_ranges(requested_ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent date ranges per series, and count the ``requests`` in each merged range.

    Ranges with the same start date are pre-aggregated, so the window processes at most one row per calendar day,
    however often a symbol is requested.
    """
    agg_exprs = F.max("end_date").alias("end_date"), F.sum("requests").alias("requests")
    ranges_by_start = (
        requested_ranges.filter(col("start_date") < col("end_date"))
        .withColumn("requests", lit(1))
        .groupBy(*SERIES_KEY, "start_date")
        .agg(*agg_exprs)
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_by_start.withColumn("after_gap", col("start_date") > prev_max_end)
        .withColumn("range_no", count_if("after_gap").over(series_window))
        .groupBy(*SERIES_KEY, "range_no")
        .agg(F.min("start_date").alias("start_date"), *agg_exprs)
        .drop("range_no")
    )
