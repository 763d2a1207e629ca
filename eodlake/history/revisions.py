"""Version history of bars that are corrected or readjusted by later loads."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lead, struct, when

from eodlake.functions.numbers import is_missing
from eodlake.operators.checks import LOAD_KEY
from eodlake.operators.curation import to_silver
from eodlake.operators.joins import lookup
from eodlake.operators.ordering import with_neighbour, with_neighbour_by_window
from eodlake.operators.selection import select_max_per_key
from eodlake.schemas import BAR_KEY, VERSION_ORDER
from eodlake.workspace import materialize

WINDOW_ROWS = 500_000


def as_of_snapshot(bronze: DataFrame, as_of: date) -> DataFrame:
    """Return each bar as of the load date ``as_of``, using the latest load up to that date that has its close."""
    known_bars = _priced_bars(bronze.filter(col("load_date") <= as_of))
    return select_max_per_key(known_bars, BAR_KEY, ["load_date", *VERSION_ORDER])


def revision_history(gold: DataFrame, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Number the versions of each published bar, each valid from the run that introduced it until the next version.

    A bar has one observation per run that published it, so the count is unbounded. To handle skew, tickers with
    more than ``window_rows`` rows are numbered in sorted slices, and only the rest use a window function.
    """
    bars = gold.filter(isnotnull("load_ts")).select(
        *BAR_KEY, "load_ts", "close", "volume"
    )
    skewed_tickers = materialize(
        bars.groupBy("ticker").count().filter(col("count") > window_rows)
    )
    if skewed_tickers.isEmpty():
        return _versions(bars, with_neighbour_by_window)
    skewed_bars = lookup(
        bars, skewed_tickers, ["ticker"], spread="load_ts", how="left_semi"
    )
    unskewed_bars = lookup(
        bars, skewed_tickers, ["ticker"], spread="load_ts", how="left_anti"
    )
    return _versions(skewed_bars, with_neighbour).union(
        _versions(unskewed_bars, with_neighbour_by_window)
    )


def change_feed(bronze: DataFrame) -> DataFrame:
    """Return each load's inserts, updates and deletes relative to the same ticker's previous load.

    A load only covers its own date range, so a missing day counts as a delete only if it falls within that range.
    """
    priced_bars = _priced_bars(bronze).select(*LOAD_KEY, "close", "volume")
    bars = select_max_per_key(priced_bars, LOAD_KEY, ["close", "volume"])
    load_ranges = priced_bars.groupBy("ticker", "load_date").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    next_load = lead(struct("load_date", "first", "last")).over(
        Window.partitionBy("ticker").orderBy("load_date")
    )
    old_bars = (
        bars.join(
            load_ranges.select("ticker", "load_date", next_load.alias("next")),
            ["ticker", "load_date"],
        )
        .filter(col("date").between(col("next.first"), col("next.last")))
        .select(
            "next.load_date",
            *BAR_KEY,
            col("close").alias("old_close"),
            col("volume").alias("old_volume"),
        )
    )
    new_bars = bars.withColumnsRenamed({"close": "new_close", "volume": "new_volume"})
    is_unchanged = col("old_close").eqNullSafe(col("new_close")) & col(
        "old_volume"
    ).eqNullSafe(col("new_volume"))
    change_type = (
        when(isnull("old_close"), "insert")
        .when(isnull("new_close"), "delete")
        .otherwise("update")
    )
    return (
        old_bars.join(new_bars, list(LOAD_KEY), "full")
        .filter(~is_unchanged)
        .withColumn("change_type", change_type)
        .select(
            "ticker",
            "load_date",
            "date",
            "change_type",
            "old_close",
            "old_volume",
            "new_close",
            "new_volume",
        )
    )


def _versions(bars: DataFrame, add_neighbour: Callable[..., DataFrame]) -> DataFrame:
    values = struct("close", "volume")
    observations = select_max_per_key(bars, [*BAR_KEY, "load_ts"], ["close", "volume"])
    changes = (
        add_neighbour(observations, BAR_KEY, "load_ts", values, -1)
        .filter(~values.eqNullSafe(col("neighbour")))
        .select(
            *bars.columns,
            col("position").alias("sighting_no"),
            (col("group_size") + 1).alias("end_no"),
        )
    )
    return add_neighbour(
        changes, BAR_KEY, "load_ts", struct("load_ts", "sighting_no"), 1
    ).select(
        *BAR_KEY,
        col("position").cast("int").alias("version_no"),
        "close",
        "volume",
        col("load_ts").alias("valid_from"),
        col("neighbour.load_ts").alias("valid_to"),
        (coalesce("neighbour.sighting_no", "end_no") - col("sighting_no")).alias(
            "sightings"
        ),
    )


def _priced_bars(bronze: DataFrame) -> DataFrame:
    return to_silver(bronze.filter(isnotnull("date") & ~is_missing("close")))
