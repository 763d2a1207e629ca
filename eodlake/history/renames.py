"""Resolve ticker renames, mapping each former symbol to the company's current one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from eodlake.operators.bars import get_current_bars
from eodlake.operators.graph import resolve_chains
from eodlake.operators.joins import lookup


def resolved_listings(listings: DataFrame) -> DataFrame:
    """Return each listing's ``current_ticker``, rename ``hops`` and ``status`` (current, renamed, unlisted or loop)."""
    current = listings.filter(isnull("renamed_to")).select("ticker")
    listed = current.select(
        col("ticker").alias("current_ticker"), lit(True).alias("listed")
    )
    status = (
        when(isnull("hops"), "loop")
        .when(col("listed"), "renamed")
        .otherwise("unlisted")
    )
    renamed = lookup(
        _resolve_rename_chains(listings),
        listed,
        ["current_ticker"],
        spread="ticker",
        how="left",
    )
    return renamed.select(
        "ticker", "current_ticker", col("hops").cast("int"), status.alias("status")
    ).union(current.select("ticker", "ticker", lit(0), lit("current")))


def stitched_history(gold: DataFrame, listings: DataFrame) -> DataFrame:
    """Build one series per current ticker. On overlapping dates, use the ticker with the fewest rename hops."""
    bars = get_current_bars(gold, "volume").join(
        _resolve_rename_chains(listings), "ticker", "left"
    )
    candidate_bar = struct(
        coalesce("hops", lit(0)),
        col("ticker").alias("source_ticker"),
        "close",
        "volume",
    )
    return (
        bars.groupBy(
            coalesce("current_ticker", "ticker").alias("current_ticker"), "date"
        )
        .agg(F.min(candidate_bar).alias("winner"))
        .select(
            "current_ticker",
            "date",
            "winner.source_ticker",
            "winner.close",
            "winner.volume",
        )
    )


def _resolve_rename_chains(listings: DataFrame) -> DataFrame:
    edges = (
        listings.filter(isnotnull("renamed_to"))
        .select("ticker", "renamed_to")
        .toDF("node", "target")
    )
    return resolve_chains(edges).toDF("ticker", "current_ticker", "hops")
