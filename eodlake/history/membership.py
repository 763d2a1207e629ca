"""Index membership history derived from successive snapshots of each index's constituents page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    floor,
    lead,
    lit,
    max_by,
    when,
)

from eodlake.functions.dates import utc_day
from eodlake.operators.ordering import with_neighbour
from eodlake.operators.pages import extract_member_lists
from eodlake.operators.selection import select_max_per_key

PAGES_PER_CHUNK = 10_000

_RECENCY_COLUMNS = ("fetched_at", "page_id")


def members_by_index(pages: DataFrame) -> DataFrame:
    """Return (url, ticker) for the members on each URL's latest parseable page."""
    return select_max_per_key(
        extract_member_lists(pages), ["url"], _RECENCY_COLUMNS
    ).select("url", explode("members").alias("ticker"))


def current_members(pages: DataFrame) -> DataFrame:
    """Return the tickers on each URL's latest parseable page, with the number of ``lists`` containing each."""
    return members_by_index(pages).groupBy("ticker").agg(count("*").alias("lists"))


def membership_spells(
    pages: DataFrame, stretch_pages: int = PAGES_PER_CHUNK
) -> DataFrame:
    """Return one row per run of a URL's consecutive parseable pages listing a ticker; ``valid_to`` is null if ongoing.

    Pages can be heavily skewed towards one URL, so runs are first computed within chunks of ``stretch_pages``
    pages. Only runs that touch a chunk boundary are then merged across chunks.
    """
    member_lists = select_max_per_key(
        extract_member_lists(pages), ["url", "fetched_at"], ["page_id"]
    )
    memberships = with_neighbour(
        member_lists, ["url"], "fetched_at", col("fetched_at"), 1
    ).select(
        "url",
        explode("members").alias("ticker"),
        floor(col("position") / stretch_pages).alias("stretch"),
        col("position").alias("last_page"),
        col("fetched_at").alias("valid_from"),
        col("neighbour").alias("valid_to"),
        lit(1).alias("page_count"),
    )
    run_end = col("last_page") + 1
    is_interior = (run_end % stretch_pages != 0) & (
        (run_end - col("page_count")) % stretch_pages != 0
    )
    runs = _merge_adjacent_runs(memberships, "url", "ticker", "stretch").withColumn(
        "alone", when(is_interior, run_end)
    )
    return _merge_adjacent_runs(runs, "url", "ticker", "alone").drop(
        "alone", "last_page"
    )


def point_in_time_members(pages: DataFrame) -> DataFrame:
    """Return each URL's ``members`` as known from ``first_day`` to ``last_day`` (null for the latest list).

    A page takes effect on the UTC day after it was fetched to avoid look-ahead bias.
    """
    member_lists = extract_member_lists(pages).withColumn("day", utc_day("fetched_at"))
    return select_max_per_key(member_lists, ["url", "day"], _RECENCY_COLUMNS).select(
        "url",
        "members",
        date_add("day", 1).alias("first_day"),
        lead("day").over(Window.partitionBy("url").orderBy("day")).alias("last_day"),
    )


def _merge_adjacent_runs(runs: DataFrame, *group_cols: str) -> DataFrame:
    """Merge runs using gaps and islands: adjacent runs are preceded by the same number of pages without the ticker."""
    gap_pages = col("last_page") - F.sum("page_count").over(
        Window.partitionBy(*group_cols).orderBy("last_page")
    )
    return (
        runs.withColumn("pages_without", gap_pages)
        .groupBy(*group_cols, "pages_without")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "last_page").alias("valid_to"),
            F.sum("page_count").alias("page_count"),
            F.max("last_page").alias("last_page"),
        )
        .drop("pages_without")
    )
