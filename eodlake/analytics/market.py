"""Cross-sectional market statistics.

A day or month has a row for every symbol, so these queries avoid collecting a whole period in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    grouping,
    isnotnull,
    least,
    lit,
    max_by,
    month,
    product,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    trunc,
    try_divide,
    try_sum,
    var_pop,
    when,
    year,
)

from eodlake.functions.numbers import traded_volume
from eodlake.history.membership import point_in_time_members
from eodlake.operators.bars import (
    MIN_RETURNS,
    get_current_bars,
    previous,
    compute_returns,
)
from eodlake.operators.ordering import with_position
from eodlake.workspace import materialize


def movers(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Spark also applies the ``top_n`` limit before the shuffle."""
    daily_return = col("simple_return")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(daily_return).desc(), "ticker"
    )
    return (
        compute_returns(gold)
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gain").otherwise("loss"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("date", "side", "place", "ticker", "close", "simple_return")
    )


def breadth(gold: DataFrame) -> DataFrame:
    """Compute daily advancer and decliner counts, their volume, and the cumulative advance-decline line.

    A volume total that overflows 64 bits is null, so a single outlier bar cannot fail the job.
    """
    is_up = col("close") > col("before")
    is_down = col("close") < col("before")
    daily_totals = (
        get_current_bars(gold, "volume")
        .withColumn("before", previous("close"))
        .filter(isnotnull("before"))
        .groupBy("date")
        .agg(
            count_if(is_up).alias("advancers"),
            count_if(is_down).alias("decliners"),
            count_if(~is_up & ~is_down).alias("unchanged"),
            try_sum(when(is_up, traded_volume()).otherwise(0)).alias("up_volume"),
            try_sum(when(is_down, traded_volume()).otherwise(0)).alias("down_volume"),
        )
    )
    # The unpartitioned window is safe: it has one row per day regardless of warehouse size.
    return daily_totals.withColumn(
        "breadth_line",
        F.sum(col("advancers") - col("decliners")).over(Window.orderBy("date")),
    )


def turnover_rollup(gold: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up monthly traded value by industry, sector and market, with each group's market share."""
    monthly_turnover = (
        get_current_bars(gold, "volume")
        .groupBy("ticker", trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("bars"),
            F.sum(col("close") * traded_volume()).alias("turnover"),
        )
        .join(listings.select("ticker", "sector", "industry"), "ticker", "left")
        .fillna("unknown", ["sector", "industry"])
    )
    group_cols = ["month_start", "sector", "industry"]
    rollup_level = grouping("sector") + grouping("industry")
    grain = lit(["industry", "sector", "market"])[rollup_level]
    totals = materialize(
        monthly_turnover.groupingSets(
            [group_cols[:1], group_cols[:2], group_cols], *group_cols
        ).agg(
            grain.alias("grain"),
            count("*").alias("symbols"),
            F.sum("bars").alias("bars"),
            F.sum("turnover").alias("turnover"),
        )
    )
    # Small enough to broadcast: one row per calendar month.
    market_totals = totals.filter(col("grain") == "market").select(
        "month_start", col("turnover").alias("market")
    )
    return (
        totals.join(broadcast(market_totals), "month_start")
        .fillna("all", ["sector", "industry"])
        .withColumn("market_share", try_divide("turnover", "market"))
        .select(
            "month_start",
            "grain",
            "sector",
            "industry",
            "symbols",
            "bars",
            "turnover",
            "market_share",
        )
    )


def betas(gold: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Regress each symbol's returns on the equal-weighted market return for the same days."""
    returns = materialize(
        compute_returns(gold).select(
            "ticker", "date", col("simple_return").alias("own")
        )
    )
    # One row per day. Broadcasting it keeps each symbol's returns co-located, so only partial aggregates are shuffled.
    market_returns = broadcast(returns.groupBy("date").agg(avg("own").alias("market")))

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    covariance = covar_pop("own", "market")
    beta = when(has_variance("market"), try_divide(covariance, var_pop("market")))
    correlation = try_divide(covariance, stddev_pop("own") * sqrt(var_pop("market")))
    return (
        returns.join(market_returns, "date", "left")
        .groupBy("ticker")
        .agg(
            count("*").alias("return_count"),
            beta.alias("beta"),
            (avg("own") - beta * avg("market")).alias("alpha"),
            when(has_variance("market") & has_variance("own"), correlation).alias(
                "correlation"
            ),
        )
        .filter(col("return_count") >= min_returns)
    )


def momentum_groups(gold: DataFrame, months: int = 6) -> DataFrame:
    """Rank symbols into monthly quintiles by trailing return over ``months``, and average their next-month returns."""
    month_window = Window.partitionBy("ticker").orderBy(
        _month_index(col("month_start"))
    )

    def close_at_offset(offset: int) -> Column:
        return F.max("close").over(month_window.rangeBetween(offset, offset))

    signals = (
        get_current_bars(gold)
        .repartition("ticker")
        .groupBy("ticker", trunc("date", "month").alias("month_start"))
        .agg(max_by("close", "date").alias("close"))
        .withColumn("momentum", col("close") / close_at_offset(-months) - 1)
        .withColumn("next_return", close_at_offset(1) / col("close") - 1)
        .filter(isnotnull("momentum"))
    )
    quintile = floor(5 * (col("position") - 1) / col("group_size")).cast("int") + 1
    return (
        with_position(signals, ["month_start"], ["momentum", "ticker"])
        .groupBy("month_start", quintile.alias("quintile"))
        .agg(
            count("*").alias("symbols"),
            avg("momentum").alias("mean_momentum"),
            avg("next_return").alias("next_return"),
        )
    )


def equal_weighted_indexes(
    pages: DataFrame, gold: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Build an equal-weighted index for each constituents list, using point-in-time membership.

    Memberships are joined to returns on ticker and month. This reduces skew from symbols that are on many lists,
    and leaves few rows for the date range filter to discard.
    """
    last_day = least("last_day", gold.agg(F.max("date")).scalar())
    months = when(
        col("first_day") <= last_day,
        sequence(_month_index(col("first_day")), _month_index(last_day)),
    )
    members = (
        point_in_time_members(pages)
        .withColumn("month", explode(months))
        .withColumn("ticker", explode("members"))
    )
    returns = compute_returns(gold).withColumn("month", _month_index(col("date")))
    growth = product(1 + col("index_return")).over(
        Window.partitionBy("url").orderBy("date")
    )
    # Force a sort-merge join: Spark's size estimates ignore rows added by explode, so it might broadcast the members.
    return (
        returns.join(members.hint("merge"), ["ticker", "month"])
        .filter(col("date").between(col("first_day"), coalesce("last_day", "date")))
        .groupBy("url", "date")
        .agg(
            count("*").alias("priced_members"),
            avg("simple_return").alias("index_return"),
        )
        .withColumn("index_level", base_level * growth)
    )


def _month_index(day: Column) -> Column:
    return year(day) * 12 + month(day)
