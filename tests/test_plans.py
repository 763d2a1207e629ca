"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from eodlake.operators.curation import filter_by_load_date
from eodlake.queries import find_queries
from tests.builders import bar, day, table

QUERIES = find_queries()


@pytest.fixture
def explain(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, odd_lake, explain):
    return lambda name: explain(QUERIES[name](spark, odd_lake))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("check_price_ranges", 0),
        ("tokenize_symbols", 0),
        ("check_nulls", 1),
        ("parse_symbol_requests", 2),
        ("bronze_as_of_snapshot", 1),
        ("silver_column_profile", 1),
        ("tier_reconciliation", 2),
        ("merge_fetch_ranges", 4),
        ("daily_returns", 2),
        ("resample_bars", 2),
        ("moving_average_crossovers", 2),
        ("rolling_risk_stats", 2),
        ("max_drawdown", 2),
        ("frozen_price_runs", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_single_partition(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert plan_text.count("Exchange ") == shuffles
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "forward_filled_closes",
        "missing_bar_ranges",
        "symbol_freshness",
        "point_in_time_index",
        "market_beta",
    ],
)
def test_range_queries_use_equi_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoop", plan(name))


def test_deduplication_uses_partial_aggregation_pushdown_and_column_pruning(plan):
    pre_shuffle_plan = plan("daily_returns").split("Exchange ")[-1]
    assert "partial_max" in pre_shuffle_plan
    assert "GreaterThan(close,0.0)" in pre_shuffle_plan
    assert (
        "struct<ticker:string,date:date,close:double,load_ts:string>"
        in pre_shuffle_plan
    )


def test_top_movers_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_movers"))


def test_date_range_and_interval_filters_are_pushed_down_to_feed_scan(plan):
    plan_text = plan("price_history_scan")
    assert all(
        predicate in plan_text
        for predicate in (
            "EqualTo(bar_interval,1d)",
            "GreaterThanOrEqual(date,",
            "LessThan(date,",
        )
    )


def test_load_date_filter_prunes_partitions(spark, bronze, explain):
    bronze.write(table(spark, "bronze_bars", [bar("A", 1, 20), bar("A", 1, 21)]))
    assert re.search(
        r"PartitionFilters: \[[^]]*2024-01-21",
        explain(filter_by_load_date(bronze.read(), day(21))),
    )


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("json_records_import", "from_json("),
        ("dead_symbol_streaks", "from_json("),
        ("symbols_to_csv", "<table"),
    ],
)
def test_documents_are_parsed_once(plan, name, parser):
    assert plan(name).count(parser) == 1
