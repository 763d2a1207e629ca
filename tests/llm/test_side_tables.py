"""Test that side table joins match a plain join, whichever strategy the table size selects."""

import pytest
from pyspark.sql.functions import col

from eodlake.llm.side_tables import join_side_table, split_by_bloom_filter
from tests.builders import values


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("side_rows", "max_words"),
    [(100, 1000), (100, 4), (100, 1), (0, 1000)],
    ids=["roomy", "tight", "full", "empty"],
)
def test_every_strategy_matches_plain_join(
    spark, like_a_cluster, how, side_rows, max_words
):
    """The input is skewed, with a third of the rows on one join key. Both sides have null and duplicate keys."""
    df = spark.range(900).selectExpr(
        "id % 800 AS id", "if(id % 3 = 0, 7, nullif(id % 400, 5)) AS key"
    )
    side_df = spark.range(side_rows).selectExpr(
        "nullif(7 * (id % 80), 14) AS key", "id AS value"
    )
    actual_df = join_side_table(
        df, side_df, "key", spread="id", how=how, max_words=max_words
    )
    expected_df = df.join(side_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert values(actual_df, *actual_df.columns) == values(
        expected_df, *actual_df.columns
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    side_df = spark.range(0, 200_000, 100)
    candidates_df, unmatched_df = split_by_bloom_filter(df, side_df, "id", words=1000)
    assert candidates_df.filter(col("id") % 100 == 0).count() == 2000
    assert unmatched_df.count() == 200_000 - candidates_df.count() > 0.99 * 198_000
