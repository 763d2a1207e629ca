"""Test the shared operators against brute-force references, covering the code paths for large and skewed inputs."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from eodlake.errors import LakeError
from eodlake.operators.graph import connected_components, resolve_chains
from eodlake.operators.joins import null_safe_anti_join, lookup
from eodlake.operators.ordering import (
    sort_by_keys,
    with_neighbour,
    with_neighbour_by_window,
)
from eodlake.operators.selection import flag_max_per_key
from eodlake.sources.task_files import (
    resolve_filesystem,
    list_visible_children,
    whole_file,
)
from eodlake.workspace import new_folder_path, get_shared_folder
from tests.builders import values

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, 2000, numPartitions=8).select(
        "id", (col("id") % 2 * col("id") % 50).alias("key")
    )


def max_partition_size(df):
    return max(values(df.select(spark_partition_id().alias("task")), "task").values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (0, "again"), (3, "three"), (None, "none")],
        "key long, name string",
    )
    expected_df = skewed.join(lookup_df, "key", how)
    assert values(
        lookup(skewed, lookup_df, ["key"], spread="id", how=how), *expected_df.columns
    ) == values(expected_df, *expected_df.columns)


def test_lookup_distributes_hot_key_across_partitions(skewed):
    assert (
        max_partition_size(
            lookup(skewed, skewed.groupBy("key").count(), ["key"], spread="id")
        )
        < 700
    )


def test_lookup_salts_only_hot_keys(spark, skewed, capsys):
    lookup_df = spark.range(50).select(col("id").cast("int").alias("key"))
    assert lookup(skewed, lookup_df, ["key"], spread="id").count() == 2000
    lookup(skewed.filter("key > 0"), lookup_df, ["key"], spread="id").explain()
    assert "_salt" not in capsys.readouterr().out


def test_sort_distributes_duplicate_rows_across_partitions(skewed):
    sorted_df = sort_by_keys(skewed.select("key"), "key")
    keys = [row.key for row in sorted_df.collect()]
    assert keys == sorted(row.key for row in skewed.collect())
    assert max_partition_size(sorted_df) < 500


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    left_df = spark.createDataFrame(
        [(1, None), (1, "a"), (2, None)], "number int, text string"
    )
    right_df = spark.createDataFrame([(1, None), (1, None)], left_df.schema)
    assert values(
        null_safe_anti_join(left_df, right_df, left_df.columns), "number", "text"
    ) == {(1, "a"): 1, (2, None): 1}


def test_flags_exactly_one_row_per_key_despite_duplicates(skewed):
    df = skewed.select("key", (col("id") % 3).alias("rank"))
    flagged_df = flag_max_per_key(df, ["key"], ["rank"], "chosen")
    assert values(flagged_df, "key", "rank") == values(df, "key", "rank")
    assert values(flagged_df.filter("chosen"), "key", "rank") == Counter(
        {(key, 2) for key in values(df, "key")}
    )


@pytest.mark.parametrize("step", [-1, 1])
def test_with_neighbour_matches_window_implementation(skewed, step):
    actual, expected = (
        values(
            transform(skewed, ["key"], "id", col("id") * 2, step),
            "id",
            "position",
            "group_size",
            "neighbour",
        )
        for transform in (with_neighbour, with_neighbour_by_window)
    )
    assert actual == expected


def test_resolve_chains_handles_long_chains_merges_and_cycles(spark):
    rng = random.Random(3)
    links = {node: node + 1 for node in range(1500)} | {
        node: rng.randrange(2000, 2305) for node in range(2000, 2300)
    }
    links |= {5000: 5000, 5001: 5002, 5002: 5003, 5003: 5001, 5004: 5001}

    def follow_chain(node):
        for hops in range(len(links) + 1):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    actual_df = resolve_chains(
        spark.createDataFrame(list(links.items()), "node int, target int")
    )
    assert {row.node: (row.target, row.hops) for row in actual_df.collect()} == {
        node: follow_chain(node) for node in links
    }


def test_connected_components_handles_long_path_star_and_random_edges(spark):
    rng = random.Random(4)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)

    actual_df = connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    assert values(actual_df, "node", "root") == Counter(
        (node, min(component))
        for node, component in components.items()
        if node > min(component)
    )


def test_interrupted_write_leaves_no_visible_file(tmp_path):
    filesystem, directory = resolve_filesystem(f"file:{tmp_path}/50% of it")
    with pytest.raises(InterruptedError), whole_file(
        filesystem, f"{directory}/part"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert list_visible_children(filesystem, directory) == []
    with whole_file(filesystem, f"{directory}/part") as stream:
        stream.write(b"whole")
    assert (tmp_path / "50% of it" / "part").read_bytes() == b"whole"


def test_working_directories_are_under_checkpoint_dir(spark):
    assert new_folder_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
