"""Chain resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized as a table. A checkpoint would inherit the join's size estimate, which is squared
on every iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from eodlake.operators.joins import lookup
from eodlake.workspace import materialize_as_parquet


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow ``links`` (node, target), at most one per node, to the terminal node of each chain.

    Returns (node, target, hops) for every node, with null target and hops if its chain leads to a cycle.
    Pointer jumping doubles the distance covered on each iteration. Targets shared by many chains are salted.
    """
    chains = links.select(
        "node", "target", lit(1).cast("bigint").alias("hops"), lit(False).alias("ended")
    )
    prev_unresolved_count = None
    while True:
        observation = Observation()
        chains = materialize_as_parquet(
            _jump_pointers(chains).observe(
                observation, count_if(~col("ended")).alias("open")
            ),
            "graph",
        )
        # An unresolved acyclic chain resolves at least one node per iteration, so no progress means only cycles remain.
        if observation.get["open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = observation.get["open"]
    return chains.select(
        "node",
        *(when(col("ended"), col(name)).alias(name) for name in ("target", "hops"))
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    successors = chains.select(
        col("node").alias("via"), struct("target", "hops", "ended").alias("next")
    )
    # Resolved chains join on their own node to avoid skew when many chains share a terminal node.
    join_key = when(col("ended"), col("node")).otherwise(col("target"))
    can_advance = ~col("ended") & col("next").isNotNull()
    return lookup(
        chains.withColumn("via", join_key),
        successors,
        ["via"],
        spread="node",
        how="left",
    ).select(
        "node",
        when(can_advance, col("next.target")).otherwise(col("target")).alias("target"),
        (col("hops") + when(can_advance, col("next.hops")).otherwise(0)).alias("hops"),
        (~can_advance | col("next.ended")).alias("ended"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` (node, other) to the smallest node in its component, as (node, root).

    The roots themselves are omitted. Each iteration merges every node into its smallest neighbour, if that
    neighbour is smaller, and carries only the edges between different merged groups into the next iteration.
    """
    edges = materialize_as_parquet(_canonicalize_edges(edges), "graph")
    roots = None
    while not edges.isEmpty():
        parent_links = materialize_as_parquet(
            edges.groupBy("node").agg(F.min("other").alias("target")), "graph"
        )
        new_roots = resolve_chains(parent_links).select(
            "node", col("target").alias("root")
        )
        roots = (
            new_roots
            if roots is None
            else materialize_as_parquet(
                _relabel_nodes(roots, "root", new_roots).unionByName(new_roots), "graph"
            )
        )
        edges = materialize_as_parquet(
            _canonicalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "node", new_roots), "other", new_roots
                )
            ),
            "graph",
        )
    return edges.toDF("node", "root") if roots is None else roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _relabel_nodes(pairs: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    (other_col,) = (name for name in pairs.columns if name != column)
    joined = lookup(
        pairs, roots.toDF(column, "_root"), [column], spread=other_col, how="left"
    )
    return joined.withColumn(column, coalesce("_root", column)).select(*pairs.columns)
