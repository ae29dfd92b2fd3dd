"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

In each iteration, every node picks a representative from itself and its neighbours using a new hash order, and nodes
with the same representative are merged. This shrinks any graph, including long chains, by a constant factor, so the
number of iterations is logarithmic and each is cheaper than the last. On alternate iterations a node cannot pick
itself, which merges all leaves of a star at once. Neighbours are only aggregated, never collected into a list.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from visitmart.operators.joins import Lookup
from visitmart.workspace import materialize, scratch_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` (``a``, ``b``) with its ``component`` (a member node), ignoring self-loops."""
    with scratch_dir(edges.sparkSession) as tmp_dir:
        mappings: list[Lookup] = []
        remaining_edges = materialize(_normalize_edges(edges), f"{tmp_dir}/links")
        while not remaining_edges.isEmpty():
            iteration = len(mappings)
            mapping = Lookup.measure(
                materialize(
                    _select_representatives(remaining_edges, iteration),
                    f"{tmp_dir}/leaders-{iteration}",
                ),
                "node",
            )
            half_contracted = mapping.join(remaining_edges.toDF("node", "b")).select(
                "leader", "b"
            )
            contracted = mapping.join(half_contracted.toDF("a", "node")).select(
                "a", col("leader").alias("b")
            )
            remaining_edges = materialize(
                _normalize_edges(contracted), f"{tmp_dir}/links-{iteration}"
            )
            mappings.append(mapping)
        if not mappings:
            return edges.select("a", "b").toDF("node", "component").limit(0)
        return materialize(_resolve_representatives(mappings).toDF("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(node: Column) -> Column:
        return xxhash64(node, lit(iteration))

    node = col("node")
    neighbour = col("neighbour")
    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    candidate = (
        neighbour
        if iteration % 2
        else when(rank(node) < rank(neighbour), node).otherwise(neighbour)
    )
    return symmetric_edges.groupBy("node").agg(
        min_by(candidate, rank(candidate)).alias("leader")
    )


def _resolve_representatives(mappings: list[Lookup]) -> DataFrame:
    """Resolve each node's final representative. Working in reverse limits each join to its own iteration's size."""
    resolved = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = resolved.join(mapping.table.toDF("member", "node"), "left")
        resolved = replace(
            mapping,
            table=joined.select("member", coalesce("leader", "node")).toDF(
                "node", "leader"
            ),
        )
    return resolved.table
