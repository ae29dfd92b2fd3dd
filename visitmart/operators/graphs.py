"""Iterative graph algorithms as DataFrame joins. Intermediate results are materialized to shared storage."""

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    stack,
    zeroifnull,
)

from visitmart.frames import force_evaluation
from visitmart.operators.joins import Lookup
from visitmart.workspace import cached, materialize, scratch_dir

STEPS_PER_CHECK = 9
MIN_TASKS = 4
EDGES_PER_EXTRA_TASK = 200_000


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank over edges with columns ``source``, ``target`` and ``weight``.

    The random walk follows an edge with probability ``damping``; otherwise, and always at a dangling node, it
    teleports. Returns ``node``, ``weight_in``, ``weight_out`` and a ``score`` within the relative ``tolerance``.

    The scores are proportional to the solution of ``mass = 1 + damping * inflow(mass)``, which needs no global
    sum per iteration, so several iterations run as one query. Dangling nodes only affect the final normalization.
    """
    spark = edges.sparkSession
    with scratch_dir(spark) as tmp_dir:
        edges = materialize(edges, f"{tmp_dir}/edges")
        nodes = materialize(_node_weights(edges), f"{tmp_dir}/nodes")
        share = (damping * F.col("weight") / F.col("weight_out")).alias("share")
        transitions = edges.join(nodes, F.col("source") == F.col("node")).select(
            "node", "target", share
        )
        # The added self-loops transfer no mass. They add the constant 1 and preserve each node's mass history.
        links = materialize(
            transitions.union(nodes.select("node", "node", lit(None))),
            f"{tmp_dir}/links",
        )

        # Partition the links once. If the masses fit in a broadcast, partition by target so that an iteration
        # needs no shuffle; otherwise partition by source and shuffle the masses to match.
        size_probe = nodes.select(
            "node", *(lit(0.0).alias(f"mass_{step}") for step in range(STEPS_PER_CHECK))
        )
        if Lookup.measure(size_probe, "node").is_small:
            num_tasks = min(
                spark.sparkContext.defaultParallelism,
                MIN_TASKS + links.count() // EDGES_PER_EXTRA_TASK,
            )
            join_hint, links = "broadcast", links.repartition(num_tasks, "target")
        else:
            join_hint, links = "shuffle_hash", links.repartition("node")
        with cached(links):
            force_evaluation(links)
            scores = _iterate_until_converged(
                nodes, links, join_hint, damping, tolerance, tmp_dir
            )
        return materialize(nodes.join(scores, "node"))


def _node_weights(edges: DataFrame) -> DataFrame:
    zero = lit(0).cast("bigint")
    endpoints = stack(lit(2), "source", zero, "weight", "target", "weight", zero)
    by_node = edges.select(endpoints.alias("node", "weight_in", "weight_out")).groupBy(
        "node"
    )
    return by_node.agg(
        F.sum("weight_in").alias("weight_in"), F.sum("weight_out").alias("weight_out")
    )


def _iterate_until_converged(
    nodes: DataFrame,
    links: DataFrame,
    join_hint: str,
    damping: float,
    tolerance: float,
    tmp_dir: str,
) -> DataFrame:
    """Run power iteration to convergence and return each ``node`` with its normalized mass as ``score``."""
    # If an iteration changes no mass by more than x * (1 + mass / horizon), all are within 2x of their limits.
    horizon = math.log(max(nodes.count(), 1) / (1 - damping), 1 / damping) + 1 / (
        1 - damping
    )
    iterates = [F.col(f"mass_{step}") for step in range(1, STEPS_PER_CHECK + 1)]
    *_, prev_mass, mass = iterates
    stats = (
        F.max(F.abs(mass - prev_mass) / (1 + mass / horizon)),
        F.sum(mass),
        _delta_inner_products(),
    )
    masses = nodes.select("node", lit(1 / (1 - damping)).alias("mass_0"))
    for check_index in itertools.count():
        for _ in range(STEPS_PER_CHECK):
            masses = _power_iteration_step(masses.hint(join_hint), links)
        masses = materialize(masses, f"{tmp_dir}/masses-{check_index}")
        max_delta, total_mass, inner_products = masses.agg(*stats).collect()[0]
        if total_mass is None or max_delta <= tolerance / 4:
            return masses.select("node", (mass / total_mass).alias("score"))
        extrapolated = sum(
            weight * col
            for weight, col in zip(_extrapolation_weights(inner_products), iterates)
        )
        masses = masses.select("node", greatest(extrapolated, lit(1.0)).alias("mass_0"))


def _power_iteration_step(masses: DataFrame, links: DataFrame) -> DataFrame:
    """Run one iteration, appending the next mass column after ``node``, ``mass_0``, ``mass_1`` and so on."""
    mass_cols = masses.columns[1:]
    history = [
        expr(f"max({name}) FILTER (WHERE share IS NULL) AS {name}")
        for name in mass_cols
    ]
    next_mass = expr(
        f"sum(coalesce({mass_cols[-1]} * share, 1)) AS mass_{len(mass_cols)}"
    )
    return (
        masses.join(links, "node")
        .groupBy(F.col("target").alias("node"))
        .agg(*history, next_mass)
    )


def _delta_inner_products() -> Column:
    """Return an aggregate for the lower triangle of the Gram matrix of the per-iteration mass deltas."""
    deltas = [f"(mass_{step + 1} - mass_{step})" for step in range(STEPS_PER_CHECK)]
    index_pairs = zip(*np.tril_indices(STEPS_PER_CHECK))
    return array(
        [
            expr(f"sum({deltas[i]} * {deltas[j]} / mass_{STEPS_PER_CHECK})")
            for i, j in index_pairs
        ]
    )


def _extrapolation_weights(inner_products: list[float]) -> list[float]:
    """Return the weights that minimize the norm of the combined deltas (reduced rank extrapolation).

    Restarting from the weighted sum of the iterates instead of the last one roughly halves the iteration count.
    """
    lower = np.zeros((STEPS_PER_CHECK, STEPS_PER_CHECK))
    lower[np.tril_indices(STEPS_PER_CHECK)] = inner_products
    # A small ridge term keeps the system solvable when the deltas are linearly dependent.
    gram = (
        lower + np.tril(lower, -1).T + 1e-12 * lower.trace() * np.eye(STEPS_PER_CHECK)
    )
    weights = np.linalg.solve(gram, np.ones(STEPS_PER_CHECK))
    return (weights / weights.sum()).tolist()


def expected_visits(
    states: DataFrame, transitions: DataFrame, tolerance: float = 1e-13
) -> DataFrame:
    """Compute the expected ``visits`` to ``target`` from ``source`` before absorption, counting the initial state.

    ``states`` has one column. ``transitions`` gives the probability (``chance``) of moving from ``source`` to
    ``target``. Each iteration doubles the walk length covered, until longer walks are less likely than ``tolerance``.
    """
    [state] = states.columns
    identity = states.select(
        F.col(state).alias("source"),
        F.col(state).alias("target"),
        lit(1.0).alias("visits"),
    )
    walks = transitions.unionByName(identity, allowMissingColumns=True)
    with scratch_dir(states.sparkSession) as tmp_dir:
        for step in itertools.count():
            sums = [
                zeroifnull(F.sum(name)).alias(name) for name in ("chance", "visits")
            ]
            walks = materialize(
                walks.groupBy("source", "target").agg(*sums), f"{tmp_dir}/walks-{step}"
            )
            if (walks.agg(F.sum("chance")).first()[0] or 0) <= tolerance:
                return materialize(walks.drop("chance"))
            prefixes = walks.selectExpr("source", "target AS via", "chance AS lead")
            joined = prefixes.join(walks.withColumnRenamed("source", "via"), "via")
            extended = joined.selectExpr(
                "source", "target", "lead * chance AS chance", "lead * visits AS visits"
            )
            walks = extended.unionByName(walks.withColumn("chance", lit(0.0)))


def functional_graph_components(nodes: DataFrame) -> DataFrame:
    """Add the connected ``component`` to a graph with one row per ``node`` and at most one ``successor`` each.

    Successors must be nodes of the graph, so every component ends in exactly one cycle or sink. Pointer jumping
    doubles the distance covered per iteration, so the iteration count is logarithmic in the chain length. Each
    component is labelled with the smallest node on its cycle.
    """
    with scratch_dir(nodes.sparkSession) as tmp_dir:
        nodes = materialize(nodes, f"{tmp_dir}/pointers")
        edges = nodes.select("node", coalesce("successor", "node").alias("next"))
        state = edges.select(
            "node",
            "next",
            F.col("next").alias("ahead"),
            F.col("node").alias("smallest"),
        )
        for step in itertools.count():
            jumps = state.select("node", "ahead", "smallest").toDF(
                "ahead", "further", "component"
            )
            # In a giant component most nodes soon point to the same few nodes. Lookup handles the resulting skew.
            next_state = (
                Lookup.measure(jumps, "ahead")
                .join(state.drop("component"))
                .select(
                    "node",
                    "next",
                    F.col("further").alias("ahead"),
                    least("smallest", "component").alias("smallest"),
                    "component",
                )
            )
            state = materialize(next_state, f"{tmp_dir}/state-{step}")
            # A label is always a node of the same component, so labels are final once they agree along every edge.
            next_labels = state.select("node", "component").toDF(
                "next", "next_component"
            )
            if (
                Lookup.measure(next_labels, "next")
                .join(state)
                .filter("component != next_component")
                .isEmpty()
            ):
                return materialize(
                    nodes.join(state.select("node", "component"), "node")
                )
