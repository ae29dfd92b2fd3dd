"""Test graph and Markov chain analytics against dense linear algebra and union-find reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    fetch_sql_rows,
    collect_tuples,
)
from visitmart.analytics import attribution, site_graph
from visitmart.analytics.site_graph_sql import SITE_MOVES
from visitmart.operators import joins
from visitmart.operators.graphs import page_rank, functional_graph_components
from visitmart.operators.shared_sql import LISTINGS, VISITS
from visitmart.operators.visits import count_site_transitions
from visitmart.sources.tables import read_table


def assert_page_rank(rank_rows, edges):
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    assert sorted(row[0] for row in rank_rows) == sorted(node_index)
    if not node_index:
        return
    weights = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weight_in = weights.sum(axis=0)
    weight_out = weights.sum(axis=1)
    transition_matrix = np.where(
        weight_out[:, None] > 0,
        weights / np.maximum(weight_out, 1)[:, None],
        1 / len(node_index),
    )
    expected = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition_matrix.T,
        np.full(len(node_index), 0.15 / len(node_index)),
    )
    for node, actual_in, actual_out, score in rank_rows:
        assert (actual_in, actual_out) == (
            weight_in[node_index[node]],
            weight_out[node_index[node]],
        )
        assert abs(score / expected[node_index[node]] - 1) < 1e-3
    assert abs(sum(row[3] for row in rank_rows) - 1) < 1e-9


def test_site_transitions_match_sql(spark, data_dir):
    assert_matches_sql(
        count_site_transitions(read_table(spark, data_dir, "weblogs")),
        data_dir,
        SITE_MOVES,
    )


def test_site_rank_matches_stationary_distribution(spark, data_dir):
    assert_page_rank(
        collect_tuples(site_graph.site_rank(spark, data_dir)),
        fetch_sql_rows(data_dir, SITE_MOVES),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)
def test_page_rank_converges_on_slowly_mixing_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    star = [(f"leaf{n}", "hub", 1) for n in range(200)] + [
        ("hub", "twin", 1),
        ("twin", "hub", 1),
    ]
    chain = [(f"link{n}", f"link{n + 1}", n + 1) for n in range(40)]
    edges = [*star, *chain, ("x", "y", 3), ("y", "x", 1)]
    assert_page_rank(
        collect_tuples(
            page_rank(
                make_df(spark, "source string, target string, weight long", edges)
            )
        ),
        edges,
    )


def test_site_groups_match_connected_components(spark, data_dir):
    edges = fetch_sql_rows(data_dir, SITE_MOVES)
    successors = dict.fromkeys(site for edge in edges for site in edge[:2])
    for source, target, _ in sorted(
        edges, key=lambda edge: (-edge[2], edge[1]), reverse=True
    ):
        successors[source] = target
    components = {site: {site} for site in successors}
    for site, target in successors.items():
        if target is not None and components[site] is not components[target]:
            merged = components[site] | components[target]
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (site, target, min(components[site]), len(components[site]))
        for site, target in successors.items()
    ]
    assert_same_rows(collect_tuples(site_graph.site_groups(spark, data_dir)), expected)


def test_components_span_long_chains_and_long_cycles(spark):
    chain = [(n, n + 1) for n in range(300)] + [(300, None)]
    cycle = [(1000 + n, 1000 + (n + 5) % 37) for n in range(37)] + [(999, 1020)]
    components = functional_graph_components(
        make_df(spark, "node long, successor long", chain + cycle)
    )
    members = defaultdict(set)
    for node, _, component in collect_tuples(components):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [set(range(999, 1037)), set(range(301))]


def conversion_probability(transition_counts, removed_category=None):
    outgoing_counts = Counter()
    for (source, _), count in transition_counts.items():
        outgoing_counts[source] += count
    probabilities = defaultdict(float, {("bought",): 1.0})
    for _ in range(1500):
        next_probabilities = defaultdict(float, {("bought",): 1.0})
        for (source, target), count in transition_counts.items():
            if target != removed_category:
                next_probabilities[source] += (
                    count / outgoing_counts[source] * probabilities[target]
                )
        probabilities = next_probabilities
    return probabilities[("start",)]


def test_removal_effects_match_iterative_markov_chain_solution(spark, data_dir):
    first_purchase_query = "SELECT uid, min(timestamp) FROM shop_visits WHERE event_type = 'buy' GROUP BY uid"
    first_purchase_ts = {
        uid: ts
        for uid, ts in fetch_sql_rows(data_dir, first_purchase_query)
        if ts is not None
    }
    visits_query = f"""WITH {VISITS}, {LISTINGS} SELECT uid, timestamp, category FROM visits
        JOIN (SELECT site, min(category) AS category FROM listings GROUP BY site) USING (site)
        WHERE timestamp IS NOT NULL"""
    journeys = defaultdict(list)
    for uid, ts, category in sorted(fetch_sql_rows(data_dir, visits_query)):
        if ts <= first_purchase_ts.get(uid, ts):
            journeys[uid].append(category)
    transition_counts = Counter()
    for uid, categories in journeys.items():
        transition_counts.update(
            zip(
                [("start",), *categories],
                [*categories, ("bought",) if uid in first_purchase_ts else ("lost",)],
            )
        )
    p_baseline = conversion_probability(transition_counts)
    expected = []
    for category, touch_count in Counter(
        name for journey in journeys.values() for name in journey
    ).items():
        p_without = conversion_probability(transition_counts, category)
        expected.append(
            (category, touch_count, p_baseline, p_without, 1 - p_without / p_baseline)
        )
    assert_same_rows(
        collect_tuples(attribution.web_category_removal_effect(spark, data_dir)),
        expected,
    )


@pytest.mark.parametrize(
    ("buyer_steps", "expected"), [(0, (0.0, 0.0, None)), (1, (0.5, 0.0, 1.0))]
)
def test_removal_effect_with_single_category(spark, buyer_steps, expected):
    transitions_df = make_df(
        spark,
        "source string, target string, steps long, buyer_steps long",
        [(None, "news", 2, buyer_steps)],
    )
    assert collect_tuples(attribution.compute_removal_effects(transitions_df)) == [
        ("news", 2, *expected)
    ]


def test_removal_effects_with_long_category_chain(spark):
    """Two journeys visit every category in sequence, and one of them converts."""
    categories = [f"c{n}" for n in range(100)]
    transitions = [
        (source, target, 2, 1)
        for source, target in zip([None, *categories], categories)
    ]
    transitions_df = make_df(
        spark, "source string, target string, steps long, buyer_steps long", transitions
    )
    assert set(collect_tuples(attribution.compute_removal_effects(transitions_df))) == {
        (category, 2, 0.5, 0.0, 1.0) for category in categories
    }
