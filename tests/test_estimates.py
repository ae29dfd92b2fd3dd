"""Test the accuracy guarantees of sketches, sampling and search algorithms against exact results."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tests.support import event, make_shop_df, fetch_sql_rows, collect_tuples
from visitmart.analytics import baskets, segments, sketches
from visitmart.learning.lookalikes import lookalike_users
from visitmart.operators.shared_sql import CLIENTS, LIVE_EVENTS, SHOP, VISITS, utc_date
from visitmart.sources.tables import read_table


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Include the large dataset in these tests, since sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def assert_percentiles(estimates, probabilities, values, rank_error):
    values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = math.floor((probability - rank_error) * len(values))
        max_rank = math.ceil((probability + rank_error) * len(values))
        assert estimate in values[max(min_rank - 1, 0) : max_rank]


def query_sets_by_key(data_dir, key_col, member_col, condition="true"):
    query = f"""WITH {SHOP} SELECT {key_col}, list(DISTINCT {member_col}) FROM shop
        WHERE {condition} AND {key_col} IS NOT NULL AND {member_col} IS NOT NULL GROUP BY 1"""
    return {key: set(members) for key, members in fetch_sql_rows(data_dir, query)}


def test_visitor_rollup(spark, data_dir):
    query = f"""WITH {SHOP} SELECT grain, period_start, category, count(*), count(DISTINCT uid)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
                     unnest([event_day, date_trunc('week', event_day)::DATE, NULL]) AS period_start FROM shop)
        WHERE uid IS NOT NULL AND category IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL"""
    exact = {row[:3]: row[3:] for row in fetch_sql_rows(data_dir, query)}
    estimated = {
        row[:3]: row[3:]
        for row in collect_tuples(sketches.approx_visitor_rollup(spark, data_dir))
    }
    assert {key: row[0] for key, row in estimated.items()} == {
        key: row[0] for key, row in exact.items()
    }
    assert all(
        abs(estimated[key][1] - users) <= max(0.05 * users, 2)
        for key, (_, users) in exact.items()
    )


def test_empty_uid_counts_as_visitor(spark):
    rollup = sketches.roll_up_visitors(
        sketches.build_daily_visitor_sketches(make_shop_df(spark, [event("")]))
    )
    assert collect_tuples(rollup.select("visitors")) == [(1,)] * 3


def test_audience_overlap(spark, data_dir):
    audiences = query_sets_by_key(data_dir, "category", "uid")
    pairs = sorted(collect_tuples(sketches.approx_audience_overlap(spark, data_dir)))
    assert [pair[:2] for pair in pairs] == list(
        itertools.combinations(sorted(audiences), 2)
    )
    for a, b, approx_union, approx_overlap in pairs:
        union = len(audiences[a] | audiences[b])
        overlap = len(audiences[a] & audiences[b])
        assert 0 <= approx_overlap <= approx_union
        assert max(abs(approx_union - union), abs(approx_overlap - overlap)) <= max(
            0.08 * union, 3
        )


def test_price_quantiles(spark, data_dir):
    query = f"""WITH {SHOP} SELECT category, list(item_price) FROM shop
        WHERE event_type = 'buy' AND item_price IS NOT NULL GROUP BY 1"""
    prices = dict(fetch_sql_rows(data_dir, query))
    result = collect_tuples(sketches.approx_price_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        category: len(values) for category, values in prices.items()
    }
    for category, _, *estimates in result:
        assert_percentiles(estimates, [0.25, 0.5, 0.9, 0.99], prices[category], 0.005)


def test_arrival_lag(spark, data_dir):
    query = f"""WITH {LIVE_EVENTS}
        SELECT {utc_date("arrived_us / 1000")}, list(arrived_us // 1000 - timestamp) FROM live_events GROUP BY 1"""
    lags = dict(fetch_sql_rows(data_dir, query))
    result = collect_tuples(sketches.approx_arrival_lag(spark, data_dir))
    exact = {
        (day, len(values), sum(lag > 7_200_000 for lag in values), max(values))
        for day, values in lags.items()
    }
    assert {row[:4] for row in result} == exact
    for row in result:
        assert_percentiles(row[4:], [0.5, 0.95, 0.99], lags[row[0]], 0.002)


@pytest.mark.parametrize("min_share", [0.002, 0.01])
def test_heavy_hitter_sites(spark, data_dir, min_share):
    all_visits_cte = VISITS.replace("uid IS NOT NULL", "true")
    counts = dict(
        fetch_sql_rows(
            data_dir,
            f"WITH {all_visits_cte} SELECT site, count(site) FROM visits GROUP BY site",
        )
    )
    total = sum(counts.values())
    heavy_hitters = collect_tuples(
        sketches.find_heavy_hitter_sites(
            read_table(spark, data_dir, "weblogs"), min_share
        )
    )
    assert {site for site, count in counts.items() if count >= min_share * total} <= {
        row[0] for row in heavy_hitters
    }
    for site, visits, total_visits in heavy_hitters:
        assert total_visits == total
        assert abs(visits - counts[site]) <= min_share / 2 * total <= counts[site]


def test_control_sample_takes_ten_percent_of_each_segment(spark, data_dir):
    clients = fetch_sql_rows(data_dir, f"WITH {CLIENTS} SELECT * FROM clients")
    segment_sizes = Counter(client[1:] for client in clients)
    sample = collect_tuples(segments.client_control_sample(spark, data_dir))
    assert len({row[:3] for row in sample} & set(clients)) == len(sample)
    assert Counter(row[1:] for row in sample) == {
        (*segment, n): math.ceil(n / 10) for segment, n in segment_sizes.items()
    }


def test_control_sample_depends_on_seed_but_not_partitioning(spark, small_dir):
    profiles = read_table(spark, small_dir, "client_profiles")
    sample = set(collect_tuples(segments.sample_control_group(profiles, seed=1)))
    assert (
        set(
            collect_tuples(
                segments.sample_control_group(profiles.repartition(5, "age"), seed=1)
            )
        )
        == sample
    )
    assert (
        len(
            set(collect_tuples(segments.sample_control_group(profiles, seed=2)))
            & sample
        )
        < len(sample) / 3
    )


def test_lookalikes_have_exact_similarity_and_high_recall(spark, data_dir):
    viewed_by_uid = query_sets_by_key(data_dir, "uid", "item", "event_type = 'view'")
    item_sets = {
        uid: viewed for uid, viewed in viewed_by_uid.items() if len(viewed) >= 5
    }
    all_items = sorted(set().union(*item_sets.values()))
    matrix = np.array(
        [item in viewed for viewed in item_sets.values() for item in all_items],
        np.float32,
    )
    matrix = matrix.reshape(len(item_sets), len(all_items))
    sizes = matrix.sum(axis=1)
    expected_count = np.minimum(
        (3 * (matrix @ matrix.T) >= sizes + sizes[:, None]).sum(axis=1) - 1, 5
    ).sum()
    pairs = collect_tuples(lookalike_users(spark, data_dir))
    for uid, other_uid, shared_count, jaccard in pairs:
        assert uid != other_uid and shared_count == len(
            item_sets[uid] & item_sets[other_uid]
        )
        assert (
            0.5 <= jaccard == shared_count / len(item_sets[uid] | item_sets[other_uid])
        )
    assert (
        len(set(pairs)) == len(pairs) >= expected_count - max(0.1 * expected_count, 4)
    )
    assert max(Counter(row[0] for row in pairs).values(), default=0) <= 5


def test_frequent_item_sets_match_depth_first_search(spark, data_dir):
    buyers_by_item = query_sets_by_key(data_dir, "item", "uid", "event_type = 'buy'")
    all_buyers = set().union(*buyers_by_item.values())
    expected = {}

    def extend_item_set(prefix, prefix_buyers, candidates):
        for i, item in enumerate(candidates):
            buyers = prefix_buyers & buyers_by_item[item]
            if len(buyers) >= 3 and 200 * len(buyers) >= len(all_buyers):
                expected[(*prefix, item)] = (
                    len(prefix) + 1,
                    len(buyers),
                    len(buyers) / len(all_buyers),
                )
                extend_item_set((*prefix, item), buyers, candidates[i + 1 :])

    extend_item_set((), all_buyers, sorted(buyers_by_item))
    actual = collect_tuples(baskets.frequent_item_sets(spark, data_dir))
    assert len(actual) == len(expected)
    assert {tuple(row[0]): row[1:] for row in actual} == expected
