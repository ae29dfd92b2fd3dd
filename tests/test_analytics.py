"""Test analytics reports on small, handwritten inputs whose results can be verified manually."""

from datetime import date

from tests.support import (
    DAY,
    MINUTE,
    NOON,
    event,
    make_df,
    make_shop_df,
    collect_tuples,
)
from visitmart import schemas
from visitmart.analytics import (
    anomalies,
    attribution,
    baskets,
    items,
    segments,
    users,
    web,
)

EXTREME_TIMES = [-(2**63), 2**63 - 1]


def make_weblog_df(spark, *visits):
    visit_records = [
        {"timestamp": timestamp, "url": f"https://{site}/"}
        for timestamp, site in visits
    ]
    return make_df(spark, schemas.WEBLOG, [("u1", visit_records)])


def test_session_splits_only_when_gap_exceeds_30_minutes(spark):
    second_ts = NOON + 30 * MINUTE
    third_ts = NOON + 60 * MINUTE + 1
    events = [
        event(),
        event(item_id="Pan-1"),
        event(event_type="buy", item_id="LAMP 1", timestamp=second_ts),
    ]
    sessions = users.sessions(
        make_shop_df(
            spark, [*events, event(event_type="cart", item_id=None, timestamp=third_ts)]
        )
    )
    assert sorted(collect_tuples(sessions)) == [
        ("u1", 1, NOON, second_ts, 3, 2, 1, 10, 2),
        ("u1", 2, third_ts, third_ts, 1, 0, 0, 0, 0),
    ]


def test_peak_rate_counts_ties_and_trailing_minute_across_bucket_boundary(spark):
    timestamps = [NOON - MINUTE, NOON - MINUTE + 1, NOON, NOON, *EXTREME_TIMES]
    peaks = users.compute_peak_rates(
        make_shop_df(spark, [event(timestamp=ts) for ts in timestamps])
    )
    assert collect_tuples(peaks) == [("u1", 3, NOON, 6, 1.0)]


def test_last_touch_uses_inclusive_one_day_lookback_and_breaks_ties_by_name(spark):
    weblogs = make_weblog_df(
        spark,
        (NOON, "b.test"),
        (NOON, "a.test"),
        (NOON - 1, "c.test"),
        (-(2**63), "d.test"),
    )
    timestamps = [NOON, NOON + DAY, NOON + DAY + 1, *EXTREME_TIMES]
    attributed = attribution.attribute_last_touch(
        make_shop_df(spark, [event("u1", "buy", timestamp=ts) for ts in timestamps]),
        weblogs,
    )
    assert [row[4] for row in sorted(collect_tuples(attributed))] == [
        "a.test",
        "a.test",
        None,
        "d.test",
        None,
    ]


def test_conversion_requires_purchase_within_one_day_after_view(spark):
    delays = {
        "at once": 0,
        "just in time": DAY,
        "too late": DAY + 1,
        "bought first": -1,
    }
    events = [event(uid) for uid in delays] + [
        event(uid, "buy", timestamp=NOON + delay_ms) for uid, delay_ms in delays.items()
    ]
    assert collect_tuples(
        items.build_conversion_funnel(make_shop_df(spark, events))
    ) == [("lamp_1", 4, 4, 2, 0.5)]


def test_price_periods_split_on_reverted_price_but_not_on_missing_days(spark):
    prices = [(0, 10), (0, 99), (3, 10), (4, 8), (4, 8), (4, 7), (5, 10)]
    events = make_shop_df(
        spark,
        [event(timestamp=NOON + day * DAY, item_price=price) for day, price in prices],
    )
    assert sorted(collect_tuples(items.build_price_periods(events))) == [
        ("lamp_1", date(2020, 4, 27), date(2020, 5, 1), 10, 2),
        ("lamp_1", date(2020, 5, 1), date(2020, 5, 2), 8, 1),
        ("lamp_1", date(2020, 5, 2), None, 10, 1),
    ]


def test_association_rule_confidence_and_lift(spark):
    basket_items = ["ab", "abb", "a", "c"]
    events = [
        event("u1", "buy", item, NOON + day * DAY)
        for day, basket in enumerate(basket_items)
        for item in basket
    ]
    rules = baskets.mine_association_rules(make_shop_df(spark, events))
    assert sorted(collect_tuples(rules)) == [
        ("a", "b", 2, 2 / 3, 4 / 3),
        ("b", "a", 2, 1.0, 4 / 3),
    ]


def test_tied_values_get_equal_rfm_scores(spark):
    events = [
        event(f"u{i}", "buy", item_price=price)
        for i, price in enumerate([1, 5, 5, 5, 9])
    ]
    scores = users.compute_rfm_scores(make_shop_df(spark, events)).select(
        "uid", "frequency_score", "monetary_score"
    )
    assert [row[1:] for row in sorted(collect_tuples(scores))] == [
        (1, 1),
        (1, 2),
        (1, 2),
        (1, 2),
        (1, 5),
    ]


def test_sales_cube_distinguishes_subtotals_from_nulls_and_counts_distinct_buyers(
    spark,
):
    profiles = make_df(spark, schemas.CLIENT_PROFILE, [("u1", "F", 30)])
    purchases = [
        event("u1", "buy"),
        event("u1", "buy", category="Pans", item_price=30),
        event(None, "buy", item_price=None),
    ]
    cube = {
        row[:4]: row[4:]
        for row in collect_tuples(
            segments.build_sales_cube(
                profiles, make_shop_df(spark, [*purchases, event()])
            )
        )
    }
    assert len(cube) == 18
    assert cube[7, None, None, None] == (40, 3, 1, 40 / 3)
    assert cube[6, None, None, "lamps"] == (10, 2, 1, 5.0)
    assert cube[3, "F", None, None] == (40, 2, 1, 20.0)
    assert cube[0, None, None, "lamps"] == (None, 1, 0, None)


def test_active_users_expire_from_7_and_28_day_rolling_windows(spark):
    user_days = [("a", 0), ("a", 0), ("b", 6), ("b", 7), ("b", 27), ("c", 28)]
    counts = users.active_users(
        make_shop_df(
            spark, [event(uid, timestamp=NOON + day * DAY) for uid, day in user_days]
        )
    )
    expected = [(1, 1, 1, 1), (1, 2, 2, 1), (1, 1, 2, 0), (1, 1, 2, 0), (1, 2, 2, 1)]
    assert [row[1:] for row in sorted(collect_tuples(counts))] == expected


def test_cohorts_start_on_monday_and_omit_inactive_weeks(spark):
    user_days = [
        ("sunday", -1),
        ("sunday", 0),
        ("a", 0),
        ("b", 6),
        ("b", 14),
        ("b", 15),
    ]
    cohorts = users.compute_cohort_retention(
        make_shop_df(
            spark, [event(uid, timestamp=NOON + day * DAY) for uid, day in user_days]
        )
    )
    assert sorted(collect_tuples(cohorts)) == [
        (date(2020, 4, 20), 0, 1, 1, 1.0),
        (date(2020, 4, 20), 1, 1, 1, 1.0),
        (date(2020, 4, 27), 0, 2, 2, 1.0),
        (date(2020, 4, 27), 2, 1, 2, 0.5),
    ]


def test_hourly_anomaly_requires_seven_days_of_sales_and_deviation_beyond_threshold(
    spark,
):
    daily_counts = [6] * 7 + [15, 16, 3, 2]
    purchases = [
        event(event_type="buy", timestamp=NOON + day * DAY)
        for day, n in enumerate(daily_counts)
        for _ in range(n)
    ]
    hourly_rows = sorted(
        collect_tuples(
            anomalies.detect_purchase_anomalies(make_shop_df(spark, purchases))
        )
    )
    expected_classified = [
        (15, 6.0, "normal"),
        (16, 6.0, "spike"),
        (3, 6.0, "normal"),
        (2, 6.0, "drop"),
    ]
    assert [row[1:] for row in hourly_rows[12::24]] == [
        (6, None, "unknown")
    ] * 7 + expected_classified
    assert len(hourly_rows) == 24 * len(daily_counts) and hourly_rows[-1][1:] == (
        0,
        0.0,
        "unknown",
    )


def test_affinity_includes_inactive_clients_and_excludes_users_without_profile(spark):
    profiles = make_df(
        spark,
        schemas.CLIENT_PROFILE,
        [("a", "F", 20), ("b", "M", 9), ("c", "M", None), ("d", "M", 9)],
    )
    affinity = segments.compute_category_affinity(
        profiles,
        make_shop_df(spark, [event(uid) for uid in ("a", "a", "b", "stranger")]),
    )
    assert sorted(collect_tuples(affinity)) == [
        ("F", "18-24", "lamps", 1, 1, 1.0, 2.0),
        ("M", None, "lamps", 1, 3, 1 / 3, 2 / 3),
    ]


def test_interest_lift_counts_only_users_with_both_visits_and_purchases(spark):
    site_by_uid = {"a": "news", "b": "news", "c": "sport", "only browses": "news"}
    records = [
        (uid, [{"timestamp": 1, "url": f"https://{site}/"}])
        for uid, site in site_by_uid.items()
    ]
    domains = make_df(
        spark, schemas.DOMAIN_CATEGORY, [("news", "News"), ("sport", "Sport")]
    )
    category_by_uid = {"a": "Lamps", "b": "Pans", "c": "Pans", "only buys": "Pans"}
    purchases = make_shop_df(
        spark,
        [
            event(uid, "buy", category=category)
            for uid, category in category_by_uid.items()
        ],
    )
    lifts = sorted(
        collect_tuples(
            web.compute_interest_lift(
                make_df(spark, schemas.WEBLOG, records), domains, purchases
            )
        )
    )
    assert lifts == [
        ("news", "lamps", 1, 2, 1, 1.5),
        ("news", "pans", 1, 2, 2, 0.75),
        ("sport", "pans", 1, 1, 2, 1.5),
    ]
