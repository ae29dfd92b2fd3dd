"""Test column functions on hand-picked values."""

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, ms
from visitmart.functions import labels, times, urls


def assert_column_function(spark, data_type, function, expected_by_value):
    df = make_df(spark, f"value {data_type}", [(value,) for value in expected_by_value])
    assert (
        dict(df.select("value", function(col("value"))).collect()) == expected_by_value
    )


def test_labels_are_lowercased_and_underscored_but_not_trimmed(spark):
    expected = {
        "Home-Garden Tools": "shop_home_garden_tools",
        " Tea & Café 2.0 ": "shop__tea_&_café_2.0_",
        "ИГРУШКИ": "shop_игрушки",
        "": "shop_",
        None: None,
    }
    assert_column_function(
        spark, "string", lambda value: labels.column_label("shop", value), expected
    )


def test_age_band_boundaries(spark):
    expected = {
        None: None,
        -1: None,
        17: None,
        18: "18-24",
        24: "18-24",
        25: "25-34",
        34: "25-34",
        35: "35-44",
    }
    assert_column_function(
        spark,
        "int",
        labels.age_band,
        expected | {44: "35-44", 45: "45-54", 54: "45-54", 55: ">=55", 120: ">=55"},
    )


def test_url_host_returns_null_for_malformed_urls(spark):
    malformed = [
        "not a url",
        "http://a b",
        "http://a.example/a b",
        "a.example/x",
        "about:blank",
        "http://[",
        "",
        None,
    ]
    assert_column_function(
        spark,
        "string",
        urls.url_host,
        {"http://me@A.example:80/x?y#z": "A.example", **dict.fromkeys(malformed)},
    )


@pytest.mark.parametrize(
    ("pattern", "sites"),
    [
        (
            urls.LOOSE_WWW_PATTERN,
            ["shop.example", ".b.example", "ac.example", "WWW.D.EXAMPLE", "e.example"],
        ),
        (
            urls.STRICT_WWW_PATTERN,
            [
                "shop.example",
                "wwwx.b.example",
                "awww.c.example",
                "WWW.D.EXAMPLE",
                "www.e.example",
            ],
        ),
    ],
)
def test_url_site_strips_www_by_pattern(spark, pattern, sites):
    hosts = [
        "www.shop.example",
        "wwwx.b.example",
        "awww.c.example",
        "WWW.D.EXAMPLE",
        "www.www.e.example",
    ]
    expected = {f"http://{host}/www.x": site for host, site in zip(hosts, sites)}
    assert_column_function(
        spark,
        "string",
        lambda url: urls.url_site(url, pattern),
        {**expected, "//shop.example/": None},
    )


def test_second_level_domain(spark):
    assert_column_function(
        spark,
        "string",
        urls.second_level_domain,
        {"A.B.C.example": "c.example", "c.example": "c.example", "c": "c"},
    )


def test_epoch_day_from_string_timestamp(spark):
    invalid_timestamps = [
        "12",
        "123",
        "",
        None,
        "not recorded",
        "1.5e12",
        "9" * 16,
        "9" * 21,
        "9" * 40,
    ]
    expected = {
        "1588000000123": "20200427",
        "1588031999999": "20200427",
        "1588032000000": "20200428",
    }
    expected |= {
        "1588000000": "19700119",
        "-1000": "19691231",
        **dict.fromkeys(invalid_timestamps),
    }
    assert_column_function(
        spark,
        "string",
        lambda text: times.format_epoch_day(times.parse_epoch_day(text)),
        expected,
    )


def test_epoch_day_from_numeric_timestamp(spark):
    expected = {
        0: "19700101",
        -1: "19691231",
        2**63 - 1: None,
        -(2**63): None,
        None: None,
    }
    assert_column_function(
        spark,
        "long",
        lambda value: times.format_epoch_day(times.epoch_day(value)),
        expected,
    )


def test_weeks_start_on_monday(spark):
    expected = {
        ms("2020-04-26 23:59"): "20200420",
        ms("2020-04-27"): "20200427",
        0: "19691229",
    }
    assert_column_function(
        spark,
        "long",
        lambda value: times.format_epoch_day(times.week_start(times.epoch_day(value))),
        expected,
    )


def test_local_days_handle_dst_transitions(spark):
    def hours_in_day(timestamp):
        day = times.local_day(timestamp, "Europe/London")
        return (
            times.local_midnight(day + 1, "Europe/London")
            - times.local_midnight(day, "Europe/London")
        ) / 3600

    expected = {
        ms("2020-03-29 12:00"): 23,
        ms("2020-10-24 22:59"): 24,
        ms("2020-10-24 23:00"): 25,
        2**63 - 1: None,
    }
    assert_column_function(spark, "long", hours_in_day, expected)
