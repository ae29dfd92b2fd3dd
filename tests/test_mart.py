"""Tests for loading and refreshing the client mart."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests.support import event, make_df, make_shop_df, collect_tuples
from visitmart import schemas
from visitmart.plans import mart
from visitmart.plans.transfer import read_source
from visitmart.sources.relational import embedded_database, new_table_name


@pytest.fixture
def sources(spark):
    urls = ["http://www.news.example/a", "http://unlisted.example", "not a url"]
    return mart.MartSources(
        client_profiles=make_df(
            spark, schemas.CLIENT_PROFILE, [("u1", "F", 25), ("idle", None, None)]
        ),
        shop_visits=make_shop_df(
            spark,
            [event(), event(event_type="cart"), event(category=None), event(None)],
        ),
        weblogs=make_df(
            spark,
            schemas.WEBLOG,
            [("u1", [{"timestamp": 1, "url": url} for url in urls]), ("idle", [])],
        ),
        domain_categories=make_df(
            spark, schemas.DOMAIN_CATEGORY, [("news.example", "Local-News")]
        ),
    )


def test_load_mart_writes_wide_table_and_overwrites_only_on_request(spark, sources):
    database = embedded_database(spark)
    table = new_table_name("mart")
    mart.load_mart(sources, database, table)
    mart_df = database.read(spark, table)
    assert mart_df.columns == [
        "uid",
        "gender",
        "age_cat",
        "shop_lamps",
        "web_local_news",
    ]
    assert sorted(collect_tuples(mart_df)) == [
        ("idle", None, None, None, None),
        ("u1", "F", "25-34", 2, 1),
    ]
    without_shop_visits = replace(sources, shop_visits=make_shop_df(spark, []))
    with pytest.raises(AnalysisException, match="already exists"):
        mart.load_mart(without_shop_visits, database, table)
    mart.load_mart(without_shop_visits, database, table, replace_table=True)
    assert database.read(spark, table).columns == [
        "uid",
        "gender",
        "age_cat",
        "web_local_news",
    ]


def test_read_source_rejects_only_malformed_weblog_lines(spark, tmp_path):
    # Synthetic log lines, some intentionally malformed.
    malformed = ['{"uid": "u1", "visi', "# rotated", "[]", '{"uid": "u1"} and more']
    records = [
        '{"uid": "7", "visits": [{"timestamp": 5, "url": "a"}, 3, {"timestamp": "now", "url": "b"}]}\r'
    ]
    records += ['{"uid": 7, "visits": []}', '{"uid": "u2", "visits": {"url": "c"}}']
    (tmp_path / "log.json").write_text("\n".join([*malformed, "", " ", *records]))
    location = json.dumps(
        {"kind": "files", "format": "json", "resource": str(tmp_path / "log.json")}
    )
    weblogs = read_source(
        spark, "weblogs", location, rejected_dir=str(tmp_path / "rejected")
    )
    visits = schemas.check_schema(weblogs, schemas.WEBLOG, "weblogs").selectExpr(
        "uid", "inline_outer(visits)"
    )
    expected = {
        ("7", 5, "a"),
        ("7", None, None),
        ("7", None, "b"),
        (None, None, None),
        ("u2", None, None),
    }
    assert set(collect_tuples(visits)) == expected
    assert sorted(
        collect_tuples(spark.read.text(str(tmp_path / "rejected")))
    ) == sorted(zip(malformed))


def test_mart_sources_reject_schema_drift(sources):
    with pytest.raises(schemas.SchemaMismatch, match="shop_visits"):
        replace(sources, shop_visits=sources.shop_visits.drop("category"))
