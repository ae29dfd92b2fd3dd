"""Test URL rules against SQL and host reputation against a dense linear solver. All URLs are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull, when

from tests.llm.support import assert_matches_corpus_sql, with_conflicting_columns
from tests.support import make_df, collect_tuples
from visitmart.llm import lanes, url_filter
from visitmart.llm.corpus import TABLE_SCHEMAS, read_corpus
from visitmart.llm.url_filter import ALLOW, BLOCK, Rule
from visitmart.llm.url_filter_sql import RULE_VERDICTS


def assert_rule_verdicts(verdicts, pages):
    rule_verdicts = verdicts.withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    )
    assert_matches_corpus_sql(rule_verdicts, RULE_VERDICTS, pages=pages)


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_sample_verdicts_match_sql_without_python_udfs(spark, small_dir, plans_run):
    verdicts = url_filter.url_verdicts(spark, small_dir)
    assert_rule_verdicts(verdicts, read_corpus(spark, small_dir, "pages"))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans_run()
    )
    unmatched = set(
        collect_tuples(verdicts.where("rule IS NULL").select("host", "verdict"))
    )
    assert len(unmatched) == len(dict(unmatched)) and {
        verdict for _, verdict in unmatched
    } == {ALLOW, BLOCK}


def test_edge_case_url_verdicts_match_sql(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://NET/",
        "http://a.net",
        "http://a.net?/",
        "http://internet/",
    ]
    urls += [
        "http://A.Example.NET/en/?q#f",
        "http://badexample.net/en/",
        "http://example.net/EN/",
        "x://É.org/fr/\n",
    ]
    urls += [
        "http://example.com:80/de/",
        "go?to=http://example.com/de/x://y",
        "http://a.org/fr/" + "x" * 500_000,
    ]
    pages = make_df(
        spark, TABLE_SCHEMAS["pages"], [(i, url, None) for i, url in enumerate(urls)]
    )
    assert_rule_verdicts(
        url_filter.classify_urls(with_conflicting_columns(pages)), pages
    )


def test_extracts_links_only_from_anchor_tags(spark):
    html = """<A class=x HREF='HTTP://One.example/a'>1</a><a href=//two.example>2</a><a href="/relative">
        <a href="https://own.example/">self</a><a href="mailto:a@mail.example"><img src="http://image.example/">
        <!-- <a href="http://comment.example/"> --><script>'<a href="http://script.example/">'</script>
        <a data-href="http://data.example/"><a href="http://one.example?again">"""
    pages = make_df(
        spark,
        TABLE_SCHEMAS["pages"],
        [(1, "http://own.example/", "<p>text" * 200_000 + html), (2, None, html)],
    )
    assert sorted(collect_tuples(url_filter.host_links(pages))) == [
        ("own.example", f"{n}.example") for n in ("one", "two")
    ]


@pytest.mark.parametrize(
    "rows_per_lane", [lanes.ROWS_PER_LANE, 5], ids=["no hubs", "hubs"]
)
def test_trust_and_distrust_converge_to_exact_solution(
    spark, rng, monkeypatch, rows_per_lane
):
    monkeypatch.setattr(lanes, "ROWS_PER_LANE", rows_per_lane)
    links = {
        (a, b)
        for a, b in (
            (rng.randrange(40), rng.choice([0, rng.randrange(40)])) for _ in range(130)
        )
        if a != b
    }
    seeds = np.zeros((2, 40))
    seeds[0, :3], seeds[1, 2:6] = 1, 0.5
    adjacency = np.zeros((40, 40))
    adjacency[*zip(*links)] = 1
    expected = [
        np.linalg.solve(
            np.eye(40)
            - 0.7 * (matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)).T,
            seed_scores,
        )
        for matrix, seed_scores in zip((adjacency, adjacency.T), seeds)
    ]
    seeds_df = make_df(
        spark, "host long, trust double, distrust double", zip(range(40), *seeds)
    )
    actual = np.zeros((2, 40))
    for host, *scores in collect_tuples(
        url_filter.host_reputation(
            make_df(spark, "source long, target long", links), seeds_df, 0.7
        )
    ):
        actual[:, host] = scores
    assert np.abs(actual - expected).sum() <= 1e-3 * seeds.sum()


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_outweighs_distrust(spark):
    links = {
        "trusted.test": ["news.test"],
        "news.test": ["bad.test"],
        "feeder.test": ["bad.test", "best-casino.test"],
        "feeder-of-feeder.test": ["feeder.test"],
        "bad.test": ["victim.test"],
        "best-casino.test": [],
        "casinos-history.test": [],
        "victim.test": [],
    }
    rows = [
        (None, f"http://{host}/", make_links_html(*targets))
        for host, targets in links.items()
    ]
    rules = [
        Rule(ALLOW, "trusted.test"),
        Rule(BLOCK, "bad.test"),
        Rule(ALLOW, "bad.test"),
    ]
    verdicts = url_filter.classify_urls(
        make_df(spark, TABLE_SCHEMAS["pages"], rows * 2 + [(1, None, None)]), rules
    )
    blocked = sorted(
        host
        for host, verdict in collect_tuples(verdicts.select("host", "verdict"))
        if verdict == BLOCK
    )
    assert blocked == sorted(
        ["bad.test", "best-casino.test", "feeder-of-feeder.test", "feeder.test"] * 2
    )
    assert verdicts.count() == 2 * len(rows) + 1


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert (
        collect_tuples(
            url_filter.classify_urls(
                make_df(spark, TABLE_SCHEMAS["pages"], []), rules=[], blocked_words=[]
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="verdict"):
        Rule("perhaps", "example.org")
