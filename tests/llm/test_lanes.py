"""Tests that key salting with ``Lanes`` splits a hot key without changing the join result."""

from collections import Counter

from tests.support import collect_tuples
from visitmart.llm import lanes
from visitmart.llm.lanes import Lanes


def test_salted_join_preserves_rows_and_limits_skew(spark, monkeypatch, either_join):
    monkeypatch.setattr(lanes, "ROWS_PER_LANE", 100)
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = skewed_df.select("key").distinct()
    salting = Lanes.count(skewed_df, "key")
    replicated_df = salting.repeat(lookup_df)
    joined_rows = collect_tuples(
        salting.deal(skewed_df, by="id").join(replicated_df, ["key", "lane"])
    )
    assert sorted(row_id for _, _, row_id in joined_rows) == list(range(3000))
    assert max(Counter((key, salt) for key, salt, _ in joined_rows).values()) < 150
    assert replicated_df.count() == lookup_df.count() + 9
