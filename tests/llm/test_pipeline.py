"""End-to-end tests that each pipeline stage applies its filter and clean documents pass through."""

import pytest

import corpus_pipeline
from tests.llm.support import documents, edited, prose, with_conflicting_columns
from tests.support import make_df, collect_tuples
from visitmart.llm.corpus import TABLE_SCHEMAS
from visitmart.workspace import materialize


@pytest.fixture
def question(spark, rng, tmp_path):
    text = prose(rng, 30)
    make_df(spark, TABLE_SCHEMAS["benchmark"], [(1, text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return text


def test_each_stage_drops_only_expected_rows(spark, rng, tmp_path, question):
    clean = [
        (
            n,
            prose(rng, 300),
            rng.choice(["en", "de", None]),
            rng.choice(["a", "b", None]),
        )
        for n in range(200)
    ]
    long_text = prose(rng, 50_000)
    clean += [(200, long_text), (None, prose(rng, 300))]
    expected_drops = {
        "quality_rules": [
            (300, None),
            (301, ""),
            (302, "buy now " * 90),
            (303, " $$$ ".join(prose(rng, 90).split())),
        ],
        "simhash_near_dedup": [
            clean[0],
            (400, clean[1][1]),
            (401, edited(rng, long_text, 77)),
        ],
        "benchmark_decontamination": [
            (500, f"{prose(rng, 100)} {question} {prose(rng, 100)}")
        ],
    }
    docs = with_conflicting_columns(
        documents(spark, clean + sum(expected_drops.values(), []))
    )
    input_columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs[name] = sorted((row[:2] for row in collect_tuples(docs)), key=str)
        assert docs.columns == input_columns + ["shard", "slot"] * (name == "sharding")
        if expected_drops.pop(name, None):
            assert outputs[name] == sorted(
                (row[:2] for row in clean + sum(expected_drops.values(), [])), key=str
            )
    assert set(outputs["source_mixing"]) < set(outputs["benchmark_decontamination"])
    assert outputs["sharding"] == outputs["source_mixing"] != []


def test_empty_corpus_passes_through_all_stages(spark, tmp_path, question):
    docs = documents(spark, [])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard", "slot"] and result.isEmpty()
