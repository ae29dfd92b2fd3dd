"""Tests for the operators' command-line entry points."""

import pytest

from tests.llm.support import documents, prose
from tests.support import make_df, settings, collect_tuples
from visitmart.jobs.command_line import run_command
from visitmart.llm.__main__ import JOBS
from visitmart.llm.corpus import TABLE_SCHEMAS


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, table, input_df, *flags):
        input_df.write.parquet(str(tmp_path / "in"))
        argv = [
            job,
            f"--{table}",
            str(tmp_path / "in"),
            "--output-dir",
            str(tmp_path / "out"),
            *flags,
        ]
        with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            run_command("corpus", "", JOBS, argv)
        return spark.read.parquet(str(tmp_path / "out"))

    return run_job


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.name)
def test_help_lists_every_parameter(job, capsys):
    with pytest.raises(SystemExit):
        run_command("corpus", "", JOBS, [job.name, "--help"])
    help_text = capsys.readouterr().out
    assert all(parameter.flag in help_text for parameter in job.parameters)


def test_filter_urls_accepts_json_rules(spark, run):
    pages = make_df(
        spark,
        TABLE_SCHEMAS["pages"],
        [(1, "http://a.test/x/", None), (2, "http://b.test/x/", None)],
    )
    verdicts_df = run(
        "filter-urls", "pages", pages, "--rules", '[["block", "a.test", "/x"]]'
    )
    assert sorted(collect_tuples(verdicts_df.select("page_id", "verdict"))) == [
        (1, "block"),
        (2, "allow"),
    ]


def test_mix_accepts_json_targets(spark, rng, run):
    docs = documents(
        spark,
        [(n, prose(rng, 5), lang, "web") for n, lang in enumerate(["en", "de"] * 9)],
    )
    sample_df = run(
        "mix", "documents", docs, "--targets", '{"lang": {"weights": {"en": 0}}}'
    )
    assert collect_tuples(sample_df.select("lang")) == [("de",)] * 9
