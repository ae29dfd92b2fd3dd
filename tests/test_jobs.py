"""End-to-end tests of the command-line entry points."""

import json

import pytest

from tests.support import assert_matches_sql, event, settings
from visitmart import schemas
from visitmart.__main__ import JOBS, main
from visitmart.learning.demographics import open_score_log
from visitmart.operators import wide
from visitmart.plans import ingest_sql, mart, mart_sql, metrics_sql
from visitmart.quality import messages_sql
from visitmart.sources.batch_log import message_folder
from visitmart.sources.relational import embedded_database, new_table_name
from visitmart.sources.tables import read_table
from visitmart.streaming import (
    hourly,
    hourly_sql,
    landing,
    landing_sql,
    users,
    users_sql,
)


@pytest.fixture
def run(spark):
    def run_job(job, **parameters):
        flags = [
            arg
            for name, value in parameters.items()
            for arg in (f"--{name.replace('_', '-')}", str(value))
        ]
        with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            main([job, *flags])

    return run_job


@pytest.fixture
def mart_inputs(odd_dir):
    return {name: f"{odd_dir}/{name}.parquet" for name in schemas.MART_SOURCES}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.name)
def test_help_lists_every_parameter(job, capsys):
    with pytest.raises(SystemExit):
        main([job.name, "--help"])
    help_text = capsys.readouterr().out
    assert all(parameter.flag in help_text for parameter in job.parameters)


def test_error_identifies_missing_or_invalid_parameter(run, capsys):
    with pytest.raises(SystemExit):
        run("event-split", topic_name="shop", offset="earliest")
    assert "spark.filter.output_dir_prefix" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        run("user-item-matrix", input_dir="in", output_dir="out", update="perhaps")
    assert "perhaps" in capsys.readouterr().err


def test_client_mart_reads_json_lines_and_jdbc_sources(
    spark, run, mart_inputs, odd_dir, tmp_path
):
    database = embedded_database(spark)
    domains = new_table_name("domains")
    target = new_table_name("clients")
    database.write(read_table(spark, odd_dir, "domain_categories"), domains)
    read_table(spark, odd_dir, "weblogs").write.json(str(tmp_path / "weblogs"))
    mart_inputs["weblogs"] = json.dumps(
        {"kind": "files", "format": "json", "resource": str(tmp_path / "weblogs")}
    )
    mart_inputs["domain_categories"] = json.dumps(
        {"kind": "jdbc", "url": database.url, "table": domains}
    )
    run(
        "client-mart",
        **mart_inputs,
        jdbc_url=database.url,
        jdbc_driver=database.driver,
        table=target,
    )
    cells = wide.unpivot_cells(
        database.read_wide(spark, target, "uid"), mart.CLIENT_COLUMNS, keep_empty=True
    )
    assert_matches_sql(
        cells.drop("zero_cells").withColumnRenamed("n", "visit_count"),
        odd_dir,
        mart_sql.CLIENT_MART,
    )


def test_streams_process_backlog_and_stop(spark, run, odd_dir, tmp_path):
    stream_args = {
        "source": f"{odd_dir}/stream_messages.parquet",
        "interval": "catch-up",
    }
    run(
        "hourly-metrics",
        **stream_args,
        checkpoint=tmp_path / "a",
        sink=tmp_path / "messages",
    )
    published = message_folder(str(tmp_path / "messages")).read(spark)
    assert_matches_sql(
        hourly.get_latest_messages(published), odd_dir, metrics_sql.TOPIC_HOURLY_METRICS
    )
    run(
        "live-table",
        **stream_args,
        checkpoint=tmp_path / "b",
        table="item-counts",
        output_dir=tmp_path / "counts",
    )
    counts = users.item_count_table(spark, str(tmp_path / "counts")).read()
    assert_matches_sql(counts, odd_dir, users_sql.LIVE_ITEM_COUNTS)


@pytest.mark.parametrize(
    ("table", "statement"),
    [
        ("item-counts", users_sql.LIVE_ITEM_COUNTS),
        ("sessions", users_sql.LIVE_SESSIONS),
    ],
    ids=["item counts", "sessions"],
)
def test_live_table_export_has_one_row_per_key(
    spark, run, odd_dir, tmp_path, table, statement
):
    messages = read_table(spark, odd_dir, "stream_messages")
    topic = str(tmp_path / "topic")
    path = tmp_path / "live"
    for parity in (0, 1):
        messages.filter(f"msg_offset % 2 = {parity}").write.parquet(topic, "append")
        run(
            "live-table",
            source=topic,
            interval="catch-up",
            checkpoint=tmp_path / "a",
            table=table,
            output_dir=path,
        )
    run("export-table", table=table, table_dir=path, output_dir=tmp_path / "export")
    assert_matches_sql(spark.read.parquet(str(tmp_path / "export")), odd_dir, statement)


def test_reports_run_on_landed_tables(spark, run, mart_inputs, odd_dir, tmp_path):
    run("land", client_profiles=mart_inputs["client_profiles"], data_dir=tmp_path)
    run(
        "report",
        query="client_age_bands",
        data_dir=tmp_path,
        output_dir=tmp_path / "bands",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "bands")), odd_dir, mart_sql.CLIENT_AGE_BANDS
    )


def test_queries_are_listed_with_descriptions(run, capsys):
    run("queries")
    assert (
        "shop_sessions: Cut each user's shop events into sessions"
        in capsys.readouterr().out
    )
    with pytest.raises(SystemExit):
        run("report", query="horoscope", data_dir="tables")


def test_hourly_backfill_publishes_only_once(
    spark, run, mart_inputs, odd_dir, tmp_path
):
    run("hourly-backfill", shop_visits=mart_inputs["shop_visits"], sink=tmp_path)
    published = message_folder(str(tmp_path)).read(spark)
    assert_matches_sql(
        hourly.get_latest_messages(published),
        odd_dir,
        metrics_sql.HOURLY_METRICS_BACKFILL,
    )
    with pytest.raises(FileExistsError):
        run("hourly-backfill", shop_visits=mart_inputs["shop_visits"], sink=tmp_path)


def test_invalid_lines_and_messages_are_quarantined(spark, run, odd_dir, tmp_path):
    run(
        "weblog-ingest",
        weblog_lines=f"{odd_dir}/weblog_lines.parquet",
        output_dir=tmp_path / "lines",
    )
    lines = spark.read.parquet(str(tmp_path / "lines")).drop("line", "outcome")
    assert_matches_sql(lines, odd_dir, ingest_sql.WEBLOG_INGEST)
    run(
        "validate-topic",
        topic_name="batch_messages",
        archive_dir=odd_dir,
        output_dir=tmp_path / "messages",
    )
    quarantined = spark.read.parquet(str(tmp_path / "messages/outcome=quarantine"))
    errors = quarantined.select("msg_partition", "msg_offset", "event_no", "reason")
    assert_matches_sql(errors, odd_dir, messages_sql.MESSAGE_QUARANTINE)


def test_streams_with_side_input_or_output(spark, run, mart_inputs, odd_dir, tmp_path):
    args = {"source": f"{odd_dir}/stream_messages.parquet", "interval": "catch-up"}
    hourly_dir = str(tmp_path / "hours")
    segment_dir = str(tmp_path / "segments")
    run(
        "on-time-metrics",
        **args,
        checkpoint=tmp_path / "a",
        output_dir=hourly_dir,
        diverted_dir=tmp_path / "diverted",
    )
    assert_matches_sql(
        hourly.hourly_table(spark, hourly_dir).read(),
        odd_dir,
        hourly_sql.HOURLY_ON_TIME,
    )
    profiles_path = mart_inputs["client_profiles"]
    run(
        "segment-revenue",
        **args,
        checkpoint=tmp_path / "b",
        output_dir=segment_dir,
        client_profiles=profiles_path,
    )
    assert_matches_sql(
        hourly.segment_table(spark, segment_dir).read(),
        odd_dir,
        hourly_sql.SEGMENT_REVENUE,
    )


def test_weblog_streams(spark, run, mart_inputs, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "weblog_lines")
    counts = tmp_path / "counts"
    scores = tmp_path / "scores"
    lines.select("line").write.text(str(tmp_path / "text"))
    lines.write.parquet(str(tmp_path / "numbered"))
    common_args = {
        "domain_categories": mart_inputs["domain_categories"],
        "interval": "catch-up",
    }
    run(
        "web-counts",
        **common_args,
        inbox_dir=tmp_path / "text",
        checkpoint=tmp_path / "a",
        output_dir=counts,
    )
    assert_matches_sql(
        landing.web_count_table(spark, str(counts)).read(),
        odd_dir,
        landing_sql.LINE_CATEGORY_COUNTS,
    )

    del mart_inputs["shop_visits"]
    common_args["model_dir"] = tmp_path / "model"
    run("train-gender", **mart_inputs, model_dir=common_args["model_dir"])
    run(
        "gender-scores",
        **common_args,
        inbox_dir=tmp_path / "numbered",
        checkpoint=tmp_path / "b",
        output_dir=scores,
    )
    assert (
        open_score_log(str(scores))
        .read(spark)
        .filter("p_female BETWEEN 0 AND 1")
        .count()
        > 100
    )
