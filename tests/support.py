"""Helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitmart import schemas

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def ms(iso_timestamp):
    """Convert an ISO-formatted UTC timestamp to epoch milliseconds."""
    return int(
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc).timestamp()
        * 1000
    )


NOON = ms("2020-04-27 12:00")


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def event(
    uid="u1",
    event_type="view",
    item_id="Lamp-1",
    timestamp=NOON,
    category="Lamps",
    item_price=10,
):
    return {
        "uid": uid,
        "event_type": event_type,
        "category": category,
        "item_id": item_id,
        "item_price": item_price,
        "timestamp": timestamp,
    }


def make_shop_rows(events):
    return [(doc_id, *fields.values()) for doc_id, fields in enumerate(events)]


def make_shop_df(spark, events):
    return make_df(spark, schemas.SHOP_DOCUMENT, make_shop_rows(events))


def encode_payload(value):
    return (
        value
        if value is None or isinstance(value, bytes)
        else json.dumps(value).encode()
    )


def make_message_rows(values, partition=0, first_offset=0, arrived_ms=NOON):
    return [
        (partition, first_offset + i, arrived_ms * 1000, encode_payload(value))
        for i, value in enumerate(values)
    ]


def make_message_df(spark, values):
    return make_df(spark, schemas.MESSAGE, make_message_rows(values))


def collect_tuples(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def collect_multiset(df):
    return Counter(collect_tuples(df))


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def fetch_sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def assert_same_rows(actual, expected):
    """Assert that two lists of rows are equal, ignoring row order and allowing a small float tolerance."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(collect_tuples(df), expected)


def read_data_files(directory):
    """Return the contents of all non-hidden files under ``directory``, keyed by relative path."""
    paths = (
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    )
    visible_paths = [
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    ]
    return {str(path): (Path(directory) / path).read_bytes() for path in visible_paths}


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_shuffled_rows(spark, log_dir, action):
    """Run ``action`` and count the shuffle records written, using an event log in ``log_dir`` (must not exist yet)."""
    context, jvm = spark._jsc.sc(), spark._jvm
    log_dir.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", *listener_args, conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    task_metrics = (
        json.loads(line).get("Task Metrics")
        for line in (log_dir / "events").read_bytes().splitlines()
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
        if metrics
    )


class SimulatedCrash(Exception):
    """Raised to simulate an application crash partway through a job."""


@contextmanager
def crash_at(owner, name, call=1):
    """Patch a function to raise :class:`SimulatedCrash` on call number ``call`` and assert that the block raises it."""
    original, calls = getattr(owner, name), []

    def inject_failure(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise SimulatedCrash(name)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, inject_failure)
        yield
