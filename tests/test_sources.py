"""Tests for stores, topics, databases and working directories. All addresses and credentials are fake."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.datasource import DataSource, DataSourceReader
from pyspark.sql.types import StructType

from tests.support import (
    SimulatedCrash,
    collect_multiset,
    read_data_files,
    make_df,
    fetch_sql_rows,
    collect_tuples,
)
from visitmart import schemas, workspace
from visitmart.quality.tables import event_preview, schema_report, source_schema_check
from visitmart.sources import files, relational
from visitmart.sources.keyed_table import KeyedTable
from visitmart.sources.serving_table import ServingTable

DRIFTED_SCHEMA = "age string, uid string, `nick.name` string"


def register_fake_connector(spark, format_name, ddl, make_row):
    """Stub a connector package with a data source that returns one row built from its reader options."""

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.options = dict(options)

        def read(self, partition):
            yield make_row(self.options)

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return ddl

        def reader(self, schema):
            return Reader(self.options)

    spark.dataSource.register(Connector)


def test_schema_check_reports_every_mismatch(spark):
    with pytest.raises(schemas.SchemaMismatch, match="gender: missing") as exc_info:
        schemas.check_schema(
            make_df(spark, DRIFTED_SCHEMA, []), schemas.CLIENT_PROFILE, "clients"
        )
    assert "age: wrong_type" in str(exc_info.value)


def test_schema_check_ignores_order_and_nullability(spark):
    reordered = make_df(
        spark,
        "visits array<struct<url: string, timestamp: long>>, uid string not null",
        [],
    )
    assert schemas.check_schema(reordered, schemas.WEBLOG, "weblogs") is reordered


def test_schema_report_classifies_drifted_columns(spark):
    report = schema_report(
        make_df(spark, DRIFTED_SCHEMA, [("", "a", None), (None, "b", None)]),
        schemas.CLIENT_PROFILE,
    )
    expected = [
        ("age", "wrong_type", 2, 1),
        ("gender", "missing", 2, None),
        ("nick.name", "undeclared", 2, 2),
    ]
    assert sorted(collect_tuples(report)) == [*expected, ("uid", "ok", 2, 0)]


def test_source_schema_check_counts_rows_and_nulls(spark, data_dir):
    report = collect_tuples(source_schema_check(spark, data_dir))
    assert len(report) == 14
    for table, column, status, *counts in report:
        assert status == ("undeclared" if column == "doc_id" else "ok")
        assert [tuple(counts)] == fetch_sql_rows(
            data_dir, f"SELECT count(*), count(*) - count({column}) FROM {table}"
        )


def test_event_preview_returns_up_to_five_complete_rows(spark, data_dir):
    all_rows = set(fetch_sql_rows(data_dir, "SELECT * FROM shop_visits"))
    preview_rows = collect_tuples(event_preview(spark, data_dir))
    assert (
        len(preview_rows)
        == len(all_rows.intersection(preview_rows))
        == min(5, len(all_rows))
    )


def test_jdbc_table_is_overwritten_only_on_request(spark):
    database = relational.embedded_database(spark)
    table = relational.new_table_name("clients")
    clients = make_df(
        spark,
        schemas.CLIENT_PROFILE,
        [("a ", None, None), ("A", "", -1), ("ü", "F", 30), ("a", "M", 120)],
    )
    database.write(clients.limit(1), table)
    with pytest.raises(AnalysisException, match="already exists"):
        database.write(clients, table)
    database.write(clients, table, replace=True)
    partitioned = database.read_ranges(spark, table, "age", 18, 55, 4)
    assert partitioned.rdd.getNumPartitions() == 4
    assert collect_multiset(partitioned) == collect_multiset(clients)


def test_read_wide_balances_partitions_regardless_of_key_format(spark, monkeypatch):
    monkeypatch.setattr(relational, "INSERT_BATCH_ROWS", 10)
    database = relational.embedded_database(spark)
    table = relational.new_table_name("clients")
    database.write_wide(
        make_df(spark, "uid string, n long", [(f"o'client {n}", n) for n in range(80)]),
        table,
        "uid",
    )
    partition_sizes = (
        database.read_wide(spark, table, "uid").groupBy(spark_partition_id()).count()
    )
    assert [count for _, count in collect_tuples(partition_sizes)] == [
        10
    ] * database.connections


def test_safe_column_names_are_unique_and_within_length_limit():
    names = ["shop_lamps", "я" * 40, "я" * 41, 'a"b', "ab", "a\nb", "ı", "i"]
    safe_names = relational.to_safe_column_names(names)
    assert safe_names[0] == "shop_lamps" and len(
        {name.upper() for name in safe_names}
    ) == len(names)
    assert all(len(name.encode()) <= relational.MAX_NAME_BYTES for name in safe_names)


@pytest.mark.parametrize("fold_every", [1, 3])
def test_keyed_table_upsert_is_idempotent_per_batch(spark, tmp_path, fold_every):
    ddl = "key string, latest long, total long"
    table = KeyedTable(
        spark, str(tmp_path), ["key"], {"total": F.sum("total")}, fold_every
    )
    table.create(StructType.fromDDL(ddl))
    assert collect_tuples(table.read()) == []
    expected = {}
    for batch_id in range(5):
        rows = [
            (key, batch_id if batch_id % 2 else None, 1)
            for key in (None, f"k{batch_id % 3}")
        ]
        for _ in range(2):
            table.upsert(make_df(spark, ddl, rows), batch_id)
        expected |= {
            key: (key, latest, expected.get(key, (0, 0, 0))[2] + 1)
            for key, latest, _ in rows
        }
        assert collect_multiset(table.read()) == dict.fromkeys(expected.values(), 1)


def test_keyed_table_compacts_in_tiers_and_deletes_only_parts_it_wrote(spark, tmp_path):
    def upsert_batches(batch_ids):
        table = KeyedTable(
            spark,
            str(tmp_path),
            ["key"],
            {"n": F.sum("n")},
            fold_every=2,
            grace_seconds=0,
        )
        table.create(StructType.fromDDL("key string, n long"))
        for batch_id in batch_ids:
            table.upsert(make_df(spark, "key string, n long", [("k", 1)]), batch_id)
        parts = files.children(spark, table.parts_folder)
        batch_ranges = [
            tuple(map(int, name.partition("=")[2].split("-"))) for name in parts
        ]
        return batch_ranges, collect_tuples(table.read())

    assert upsert_batches(range(7)) == ([(0, 3), (4, 5), (6, 6)], [("k", 7)])
    assert upsert_batches([7, 8, 9]) == (
        [(0, 3), (0, 7), (4, 5), (6, 6), (8, 9)],
        [("k", 10)],
    )


def test_serving_table_is_readable_as_parquet_after_every_batch_and_restart(
    spark, tmp_path
):
    ddl, expected = "key string, n long", {}
    for batch_ids in ([0, 1], [1, 2]):
        table = ServingTable(spark, str(tmp_path), ["key"])
        table.create(StructType.fromDDL(ddl))
        for batch_id in batch_ids:
            rows = [("always", batch_id), (f"only {batch_id}", 0)]
            table.upsert(make_df(spark, ddl, rows), batch_id)
            expected.update(rows)
            assert sorted(collect_tuples(spark.read.parquet(table.path))) == sorted(
                expected.items()
            )
    assert len(list(tmp_path.glob(f"{files.REPLACED_DIR}/*/*.parquet"))) == 1


def test_snapshot_remains_readable_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], fold_every=1)
    table.create(StructType.fromDDL("key string, n long"))
    table.upsert(make_df(spark, "key string, n long", [("k", 1)]), 0)
    snapshot = table.read()
    table.upsert(make_df(spark, "key string, n long", [("k", 2)]), 1)
    assert collect_tuples(snapshot) == [("k", 1)] and collect_tuples(table.read()) == [
        ("k", 2)
    ]


def test_overwrite_keeps_old_output_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    target = str(tmp_path / "note")
    files.write_text(spark, target, "old")
    with pytest.raises(SimulatedCrash), files.publishing(spark, target, replace=True):
        raise SimulatedCrash
    assert files.read_text(spark, target) == "old"
    with files.publishing(spark, target, replace=True) as staging_path:
        files.write_text(spark, staging_path, "new")
    assert files.read_text(spark, target) == "new"
    assert [
        path.read_text() for path in (tmp_path / files.REPLACED_DIR).glob("*/note")
    ] == ["old"]


def test_cleanup_deletes_only_data_materialized_in_its_scope(spark):
    existing = workspace.materialize(spark.range(2))
    with workspace.cleaned_up(spark):
        temp_files = workspace.materialize(spark.range(3)).inputFiles()
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
    assert existing.count() == 2


def test_failed_write_does_not_publish_or_delete_files(spark, tmp_path):
    (tmp_path / "neighbour").write_text("kept")
    with pytest.raises(SimulatedCrash), files.publishing(
        spark, str(tmp_path / "table")
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise SimulatedCrash
    assert read_data_files(tmp_path) == {"neighbour": b"kept"}


def test_scratch_dir_is_created_under_checkpoint_dir_and_deleted_on_exit(spark):
    with workspace.scratch_dir(spark) as path:
        assert path.startswith(
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert Path(path.removeprefix("file:")).is_dir()
    assert not files.exists(spark, path)


@pytest.mark.parametrize(
    "needs_one_machine", [workspace.shared_root, relational.embedded_database]
)
def test_cluster_session_does_not_fall_back_to_local_resources(needs_one_machine):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="(?i)set spark"):
        needs_one_machine(session)
