import logging
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql.functions import lit

from casemill.errors import ColumnError, SourceMissingError, TableExistsError
from casemill.sources.keyed_table import KeyedTable, read_current_rows
from casemill.sources.scratch import materialize, shared_folder
from casemill.sources.warehouse import Warehouse
from tests.support import make_df, rows

NOTES_SCHEMA = "id bigint, note string"


def list_parquet_files(warehouse) -> set[Path]:
    return set(Path(urlparse(warehouse.folder.path).path).rglob("*.parquet"))


def test_write_modes(spark, warehouse):
    assert (
        warehouse.write(
            "notes", make_df(spark, NOTES_SCHEMA, [(1, None), (2, "")]), "fail"
        )
        == 2
    )
    warehouse.write(
        "notes", make_df(spark, NOTES_SCHEMA, [(3, "c")]).select("note", "id"), "append"
    )
    with pytest.raises(TableExistsError, match="support.notes"):
        warehouse.write("notes", make_df(spark, NOTES_SCHEMA, [(4, "d")]), "fail")
    snapshot_df = warehouse.read("notes")
    warehouse.write("notes", snapshot_df.filter("id = 3"))
    assert rows(warehouse.read("notes")) == [(3, "c")]
    assert rows(snapshot_df) == [(1, None), (2, ""), (3, "c")]


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, warehouse, mode):
    warehouse.write("numbers", spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.write("numbers", failing_df, mode, tag="load-1")
    assert warehouse.read("numbers").count() == 3
    assert warehouse.write("numbers", spark.range(5), mode, tag="load-1") == 5


def test_tagged_write_is_idempotent_across_warehouse_instances(
    spark, warehouse, tmp_path
):
    warehouse.write("numbers", spark.range(3), "append", tag="batch.1")
    reopened = Warehouse(spark, str(tmp_path / "warehouse"))
    reopened.write("numbers", spark.range(3), "append", tag="batch.1")
    reopened.write("numbers", spark.range(2), "append", tag="batch.11")
    assert reopened.read("numbers").count() == 5


def test_write_rejects_schema_mismatch_and_invalid_arguments(spark, warehouse):
    notes_df = warehouse.store("notes", make_df(spark, NOTES_SCHEMA, []))
    with pytest.raises(ColumnError, match="id"):
        warehouse.write("notes", notes_df.withColumn("id", lit("x")), "append")
    for invalid_args in (
        ("../notes", notes_df),
        ("notes", notes_df, "upsert"),
        ("notes", notes_df, "append", "a/b"),
    ):
        with pytest.raises(ValueError):
            warehouse.write(*invalid_args)


def test_searched_by_columns_get_bloom_filters(spark, warehouse):
    notes_df = spark.range(5000, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS note"
    )
    warehouse.write("notes", notes_df, searched_by=["note"])
    [path] = list_parquet_files(warehouse)
    bloom_filter_query = f"SELECT path_in_schema FROM parquet_metadata('{path}') WHERE bloom_filter_offset IS NOT NULL"
    assert duckdb.sql(bloom_filter_query).fetchall() == [("note",)]


def test_sql_reads_last_exposed_snapshot(spark, warehouse):
    def read_exposed_rows() -> list[tuple]:
        assert rows(spark.table("numbers")) == rows(spark.table("support.numbers"))
        return rows(spark.table("numbers"))

    warehouse.write("numbers", spark.range(1))
    warehouse.expose("numbers")
    warehouse.write("numbers", spark.range(2))
    assert read_exposed_rows() == [(0,)]
    warehouse.catalog.clear()
    warehouse.restore_catalog()
    assert read_exposed_rows() == [(0,)]
    warehouse.expose("numbers")
    assert read_exposed_rows() == [(0,), (1,)]
    warehouse.write("numbers", make_df(spark, NOTES_SCHEMA, [(5, "wider")]))
    warehouse.expose("numbers")
    assert read_exposed_rows() == [(5, "wider")]
    warehouse.write("numbers", make_df(spark, NOTES_SCHEMA, []), "append")
    with pytest.raises(ValueError, match="appended"):
        warehouse.expose("numbers")


def test_reset_clears_only_its_namespace_and_keeps_data_files(
    spark, warehouse, tmp_path
):
    other_warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "other")
    for target in (warehouse, other_warehouse):
        target.write("numbers", spark.range(3), tag="first")
    warehouse.expose("numbers")
    warehouse.catalog.put_view("doubled", "SELECT 2 * id AS id FROM support.numbers")
    files_before_reset = list_parquet_files(warehouse)

    warehouse.reset()
    assert warehouse.tables() == warehouse.catalog.names() == []
    assert list_parquet_files(warehouse) == files_before_reset
    assert other_warehouse.tables() == ["numbers"]
    with pytest.raises(SourceMissingError):
        warehouse.read("numbers")
    warehouse.write("numbers", spark.range(1), "append", tag="first")
    assert warehouse.read("numbers").count() == 1


def test_root_path_can_contain_spaces(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "case files"), "spaced")
    warehouse.write("numbers", spark.range(2))
    warehouse.expose("numbers")
    assert warehouse.catalog.read("numbers").count() == 2


def test_keyed_table_upserts_deletes_and_compacts(spark, warehouse):
    table = KeyedTable(warehouse, "notes", ["id"], fold_after=2)
    changes = [
        [(1, "a", False), (2, "b", False), (None, "n", False)],
        [(1, "A", False), (2, None, True), (9, None, True)],
        [(None, "N", False)],
        [(2, "back", False)],
    ]
    for tag in (0, 1, 2, 3, 0):
        table.upsert(
            make_df(spark, f"{NOTES_SCHEMA}, gone boolean", changes[tag]),
            str(tag),
            remove="gone",
        )
    assert rows(table.read()) == [(None, "N"), (1, "A"), (2, "back")]
    assert len(warehouse.current_writes("notes")) == 2


def test_compaction_skips_older_writes_and_preserves_deletes(
    spark, warehouse, tmp_path
):
    table = KeyedTable(warehouse.as_sole_writer(), "notes", ["id"], fold_after=2)
    for batch in range(9):
        changes = [(batch, "new", False), (batch - 3, None, True)]
        table.upsert(
            make_df(spark, f"{NOTES_SCHEMA}, gone boolean", changes),
            str(batch),
            remove="gone",
        )
        if batch in (6, 8):
            reopened = Warehouse(spark, str(tmp_path / "warehouse"))
            assert [write.level for write in reopened.current_writes("notes")] == {
                6: [0, 1, 1],
                8: [2],
            }[batch]
            assert rows(read_current_rows(reopened, "notes")) == [
                (key, "new") for key in range(batch - 2, batch + 1)
            ]


def test_compacted_appends_preserve_rows_and_tags(spark, warehouse):
    for batch in (0, 1, 2, 3, 1):
        warehouse.write("numbers", spark.range(batch, batch + 1), "append", str(batch))
        warehouse.fold("numbers", after=2)
    assert rows(warehouse.read("numbers")) == [(0,), (1,), (2,), (3,)]
    assert len(warehouse.current_writes("numbers")) == 2


def test_write_logs_shape_and_sample_rows_when_debug_enabled(spark, warehouse, caplog):
    with caplog.at_level(logging.DEBUG, "casemill"):
        warehouse.write("numbers", spark.range(5, numPartitions=1))
    shape_message, sample_message = caplog.messages
    assert shape_message.endswith("support.numbers (replace): 5 rows, 1 columns")
    assert sample_message == "First rows: [Row(id=0), Row(id=1), Row(id=2)]"


def test_materialize_writes_to_shared_folder(spark):
    shared_path = urlparse(shared_folder(spark)).path
    assert all(
        urlparse(path).path.startswith(shared_path)
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
