"""Tests for calls to Spark's JDBC data source. No database is started, and the credentials are fake."""

from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from casemill import cli
from casemill.sources.database import Database
from tests.support import make_df

URL = "jdbc:postgresql://db.example/cases"


def test_partition_predicates_cover_every_row_exactly_once(spark):
    mock_spark = Mock()
    Database(URL, connections=3).read(mock_spark, "clients", "key")
    keys_df = make_df(
        spark, "key bigint", [(key,) for key in (None, -7, -1, 0, 1, 2, 3)]
    )
    predicates = mock_spark.read.jdbc.call_args.kwargs["predicates"]
    assert [keys_df.filter(predicate).count() for predicate in predicates] == [3, 3, 1]


def test_repr_omits_password():
    assert "made-up" not in repr(Database(URL, "loader", "made-up"))


@pytest.mark.parametrize(
    ("mode", "save_mode"), [([], "errorifexists"), (["--mode", "replace"], "overwrite")]
)
def test_cli_exports_tables_in_batches(
    spark, warehouse, tmp_path, monkeypatch, mode, save_mode
):
    warehouse.write("staged_cases", spark.range(2))
    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_write := Mock())
    monkeypatch.setattr(DataFrameReader, "jdbc", mock_read := Mock())
    monkeypatch.setenv(cli.PASSWORD_ENV_VAR, "made-up")
    command = [
        "export",
        "staged_cases",
        "--target",
        str(tmp_path / "warehouse"),
        "--url",
        URL,
        "--user",
        "loader",
    ]
    assert cli.main([*command, *mode]) == 0
    *write_args, properties = mock_write.call_args.args
    assert write_args == [URL, "support.staged_cases", save_mode]
    assert (
        properties.items()
        >= {"user": "loader", "password": "made-up", "batchsize": "1000"}.items()
    )
    assert (
        mock_read.call_args.kwargs["properties"]["sessionInitStatement"]
        == "CREATE SCHEMA IF NOT EXISTS support"
    )
    mock_read.return_value.collect.assert_called_once()


@pytest.mark.parametrize("job", ["full_run", "incremental_run"])
def test_jobs_can_read_clients_over_jdbc(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(DataFrameReader, "jdbc", mock_read := Mock())
    monkeypatch.setattr(cli, job, mock_job := Mock())
    mock_job.return_value.has_finished.return_value = False
    path = f"{awkward_dir}/case_rows.parquet"
    commands = {
        "full_run": ["run", "--source", path],
        "incremental_run": [
            "update",
            "--cases",
            path,
            "--customers",
            path,
            "--complaints",
            path,
        ],
    }
    assert (
        cli.main(
            [
                *commands[job],
                "--target",
                str(tmp_path),
                "--clients",
                "crm.clients",
                "--clients-url",
                URL,
            ]
        )
        == 0
    )
    assert mock_read.call_args.args == (URL, "crm.clients")
    assert any(arg is mock_read.return_value for arg in mock_job.call_args.args)
