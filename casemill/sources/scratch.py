"""Scratch space on the cluster's shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from casemill.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casemill-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_folder(spark)}/casemill/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. The files are kept until Spark shuts down.

    Unlike a checkpoint, the copy is columnar and has accurate size statistics, so downstream steps benefit from
    column pruning and better join strategy selection.
    """
    folder = _new_scratch_folder(frame.sparkSession)
    folder.create_for_session()
    return _write_and_reload(frame, folder)


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but the copy is deleted when the ``with`` block exits and must not be read afterwards."""
    folder = _new_scratch_folder(frame.sparkSession)
    with folder.create_for_block():
        yield _write_and_reload(frame, folder)


def _new_scratch_folder(spark: SparkSession) -> Folder:
    return Folder(spark, new_shared_path(spark, "scratch"))


def _write_and_reload(frame: DataFrame, folder: Folder) -> DataFrame:
    frame.write.mode("append").parquet(folder.path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)
