"""Path utilities for any file system that Spark is configured for: local, HDFS or an object store."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from casemill.errors import SourceMissingError


class Folder:
    """A Hadoop FileSystem wrapper for the file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._as_path(path)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether this folder exists or, if ``name`` is given, whether that path exists within it."""
        return self._files.exists(self._as_path(f"{self.path}/{name}"))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = self._files.globStatus(self._as_path(f"{self.path}/{pattern}"))
        if not statuses:
            return []
        # Join the paths in the JVM to fetch them in one Py4J call instead of several per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.path}/")[1:])

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent folders, unless the file already exists."""
        self._files.createNewFile(self._as_path(f"{self.path}/{name}"))

    def move(self, name: str, new_name: str) -> None:
        """Move a file or folder to another path within this folder."""
        target = self._as_path(f"{self.path}/{new_name}")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._as_path(f"{self.path}/{name}"), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    def create_for_session(self) -> None:
        """Create this folder, which must not exist yet, and mark it for deletion when Spark shuts down."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._as_path(self.path))
        self._files.deleteOnExit(self._as_path(self.path))

    @contextmanager
    def create_for_block(self) -> Iterator[None]:
        """Create this folder, which must not exist yet, and delete it when the ``with`` block exits."""
        self.create_for_session()
        try:
            yield
        finally:
            self._files.delete(self._as_path(self.path), True)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, or raise ``SourceMissingError`` if it does not exist."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise SourceMissingError(f"The source {path} does not exist")
    return folder.path


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a full path to a PyArrow file system and path, since Python tasks cannot use Spark's file systems."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's path, ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return require_path(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(spark, data_dir, name))
