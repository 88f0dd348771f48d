"""Named Parquet tables with atomic writes.

Spark's overwrite mode clears a folder before writing, so a job that fails midway loses the old table, and a table
cannot be rebuilt from itself. Instead, each write goes to its own folder,
``<root>/<namespace>/<table>/<serial>-<mode>-<tag>``, and is committed once Spark adds its success marker. A table
consists of its last committed replace and all later appends, where a compaction (``fold``) supersedes the writes
that it merged. Files are never modified or deleted. Each table supports only one writer at a time.
"""

import copy
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import takewhile
from typing import Any, Literal, NamedTuple, Self, get_args

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from casemill.concurrency import run_concurrently
from casemill.errors import ColumnError, SourceMissingError, TableExistsError
from casemill.sources.files import Folder
from casemill.sources.namespace import Namespace
from casemill.sources.scratch import shared_folder

log = logging.getLogger(__name__)

WriteMode = Literal["replace", "append", "fail"]

COMPACTION_THRESHOLD = 50

_SUCCESS_MARKER = "_SUCCESS"
_EXPOSED_MARKER = "_EXPOSED"
_NAME_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)
_TAG_PATTERN = re.compile(r"[\w.-]*", re.ASCII)
_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}


class Write(NamedTuple):
    """A single table write. ``str()`` returns its folder name. A compaction's tag is ``<level>.<first serial>``."""

    serial: int
    mode: str
    tag: str = ""

    def __str__(self) -> str:
        return f"{self.serial:08d}-{self.mode}-{self.tag}"

    @property
    def level(self) -> int:
        """The compaction level: how many times this write's rows have been compacted."""
        return int(self.tag.partition(".")[0]) if self.mode == "fold" else 0


@dataclass
class _CommitHistory:
    """A table's committed writes since its last drop, oldest first. ``current`` holds those not yet superseded."""

    last_serial: int = 0
    dropped_at: int = 0
    all: list[Write] = field(default_factory=list)
    current: list[Write] = field(default_factory=list)
    by_tag: dict[str, Write] = field(default_factory=dict)

    def add(self, write: Write) -> None:
        if write.mode == "drop":
            self.dropped_at, self.all, self.current, self.by_tag = (
                write.serial,
                [],
                [],
                {},
            )
            return
        if write.mode == "fold":
            self.current = [
                commit
                for commit in self.current
                if commit.serial < int(write.tag.partition(".")[2])
            ]
        else:
            self.by_tag[write.tag] = write
        if write.mode == "replace":
            self.current = []
        self.current.append(write)
        self.all.append(write)

    def latest_level(self) -> list[Write]:
        """Return the latest run of consecutive current writes at the same compaction level, newest first."""
        return list(
            takewhile(
                lambda write: write.level == self.current[-1].level,
                reversed(self.current),
            )
        )


class Warehouse:
    """A namespace of tables under a root folder. ``written`` holds the last serial this instance wrote per table."""

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = "support"
    ) -> None:
        self.spark = spark
        self.namespace = _validate_identifier(namespace, _NAME_PATTERN)
        self.folder = Folder(spark, f"{root}/{namespace}")
        self.catalog = Namespace(spark, namespace, self.folder.path)
        self.written: dict[str, int] = {}
        self._schemas: dict[str, tuple[Write, StructType]] = {}
        self._remembered: dict[str, _CommitHistory] | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> Self:
        """Create an empty warehouse with a unique namespace in the shared folder, for jobs with no explicit target."""
        return cls(
            spark, f"{shared_folder(spark)}/casemill", f"{prefix}_{uuid.uuid4().hex}"
        )

    def as_sole_writer(self) -> Self:
        """Return a copy for long-running jobs that lists each table once and then tracks its commits in memory.

        Write cost no longer grows with the commit history, but commits from other writers are not visible.
        """
        warehouse = copy.copy(self)
        warehouse._remembered = {}
        return warehouse

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: WriteMode = "replace",
        tag: str = "",
        searched_by: Sequence[str] = (),
    ) -> int:
        """Replace a table, append to it, or create it and fail if it exists. Return the number of rows written.

        The write is skipped if ``tag`` is already committed, which makes batch replays idempotent. Columns in
        ``searched_by`` get Bloom filters, so that point lookups can skip row groups.
        """
        if mode not in get_args(WriteMode):
            raise ValueError(
                f"Unknown write mode {mode!r}: use replace, append or fail"
            )
        history = self._history(name)
        if _validate_identifier(tag, _TAG_PATTERN) and tag in history.by_tag:
            return 0
        if mode == "fail" and history.current:
            raise TableExistsError(
                f"The table {self.namespace}.{name} is already present"
            )
        if mode == "append" and history.current:
            df = _align_to_table_schema(
                df, self._read(name, history.current[-1:]), name
            )
        return self._write(
            name,
            df,
            history,
            "append" if mode == "append" else "replace",
            tag,
            searched_by,
        )

    def fold(
        self,
        name: str,
        after: int = COMPACTION_THRESHOLD,
        merge_fn: Callable[[DataFrame, bool], DataFrame] | None = None,
    ) -> None:
        """Compact a table's latest writes into one whenever more than ``after`` of them share a compaction level.

        After n appends, a read scans about ``after`` * log n writes, and each row has been rewritten log n times.
        ``merge_fn`` can reduce the combined rows; its second argument says whether they cover the whole table.
        """
        history = self._history(name)
        while len(writes := history.latest_level()) > after:
            df = self._read(name, writes)
            df = merge_fn(df, len(writes) == len(history.current)) if merge_fn else df
            self._write(
                name, df, history, "fold", f"{writes[0].level + 1}.{writes[-1].serial}"
            )

    def write_all(
        self, dfs_by_table: Mapping[str, DataFrame], **options: Any
    ) -> dict[str, int]:
        """Write several tables concurrently and return the number of rows written to each."""
        write_tasks = (
            partial(self.write, name, df, **options)
            for name, df in dfs_by_table.items()
        )
        return dict(
            zip(dfs_by_table, run_concurrently(self.spark, *write_tasks), strict=True)
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table and read it back."""
        self.write(name, df)
        return self.read(name)

    def read(self, name: str, tag: str = "") -> DataFrame:
        """Read a table's current snapshot, or only the write with ``tag``. Later writes do not affect the result."""
        history = self._history(name)
        if tag:
            return self._read(
                name, [history.by_tag[tag]] if tag in history.by_tag else []
            )
        return self._read(name, history.current[::-1])

    def exists(self, name: str) -> bool:
        return bool(self._history(name).current)

    def tables(self) -> list[str]:
        return [
            name
            for name in self.folder.find("*")
            if _NAME_PATTERN.fullmatch(name) and self.exists(name)
        ]

    def has_tag(self, name: str, tag: str) -> bool:
        return _validate_identifier(tag, _TAG_PATTERN) in self._history(name).by_tag

    def current_writes(self, name: str) -> list[Write]:
        """Return the writes in the current snapshot, newest first. A retention policy may delete the other folders."""
        return self._history(name).current[::-1]

    def next_serial(self, name: str) -> int:
        """Return a serial number higher than that of any previous write to the table, committed or not."""
        return self._history(name).last_serial + 1

    def generation(self, name: str) -> int:
        """Return the serial of the table's last drop by ``reset``, or 0 if it has never been dropped."""
        return self._history(name).dropped_at

    def expose(self, name: str) -> None:
        """Register a table's current snapshot in the SQL catalog, which supports only one folder per table."""
        schema = self.read(name).schema
        write, *earlier_writes = self.current_writes(name)
        if earlier_writes:
            raise ValueError(
                f"The table {name} has been appended to: replace it by its own rows to expose it"
            )
        self.catalog.put_table(name, self._path(name, write), schema)
        self.folder.touch(f"{name}/{write}/{_EXPOSED_MARKER}")

    def restore_catalog(self) -> None:
        """Re-register tables that are missing from the catalog, each at its last exposed snapshot."""
        registered_names = self.catalog.names()
        for name in self.tables():
            writes = reversed(self._history(name).all)
            exposed_writes = (
                write
                for write in writes
                if self.folder.exists(f"{name}/{write}/{_EXPOSED_MARKER}")
            )
            if name not in registered_names and (write := next(exposed_writes, None)):
                self.catalog.put_table(
                    name, self._path(name, write), self._read(name, [write]).schema
                )

    def reset(self) -> None:
        """Clear the namespace by marking its tables as dropped, without deleting their files."""
        for name in self.tables():
            self.folder.touch(
                f"{name}/{Write(self.next_serial(name), 'drop')}/{_SUCCESS_MARKER}"
            )
        self.catalog.clear()

    def _write(
        self,
        name: str,
        df: DataFrame,
        history: _CommitHistory,
        mode: str,
        tag: str,
        searched_by: Sequence[str] = (),
    ) -> int:
        history.last_serial += 1
        write = Write(history.last_serial, mode, tag)
        options = _WRITE_OPTIONS | {
            f"parquet.bloom.filter.enabled#{column}": True for column in searched_by
        }
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.options(
            **options
        ).parquet(self._path(name, write))
        history.add(write)
        self.written[name], self._schemas[name] = write.serial, (write, df.schema)
        row_count = observation.get["rows"]
        log.info(
            "Wrote %s.%s (%s): %d rows, %d columns",
            self.namespace,
            name,
            mode,
            row_count,
            len(df.columns),
        )
        if log.isEnabledFor(logging.DEBUG):
            log.debug("First rows: %s", self._read(name, [write]).take(3))
        return row_count

    def _history(self, name: str) -> _CommitHistory:
        if self._remembered is None:
            return self._list(name)
        if name not in self._remembered:
            self._remembered[name] = self._list(name)
        return self._remembered[name]

    def _list(self, name: str) -> _CommitHistory:
        def list_writes(pattern: str) -> list[Write]:
            folder_parts = (
                path.split("/")[1].split("-", 2) for path in self.folder.find(pattern)
            )
            return sorted(
                Write(int(serial), mode, tag) for serial, mode, tag in folder_parts
            )

        started_writes = list_writes(
            f"{_validate_identifier(name, _NAME_PATTERN)}/*-*-*"
        )
        if not started_writes:
            return _CommitHistory()
        history = _CommitHistory(started_writes[-1].serial)
        for write in list_writes(f"{name}/*-*-*/{_SUCCESS_MARKER}"):
            history.add(write)
        return history

    def _read(self, name: str, writes: Sequence[Write]) -> DataFrame:
        if not writes:
            raise SourceMissingError(f"There is no table {name} in {self.folder.path}")
        cached_write, schema = self._schemas.get(name, (None, None))
        reader = (
            self.spark.read.schema(schema)
            if cached_write == writes[0]
            else self.spark.read
        )
        return reader.parquet(*(self._path(name, write) for write in writes))

    def _path(self, name: str, write: Write) -> str:
        return f"{self.folder.path}/{name}/{write}"


def _validate_identifier(identifier: str, regex: re.Pattern[str]) -> str:
    if not regex.fullmatch(identifier):
        raise ValueError(
            f"{identifier!r} cannot be part of a table's path: it must match {regex.pattern}"
        )
    return identifier


def _align_to_table_schema(df: DataFrame, table_df: DataFrame, name: str) -> DataFrame:
    mismatched_columns = sorted(
        {column for column, _ in set(df.dtypes) ^ set(table_df.dtypes)}
    )
    if mismatched_columns:
        raise ColumnError(
            f"Cannot append to {name}: these columns are missing or differ in type: {mismatched_columns}"
        )
    return df.select(*table_df.columns)
