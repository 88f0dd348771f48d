"""Persistent log of each run's completed phases, with their row counts and durations."""

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from casemill.errors import RunSupersededError, RunSettingsError
from casemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Counts = Mapping[str, int]

RUN_LOG = "run_log"

_ENTRY_SCHEMA = pa.schema(
    {
        "run_id": pa.string(),
        "phase": pa.string(),
        "finished_at": pa.timestamp("us", "UTC"),
        "seconds": pa.float64(),
        "counts": pa.map_(pa.string(), pa.int64()),
        "writes": pa.map_(pa.string(), pa.int64()),
        "settings": pa.map_(pa.string(), pa.string()),
    }
)


class Run:
    """A pipeline run against a warehouse. Pass the id of an interrupted run to resume it.

    Each completed phase logs the run's ``settings`` and its table writes. A run can resume only if the settings match
    and those writes are still current. Later changes are detected even if the writer left no run log entry.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None = None,
        settings: Mapping[str, object] | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.run_id = (
            run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self.settings = {name: str(value) for name, value in (settings or {}).items()}
        logged_run_ids = [
            write.tag.rpartition(".")[0] for write in warehouse.current_writes(RUN_LOG)
        ]
        if self.run_id in logged_run_ids:
            if self.run_id != logged_run_ids[0]:
                raise RunSupersededError(
                    f"Run {self.run_id} cannot resume: run {logged_run_ids[0]} has since replaced its tables"
                )
            self._check_resumable()

    def has_finished(self, phase: str) -> bool:
        return self.warehouse.has_tag(RUN_LOG, self._tag(phase))

    def phase(self, name: str, phase_fn: Callable[[], Counts]) -> None:
        """Run a phase unless this run already completed it. A phase is complete only once its log entry is written."""
        if self.has_finished(name):
            log.info(
                "Run %s: skipping %s, which has finished before", self.run_id, name
            )
            return
        log.info("Run %s: starting %s", self.run_id, name)
        start_time = time.monotonic()
        previous_writes = dict(self.warehouse.written)
        try:
            counts = dict(phase_fn())
        except Exception:
            log.error(
                "Run %s stopped in %s; start it again under that id to carry on",
                self.run_id,
                name,
            )
            raise
        seconds = time.monotonic() - start_time
        writes = dict(self.warehouse.written.items() - previous_writes.items())
        values = (
            self.run_id,
            name,
            datetime.now(UTC),
            seconds,
            counts,
            writes,
            self.settings,
        )
        entry = self.warehouse.spark.createDataFrame(
            pa.table([[value] for value in values], schema=_ENTRY_SCHEMA)
        )
        self.warehouse.write(RUN_LOG, entry, "append", self._tag(name))
        log.info(
            "Run %s: finished %s in %.1f s with %s", self.run_id, name, seconds, counts
        )

    def entries(self) -> DataFrame:
        """Return this run's log entries, one row per completed phase."""
        return self.warehouse.read(RUN_LOG).filter(col("run_id") == self.run_id)

    def counts(self) -> DataFrame:
        """Return one row per ``metric`` reported by a phase, with its ``total``."""
        return self.entries().select(explode("counts").alias("metric", "total"))

    def _check_resumable(self) -> None:
        serials: dict[str, int] = {}
        for entry in self.entries().orderBy("finished_at").collect():
            serials |= entry.writes
            if changed_settings := [
                name
                for name, value in self.settings.items()
                if entry.settings.get(name) != value
            ]:
                raise RunSettingsError(
                    f"Run {self.run_id} cannot resume with another {', '.join(changed_settings)}"
                )
        for table, serial in serials.items():
            if [write.serial for write in self.warehouse.current_writes(table)[:1]] != [
                serial
            ]:
                raise RunSupersededError(
                    f"Run {self.run_id} cannot resume: its table {table} has since been changed"
                )

    def _tag(self, phase: str) -> str:
        return f"{self.run_id}.{phase}"
