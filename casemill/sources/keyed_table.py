"""A warehouse table that supports upserts and deletes by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from casemill.sources.warehouse import COMPACTION_THRESHOLD, Warehouse

_METADATA_COLUMNS = ("_serial", "_removed")


class KeyedTable:
    """A merge-on-read table: changes are appended, and reads return the latest row for each key.

    Write cost therefore depends on the size of the change, not of the table. ``Warehouse.fold`` compacts recent
    changes, which bounds the number of versions read per key without rewriting older data. The key column names
    are stored in the schema metadata, so ``read_current_rows`` does not need them as an argument.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        fold_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self.keys = keys
        self.fold_after = fold_after

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def upsert(self, df: DataFrame, tag: str, remove: str | None = None) -> None:
        """Upsert rows, which must have unique keys. Idempotent per ``tag``. ``remove`` names a delete flag column."""
        changes_df = (
            self._marked(df, col(remove)).drop(remove)
            if remove
            else self._marked(df, lit(False))
        )
        self.warehouse.write(self.name, changes_df, "append", tag)
        self.warehouse.fold(self.name, self.fold_after, self._latest)

    def replace(self, df: DataFrame, tag: str) -> None:
        """Overwrite the table with ``df``, which must have unique keys. Idempotent per ``tag``."""
        self.warehouse.write(self.name, self._marked(df, lit(False)), "replace", tag)

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        ``where`` is pushed down to the file scan, before deduplication. Use it only for a predicate that, once true
        for a row, stays true for all later versions of that key; otherwise filter the result.
        """
        changes_df = self.warehouse.read(self.name)
        return self._latest(
            changes_df if where is None else changes_df.filter(where), is_whole=True
        ).drop(*_METADATA_COLUMNS)

    def _marked(self, df: DataFrame, is_removed: Column) -> DataFrame:
        serial = lit(self.warehouse.next_serial(self.name)).alias(
            "_serial", metadata={"keys": list(self.keys)}
        )
        return df.select("*", serial, is_removed.alias("_removed"))

    def _latest(self, changes_df: DataFrame, is_whole: bool) -> DataFrame:
        """Return the latest change per key. Keep tombstones unless ``is_whole``, as older writes may hold the key."""
        window = Window.partitionBy(*self.keys).orderBy(desc("_serial"))
        latest_df = (
            changes_df.withColumn("_age", row_number().over(window))
            .filter("_age = 1")
            .drop("_age")
        )
        return latest_df.filter("NOT _removed") if is_whole else latest_df


def read_current_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """Read any table, resolving a keyed table to its current rows and returning other tables as stored."""
    stored_df = warehouse.read(name)
    keys = (
        stored_df.schema["_serial"].metadata.get("keys")
        if "_serial" in stored_df.columns
        else None
    )
    return KeyedTable(warehouse, name, keys).read() if keys else stored_df
