"""Sessionize contacts by phone number to identify callers who made repeated attempts.

Spark's session windows either need a watermark, which drops late rows, or rewrite all sessions in every batch.
This job uses the sessions table as its state instead: each micro-batch is merged with the sessions it could affect,
and only the changes are written.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from casemill.operators.cleaning import clean_columns
from casemill.operators.sheets import is_excluded
from casemill.sources.keyed_table import KeyedTable
from casemill.sources.warehouse import Warehouse
from casemill.streaming.batches import batch_writer, cached

SESSION_GAP = timedelta(minutes=30)


def contact_sessions(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "contact_sessions", ["number", "first_entry"])


def keep_contact_sessions(
    rows: DataFrame, warehouse: Warehouse, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Maintain sessions per phone number, where consecutive entries in a session are at most ``gap`` apart."""
    gap_micros = gap // timedelta(microseconds=1)

    def write_batch(batch: DataFrame, target: Warehouse, tag: str) -> None:
        sessions = contact_sessions(target)
        with cached(_aggregate_time_spans(batch, gap_micros)) as new_spans:
            spans = new_spans.withColumn("is_stored", lit(False))
            if sessions.exists():
                min_start = (
                    new_spans.agg(F.min(unix_micros("first_entry"))).first()[0] or 0
                )
                recent = sessions.read(
                    where=col("last_entry")
                    >= timestamp_micros(lit(min_start - gap_micros))
                )
                spans = spans.unionByName(
                    recent.join(new_spans, "number", "semi").withColumn(
                        "is_stored", lit(True)
                    )
                )
            sessions.upsert(
                _compute_session_changes(spans, gap_micros), tag, remove="is_replaced"
            )

    entries = clean_columns(
        rows.filter(~is_excluded()).select("number", "entered_at")
    ).dropna()
    return batch_writer(
        entries, warehouse, contact_sessions(warehouse).name, write_batch
    )


def _aggregate_time_spans(entries: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate each phone number's entries into time buckets of ``gap_micros``.

    Entries in the same bucket always share a session, so even a hot key is reduced to one row per bucket.
    """
    time_bucket = floor(unix_micros("entered_at") / gap_micros).alias("slot")
    return (
        entries.groupBy("number", time_bucket)
        .agg(
            F.min("entered_at").alias("first_entry"),
            F.max("entered_at").alias("last_entry"),
            count("*").alias("entries"),
        )
        .drop("slot")
    )


def _compute_session_changes(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Return upserts for sessions with a new span, and deletes for stored sessions merged under a different key."""
    time_window = Window.partitionBy("number").orderBy("first_entry", desc("is_stored"))
    max_prior_end = F.max(unix_micros("last_entry")).over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = (
        unix_micros("first_entry") - max_prior_end <= gap_micros
    ).eqNullSafe(True)
    flagged = spans.withColumn("is_replaced", continues_session)
    sessionized = flagged.withColumn(
        "session", count_if(~col("is_replaced")).over(time_window)
    )
    session_window = Window.partitionBy("number", "session")
    merged = sessionized.withColumns(
        {
            "last_entry": F.max("last_entry").over(session_window),
            "entries": F.sum("entries").over(session_window),
            "is_untouched": bool_and("is_stored").over(session_window),
        }
    )
    changes = merged.filter("NOT is_untouched AND (is_stored OR NOT is_replaced)")
    return changes.select(
        "number", "first_entry", "last_entry", "entries", "is_replaced"
    )
