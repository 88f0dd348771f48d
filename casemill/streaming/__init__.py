"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes a streaming DataFrame and a warehouse and returns a writer; the caller sets the trigger and starts
the query. Rows can arrive weeks late and must not be dropped, so no job sets a watermark. Every write is tagged
with its batch ID, which makes replaying a micro-batch after a failure idempotent.
"""
