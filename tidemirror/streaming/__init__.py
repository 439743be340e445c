"""Structured Streaming jobs: the mirror and its sinks.

State lives in the target tables, not in Spark's state store: each
micro-batch stores its newest change per key with the change order and a
tombstone flag, and readers fold the stored changes.  A replayed batch
rewrites its own output, and late or repeated records can never move a row
backwards, because order, not arrival, decides.
"""
