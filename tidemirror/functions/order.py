"""Change order within a log.

Offsets compare only inside one topic partition, so the order of a key's
changes is (offset, pos), with the partition and then the topic as final
tie-breakers.  Time stamps and ``modify_date`` play no part: producers'
clocks drift, and two changes may share a second.  Archived messages that
predate the topic records carry ``src = 0`` and sort by file and line.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Fields of the order struct, most significant first.
RECORD_ORDER = ("src", "file_name", "line_no", "offset", "pos", "partition", "topic")


def record_order(src: int | Column = 1, file_name=None, line_no=None, offset="offset", pos="pos",
                 partition="partition", topic="topic") -> Column:
    """A struct whose natural ordering is the change order."""
    def c(v, typ):
        if v is None:
            return F.lit(None).cast(typ)
        return (F.col(v) if isinstance(v, str) else v).cast(typ)
    return F.struct(
        (F.lit(src) if isinstance(src, int) else src).cast("int").alias("src"),
        c(file_name, "string").alias("file_name"),
        c(line_no, "bigint").alias("line_no"),
        c(offset, "bigint").alias("offset"),
        c(pos, "int").alias("pos"),
        c(partition, "int").alias("partition"),
        c(topic, "string").alias("topic"))


def newest(order: str | Column, payload: Column) -> Column:
    """The payload of the newest change in a group (an aggregate).

    ``max`` over a struct that leads with the order is a plain aggregate,
    so Spark combines it map-side before the shuffle: a hot key arrives at
    its reducer as one row per map task, not as all of its changes.
    """
    o = F.col(order) if isinstance(order, str) else order
    return F.max(F.struct(o.alias("o"), payload.alias("p")))["p"]


def utc_hour(ts: str | Column) -> Column:
    """The start of the UTC hour holding ``ts``, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / F.lit(3600)) * F.lit(3600))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
