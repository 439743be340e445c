"""Ordered scans per group that stay parallel when one group is huge.

A window partitioned only by a group key sends the whole group to one task.
Groups here can be enormous: one topic partition holds a third of a topic,
and one hot row key can carry a tenth of all changes.  These helpers cut
each group into buckets of a monotone bucket column (an offset range or a
time slice), scan inside each (group, bucket) with a window, and stitch the
buckets together through per-bucket summaries.  Only the summaries, one row
per non-empty bucket, are scanned per whole group, and adaptive execution
broadcasts them when they turn out small.

``order`` columns must sort rows within a group, with the bucket column a
non-decreasing function of that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def offset_bucket(col: str = "offset", width: int = 1 << 16) -> Column:
    """Offset ranges of ``width`` offsets."""
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


def time_bucket(col: str = "timestamp", seconds: int = 60) -> Column:
    """Time slices of ``seconds`` seconds."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(seconds * 1_000_000)).cast("bigint")


def _ordering(order: list[str]) -> list[Column]:
    return [F.col(c) for c in order]


def ordered_scan(df: DataFrame, group: list[str], order: list[str], bucket: Column, *,
                 prev: tuple[str, list[str]] | None = None, next: tuple[str, list[str]] | None = None,
                 max_before: list[tuple[str, str, bool]] | None = None,
                 count_upto: list[tuple[Column, str]] | None = None,
                 sum_before: list[tuple[str, str]] | None = None,
                 fanout: int = 1024, levels: int = 2, _level: int = 0) -> DataFrame:
    """Several ordered scans of each group in one pass.

    * ``prev=(out, values)`` / ``next=(out, values)``: struct ``out`` with the
      previous / next row's ``values`` (null at the group's edge).
    * ``max_before=[(value, out, inclusive)]``: max of ``value`` over the
      group's earlier rows (and this row, if ``inclusive``).
    * ``count_upto=[(flag, out)]``: number of rows up to this one where
      ``flag`` is true.
    * ``sum_before=[(value, out)]``: sum of ``value`` over earlier rows.

    All of them share one window over (group, bucket), one summary row per
    (group, bucket) and one join.  The summaries are scanned the same way,
    in super-buckets of ``fanout`` buckets, for ``levels`` levels; so a
    group's rows meet in one task only at the top level, as one row per
    non-empty super-bucket.
    """
    b = f"_bucket{_level}"
    d = df.withColumn(b, bucket)
    w = Window.partitionBy(*group, b).orderBy(*_ordering(order))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    inner, aggs, finish = [], [], []
    # What the summaries must provide per output: the kind of scan over buckets.
    across_prev, across_next, across_max, across_sum = None, None, [], []
    if prev:
        out, values = prev
        inner.append(F.lag(F.struct(*[F.col(v) for v in values])).over(w).alias(f"_in_{out}"))
        aggs.append(F.max(F.struct(*_ordering(order), F.struct(*[F.col(v) for v in values]).alias("_v")))["_v"]
                    .alias(f"_edge_{out}"))
        across_prev = out
        finish.append(F.coalesce(f"_in_{out}", f"_across_{out}").alias(out))
    if next:
        out, values = next
        inner.append(F.lead(F.struct(*[F.col(v) for v in values])).over(w).alias(f"_in_{out}"))
        aggs.append(F.min(F.struct(*_ordering(order), F.struct(*[F.col(v) for v in values]).alias("_v")))["_v"]
                    .alias(f"_edge_{out}"))
        across_next = out
        finish.append(F.coalesce(f"_in_{out}", f"_across_{out}").alias(out))
    for value, out, inclusive in (max_before or []):
        inner.append(F.max(value).over(upto if inclusive else before).alias(f"_in_{out}"))
        aggs.append(F.max(value).alias(f"_edge_{out}"))
        across_max.append(out)
        finish.append(F.greatest(f"_in_{out}", f"_across_{out}").alias(out))
    for flag, out in (count_upto or []):
        one = F.when(flag, 1).otherwise(0)
        inner.append(F.sum(one).over(upto).alias(f"_in_{out}"))
        aggs.append(F.sum(one).alias(f"_edge_{out}"))
        across_sum.append(out)
        finish.append((F.col(f"_in_{out}") + F.col(f"_across_{out}")).cast("bigint").alias(out))
    for value, out in (sum_before or []):
        inner.append(F.sum(value).over(before).alias(f"_in_{out}"))
        aggs.append(F.sum(value).alias(f"_edge_{out}"))
        across_sum.append(out)
        finish.append((F.coalesce(f"_in_{out}", F.lit(0)) + F.col(f"_across_{out}")).alias(out))
    d = d.select("*", *inner)
    s = d.groupBy(*group, b).agg(*aggs)
    if levels > 1:
        # The summaries are an ordered scan of their own, over super-buckets.
        s = ordered_scan(
            s, group, [b], F.floor(F.col(b) / F.lit(fanout)).cast("bigint"),
            prev=(f"_across_{across_prev}", [f"_edge_{across_prev}"]) if across_prev else None,
            next=(f"_across_{across_next}", [f"_edge_{across_next}"]) if across_next else None,
            max_before=[(f"_edge_{o}", f"_across_{o}", False) for o in across_max],
            sum_before=[(f"_edge_{o}", f"_across_{o}") for o in across_sum],
            fanout=fanout, levels=levels - 1, _level=_level + 1)
        unwrap = []
        for o in (across_prev, across_next):
            if o:
                unwrap.append(F.col(f"_across_{o}")[f"_edge_{o}"].alias(f"_across_{o}"))
        s = s.select(*group, b, *unwrap, *[F.col(f"_across_{o}") for o in across_max],
                     *[F.coalesce(f"_across_{o}", F.lit(0)).alias(f"_across_{o}") for o in across_sum])
    else:
        ws = Window.partitionBy(*group).orderBy(b)
        ws_before = ws.rowsBetween(Window.unboundedPreceding, -1)
        across = []
        if across_prev:
            across.append(F.lag(f"_edge_{across_prev}").over(ws).alias(f"_across_{across_prev}"))
        if across_next:
            across.append(F.lead(f"_edge_{across_next}").over(ws).alias(f"_across_{across_next}"))
        across += [F.max(f"_edge_{o}").over(ws_before).alias(f"_across_{o}") for o in across_max]
        across += [F.coalesce(F.sum(f"_edge_{o}").over(ws_before), F.lit(0)).alias(f"_across_{o}")
                   for o in across_sum]
        s = s.select(*group, b, *across)
    j = d.join(s, [*group, b], "left")
    helper = [c for c in j.columns if c.startswith("_in_") or c.startswith("_across_")]
    return j.select(*[c for c in j.columns if c not in helper and c != b], *finish)


def prefix_max(df: DataFrame, group: list[str], order: list[str], bucket: Column, value: str,
               out: str, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the max of ``value`` over the group's earlier rows (or up to this row)."""
    return ordered_scan(df, group, order, bucket, max_before=[(value, out, inclusive)])


def prefix_count(df: DataFrame, group: list[str], order: list[str], bucket: Column, flag: Column,
                 out: str) -> DataFrame:
    """Add ``out``: how many of the group's rows up to this one have ``flag`` true."""
    return ordered_scan(df, group, order, bucket, count_upto=[(flag, out)])


def neighbor(df: DataFrame, group: list[str], order: list[str], bucket: Column, values: list[str],
             out: str, direction: str = "prev") -> DataFrame:
    """Add struct ``out`` holding ``values`` of the previous (or next) row of the group.

    It is null for the group's first (or last) row.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    spec = {direction: (out, values)}
    return ordered_scan(df, group, order, bucket, **spec)
