"""Keyed state: folding an ordered change log into current rows.

The rule: a key's newest change decides.  If it is a DELETE the key is
absent; otherwise the newest image is the row, replaced whole (nulls too).
The newest change is found with one aggregate per key, so duplicates of a
record, the order of rows and the split into batches don't matter, and the
aggregate combines map-side so a hot key costs one row per map task.
Tombstones are dropped only after the newest change is chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemirror.functions.order import newest


def newest_per_key(changes: DataFrame, keys: list[str], values: list[str], order: str = "_order",
                   carry: list[str] | None = None) -> DataFrame:
    """One row per key: the newest change with ``is_deleted`` and its order.

    ``changes`` needs the key and value columns, ``is_deleted`` and a struct
    column ``order`` whose ordering is the change order.
    """
    carry = carry or []
    payload = F.struct(F.col("is_deleted"), F.col(order).alias(order),
                       *[F.col(c) for c in values + carry])
    picked = changes.groupBy(*keys).agg(newest(order, payload).alias("_n"))
    return picked.select(*keys, *[F.col("_n")[c].alias(c) for c in values + carry],
                         F.col("_n")["is_deleted"].alias("is_deleted"), F.col("_n")[order].alias(order))


def latest_state(changes: DataFrame, keys: list[str], values: list[str], order: str = "_order") -> DataFrame:
    """Current rows after all changes: newest change per key, tombstones dropped."""
    n = newest_per_key(changes, keys, values, order)
    return n.filter(~F.col("is_deleted")).select(*keys, *values)


def apply_changes(base: DataFrame, changes: DataFrame, keys: list[str], values: list[str],
                  order: str = "_order", upserts: bool = True, deletes: bool = True) -> DataFrame:
    """Apply each key's newest change to a base table with the same columns.

    With both flags set this is a full replay: a newest DELETE removes the
    key (base row included), any other change replaces or inserts the row,
    and untouched keys keep their base row.  ``deletes=False`` ignores
    deletes entirely (upsert only, newest among non-deletes);
    ``upserts=False`` only removes keys whose newest change is a DELETE.

    The newest changes meet the base in a single join on the key (the
    newest side is already partitioned by key), so the log is folded once.
    """
    if not deletes:
        changes = changes.filter(~F.col("is_deleted"))
    n = newest_per_key(changes, keys, values, order)
    if not upserts:
        gone = n.filter(F.col("is_deleted")).select(*keys)
        return base.join(gone, keys, "left_anti")
    b = base.select(*keys, F.struct(*[F.col(v) for v in values]).alias("_base"))
    c = n.select(*keys, F.struct(*[F.col(v) for v in values]).alias("_new"), "is_deleted")
    j = b.join(c, keys, "full_outer")
    row = F.when(F.col("is_deleted").isNull(), F.col("_base")).otherwise(F.col("_new"))
    return (j.filter(F.col("is_deleted").isNull() | ~F.col("is_deleted"))
            .select(*keys, *[row[v].alias(v) for v in values]))


def fold_targets(routed: DataFrame, specs) -> DataFrame:
    """Newest accepted change per (target, key) of several targets in one aggregate.

    ``routed`` comes from ``routed_rows(..., images=True)`` with an
    ``_order`` column.  The result has ``target_name``, ``key_text`` and
    ``_n`` (``is_deleted`` and one typed image struct per spec); tombstones
    are kept.  The log is read, parsed and shuffled once for all targets.
    """
    from tidemirror.functions.order import newest
    acc = routed.filter(F.col("reject_reason").isNull())
    payload = F.struct((F.col("change_type") == "DELETE").alias("is_deleted"),
                       *[F.col(f"_image_{i}") for i in range(len(specs))])
    return acc.groupBy("target_name", "key_text").agg(newest("_order", payload).alias("_n"))


def routed_changes(routed: DataFrame, specs, i: int) -> DataFrame:
    """Accepted changes of the ``i``-th spec from ``routed_rows(..., images=True)``."""
    from tidemirror.functions.order import record_order
    image = F.col(f"_image_{i}")
    return (routed.filter((F.col("target_name") == specs[i].target_name) & F.col("reject_reason").isNull())
            .select(*[image[c].alias(c) for c in specs[i].column_names],
                    (F.col("change_type") == "DELETE").alias("is_deleted"), record_order().alias("_order")))


def target_rows(folded: DataFrame, specs, target: str, deleted: bool = False) -> DataFrame:
    """One target's rows of :func:`fold_targets`: live rows, or the deleted keys' last images."""
    i = [s.target_name for s in specs].index(target)
    img = F.col("_n")[f"_image_{i}"]
    cond = F.col("_n")["is_deleted"] if deleted else ~F.col("_n")["is_deleted"]
    return (folded.filter((F.col("target_name") == target) & cond)
            .select(*[img[c].alias(c) for c in specs[i].column_names]))
