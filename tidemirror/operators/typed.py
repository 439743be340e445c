"""Typed rows: row images converted to a target's declared columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tidemirror.functions.fence import evaluate_once
from tidemirror.functions.convert import convert_value, field_state
from tidemirror.spec import TableSpec, spark_type

BAD_KEY, BAD_VALUE = "bad_key", "bad_value"
ROW_POSITION = ["topic", "partition", "offset", "pos"]


def for_spec(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Row images whose message names the spec's source (exact, case kept)."""
    return rows.filter((F.col("database") == F.lit(spec.source_database))
                       & (F.col("table") == F.lit(spec.source_table)))


def field_col(name: str) -> F.Column:
    """The column holding field ``name`` of the row image after :func:`extract_fields`."""
    return F.col(f"`_v_{name}`")


def extract_fields(rows: DataFrame, names: list[str]) -> DataFrame:
    """Look each named field up in the row image once, into its own column.

    Conversions refer to a field's value several times; reading it from a
    column instead of searching the field map each time makes typing
    several times faster.  ``_row`` is replaced by the field columns.
    """
    keep = [c for c in rows.columns if c != "_row"]
    return evaluate_once(rows, keep, **{f"_v_{n}": F.col("_row")[n] for n in dict.fromkeys(names)})


def typed_values(spec: TableSpec) -> F.Column:
    """The converted columns of a spec as one struct, over :func:`extract_fields` columns."""
    return F.struct(*[convert_value(field_col(n), t).cast(spark_type(t)).alias(n) for n, t in spec.columns])


def typing_failure(spec: TableSpec, values: F.Column) -> F.Column:
    """The reject reason of a row, from its fields and their converted ``values``."""
    failed = {n: (field_state(field_col(n)) == "present") & values[n].isNull() for n in spec.column_names}
    key_bad = reduce(lambda a, b: a | b,
                     [field_col(k).isNull() | F.is_variant_null(field_col(k)) | failed[k]
                      for k in spec.key_columns])
    others = [failed[n] for n in spec.value_columns]
    value_bad = reduce(lambda a, b: a | b, others) if others else F.lit(False)
    return F.when(key_bad, F.lit(BAD_KEY)).when(value_bad, F.lit(BAD_VALUE))


def typed_rows(rows: DataFrame, spec: TableSpec, keep: list[str] | None = None,
               route: bool = True) -> DataFrame:
    """Convert the spec's row images into its typed columns.

    ``rows`` comes from :func:`explode_rows`.  ``reject_reason`` is
    ``bad_key`` when a key column is absent, null or doesn't convert, else
    ``bad_value`` when a present, non-null value doesn't convert, else null.
    A rejected row has NULL in every typed column.  Extra fields are ignored
    and absent or null values give NULL.  Columns in ``keep`` (besides the
    row position and change type) are carried along.  With ``route=False``
    the rows are taken as they are, without selecting the spec's source.
    """
    mine = extract_fields(for_spec(rows, spec) if route else rows, spec.column_names)
    extra = [c for c in (keep or []) if c not in ROW_POSITION + ["change_type"]]
    kept = ROW_POSITION + ["change_type"] + extra
    # Each value is converted once; the reason then only looks at the results.
    converted = evaluate_once(mine, kept + [f"_v_{n}" for n in spec.column_names], _values=typed_values(spec))
    staged = evaluate_once(converted, kept + ["_values"], reject_reason=typing_failure(spec, F.col("_values")))
    return staged.select(*kept, *[F.when(F.col("reject_reason").isNull(), F.col("_values")[n]).alias(n)
                                  for n in spec.column_names], "reject_reason")


def routed_rows(rows: DataFrame, specs: list[TableSpec], keep: list[str] | None = None,
                shared: dict[str, str] | None = None, keep_unrouted: bool = False,
                images: bool = False) -> DataFrame:
    """Row images of every spec in one pass: target, reject reason and typed key.

    Each row image is routed to the spec naming its source (rows of other
    sources are dropped) and converted with that spec's rules only, by CASE
    expressions over the specs, so the messages are parsed and exploded
    once however many targets there are.  Adds ``target_name``,
    ``reject_reason`` and ``key_text`` (null when rejected).  ``shared``
    maps output names to a column every spec declares (such as
    ``modify_date``), converted per spec and cast to the given type.
    With ``keep_unrouted`` rows of other sources stay, with null target.
    With ``images`` each spec also gets a struct column ``_image_<i>`` (``i``
    its place in ``specs``) with its typed columns, null on other rows.
    """
    target = F.lit(None).cast("string")
    for s in reversed(specs):
        target = F.when((F.col("database") == s.source_database) & (F.col("table") == s.source_table),
                        F.lit(s.target_name)).otherwise(target)
    routed = rows.withColumn("target_name", target)
    if not keep_unrouted:
        routed = routed.filter(F.col("target_name").isNotNull())
    names = list(dict.fromkeys(n for s in specs for n in s.column_names))
    extra = [c for c in (keep or []) if c not in ROW_POSITION + ["change_type", "target_name"]]
    kept = ["target_name", *ROW_POSITION, "change_type", *extra]
    here = [F.col("target_name") == F.lit(s.target_name) for s in specs]
    # Each value is converted once; reasons, keys and shared columns then only look at the results.
    image_cols = [f"_image_{i}" for i in range(len(specs))]
    converted = evaluate_once(extract_fields(routed, names), kept + [f"_v_{n}" for n in names],
                              **{c: F.when(h, typed_values(s)) for c, h, s in zip(image_cols, here, specs)})
    reason, key = F.lit(None).cast("string"), F.lit(None).cast("string")
    shared_cols = {name: F.lit(None).cast(typ) for name, typ in (shared or {}).items()}
    for c, h, s in reversed(list(zip(image_cols, here, specs))):
        values = F.col(c)
        reason = F.when(h, typing_failure(s, values)).otherwise(reason)
        key = F.when(h, F.concat_ws("|", *[values[k].cast("string") for k in s.key_columns])).otherwise(key)
        for name, typ in (shared or {}).items():
            if name in s.column_names:
                shared_cols[name] = F.when(h, values[name].cast(typ)).otherwise(shared_cols[name])
    staged = evaluate_once(converted, kept + (image_cols if images else []), reject_reason=reason, _key=key, **shared_cols)
    return staged.select(*kept, "reject_reason",
                         F.when(F.col("reject_reason").isNull(), F.col("_key")).alias("key_text"),
                         *[F.when(F.col("reject_reason").isNull(), F.col(n)).alias(n)
                           for n in [*(shared or {}), *(image_cols if images else [])]])


def rejects(messages: DataFrame, routed: DataFrame) -> DataFrame:
    """Rejected messages and rejected row images with their payload, one row per log position.

    ``messages`` comes from ``parse_messages`` and ``routed`` from
    :func:`routed_rows`, which has kept the payload.
    """
    columns = ["topic", "partition", "offset", "pos", "target_name", "reject_reason", "payload"]
    whole = messages.withColumns({"pos": F.lit(None).cast("int"), "target_name": F.lit(None).cast("string")})
    return (whole.select(*columns).unionByName(routed.select(*columns)).filter(F.col("reject_reason").isNotNull())
            .dropDuplicates(["topic", "partition", "offset", "pos"]))


def accepted(typed: DataFrame) -> DataFrame:
    """Rows that converted, with the tombstone flag ``is_deleted``."""
    return (typed.filter(F.col("reject_reason").isNull()).drop("reject_reason")
            .withColumn("is_deleted", F.col("change_type") == F.lit("DELETE")))


def key_text(spec: TableSpec) -> F.Column:
    """The typed key as text, columns in key order joined by '|'."""
    return F.concat_ws("|", *[F.col(k).cast("string") for k in spec.key_columns])
