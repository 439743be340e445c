"""Erase the names of deleted members from everything that a replay reads."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from tidemirror.functions.convert import convert_value
from tidemirror.functions.fence import evaluate_once
from tidemirror.functions.json_names import without_names
from tidemirror.functions.payload import decode_utf8, is_blank
from tidemirror.operators.envelope import parse_object
from tidemirror.operators.state import newest_per_key
from tidemirror.plans import common as c
from tidemirror.plans.tables import archive_changes
from tidemirror.session import new_run_dir
from tidemirror.sinks import write_parquet
from tidemirror.sources.archive import read_payload_archive
from tidemirror.sources.records import read_records
from tidemirror.spec import TableSpec

RECORD, LINE = ["topic", "partition", "offset"], ["file_name", "line_no"]


def deleted_members(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Ids whose newest accepted change, archive first and then topics, is a DELETE."""
    changes = [x.select("id", "is_deleted", "_order")
               for x in (archive_changes(spark, folder, spec), c.changes(read_records(spark, folder), spec))]
    return newest_per_key(changes[0].unionByName(changes[1]), ["id"], []).filter("is_deleted").select("id")


def _elements(part: Column) -> Column:
    """The items of a VARIANT array, or a VARIANT object as the only one; null for other values."""
    kind = F.schema_of_variant(part)
    return (F.when(kind.startswith("ARRAY"), F.try_variant_get(part, "$", "array<variant>"))
            .when(kind.startswith("OBJECT"), F.array(part)))


def named_elements(rows: DataFrame, place: list[str], spec: TableSpec) -> DataFrame:
    """Elements of member messages that hold a name, or whose former image does: ``pos`` and ``id``.

    Messages that don't say their database or table may be about members, and
    count.  So do messages that the mirror rejects.  ``id`` is null where it
    doesn't convert.
    """
    def get(value: Column, field: str, typ: str = "variant") -> Column:
        return F.try_variant_get(value, f"$.{field}", typ)

    def named(element: Column) -> Column:
        name = get(element, "name")
        return F.coalesce(name.isNotNull() & ~F.is_variant_null(name), F.lit(False))

    msg = F.col("_msg")
    source = [(get(msg, "database"), spec.source_database), (get(msg, "table"), spec.source_table)]
    members = [value.isNull() | F.is_variant_null(value)
               | ((F.schema_of_variant(value) == "STRING") & (F.try_variant_get(value, "$", "string") == own)) for value, own in source]
    parsed = evaluate_once(rows.filter(F.col("payload").contains("name") | F.col("payload").contains("\\u")), place,
                           _msg=parse_object(F.col("payload")))
    parts = evaluate_once(parsed.filter("_msg IS NOT NULL").filter(members[0] & members[1]), place,
                          data=_elements(get(msg, "data")), old=_elements(get(msg, "old")))
    found = parts.select(*place, "old", F.posexplode("data").alias("pos", "element"))
    return (found.filter(named(F.col("element")) | named(F.get("old", F.col("pos"))))
            .select(*place, "pos", convert_value(get(F.col("element"), "id"), spec.type_of("id")).alias("id")))


def elements_to_erase(rows: DataFrame, place: list[str], spec: TableSpec, gone: DataFrame) -> DataFrame:
    """The named elements whose member is deleted, or can't be told."""
    named = named_elements(rows, place, spec)
    return named.join(gone, "id", "left_semi").unionByName(named.filter("id IS NULL"))


@F.pandas_udf(StructType().add("payload", StringType()).add("erased", IntegerType()))
def _erase(payloads: pd.Series, positions: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(None, None) if at is None else without_names(text, set(at)) for text, at in zip(payloads, positions, strict=True)],
                        columns=["payload", "erased"])


def erased_copy(rows: DataFrame, place: list[str], spec: TableSpec, gone: DataFrame) -> DataFrame:
    """``rows`` with their new ``payload`` and ``erased``, the number of names taken out; null where nothing changes.

    A payload that is no JSON object may name anyone, so it becomes empty.
    """
    # At most one row for each element of a message.
    found = (elements_to_erase(rows, place, spec, gone).groupBy(*[F.col(p).alias(f"_{p}") for p in place])
             .agg(F.collect_set("pos").alias("_at")))
    marked = rows.join(found, [F.col(p) == F.col(f"_{p}") for p in place], "left")
    kept = F.col("payload")
    unreadable = F.col("_at").isNull() & ~is_blank(kept) & parse_object(kept).isNull()
    edited = marked.withColumn("_new", _erase(F.when(F.col("_at").isNotNull(), kept), F.col("_at"))).withColumn("_unreadable", unreadable)
    return edited.select(*[n for n in rows.columns if n != "payload"],
                         F.when(F.col("_unreadable"), F.lit("")).otherwise(F.coalesce("_new.payload", kept)).alias("payload"),
                         F.when(F.col("_unreadable"), F.lit(0)).otherwise(F.col("_new.erased")).alias("erased"))


def erase_deleted_members(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the archive and the topic records without the names of deleted members; the changed payloads.

    The copies are tables of the same names in the run folder, for all jobs to
    read instead of the old ones.  They are searched again before the job ends,
    and it fails if a name is left.
    """
    spec = c.spec(spark, folder, c.MEMBER)
    root = new_run_dir(spark, "without-deleted-members")
    gone = deleted_members(spark, folder, spec)
    gone = spark.read.schema(gone.schema).parquet(write_parquet(gone, f"{root}/deleted_members"))
    records, lines = read_records(spark, folder), read_payload_archive(spark, folder)
    changed = []
    for table, rows, payload, place in (("change_records", records, decode_utf8("value"), RECORD),
                                        ("payload_archive", lines, F.col("value"), LINE)):
        copy = erased_copy(rows.withColumn("payload", payload), place, spec, gone)
        new = F.when(F.col("erased").isNull(), F.col("value")).otherwise(F.col("payload").cast(rows.schema["value"].dataType))
        copy = copy.withColumn("value", new).drop("payload")
        copy = spark.read.schema(copy.schema).parquet(write_parquet(copy, f"{root}/{table}.parquet"))
        copy = copy.withColumn("payload", payload)
        if not elements_to_erase(copy, place, spec, gone).isEmpty():
            raise RuntimeError(f"{root}/{table}.parquet still names deleted members")
        changed.append(copy.filter("erased IS NOT NULL").select(*place, "erased", "payload").dropDuplicates(place))
    return changed[1].unionByName(changed[0], allowMissingColumns=True).select(*LINE, *RECORD, "erased", "payload")
