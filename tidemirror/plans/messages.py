"""Jobs over the message log: reading, decoding, validating and typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemirror.operators.envelope import decode_payloads as _decode, ddl_messages, with_payload
from tidemirror.operators.typed import routed_rows
from tidemirror.plans import common as c
from tidemirror.sources.records import apply_starting_offsets, kafka_options, read_records, subscribe




def read_change_records(spark: SparkSession, folder: str, security: str = "PLAINTEXT") -> DataFrame:
    """The archived topic records with the fixed transport schema, copies kept.

    Security settings only change how a live source fetches records; they
    are validated the same way here and never change which rows result.
    """
    opts = kafka_options("archive", "ods.shop,ods.billing", "earliest", security)
    passed = {k: v for k, v in opts.items() if k.startswith("kafka.")}
    return read_records(spark, folder, **passed)


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Key and payload bytes as UTF-8 text, one row per record."""
    return _decode(read_records(spark, folder))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One record per (topic, partition, offset)."""
    return read_records(spark, folder).dropDuplicates(["topic", "partition", "offset"])


def subscribe_topics(spark: SparkSession, folder: str, topics: str = "ods.billing") -> DataFrame:
    """Only the records of the listed topics."""
    return subscribe(read_records(spark, folder), topics).select(
        "topic", "partition", "offset", "timestamp", "value")


def starting_offsets(spark: SparkSession, folder: str, topics: str = "ods.shop,ods.billing",
                     start: str = '{"ods.shop": {"0": 1000, "1": -2, "2": -1}, '
                                  '"ods.billing": {"0": -2, "1": 200, "2": 400}}') -> DataFrame:
    """Records from a chosen start: earliest, latest or per-partition offsets."""
    return apply_starting_offsets(read_records(spark, folder), topics, start).select(
        "topic", "partition", "offset")


def parse_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-blank message's envelope fields and reject reason."""
    m = c.messages(read_records(spark, folder))
    return (m.select("topic", "partition", "offset", "type", "database", "table", "n_rows", "reject_reason")
            .dropDuplicates(["topic", "partition", "offset"]))


def explode_row_images(spark: SparkSession, folder: str) -> DataFrame:
    """One row per row image of a valid message, with its position."""
    rows = c.row_images(read_records(spark, folder))
    return c.dedupe_rows(rows.select("topic", "partition", "offset", "pos", "database", "table",
                                     "change_type", F.size("_row").cast("int").alias("n_fields")))


def _typed(spark: SparkSession, folder: str, target: str) -> DataFrame:
    spec = c.spec(spark, folder, target)
    return c.dedupe_rows(c.typed(read_records(spark, folder), spec))


def typed_member_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Member row images as typed ods.member columns, with rejects."""
    return _typed(spark, folder, c.MEMBER)


def typed_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order row images as typed ods.order_head columns, exact amounts."""
    return _typed(spark, folder, c.ORDER_HEAD)


def typed_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger line row images as typed ods.ledger_line columns."""
    return _typed(spark, folder, c.LEDGER_LINE)


def route_by_table_spec(spark: SparkSession, folder: str) -> DataFrame:
    """The target of each valid message, by its source database and table.

    Specs are few, so routing is one CASE expression, not a join.
    """
    m = c.messages(read_records(spark, folder)).filter(F.col("reject_reason").isNull())
    target = F.lit(None).cast("string")
    for s in reversed(c.specs(spark, folder)):
        target = F.when((F.col("database") == s.source_database) & (F.col("table") == s.source_table),
                        F.lit(s.target_name)).otherwise(target)
    return (m.select("topic", "partition", "offset", "database", "table", target.alias("target_name"))
            .withColumn("routed", F.col("target_name").isNotNull())
            .dropDuplicates(["topic", "partition", "offset"]))


def all_typed(spark: SparkSession, folder: str, keep: list[str] | None = None,
              with_keys: bool = False) -> DataFrame:
    """Row images of every spec: target_name, position, change_type, reject_reason (and key_text).

    One pass over the records: each message is parsed and exploded once
    and each row image converted by its own spec's rules.
    """
    t = routed_rows(c.row_images(read_records(spark, folder)), c.specs(spark, folder), keep)
    return t if with_keys else t.drop("key_text")


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted change row marked as upsert or delete (tombstone)."""
    t = all_typed(spark, folder).filter(F.col("reject_reason").isNull())
    return c.dedupe_rows(t.select("target_name", "topic", "partition", "offset", "pos", "change_type",
                                  (F.col("change_type") == "DELETE").alias("is_deleted")))


def extract_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted change row's typed key as text ('10', '1000000000007|3')."""
    t = all_typed(spark, folder, with_keys=True).filter(F.col("reject_reason").isNull())
    return c.dedupe_rows(t.select("target_name", "topic", "partition", "offset", "pos", "key_text"))


def ddl_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Schema-change (DDL) messages on the topics."""
    d = ddl_messages(with_payload(read_records(spark, folder)).select("topic", "partition", "offset", "payload"))
    return d.select("topic", "partition", "offset", "type", "database", "table", "sql").dropDuplicates(
        ["topic", "partition", "offset"])
