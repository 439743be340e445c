"""Jobs that analyse accepted changes: volumes, keys, delays, histories, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, Window

from tidemirror.functions.order import record_order, utc_date, utc_hour
from tidemirror.operators.ordered import neighbor, offset_bucket, ordered_scan, prefix_max, time_bucket
from tidemirror.operators.typed import accepted, routed_rows
from tidemirror.plans import common as c
from tidemirror.plans.messages import all_typed
from tidemirror.session import new_run_dir
from tidemirror.sinks import write_parquet
from tidemirror.sources.records import read_records


ORDER = ["offset", "pos", "partition", "topic"]
POS = ["topic", "partition", "offset", "pos"]


def member_rows(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Accepted ods.member rows, one per log position, with ``is_deleted``."""
    spec = c.spec(spark, folder, c.MEMBER)
    return c.dedupe_rows(accepted(c.typed(read_records(spark, folder), spec, keep)))


def _accepted_all(spark: SparkSession, folder: str, keep=None, with_keys=False) -> DataFrame:
    t = all_typed(spark, folder, keep=keep, with_keys=with_keys).filter(F.col("reject_reason").isNull())
    return c.dedupe_rows(t)


def change_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted change rows per target, hour (UTC) and change type."""
    t = _accepted_all(spark, folder, keep=["timestamp"])
    return (t.groupBy("target_name", utc_hour("timestamp").alias("hour_start"), "change_type")
            .agg(F.count(F.lit(1)).alias("rows")))


def distinct_keys_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct keys changed, and accepted rows, per target and UTC day."""
    t = _accepted_all(spark, folder, keep=["timestamp"], with_keys=True)
    return (t.groupBy("target_name", utc_date("timestamp").alias("day"))
            .agg(F.count_distinct("key_text").alias("keys"), F.count(F.lit(1)).alias("changes")))


def distinct_keys_per_day_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per target and day (HyperLogLog++, ``rsd`` error).

    A sketch ignores repeated keys, so copies of records need no removal and
    the whole job is one map-side-combined aggregate.
    """
    t = all_typed(spark, folder, keep=["timestamp"], with_keys=True).filter(F.col("reject_reason").isNull())
    return (t.groupBy("target_name", utc_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct("key_text", rsd).alias("approx_keys")))


def replication_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of publish time minus modify_date, per target.

    ``percentile_approx`` keeps a mergeable sketch per group, so each target
    is summarised map-side; rank error is about 1/accuracy of n.
    """
    specs = [s for s in c.specs(spark, folder) if "modify_date" in s.column_names]
    t = routed_rows(c.row_images(read_records(spark, folder)), specs, keep=["timestamp"],
                    shared={"modify_date": "string"})
    t = c.dedupe_rows(t.filter(F.col("reject_reason").isNull())
                      .select("target_name", *POS, "timestamp", "modify_date"))
    modified = F.try_to_timestamp(F.concat("modify_date", F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    d = (t.withColumn("_m", modified).filter(F.col("_m").isNotNull())
         .withColumn("delay", ((F.unix_micros("timestamp") - F.unix_micros("_m")) / F.lit(1_000_000.0)).cast("double")))
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return (d.groupBy("target_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("target_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def key_lifecycle_member(spark: SparkSession, folder: str) -> DataFrame:
    """Per member id: inserts, updates, deletes, whether live now, first and last offsets."""
    m = member_rows(spark, folder).withColumn("_order", record_order())
    return (m.groupBy("id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("change_type") == "INSERT", 1)).alias("inserts"),
        F.count(F.when(F.col("change_type") == "UPDATE", 1)).alias("updates"),
        F.count(F.when(F.col("change_type") == "DELETE", 1)).alias("deletes"),
        (~F.max(F.struct("_order", "is_deleted"))["is_deleted"]).alias("is_live"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


def modify_date_regressions(spark: SparkSession, folder: str, bucket_width: int = 1 << 16) -> DataFrame:
    """Member ids whose modify_date goes backwards along the log order."""
    m = member_rows(spark, folder).select("id", *ORDER, "modify_date")
    m = prefix_max(m, ["id"], ORDER, offset_bucket("offset", bucket_width), "modify_date", "_prior")
    regress = F.col("modify_date").isNotNull() & (F.col("modify_date") < F.col("_prior"))
    return (m.groupBy("id").agg(F.count(F.lit(1)).alias("changes"),
                                F.count(F.when(regress, 1)).alias("regressions"))
            .filter(F.col("regressions") > 0))


def changed_columns_per_update(spark: SparkSession, folder: str, bucket_width: int = 1 << 16) -> DataFrame:
    """For each member UPDATE with an earlier row, the columns that differ from it."""
    spec = c.spec(spark, folder, c.MEMBER)
    values = spec.value_columns
    m = member_rows(spark, folder).select("id", *ORDER, "change_type", *values)
    m = neighbor(m, ["id"], ORDER, offset_bucket("offset", bucket_width), values, "_prev")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(v).eqNullSafe(F.col("_prev")[v]), F.lit(v)) for v in values]))
    return (m.filter((F.col("change_type") == "UPDATE") & F.col("_prev").isNotNull())
            .select("topic", "partition", "offset", "pos", "id", changed.alias("changed_columns")))


def scd2_member_history(spark: SparkSession, folder: str, bucket_width: int = 1 << 16) -> DataFrame:
    """Every version of each member with the log positions where it began and ended."""
    spec = c.spec(spark, folder, c.MEMBER)
    values = spec.value_columns
    bucket = offset_bucket("offset", bucket_width)
    m = member_rows(spark, folder).select("id", *ORDER, "is_deleted", *values)
    m = ordered_scan(m, ["id"], ORDER, bucket, next=("_next", ["offset", "pos"]),
                     count_upto=[(~F.col("is_deleted"), "_versions")])
    return (m.filter(~F.col("is_deleted"))
            .select("id", F.col("_versions").cast("int").alias("version_no"), *values,
                    F.col("offset").alias("from_offset"), F.col("pos").alias("from_pos"),
                    F.col("_next")["offset"].alias("to_offset"), F.col("_next")["pos"].alias("to_pos"),
                    F.col("_next").isNull().alias("is_current")))


def key_change_bursts(spark: SparkSession, folder: str, quiet_minutes: int = 10,
                      bucket_seconds: int = 60) -> DataFrame:
    """Sessions of each member id's changes, split by quiet gaps of ``quiet_minutes`` or more.

    Sessions are found with ordered scans over time slices, so a hot key's
    changes are spread over many tasks instead of one.
    """
    gap = quiet_minutes * 60 * 1_000_000
    m = member_rows(spark, folder, keep=["timestamp"]).select("id", "timestamp", *ORDER)
    order = ["timestamp", *ORDER]
    bucket = time_bucket("timestamp", bucket_seconds)
    m = neighbor(m, ["id"], order, bucket, ["timestamp"], "_prev")
    starts = (F.col("_prev").isNull()
              | (F.unix_micros("timestamp") - F.unix_micros(F.col("_prev")["timestamp"]) >= gap))
    m = m.withColumn("_start", F.when(starts, F.col("timestamp")))
    m = prefix_max(m, ["id"], order, bucket, "_start", "session_start", inclusive=True)
    return (m.groupBy("id", "session_start")
            .agg(F.count(F.lit(1)).alias("changes"), F.max("timestamp").alias("_last"))
            .select("id", "session_start",
                    (F.col("_last") + F.expr(f"INTERVAL {quiet_minutes} MINUTES")).alias("session_end"),
                    "changes"))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row-image fields the spec lacks ('extra') and spec columns images lack ('missing').

    One pass: each row image is routed to its spec and compared with that
    spec's column list.
    """
    rows = c.row_images(read_records(spark, folder))
    target, cols = F.lit(None).cast("string"), F.lit(None).cast("array<string>")
    for s in reversed(c.specs(spark, folder)):
        mine = (F.col("database") == s.source_database) & (F.col("table") == s.source_table)
        target = F.when(mine, F.lit(s.target_name)).otherwise(target)
        cols = F.when(mine, F.array(*[F.lit(n) for n in s.column_names])).otherwise(cols)
    fields = F.map_keys("_row")
    d = c.dedupe_rows(rows.select(target.alias("target_name"), *POS, F.array_except(fields, cols).alias("_extra"),
                                  F.array_except(cols, fields).alias("_missing"))
                      .filter(F.col("target_name").isNotNull()))
    drift = F.explode(F.array_union(
        F.transform("_extra", lambda f: F.struct(f.alias("field"), F.lit("extra").alias("drift"))),
        F.transform("_missing", lambda f: F.struct(f.alias("field"), F.lit("missing").alias("drift")))))
    return (d.select("target_name", drift.alias("_d"))
            .groupBy("target_name", F.col("_d")["field"].alias("field"), F.col("_d")["drift"].alias("drift"))
            .agg(F.count(F.lit(1)).alias("rows")))


def quarantine_rejects(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """Every rejected message and row image with its reason and payload text.

    One pass: each message is parsed once; a rejected message gives one
    row (no position, no target) and a valid one gives its row images,
    converted by the rules of the spec that routes them.  With ``write``
    the rejects are stored in a quarantine table below the checkpoint root
    and read back from it.  (The streaming mirror quarantines the same rows
    batch by batch while it keeps running.)
    """
    msgs = c.messages(read_records(spark, folder))
    bad_msg = F.col("reject_reason").isNotNull()
    rows = msgs.select("topic", "partition", "offset", "payload", F.col("type").alias("change_type"),
                       F.when(~bad_msg, F.col("database")).alias("database"), "table",
                       F.col("reject_reason").alias("_msg_reason"),
                       F.posexplode_outer(F.when(~bad_msg, F.col("_elems"))).alias("pos", "_row"))
    t = routed_rows(rows.withColumn("pos", F.col("pos").cast("int")), c.specs(spark, folder),
                    keep=["payload", "_msg_reason"], keep_unrouted=True)
    out = t.select("topic", "partition", "offset", "pos",
                   F.when(F.col("_msg_reason").isNull(), F.col("target_name")).alias("target_name"),
                   F.coalesce("_msg_reason", "reject_reason").alias("reject_reason"), "payload")
    rejects = c.dedupe_rows(out.filter(F.col("reject_reason").isNotNull()))
    if not write:
        return rejects
    path = write_parquet(rejects, f"{new_run_dir(spark, 'quarantine')}/rejects")
    return spark.read.schema(rejects.schema).parquet(path)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages and rows per topic, target and reason."""
    q = quarantine_rejects(spark, folder, write=False).drop("payload")
    return q.groupBy("topic", "target_name", "reject_reason").agg(F.count(F.lit(1)).alias("rejects"))


def reject_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and producer hour: records, rejected messages, rejected rows and the reject share.

    Watches source quality over time: ``reject_share`` is the share of
    distinct non-blank records that were rejected whole or had at least one
    rejected row.  One pass over the records; copies count once.
    """
    msgs = c.messages(read_records(spark, folder))
    bad_msg = F.col("reject_reason").isNotNull()
    rows = msgs.select("topic", "partition", "offset", "timestamp", F.col("type").alias("change_type"),
                       F.when(~bad_msg, F.col("database")).alias("database"), "table",
                       F.col("reject_reason").alias("_msg_reason"),
                       F.posexplode_outer(F.when(~bad_msg, F.col("_elems"))).alias("pos", "_row"))
    t = routed_rows(rows.withColumn("pos", F.col("pos").cast("int")), c.specs(spark, folder),
                    keep=["timestamp", "_msg_reason"], keep_unrouted=True)
    per_record = (t.groupBy("topic", "partition", "offset")
                  .agg(F.min("timestamp").alias("timestamp"),
                       F.max(F.col("_msg_reason").isNotNull().cast("int")).alias("_bad_msg"),
                       F.count_distinct(F.when(F.col("reject_reason").isNotNull() & F.col("_msg_reason").isNull(),
                                               F.col("pos"))).alias("_bad_rows")))
    return (per_record.groupBy("topic", utc_hour("timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("_bad_msg").cast("bigint").alias("rejected_messages"),
                 F.sum("_bad_rows").cast("bigint").alias("rejected_rows"),
                 (F.sum(((F.col("_bad_msg") > 0) | (F.col("_bad_rows") > 0)).cast("int"))
                  / F.count(F.lit(1))).cast("double").alias("reject_share")))


def key_change_rate_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per target and UTC day, the ``k`` keys with the most accepted changes.

    Finds hot rows before they skew keyed state.  Changes are counted per
    (target, day, key) with a map-side-combined aggregate; the per-day
    ranking is a window limited to ``k`` rows, which Spark also applies
    before the shuffle, so no day's keys are gathered in one task.  Ties go
    to the smaller key text.
    """
    t = _accepted_all(spark, folder, keep=["timestamp"], with_keys=True)
    counts = (t.groupBy("target_name", utc_date("timestamp").alias("day"), "key_text")
              .agg(F.count(F.lit(1)).alias("changes")))
    w = Window.partitionBy("target_name", "day").orderBy(F.desc("changes"), F.asc("key_text"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("target_name", "day", "rank", "key_text", "changes"))
