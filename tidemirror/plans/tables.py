"""Jobs over mirrored tables: base tables, point-in-time states, downstream reports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F, Window

from tidemirror.functions.order import record_order
from tidemirror.operators.envelope import parse_messages, explode_rows
from tidemirror.operators.state import apply_changes, latest_state, newest_per_key, fold_targets, target_rows
from tidemirror.operators.typed import accepted, typed_rows, routed_rows
from tidemirror.plans import common as c
from tidemirror.plans.analytics import quarantine_rejects
from tidemirror.plans.log import committed_ends
from tidemirror.plans.state import latest_state_member, latest_state_of
from tidemirror.session import new_run_dir
from tidemirror.sinks import publish_location, write_parquet
from tidemirror.sources.archive import read_payload_archive
from tidemirror.sources.records import read_records
from tidemirror.sources.tables import read_member_base, read_offset_commits, read_table_specs
from tidemirror.spec import TableSpec, specs_dataframe
from tidemirror.streaming import mirror as m





def member_base(spark: SparkSession, folder: str) -> DataFrame:
    """The stored member table under exposed names, bound by the column mapping."""
    spec = c.spec(spark, folder, c.MEMBER)
    return c.member_exposed(read_member_base(spark, folder), spec)


def column_mapping_rename(spark: SparkSession, folder: str, inverse: bool = False) -> DataFrame:
    """Current members renamed to the stored names (or back, with ``inverse``) in one select."""
    spec = c.spec(spark, folder, c.MEMBER)
    df = latest_state_member(spark, folder)
    mapping = spec.stored_to_exposed() if inverse else spec.exposed_to_stored()
    return rename(df, mapping)


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename every column in a single projection, so no name collides midway."""
    return df.select(*[F.col(f"`{col}`").alias(mapping.get(col, col)) for col in df.columns])


def _member_changes(spark: SparkSession, folder: str, records: DataFrame | None = None) -> tuple[TableSpec, DataFrame]:
    spec = c.spec(spark, folder, c.MEMBER)
    return spec, c.changes(records if records is not None else read_records(spark, folder), spec)


def full_replay_member(spark: SparkSession, folder: str) -> DataFrame:
    """member_base after replaying the whole topic from the earliest offset.

    Newest change per id decides: DELETE removes (base row too), anything
    else replaces or inserts; untouched ids keep their base row.
    """
    spec, ch = _member_changes(spark, folder)
    return apply_changes(member_base(spark, folder), ch, ["id"], spec.value_columns)


def upsert_member_base(spark: SparkSession, folder: str) -> DataFrame:
    """member_base with each id's newest non-delete change applied; deletes ignored."""
    spec, ch = _member_changes(spark, folder)
    return apply_changes(member_base(spark, folder), ch, ["id"], spec.value_columns, deletes=False)


def delete_from_member_base(spark: SparkSession, folder: str) -> DataFrame:
    """member_base without the ids whose newest change is a DELETE; upserts not applied."""
    spec, ch = _member_changes(spark, folder)
    return apply_changes(member_base(spark, folder), ch, ["id"], spec.value_columns, upserts=False)


def compact_changes(ch: DataFrame, spec: TableSpec) -> DataFrame:
    """Newest change per key with its image, tombstone flag and log position."""
    n = newest_per_key(ch, list(spec.key_columns), spec.value_columns)
    o = F.col("_order")
    return n.select(*spec.key_columns, *spec.value_columns, "is_deleted", o["topic"].alias("src_topic"),
                    o["partition"].alias("src_partition"), o["offset"].alias("src_offset"),
                    o["pos"].alias("src_pos"))


def compact_change_table(spark: SparkSession, folder: str, table_name: str = "ods.member_changes") -> DataFrame:
    """Rewrite the stored member change table to one newest change per id, tombstones kept.

    The records are applied by the mirror's batch writer, which stores each
    batch's newest change per key; the stored table is then compacted into
    a new version folder and the published name is repointed to it.  The
    result is read back through that name with the log position of each
    row's change.
    """
    spec = c.spec(spark, folder, c.MEMBER)
    root = new_run_dir(spark, "member-change-table")
    m.MirrorBatchWriter([spec], root)(read_records(spark, folder), 0)
    k = m.compact_mirror(spark, root, spec)
    if k is None:
        return spark.createDataFrame([], spec.spark_schema() + ", is_deleted boolean, src_topic string, "
                                                               "src_partition int, src_offset bigint, src_pos int")
    stored = publish_location(spark, table_name, m.compacted_rows_path(root, spec, k))
    o = F.col(m.ORDER_COL)
    return stored.select(*spec.column_names, F.col(m.DELETED_COL).alias("is_deleted"),
                         o["topic"].alias("src_topic"), o["partition"].alias("src_partition"),
                         o["offset"].alias("src_offset"), o["pos"].alias("src_pos"))


def state_as_of_time(spark: SparkSession, folder: str, as_of: str = "2026-03-05 12:00:00") -> DataFrame:
    """ods.member given only records produced at or before ``as_of`` (UTC), in log order."""
    cutoff = F.to_timestamp(F.lit(as_of + "Z"), "yyyy-MM-dd HH:mm:ssX")
    records = read_records(spark, folder).filter(F.col("timestamp") <= cutoff)
    spec, ch = _member_changes(spark, folder, records)
    return latest_state(ch, ["id"], spec.value_columns)


def _checkpointed_records(spark: SparkSession, folder: str, query_name: str) -> DataFrame:
    """Records the stopped query had committed: below each partition's resume point."""
    limits = committed_ends(spark, folder).filter(F.col("query_name") == query_name).drop("query_name")
    return (read_records(spark, folder).join(limits, ["topic", "partition"])
            .filter(F.col("offset") < F.col("resume_offset")).drop("resume_offset"))


def state_at_checkpoint(spark: SparkSession, folder: str, query_name: str = "mirror_shop") -> DataFrame:
    """The ods.member rows the stopped run had published at its last commit."""
    spec, ch = _member_changes(spark, folder, _checkpointed_records(spark, folder, query_name))
    return latest_state(ch, ["id"], spec.value_columns)


def net_changes_between(spark: SparkSession, folder: str, query_name: str = "mirror_shop") -> DataFrame:
    """Ids inserted, deleted or updated between the checkpointed state and the final state.

    One fold: per id, the newest change overall and the newest change among
    the records the stopped run had committed are found in the same
    aggregate, then compared.
    """
    spec = c.spec(spark, folder, c.MEMBER)
    values = spec.value_columns
    limits = committed_ends(spark, folder).filter(F.col("query_name") == query_name).drop("query_name")
    records = read_records(spark, folder).join(limits, ["topic", "partition"], "left")
    ch = c.changes(records, spec, keep=["resume_offset"])
    in_a = F.col("resume_offset").isNotNull() & (F.col("offset") < F.col("resume_offset"))
    change = F.struct("_order", "is_deleted", F.struct(*values).alias("v"))
    n = ch.groupBy("id").agg(F.max(change).alias("_b"), F.max(F.when(in_a, change)).alias("_a"))
    a_live = F.col("_a").isNotNull() & ~F.col("_a")["is_deleted"]
    b_live = ~F.col("_b")["is_deleted"]
    kind = (F.when(~a_live & b_live, F.lit("inserted"))
            .when(a_live & ~b_live, F.lit("deleted"))
            .when(a_live & b_live & ~F.col("_a")["v"].eqNullSafe(F.col("_b")["v"]), F.lit("updated")))
    live_b = F.when(b_live, F.col("_b")["v"])
    return (n.withColumn("change_kind", kind).filter(F.col("change_kind").isNotNull())
            .select("id", "change_kind", *[live_b[v].alias(v) for v in values]))


def lookup_member_by_id(spark: SparkSession, folder: str,
                        ids: tuple = (10, "1000", 1001, 2147483647)) -> DataFrame:
    """Current ods.member rows for a list of ids given as integers or decimal strings.

    The ids are converted to the key type first; the filter on the key moves
    below the per-key aggregate, so only the requested keys are shuffled.
    """
    wanted = set()
    for i in ids:
        if not re.fullmatch(r"[+-]?[0-9]+", str(i).strip(), re.ASCII):
            continue
        v = int(str(i).strip())
        if -(1 << 31) <= v < (1 << 31):
            wanted.add(v)
    return latest_state_member(spark, folder).filter(F.col("id").isin(sorted(wanted)))


def _members_and_orders(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Replayed members and current orders, both folded from one pass over the records.

    The fold (one row per target and key) is checkpointed to the shared
    checkpoint folder, so both targets read it instead of parsing the log
    again; it is far smaller than the log.
    """
    specs = [c.spec(spark, folder, c.MEMBER), c.spec(spark, folder, c.ORDER_HEAD)]
    routed = (routed_rows(c.row_images(read_records(spark, folder)), specs, images=True)
              .withColumn("_order", record_order()))
    folded = fold_targets(routed, specs).checkpoint()
    live = target_rows(folded, specs, c.MEMBER)
    gone = target_rows(folded, specs, c.MEMBER, deleted=True).select("id")
    base = member_base(spark, folder)
    members = base.join(live.select("id").unionByName(gone), "id", "left_anti").unionByName(live)
    return members, target_rows(folded, specs, c.ORDER_HEAD)


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders whose member is null or not a current member."""
    members, orders = _members_and_orders(spark, folder)
    return (orders.join(members.select(F.col("id").alias("member_id")), "member_id", "left_anti")
            .select("id", "member_id", "status", "amount"))


def member_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per current member: number of current orders and their exact total amount.

    Orders are aggregated per member before the join, so the join is one
    row per member on both sides whatever the skew of orders.  Members and
    orders are folded from a single pass over the records.
    """
    members, orders = _members_and_orders(spark, folder)
    per_member = (orders.groupBy(F.col("member_id").alias("id"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_total")))
    return (members.select("id", "name").join(per_member, "id", "left")
            .select("id", "name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_orders"),
                    F.coalesce("_total", F.lit(0)).cast("decimal(38,9)").alias("total_amount")))


def ledger_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger and currency: current lines and their exact balance."""
    lines = latest_state_of(spark, folder, c.LEDGER_LINE)
    return (lines.groupBy("ledger_id", "currency")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(38,9)").alias("balance")))


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders per status with their exact total amount."""
    orders = latest_state_of(spark, folder, c.ORDER_HEAD)
    return (orders.groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(38,9)").alias("total_amount")))


def archive_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines parsed like topic payloads (blank lines skipped)."""
    return parse_messages(read_payload_archive(spark, folder), payload="value")


def read_archive_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-blank archive line described like a topic payload, with its reject reason.

    Rejected lines are also written to a quarantine folder below the
    checkpoint root, with their text.
    """
    described = archive_messages(spark, folder).select("file_name", "line_no", "type", "database", "table",
                                                       "n_rows", "reject_reason", F.col("value").alias("line"))
    path = write_parquet(described, new_run_dir(spark, "archive-described"))
    described = spark.read.parquet(path)
    write_parquet(described.filter(F.col("reject_reason").isNotNull()).select("file_name", "line_no",
                                                                             "reject_reason", "line"),
                  new_run_dir(spark, "archive-quarantine"))
    return described.drop("line")


def archive_changes(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Accepted changes of one target from the archive, ordered before every topic record."""
    # Archive positions get reserved names: a target may have its own line_no.
    rows = explode_rows(archive_messages(spark, folder).withColumnRenamed("file_name", "_src_file")
                        .withColumnRenamed("line_no", "_src_line"))
    rows = (rows.withColumn("topic", F.lit(None).cast("string"))
            .withColumn("partition", F.lit(None).cast("int"))
            .withColumn("offset", F.lit(None).cast("bigint")))
    t = accepted(typed_rows(rows, spec, keep=["_src_file", "_src_line"]))
    return t.withColumn("_order", record_order(src=0, file_name="_src_file", line_no="_src_line", offset=None,
                                               partition=None, topic=None))


def archive_row_rejects(spark: SparkSession, folder: str, specs: list[TableSpec]) -> DataFrame:
    """Rejected archive lines and rejected row images of archive lines, with reasons."""
    msgs = archive_messages(spark, folder)
    bad_msg = F.col("reject_reason").isNotNull()
    rows = msgs.select(F.col("file_name").alias("_src_file"), F.col("line_no").alias("_src_line"),
                       F.col("value").alias("line"), F.col("type").alias("change_type"),
                       F.when(~bad_msg, F.col("database")).alias("database"), "table",
                       F.col("reject_reason").alias("_msg_reason"),
                       F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
                       F.lit(None).cast("bigint").alias("offset"),
                       F.posexplode_outer(F.when(~bad_msg, F.col("_elems"))).alias("pos", "_row"))
    t = routed_rows(rows.withColumn("pos", F.col("pos").cast("int")), specs,
                    keep=["_src_file", "_src_line", "line", "_msg_reason"], keep_unrouted=True)
    return (t.select(F.col("_src_file").alias("file_name"), F.col("_src_line").alias("line_no"), "pos",
                     F.when(F.col("_msg_reason").isNull(), F.col("target_name")).alias("target_name"),
                     F.coalesce("_msg_reason", "reject_reason").alias("reject_reason"), "line")
            .filter(F.col("reject_reason").isNotNull()))


def backfill_from_archive_member(spark: SparkSession, folder: str) -> DataFrame:
    """member_base, then the text archive, then the topic records, folded in that order.

    The rebuilt table is written to a new folder below the checkpoint root
    (and read back), and rejected archive lines and rows to a quarantine
    folder beside it.
    """
    spec = c.spec(spark, folder, c.MEMBER)
    cols = ["id", *spec.value_columns, "is_deleted", "_order"]
    both = archive_changes(spark, folder, spec).select(*cols).unionByName(
        c.changes(read_records(spark, folder), spec).select(*cols))
    root = new_run_dir(spark, "member-backfill")
    write_parquet(archive_row_rejects(spark, folder, [spec]), f"{root}/quarantine")
    path = write_parquet(apply_changes(member_base(spark, folder), both, ["id"], spec.value_columns),
                         f"{root}/ods.member")
    return spark.read.schema(spec.spark_schema()).parquet(path)


def mirror_all_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Per spec: accepted rows from the archive and from the records, and final live rows.

    Each target starts empty and folds archive changes before topic
    changes.  Each source is parsed once for all targets: rows are routed
    and keyed by their spec (the typed key as text), folded per (target,
    key), and counted per target; targets without changes report zeros.
    """
    specs = c.specs(spark, folder)
    arch_rows = explode_rows(archive_messages(spark, folder).withColumnRenamed("file_name", "_src_file")
                             .withColumnRenamed("line_no", "_src_line"))
    arch_rows = (arch_rows.withColumn("topic", F.lit(None).cast("string"))
                 .withColumn("partition", F.lit(None).cast("int")).withColumn("offset", F.lit(None).cast("bigint")))
    arch = (routed_rows(arch_rows, specs, keep=["_src_file", "_src_line"], images=True)
            .filter(F.col("reject_reason").isNull())
            .withColumn("_order", record_order(src=0, file_name="_src_file", line_no="_src_line", offset=None,
                                               partition=None, topic=None))
            .withColumn("_kind", F.lit("archive")))
    recs = (routed_rows(c.row_images(read_records(spark, folder)), specs, images=True)
            .filter(F.col("reject_reason").isNull())
            .withColumn("_order", record_order()).withColumn("_kind", F.lit("record")))
    images = [f"_image_{i}" for i in range(len(specs))]
    cols = ["target_name", "key_text", "change_type", "_order", "_kind", *images]
    both = arch.select(*cols).unionByName(recs.select(*cols))
    root = new_run_dir(spark, "mirror-all-backfill")
    write_parquet(archive_row_rejects(spark, folder, specs), f"{root}/quarantine/archive")
    write_parquet(quarantine_rejects(spark, folder, write=False), f"{root}/quarantine/records")
    # Newest change per target and key, tombstones kept; then one table of live rows per target.
    newest = (both.groupBy("target_name", "key_text")
              .agg(F.max(F.struct("_order", (F.col("change_type") == "DELETE").alias("is_deleted"), *images))
                   .alias("_n"))
              .select("target_name", "key_text", "_n.is_deleted", "_n._order", *[f"_n.{i}" for i in images]))
    newest = spark.read.schema(newest.schema).parquet(
        write_parquet(newest, f"{root}/changes", partition_by=["target_name"]))
    for image, s in zip(images, specs, strict=True):
        write_parquet(newest.filter((F.col("target_name") == s.target_name) & ~F.col("is_deleted"))
                      .select(f"{image}.*"), f"{root}/tables/{s.target_name}")
    # Accepted rows per source: distinct positions (copies of a record count once).
    counted = both.dropDuplicates(["target_name", "_order"]).groupBy("target_name").agg(
        *[F.count(F.when(F.col("_kind") == k, 1)).alias(f"{k}_rows") for k in ("archive", "record")])
    live = newest.groupBy("target_name").agg(F.count(F.when(~F.col("is_deleted"), 1)).alias("live_rows"))
    return (specs_dataframe(spark, specs).select("target_name")
            .join(counted, "target_name", "left").join(live, "target_name", "left")
            .select("target_name", *[F.coalesce(f"{k}_rows", F.lit(0)).cast("bigint").alias(f"{k}_rows")
                                     for k in ("archive", "record", "live")]))


def in_offset_ranges(records: DataFrame, ranges: DataFrame, width: int = 1 << 20) -> DataFrame:
    """Attach to each record the columns of the range holding its offset (null when none).

    ``ranges`` has ``topic, partition, start_offset, end_offset`` (end
    exclusive, ranges of one partition disjoint) plus payload columns.  Each
    range is listed once per offset bucket of ``width`` it covers, so the
    join matches on (topic, partition, bucket) and a topic partition's
    records spread over many tasks instead of meeting in one.
    """
    payload = [c for c in ranges.columns if c not in ("topic", "partition", "start_offset", "end_offset")]
    r = (ranges.withColumn("_b", F.explode(F.sequence(F.floor(F.col("start_offset") / width),
                                                       F.floor((F.col("end_offset") - 1) / width))))
         .select(F.col("topic").alias("_r_topic"), F.col("partition").alias("_r_partition"), F.col("_b").alias("_r_b"),
                 "start_offset", "end_offset", *payload))
    rec = records.withColumn("_b", F.floor(F.col("offset") / width))
    cond = ((F.col("topic") == F.col("_r_topic")) & (F.col("partition") == F.col("_r_partition"))
            & (F.col("_b") == F.col("_r_b"))
            & (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset")))
    return rec.join(r, cond, "left").select(*records.columns, *payload)


def batched_replay_member(spark: SparkSession, folder: str, query_name: str = "mirror_shop") -> DataFrame:
    """Replay member changes batch by batch as a stopped run recorded them, then the rest.

    For every batch: how many distinct records it read and how many live
    rows the table holds after it.  Each key's newest change is computed per
    batch, carried forward across batches with a running max (a window of
    at most one row per batch and key), and live-row deltas are summed per
    batch, so the per-batch tables are never materialised.
    """
    spec = c.spec(spark, folder, c.MEMBER)
    oc = read_offset_commits(spark, folder).filter(F.col("query_name") == query_name)
    topics = [r["topic"] for r in oc.select("topic").distinct().collect()]
    batch_ids = sorted(r["batch_id"] for r in oc.select("batch_id").distinct().collect())
    final_no = len(batch_ids)
    batch_no_of = F.lit(None).cast("int")
    for i, b in enumerate(batch_ids):
        batch_no_of = F.when(F.col("batch_id") == b, F.lit(i)).otherwise(batch_no_of)
    records = read_records(spark, folder).filter(F.col("topic").isin(topics))
    tagged = (in_offset_ranges(records, oc.select("topic", "partition", "batch_id", "start_offset", "end_offset"))
              .withColumn("batch_no", F.coalesce(batch_no_of, F.lit(final_no))))
    read_counts = (tagged.select("topic", "partition", "offset", "batch_no").distinct()
                   .groupBy("batch_no").agg(F.count(F.lit(1)).alias("records_read")))
    ch = c.changes(tagged.drop("batch_id"), spec, keep=["batch_no"])
    per_batch = ch.groupBy("id", "batch_no").agg(F.max(F.struct("_order", "is_deleted")).alias("_n"))
    w = Window.partitionBy("id").orderBy("batch_no")
    state = per_batch.withColumn("_state", F.max("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    live = (~F.col("_state")["is_deleted"]).cast("int")
    deltas = (state.withColumn("_live", live)
              .withColumn("_delta", F.col("_live") - F.coalesce(F.lag("_live").over(w), F.lit(0)))
              .groupBy("batch_no").agg(F.sum("_delta").alias("_delta")))
    all_batches = spark.createDataFrame([(i,) for i in range(final_no + 1)], "batch_no int")
    out = (all_batches.join(read_counts, "batch_no", "left").join(deltas, "batch_no", "left")
           .withColumn("live_rows", F.sum(F.coalesce("_delta", F.lit(0))).over(
               Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0))))
    return out.select(F.col("batch_no").cast("int"),
                      F.coalesce("records_read", F.lit(0)).cast("bigint").alias("records_read"),
                      F.col("live_rows").cast("bigint"))


_TYPE_RE = r"(INT|BIGINT|STRING|BOOLEAN|DOUBLE|DATE|TIMESTAMP|DECIMAL\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\))"
_COLUMN_RE = r"^\s*[A-Za-z_][A-Za-z0-9_]*\s+" + _TYPE_RE + r"\s*$"


def validate_specs(specs_df: DataFrame) -> DataFrame:
    """One row per spec with ``valid`` and the first ``problem`` found, else null.

    Checks, in order: another spec with the same source ('duplicate_source'),
    a schema that isn't a list of distinct 'name TYPE' columns of known types
    ('bad_schema'), a key that is empty or not in the schema
    ('key_not_in_schema'), a mapping whose exposed names aren't the schema's
    or whose stored names repeat ignoring case ('mapping_mismatch'), and a
    bucket count below one ('bad_buckets').
    """
    parts = F.split(F.coalesce(F.col("schema_ddl"), F.lit("")), r",(?![^()]*\))")
    d = (specs_df
         .withColumn("_dups", F.count(F.lit(1)).over(Window.partitionBy("source_database", "source_table")))
         .withColumn("_parts", parts)
         .withColumn("_names", F.transform("_parts", lambda p: F.regexp_extract(p, r"^\s*(\S+)", 1)))
         .withColumn("_pairs", F.transform(F.split(F.coalesce(F.col("column_mapping"), F.lit("")), ","),
                                           lambda m: F.split(m, ":"))))
    col_ok = F.forall("_parts", lambda p: p.rlike(_COLUMN_RE) & (
        ~p.rlike(r"DECIMAL") | (
            (F.regexp_extract(p, _TYPE_RE, 2).cast("int") >= 1) & (F.regexp_extract(p, _TYPE_RE, 2).cast("int") <= 38)
            & (F.regexp_extract(p, _TYPE_RE, 3).cast("int") <= F.regexp_extract(p, _TYPE_RE, 2).cast("int")))))
    lower_names = F.transform("_names", lambda n: F.lower(n))
    bad_schema = ~col_ok | (F.size(F.array_distinct(lower_names)) != F.size("_names"))
    keys = F.coalesce(F.col("key_columns"), F.array().cast("array<string>"))
    bad_key = (F.size(keys) == 0) | ~F.forall(keys, lambda k: F.array_contains("_names", k))
    exposed = F.transform("_pairs", lambda p: F.trim(F.get(p, 0)))
    stored = F.transform("_pairs", lambda p: F.lower(F.trim(F.get(p, 1))))
    bad_map = (~F.forall("_pairs", lambda p: F.size(p) == 2)
               | (F.array_sort(exposed) != F.array_sort("_names"))
               | (F.size(F.array_distinct(stored)) != F.size(stored)))
    problem = (F.when(F.col("_dups") > 1, F.lit("duplicate_source"))
               .when(bad_schema, F.lit("bad_schema"))
               .when(bad_key, F.lit("key_not_in_schema"))
               .when(bad_map, F.lit("mapping_mismatch"))
               .when(F.coalesce(F.col("salt_buckets"), F.lit(0)) < 1, F.lit("bad_buckets")))
    return d.select("target_name", problem.isNull().alias("valid"), problem.alias("problem"))


def table_spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the declared table specs before any stream starts."""
    return validate_specs(read_table_specs(spark, folder))
