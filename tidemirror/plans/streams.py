"""Streaming jobs over the records table, each run to the end of the input.

Each job streams ``change_records.parquet`` from the folder with a fresh
checkpoint below ``spark.checkpoint.dir``, runs until all available input is
processed (``availableNow``), and returns what its sink holds afterwards.
In production the same writers run on a Kafka subscription until stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import StreamingQueryException

from tidemirror.functions.order import record_order
from tidemirror.operators.envelope import decode_payloads, explode_rows, parse_messages, with_payload
from tidemirror.operators.state import latest_state, newest_per_key
from tidemirror.operators.typed import accepted, key_text, typed_rows
from tidemirror.plans import common as c
from tidemirror.plans.tables import member_base
from tidemirror.session import new_run_dir
from tidemirror.sinks import publish_location, write_parquet
from tidemirror.sources.records import (TRANSPORT_SCHEMA, kafka_stream, parse_topics, stream_records,
                                        stream_table, subscribe)
from tidemirror.spec import specs_dataframe
from tidemirror.streaming import mirror as m
from tidemirror.streaming.updates import UpdateLog, start_updates
from tidemirror.streaming.jobs import PositionalAppend, WindowCounter
from tidemirror.streaming.sinks import (JdbcMergeSink, ROW_CHANGE_SCHEMA, RowChangeWriter, SqlTablesSink,
                                        member_change_rows, print_batch)


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def stream_mirror_member(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Mirror shop.member changes from the ods.shop topic into ods.member; the published rows."""
    spec = c.spec(spark, folder, c.MEMBER)
    root = new_run_dir(spark, "stream-mirror-member")
    records = subscribe(stream_table(spark, folder, max_files_per_trigger=max_files_per_trigger), spec.topic)
    m.start_mirror(records, [spec], root).awaitTermination()
    return m.publish_view(spark, root, spec)


def full_replay_member(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the whole ods.shop topic from the earliest offset into the existing ods.member table.

    The existing rows (member_base, under exposed names) seed the mirror;
    a new checkpoint discards earlier progress, so the stream starts from
    the earliest record.  Newest change per id decides, a DELETE removes
    even a base row, and ids no change touches keep their base row.
    """
    spec = c.spec(spark, folder, c.MEMBER)
    root = new_run_dir(spark, "full-replay-member")
    m.seed_mirror(spark, root, spec, member_base(spark, folder))
    records = subscribe(stream_table(spark, folder), spec.topic)
    m.start_mirror(records, [spec], root, checkpoint=new_run_dir(spark, "full-replay-checkpoint")).awaitTermination()
    return m.published(spark, root, spec)


def stream_mirror_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One stream over all topics feeding every spec; per target: accepted, rejected, live, deleted."""
    specs = c.specs(spark, folder)
    root = new_run_dir(spark, "stream-mirror-all")
    m.start_mirror(stream_table(spark, folder), specs, root, track_positions=True).awaitTermination()
    return summarize_mirror(spark, root, specs)


def summarize_mirror(spark: SparkSession, root: str, specs) -> DataFrame:
    """Per spec: accepted and rejected row positions, live rows and deleted keys of a mirror."""
    parts = [m.stored_positions(spark, root).select(
        "target_name", F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("kind"))]
    for s in specs:
        ch = (m.current_changes(spark, root, s).withColumnRenamed(m.DELETED_COL, "is_deleted")
              .withColumnRenamed(m.ORDER_COL, "_order"))
        newest = newest_per_key(ch, list(s.key_columns), s.value_columns)
        parts.append(newest.select(F.lit(s.target_name).alias("target_name"),
                                   F.when(F.col("is_deleted"), "deleted").otherwise("live").alias("kind")))
    counts = reduce(DataFrame.unionByName, parts).groupBy("target_name").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("accepted", "rejected", "live", "deleted")])
    return (specs_dataframe(spark, specs).select("target_name").join(counts, "target_name", "left")
            .select("target_name",
                    *[F.coalesce(k, F.lit(0)).cast("bigint").alias(a) for k, a in (
                        ("accepted", "accepted_rows"), ("rejected", "rejected_rows"), ("live", "live_rows"),
                        ("deleted", "deleted_keys"))]))


def crash_recovery_member(spark: SparkSession, folder: str, fail_after_batch: int = 0,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stop the mirror abruptly after a batch is written but before it commits, restart, finish.

    The restarted query re-runs the uncommitted batch on the same
    checkpoint; its output replaces the first attempt's.
    """
    spec = c.spec(spark, folder, c.MEMBER)
    root = new_run_dir(spark, "crash-recovery-member")
    crashed = {"done": False}

    def crash_once(batch_id: int) -> None:
        if batch_id == fail_after_batch and not crashed["done"]:
            crashed["done"] = True
            raise RuntimeError(f"stopped after writing batch {batch_id}, before its commit")

    def records():
        return subscribe(stream_table(spark, folder, max_files_per_trigger=max_files_per_trigger), spec.topic)
    try:
        m.start_mirror(records(), [spec], root, after_write=crash_once).awaitTermination()
    except StreamingQueryException:
        pass
    m.start_mirror(records(), [spec], root).awaitTermination()
    return m.published(spark, root, spec)


USAGE = ("usage: run_mirror(brokers=..., topics=..., offsets=..., security=...)\n"
         "  brokers   Kafka bootstrap servers, or file:<folder> of archived record files\n"
         "  topics    comma-separated topic names\n"
         "  offsets   earliest or latest (used only when the checkpoint is new)\n"
         "  security  PLAINTEXT or SASL_PLAINTEXT")


def validate_mirror_args(**kwargs) -> dict:
    """Check launch arguments before any read; raise ValueError with the usage text."""
    needed = {"brokers", "topics", "offsets", "security"}
    missing, extra = needed - kwargs.keys(), kwargs.keys() - needed
    if missing or extra:
        raise ValueError(f"missing {sorted(missing)} / unexpected {sorted(extra)}\n{USAGE}")
    if kwargs["offsets"] not in ("earliest", "latest"):
        raise ValueError(f"offsets must be earliest or latest, not {kwargs['offsets']!r}\n{USAGE}")
    if kwargs["security"] not in ("PLAINTEXT", "SASL_PLAINTEXT"):
        raise ValueError(f"security must be PLAINTEXT or SASL_PLAINTEXT, not {kwargs['security']!r}\n{USAGE}")
    if not kwargs["brokers"] or not kwargs["topics"]:
        raise ValueError(f"brokers and topics must not be empty\n{USAGE}")
    return kwargs


START_SCHEMA = "topic string, partition int, last_offset bigint"


def open_source(spark: SparkSession, checkpoint: str, brokers: str, topics: str, offsets: str, security: str,
                options: dict[str, str] | None = None, max_records: int | None = None) -> DataFrame:
    """The stream of records that a launched mirror reads.

    ``options`` go to the Kafka source, such as ``maxOffsetsPerTrigger`` or
    ``kafka.*`` login settings.  ``max_records`` bounds a batch.  A file of
    records is never split, so with a bound each file is a batch.

    Files of records have no broker to ask for
    their end.  So a new mirror that starts at ``latest`` stores the last
    offset of each partition beside its checkpoint, and every start with that
    checkpoint reads only what came later.
    """
    if not brokers.startswith("file:"):
        if max_records:
            options = {"maxOffsetsPerTrigger": str(max_records)} | (options or {})
        return kafka_stream(spark, brokers, topics, offsets, security,
                            min_partitions=spark.sparkContext.defaultParallelism, **(options or {}))
    path = brokers[len("file:"):]
    records = subscribe(stream_records(spark, path, 1 if max_records else None), topics)
    if offsets != "latest":
        return records
    start = f"{checkpoint.rstrip('/')}-start"
    ends = (subscribe(spark.read.schema(TRANSPORT_SCHEMA).parquet(path), topics).groupBy("topic", "partition")
            .agg(F.max("offset").alias("last_offset")))
    ends.write.mode("ignore").parquet(start)
    before = spark.read.schema(START_SCHEMA).parquet(start)
    return (records.join(before, ["topic", "partition"], "left")
            .filter(F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset")))
            .select(*records.columns))


def run_mirror(spark: SparkSession, specs, root: str, available_now: bool = True, checkpoint: str | None = None,
               processing_time: str | None = None, options: dict[str, str] | None = None, **args):
    """Launch a mirror from keyword arguments; one checkpoint per mirror, below ``root`` by default.

    The start offsets apply only to a new checkpoint; a restart continues
    from the checkpoint's offsets.
    """
    args = validate_mirror_args(**args)
    chosen = [s for s in specs if s.topic in parse_topics(args["topics"])]
    source = open_source(spark, checkpoint or f"{root}/checkpoint", options=options, **args)
    return m.start_mirror(source, chosen, root, checkpoint=checkpoint, available_now=available_now,
                          processing_time=processing_time)


def run_sql_mirror(spark: SparkSession, specs, url: str, checkpoint: str, properties: dict[str, str] | None = None,
                   options: dict[str, str] | None = None, max_records: int | None = None, available_now: bool = True,
                   processing_time: str | None = None, **args):
    """Launch a mirror that keeps SQL tables current, one per spec whose topic is subscribed.

    ``url`` and ``properties`` are those of a JDBC connection; the other
    arguments are those of :func:`run_mirror`.  Missing tables are created.
    Rejected messages and rows are kept in the folder ``<checkpoint>-rejects``.
    """
    args = validate_mirror_args(**args)
    chosen = [s for s in specs if s.topic in parse_topics(args["topics"])]
    m.check_specs(spark, chosen)
    sink = SqlTablesSink(chosen, url, properties, quarantine=f"{checkpoint.rstrip('/')}-rejects")
    sink.create_tables(spark)
    source = open_source(spark, checkpoint, options=options, max_records=max_records, **args)
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


SQL_ROW_COLUMNS = {"name": "string", "member_id": "int", "status": "string", "account": "string",
                   "amount": "decimal(38,9)", "currency": "string", "note": "string", "memo": "string",
                   "create_date": "string", "modify_date": "string"}


def launch_sql_mirror(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Launch the mirror into SQL tables; the current rows of all of them, as read back.

    Without ``url``, an embedded Derby database in the run folder is used.
    """
    specs = c.specs(spark, folder)
    root = new_run_dir(spark, "sql-mirror")
    url = url or f"jdbc:derby:{root.replace('file:', '')}/db;create=true"
    run_sql_mirror(spark, specs, url, f"{root}/checkpoint", brokers=f"file:{folder}/change_records.{{parquet}}",
                   topics="ods.shop,ods.billing", offsets="earliest", security="PLAINTEXT").awaitTermination()
    return reduce(DataFrame.unionByName, [
        sink.read(spark).select(F.lit(sink.spec.target_name).alias("target_name"), key_text(sink.spec).alias("key_text"),
                                *[(F.col(n) if n in sink.spec.column_names else F.lit(None)).cast(t).alias(n)
                                  for n, t in SQL_ROW_COLUMNS.items()])
        for sink in SqlTablesSink(specs, url).sinks])


def publish_targets(spark: SparkSession, root: str, specs) -> None:
    """Publish each target's current rows under its own SQL name, which outlives the session.

    A publication has a folder of its own, so readers of an earlier one are
    not disturbed.  With a shared metastore, other applications see the names.
    """
    out = new_run_dir(spark, "published")
    for s in specs:
        publish_location(spark, f"{s.target_name}_rows", write_parquet(m.published(spark, root, s),
                                                                       f"{out}/{m.target_dir(s.target_name)}"))
        columns = ", ".join(f"`{n}`" for n in s.column_names)
        spark.sql(f"CREATE OR REPLACE VIEW {s.target_name} AS SELECT {columns} FROM {s.target_name}_rows")


def column_profile(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows, nulls and distinct values of every column of the named tables.

    Equal values are counted before they meet, so a value that fills a column
    costs one row per task.
    """
    tables = {name: spark.table(name) for name in names}
    cells = reduce(DataFrame.unionByName, [
        t.select(F.lit(name).alias("target_name"), F.explode(F.array(*[
            F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("value")) for n in t.columns])).alias("_c"))
        .select("target_name", "_c.*") for name, t in tables.items()])
    counted = (cells.groupBy("target_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("target_name", "column_name")
               .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                    F.count("value").alias("distinct_values")))
    columns = spark.createDataFrame([(name, n) for name, t in tables.items() for n in t.columns],
                                    "target_name string, column_name string")
    return (columns.join(counted, ["target_name", "column_name"], "left")
            .select("target_name", "column_name",
                    *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("rows", "nulls", "distinct_values")]))


def publish_streamed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every target into storage, publish it by name, and profile it from a later session."""
    specs = c.specs(spark, folder)
    root = new_run_dir(spark, "streamed-tables")
    m.start_mirror(stream_table(spark, folder), specs, root).awaitTermination()
    publish_targets(spark, root, specs)
    return column_profile(spark.newSession(), [s.target_name for s in specs])


def mirror_entry_point(spark: SparkSession, folder: str) -> DataFrame:
    """Launch the mirror from arguments (archived records stand in for the broker); ods.member."""
    specs = c.specs(spark, folder)
    root = new_run_dir(spark, "mirror-main")
    run_mirror(spark, specs, root, brokers=f"file:{folder}/change_records.{{parquet}}", topics="ods.shop", offsets="earliest",
               security="PLAINTEXT").awaitTermination()
    return m.published(spark, root, c.spec(spark, folder, c.MEMBER))


def secured_stream_source(spark: SparkSession, folder: str, brokers: str | None = None,
                          security: str = "SASL_PLAINTEXT") -> DataFrame:
    """Store the records of a broker that requires a Kerberos login; the same rows as a plain read.

    The login settings are ``kafka.*`` source options, so every executor's
    consumer logs in.  Without ``brokers`` the archived records are read.
    """
    root = new_run_dir(spark, "secured-source")
    login = {"kafka.sasl.kerberos.service.name": "kafka", "kafka.sasl.mechanism": "GSSAPI"}
    records = open_source(spark, f"{root}/checkpoint", brokers or f"file:{folder}/change_records.{{parquet}}",
                          "ods.shop,ods.billing", "earliest", security, login)
    writer = (records.writeStream.format("parquet")
              .option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint"))
    _run(writer)
    return spark.read.schema(TRANSPORT_SCHEMA).parquet(f"{root}/out")


def jdbc_mirror_member(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Mirror ods.member into a SQL table by keyed merge, committed once per batch.

    Without ``url``, an embedded Derby database in the run folder is used.
    """
    spec = c.spec(spark, folder, c.MEMBER)
    root = new_run_dir(spark, "jdbc-mirror")
    url = url or f"jdbc:derby:{root.replace('file:', '')}/db;create=true"
    sink = JdbcMergeSink(spec, url, "ODS_MEMBER")
    sink.create_tables(spark)
    records = subscribe(stream_table(spark, folder), spec.topic)
    _run(records.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint"))
    return sink.read(spark)


def foreach_row_writer(spark: SparkSession, folder: str) -> DataFrame:
    """A per-row writer with open/process/close hooks keeps ods.member current; its table."""
    spec = c.spec(spark, folder, c.MEMBER)
    root = new_run_dir(spark, "foreach-writer")
    rows = member_change_rows(stream_table(spark, folder), spec)
    _run(rows.writeStream.foreach(RowChangeWriter(f"{root}/rows")).option("checkpointLocation", f"{root}/checkpoint"))
    written = (spark.read.schema(ROW_CHANGE_SCHEMA).json(f"{root}/rows/*.jsonl")
               .withColumn("_order", record_order()))
    return latest_state(written, ["id"], spec.value_columns)


def console_debug_sink(spark: SparkSession, folder: str, num_rows: int | None = None) -> DataFrame:
    """Print every micro-batch of payload text; return the rows printed over the run.

    Each batch is printed whole (or its first ``num_rows`` rows, like
    Spark's console sink) and also kept in the run folder, so the whole run
    can be read back.  Nothing is parsed or filtered.
    """
    root = new_run_dir(spark, "console")

    def show_and_keep(batch: DataFrame, batch_id: int) -> None:
        text = decode_payloads(batch).select("topic", "partition", "offset", "payload").persist()
        try:
            print_batch(text, batch_id, num_rows)
            text.write.mode("overwrite").parquet(f"{root}/printed/batch_id={batch_id}")
        finally:
            text.unpersist()
    _run(stream_table(spark, folder).writeStream.foreachBatch(show_and_keep)
         .option("checkpointLocation", f"{root}/checkpoint"))
    return (spark.read.schema("topic string, partition int, offset bigint, payload string, batch_id bigint")
            .parquet(f"{root}/printed").drop("batch_id"))


def change_rate_windows_stream(spark: SparkSession, folder: str, minutes: int = 10) -> DataFrame:
    """Records and accepted rows per topic in 10-minute windows of producer time, late ones included."""
    root = new_run_dir(spark, "change-rate")
    counter = WindowCounter(c.specs(spark, folder), root, minutes)
    _run(stream_table(spark, folder).writeStream.foreachBatch(counter).option("checkpointLocation", f"{root}/checkpoint"))
    return counter.read(spark)


ORDER_ROW_SCHEMA = ("topic string, partition int, offset bigint, pos int, id bigint, member_id int, status string, "
                    "amount decimal(38,9)")


def stream_order_rows_by_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of multi-row order transactions, in order, with their position in the message."""
    spec = c.spec(spark, folder, c.ORDER_HEAD)
    root = new_run_dir(spark, "order-transactions")

    def derive(batch: DataFrame) -> DataFrame:
        rows = explode_rows(parse_messages(with_payload(batch)).filter(F.col("n_rows") >= 2))
        return accepted(typed_rows(rows, spec)).select("topic", "partition", "offset", "pos", "id", "member_id",
                                                       "status", "amount")
    sink = PositionalAppend(derive, f"{root}/rows", ORDER_ROW_SCHEMA)
    _run(stream_table(spark, folder).writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint"))
    return sink.read(spark)


HISTORY_SCHEMA = ("topic string, partition int, offset bigint, pos int, change_type string, is_deleted boolean, "
                  "id int, name string, create_date string, modify_date string")


def member_history_rows(batch: DataFrame, spec) -> DataFrame:
    """Accepted member changes of a frame of records, typed, with their log position."""
    rows = explode_rows(parse_messages(with_payload(batch)))
    return accepted(typed_rows(rows, spec)).select("topic", "partition", "offset", "pos", "change_type",
                                                   "is_deleted", *spec.column_names)


def append_change_history(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                          table_name: str = "ods.member_history") -> DataFrame:
    """Append every accepted member change to a warehouse history table, each position once.

    The history is a Parquet table partitioned by batch, registered in the
    catalog as ``table_name`` and read back through that name.
    """
    spec = c.spec(spark, folder, c.MEMBER)
    root = new_run_dir(spark, "change-history")
    sink = PositionalAppend(lambda b: member_history_rows(b, spec), f"{root}/history", HISTORY_SCHEMA)
    _run(stream_table(spark, folder, max_files_per_trigger=max_files_per_trigger).writeStream.foreachBatch(sink)
         .option("checkpointLocation", f"{root}/checkpoint"))
    return publish_location(spark, table_name, f"{root}/history").select(*sink.read(spark).columns)


def stream_member_updates(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the member table through the rows that each batch changes; its current rows.

    A subscriber that keeps the last update of each key has the table.
    """
    spec = c.spec(spark, folder, c.MEMBER)
    root = new_run_dir(spark, "member-updates")
    log = UpdateLog(spec, f"{root}/updates")
    source = subscribe(stream_table(spark, folder, max_files_per_trigger=max_files_per_trigger), spec.topic)
    start_updates(source, spec, f"{root}/checkpoint", log).awaitTermination()
    last = log.read(spark).groupBy(*spec.key_columns).agg(F.max_by(F.struct("*"), "batch_id").alias("row"))
    return last.filter("NOT row.is_deleted").select(*[F.col("row")[n].alias(n) for n in spec.column_names])
