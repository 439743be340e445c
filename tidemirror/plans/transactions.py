"""Jobs that respect what a source did in one step: whole transactions, and rows that change their key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemirror.operators.envelope import explode_rows, parse_messages, with_payload
from tidemirror.operators.rekey import changes_of_keys
from tidemirror.operators.state import latest_state
from tidemirror.operators.typed import routed_rows
from tidemirror.session import new_run_dir
from tidemirror.sinks import read_or_empty, write_parquet
from tidemirror.spec import TableSpec
from tidemirror.streaming.committed_files import CommittedFiles, committed, is_committed, is_written
from tidemirror.streaming.mirror import run_tag

TRANSACTION_SCHEMA = ("target_name string, topic string, partition int, offset bigint, change_type string, n_rows int, "
                      "keys array<string>, rows array<string>")
FOUND_SCHEMA = TRANSACTION_SCHEMA + ", payload string, whole boolean"
RECORD = ["topic", "partition", "offset"]


def mirrored_with_key_changes(spark: SparkSession, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Write the current rows of a target whose source may change keys, and read them back.

    ``rows`` comes from :func:`tidemirror.operators.rekey.rows_with_former_values`.
    """
    current = latest_state(changes_of_keys(rows, spec), list(spec.key_columns), spec.value_columns)
    path = write_parquet(current, f"{new_run_dir(spark, 'key-changes')}/{spec.target_name}")
    return spark.read.schema(spec.spark_schema()).parquet(path)


def transactions(records: DataFrame, specs: list[TableSpec]) -> DataFrame:
    """One row per message of a declared target, with its typed rows as JSON in ``rows``.

    ``whole`` is false if any row was rejected, and only then is the ``payload``
    kept.  Copies of a record count once.
    """
    routed = routed_rows(explode_rows(parse_messages(with_payload(records))), specs, keep=["payload"], images=True)
    image = F.coalesce(*[F.to_json(f"_image_{i}", {"ignoreNullFields": "false"}) for i in range(len(specs))])
    rows = F.array_sort(F.collect_set(F.struct("pos", "key_text", image.alias("image"))))
    rejected = F.col("reject_reason").isNotNull()
    return (routed.groupBy("target_name", *RECORD)
            .agg(F.first("change_type").alias("change_type"), rows.alias("_rows"), F.first(F.when(rejected, F.col("payload")), ignorenulls=True).alias("payload"),
                 F.every(~rejected).alias("whole"))
            .select("target_name", *RECORD, "change_type", F.size("_rows").alias("n_rows"),
                    F.col("_rows.key_text").alias("keys"), F.col("_rows.image").alias("rows"), "payload", "whole"))


class TransactionWriter:
    """``foreachBatch`` function that delivers transactions all or nothing and exactly once.

    A transaction with a rejected row goes to ``quarantine/`` as a whole.  The
    others are added to ``store/`` in files that readers see together, once
    every task has ended.  A batch that is already there is skipped, and so is
    a transaction that an earlier batch delivered.  The transactions found in a
    batch are first kept in ``found/``, so a batch that failed while it was
    delivered is not parsed again.  Other specs find them anew.
    """

    def __init__(self, specs: list[TableSpec], root: str, run: str, files: type[CommittedFiles] = CommittedFiles,
                 after_write: Callable[[int], None] | None = None):
        self.specs, self.root, self.run, self.files, self.after_write = specs, root, run, files, after_write

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{self.run}-{batch_id}"
        if not is_committed(f"{self.root}/store", name):
            found = self.found(batch, name)
            write_parquet(found.filter(~F.col("whole")).select("target_name", *RECORD, "payload"),
                          f"{self.root}/quarantine/batch={name}")
            # Copies follow soon, so only files that reach this batch's offsets are read.
            lowest = found.agg(F.min("offset")).first()[0]
            before = delivered(spark, self.root).filter(F.col("offset") >= F.lit(lowest)).select(*RECORD)
            spark.dataSource.register(self.files)
            (found.filter("whole").drop("whole", "payload").join(before, RECORD, "left_anti")
             .select(*[c.split()[0] for c in TRANSACTION_SCHEMA.split(", ")])
             .write.format(self.files.name()).option("batch", name).mode("append").save(f"{self.root}/store"))
        if self.after_write is not None:
            self.after_write(batch_id)

    def found(self, batch: DataFrame, name: str) -> DataFrame:
        """The batch's transactions, from an earlier attempt if that has found them all."""
        path = f"{self.root}/found/batch={name}-{run_tag(repr(self.specs))}"
        if not is_written(path):
            write_parquet(transactions(batch, self.specs), path)
        return batch.sparkSession.read.schema(FOUND_SCHEMA).parquet(path)


def delivered(spark: SparkSession, root: str) -> DataFrame:
    """The transactions that readers see."""
    return committed(spark, f"{root}/store", TRANSACTION_SCHEMA)


def held_back(spark: SparkSession, root: str) -> DataFrame:
    """The messages that were quarantined because a row was rejected."""
    schema = "target_name string, topic string, partition int, offset bigint, payload string"
    return read_or_empty(spark, schema, f"{root}/quarantine").select(
        "target_name", *RECORD, "payload").dropDuplicates(RECORD)


def deliver_transactions(records: DataFrame, specs: list[TableSpec], root: str,
                         files: type[CommittedFiles] = CommittedFiles,
                         after_write: Callable[[int], None] | None = None) -> None:
    """Deliver a stream of records to its present end; started again, it continues there."""
    checkpoint = f"{root}/checkpoint"
    (records.writeStream.foreachBatch(TransactionWriter(specs, root, run_tag(checkpoint), files, after_write))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
