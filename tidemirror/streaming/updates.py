"""A stream of the rows that change, from state that Spark keeps.

The newest change of every key is a streaming aggregate.  In update mode each
batch gives only the keys that it touched, with their newest row, so a sink
that upserts by key stays current without reading its table.  The state is
kept in the checkpoint: a restarted stream continues with it, and an old or
repeated change that arrives late gives the newest row again, never an older
one.

The state holds one row for each key that ever had a change, deleted ones
included.  Beyond a few million keys a task, use Spark's RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemirror.functions.order import record_order
from tidemirror.operators.envelope import explode_rows, parse_messages, with_payload
from tidemirror.operators.state import newest_per_key
from tidemirror.operators.typed import accepted, typed_rows
from tidemirror.sinks import write_parquet
from tidemirror.spec import TableSpec


def changed_rows(records: DataFrame, spec: TableSpec) -> DataFrame:
    """The newest change per key of a stream of records, for output mode ``update``.

    Columns: those of the target, ``is_deleted`` and ``_order``.
    """
    rows = typed_rows(explode_rows(parse_messages(with_payload(records))), spec)
    changes = accepted(rows).withColumn("_order", record_order())
    return newest_per_key(changes, list(spec.key_columns), spec.value_columns).select(
        *spec.column_names, "is_deleted", "_order")


def start_updates(records: DataFrame, spec: TableSpec, checkpoint: str, apply: Callable[[DataFrame, int], None],
                  available_now: bool = True) -> StreamingQuery:
    """Call ``apply(rows, batch_id)`` with the changed rows of each batch."""
    writer = (changed_rows(records, spec).writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


class UpdateLog:
    """Keeps the changed rows of each batch in a folder of its own; a repeated batch replaces itself."""

    def __init__(self, spec: TableSpec, path: str):
        self.spec, self.path = spec, path.rstrip("/")

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        write_parquet(rows, f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All updates with their ``batch_id``."""
        return spark.read.option("basePath", self.path).parquet(self.path)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Per batch: changed keys, and how many of them are deleted."""
        return (self.read(spark).groupBy(F.col("batch_id").cast("bigint").alias("batch_id"))
                .agg(F.count("*").alias("changed_keys"), F.count_if("is_deleted").alias("deleted_keys")))
