"""Jobs over ledger lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemirror.plans import common as c
from tidemirror.session import new_run_dir
from tidemirror.sources.records import stream_table
from tidemirror.streaming.closings import DayClosings


def account_day_closings(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Closing balance, lines, least and greatest amount per day, account and currency, kept by a stream."""
    root = new_run_dir(spark, "day-closings")
    sink = DayClosings(c.spec(spark, folder, c.LEDGER_LINE), root)
    (stream_table(spark, folder, max_files_per_trigger=max_files_per_trigger).writeStream.foreachBatch(sink)
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return sink.read(spark)
