"""Streams of changed rows, as-of facts and their layout, on made-up records."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import MEMBER, member, msg, records
from tidemirror.operators.layout import write_interleaved
from tidemirror.sources.records import stream_records
from tidemirror.streaming.updates import UpdateLog, start_updates


def test_each_batch_gives_changed_rows_and_restarts_keep_state(spark, tmp_dir):
    log = UpdateLog(MEMBER, f"{tmp_dir}/updates")

    def run(*items):
        records(spark, items).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
        start_updates(stream_records(spark, f"{tmp_dir}/in"), MEMBER, f"{tmp_dir}/checkpoint", log).awaitTermination()
        rows = log.read(spark)
        last = rows.agg(F.max("batch_id")).first()[0]
        return sorted((r.id, r.name, r.is_deleted) for r in rows.filter(F.col("batch_id") == last).collect())

    assert run((msg("INSERT", "member", member(1, "a"), member(2, "b"), member(3, "c")), 1),
               (msg("UPDATE", "member", member(1, "a9")), 9)) == [(1, "a9", False), (2, "b", False), (3, "c", False)]
    # An older change of 1 arrives late; 3 stays as it was and is not given again.
    assert run((msg("UPDATE", "member", member(1, "a5")), 5),
               (msg("DELETE", "member", member(2, "b")), 10)) == [(1, "a9", False), (2, "b", True)]


def test_filters_on_either_column_skip_most_files(spark, tmp_dir):
    # A third of all rows has the same x.
    df = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, 500).otherwise(F.pmod(F.xxhash64("id"), F.lit(1000))).alias("x"),
                                    F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)).alias("y"), "id")
    write_interleaved(df, f"{tmp_dir}/t", [F.col("x"), F.col("y")], ["id"], files=64)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{tmp_dir}/t/*.parquet")]
    sizes = [f.num_rows for f in files]
    assert sum(sizes) == 60_000 and max(sizes) < 2.5 * 60_000 / len(files)
    for column in (0, 1):
        spans = [f.row_group(0).column(column).statistics for f in files]
        assert sum(s.min <= 120 and s.max >= 100 for s in spans) <= len(files) / 3
