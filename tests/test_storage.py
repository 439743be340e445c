"""Written tables: repointing, compaction, quarantine folders, catalog names."""

from __future__ import annotations

import glob
import os

from tests.builders import MEMBER, member, records
from tests.conftest import data_dir
from tidemirror.plans import analytics, tables
from tidemirror.sinks import publish_location, write_parquet


def _folder_of(df) -> str:
    f = df.inputFiles()[0].replace("file://", "").replace("file:", "")
    return os.path.dirname(f)


def test_publish_location_repoints_a_name(spark, tmp_dir):
    a = write_parquet(spark.createDataFrame([(1,)], "x int"), f"{tmp_dir}/a")
    b = write_parquet(spark.createDataFrame([(2,), (3,)], "x int"), f"{tmp_dir}/b")
    assert [r.x for r in publish_location(spark, "t_ns.repoint", a).collect()] == [1]
    assert sorted(r.x for r in publish_location(spark, "t_ns.repoint", b).collect()) == [2, 3]
    assert sorted(r.x for r in spark.table("t_ns.repoint").collect()) == [2, 3]


def test_backfill_writes_target_and_quarantine(spark):
    d = data_dir("odd")
    out = tables.backfill_from_archive_member(spark, d)
    root = os.path.dirname(_folder_of(out))
    q = spark.read.parquet(f"{root}/quarantine")
    assert q.count() > 0 and set(q.columns) >= {"file_name", "line_no", "reject_reason", "line"}


def test_quarantine_table_is_written(spark):
    d = data_dir("odd")
    q = analytics.quarantine_rejects(spark, d)
    assert all("/quarantine-" in f for f in q.inputFiles()) and q.inputFiles()
    assert q.count() == analytics.quarantine_rejects(spark, d, write=False).count() > 0


def test_backfill_of_all_targets_writes_their_rows(spark):
    d = data_dir("sf0.001")
    before = set(glob.glob(f"{spark.sparkContext.getCheckpointDir().replace('file:', '')}/mirror-all-backfill-*"))
    counts = {r.target_name: r.live_rows for r in tables.mirror_all_from_archive(spark, d).collect()}
    root, = set(glob.glob(f"{spark.sparkContext.getCheckpointDir().replace('file:', '')}/mirror-all-backfill-*")) - before
    assert {t: spark.read.parquet(f"{root}/tables/{t}").count() for t in counts} == counts
    assert spark.read.parquet(f"{root}/tables/ods.member").columns == ["id", "name", "create_date", "modify_date"]
    assert spark.read.parquet(f"{root}/quarantine/records").count() > 0
