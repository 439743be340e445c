"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tidemirror",
                  shuffle_partitions: int | None = None, lasting_names: bool = False, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the mirror relies on.

    Times are UTC throughout, adaptive execution re-plans joins and shuffle
    sizes at run time, and skewed joins are split.  Pass more settings as
    keyword arguments with dots replaced by double underscores.  With
    ``lasting_names`` the names of published tables are kept in the cluster's
    Hive metastore, where later applications find them; otherwise they end
    with the application.  Without ``master`` the cluster manager given at submit time is used (local mode
    when there is none).
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if lasting_names:
        builder = builder.enableHiveSupport()
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep checkpoints, change tables and staging data below it, so that
    every executor sees them and they outlive a lost executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that all "
            "executors share (SparkContext.setCheckpointDir)")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as it has ended.

    Otherwise they stay until the driver collects garbage.  For jobs of many
    steps that store their steps' results, so that nothing reads the files again.
    """
    before = spark.conf.get(RELEASE_SHUFFLES, None)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(RELEASE_SHUFFLES)
        else:
            spark.conf.set(RELEASE_SHUFFLES, before)
