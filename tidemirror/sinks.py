"""Batch writes of mirror outputs: tables in folders, catalog names, repointing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_or_empty(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Parquet files under ``path`` with ``schema``, or no rows when nothing was written there yet."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new folder ``path`` (overwriting only that folder)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def ensure_database(spark: SparkSession, db: str) -> None:
    """Create database ``db`` if missing, stored below the shared checkpoint root."""
    from tidemirror.session import checkpoint_root
    if not spark.catalog.databaseExists(db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{checkpoint_root(spark)}/warehouse/{db}.db'")


def publish_location(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point catalog table ``name`` (``db.table``) at the Parquet folder ``path``.

    A new name is registered; an existing one is repointed, so readers of the
    name move to the new files in one catalog change.
    """
    db = name.split(".")[0] if "." in name else None
    if db:
        ensure_database(spark, db)
    exists = spark.catalog.tableExists(name)
    partitioned = exists and any(c.isPartition for c in spark.catalog.listColumns(name))
    if exists and not partitioned and spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        # A partitioned table's partition list would still name the old
        # folders, and other files may have other columns, so the name is
        # registered afresh (an external table: no files are removed).
        if exists:
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
        if any(c.isPartition for c in spark.catalog.listColumns(name)):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)
