"""Readers for the mirror's own Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SPEC_SCHEMA = ("target_name string, source_database string, source_table string, topic string, "
               "key_columns array<string>, column_mapping string, schema_ddl string, salt_buckets int")
MEMBER_BASE_SCHEMA = "ID bigint, NAME string, CREATE_DATE string, MODIFY_DATE string"
OFFSET_COMMIT_SCHEMA = ("query_name string, batch_id bigint, topic string, partition int, "
                        "start_offset bigint, end_offset bigint, committed boolean, batch_time timestamp")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``name.parquet`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table_specs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SPEC_SCHEMA).parquet(table_path(folder, "table_specs"))


def read_member_base(spark: SparkSession, folder: str) -> DataFrame:
    """The stored member table with its upper-case stored column names."""
    return spark.read.schema(MEMBER_BASE_SCHEMA).parquet(table_path(folder, "member_base"))


def read_offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Offset and commit log of an earlier mirror run."""
    return spark.read.schema(OFFSET_COMMIT_SCHEMA).parquet(table_path(folder, "offset_commits"))
