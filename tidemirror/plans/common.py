"""Building blocks shared by the jobs: records -> messages -> typed changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemirror.functions.order import record_order
from tidemirror.operators.envelope import explode_rows, parse_messages, with_payload
from tidemirror.operators.typed import ROW_POSITION, accepted, typed_rows
from tidemirror.sources.records import read_records
from tidemirror.sources.tables import read_table_specs
from tidemirror.spec import TableSpec, load_specs, spark_type, spec_by_target

MEMBER, ORDER_HEAD, LEDGER_LINE = "ods.member", "ods.order_head", "ods.ledger_line"


_SPEC_CACHE: dict = {}


def specs(spark: SparkSession, folder: str) -> list[TableSpec]:
    """The folder's table specs, read once per application and folder."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _SPEC_CACHE:
        _SPEC_CACHE[key] = load_specs(read_table_specs(spark, folder))
    return _SPEC_CACHE[key]


def spec(spark: SparkSession, folder: str, target: str) -> TableSpec:
    return spec_by_target(specs(spark, folder), target)


def messages(records: DataFrame) -> DataFrame:
    """Parsed, validated messages of non-blank records (copies not removed)."""
    return parse_messages(with_payload(records))


def row_images(records: DataFrame) -> DataFrame:
    """Row images of valid messages (copies not removed)."""
    return explode_rows(messages(records))


def typed(records: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    return typed_rows(row_images(records), spec, keep)


def changes(records: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Accepted changes of one target with ``is_deleted`` and ``_order``."""
    return (accepted(typed(records, spec, keep))
            .withColumn("_order", record_order()))


def dedupe_rows(df: DataFrame, position: list[str] | None = None) -> DataFrame:
    """One row per log position; copies of a record are identical."""
    return df.dropDuplicates(position or ROW_POSITION)


def read(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, folder)


def member_exposed(base: DataFrame, spec: TableSpec) -> DataFrame:
    """A stored table under the spec's exposed names and types, bound by name."""
    to_exposed = spec.stored_to_exposed()
    lower = {c.lower(): c for c in base.columns}
    cols = []
    for exposed, stored in spec.mapping:
        src = lower.get(stored.lower())
        if src is None:
            raise ValueError(f"stored column {stored!r} not found")
        cols.append(F.col(f"`{src}`").try_cast(spark_type(spec.type_of(exposed))).alias(to_exposed[stored]))
    return base.select(*cols)
