"""Follow the source's schema changes: each record is typed by the columns valid at its place in the log."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemirror.functions.order import record_order
from tidemirror.operators.envelope import ddl_messages, explode_rows, with_payload
from tidemirror.operators.ordered import neighbor, offset_bucket
from tidemirror.operators.state import latest_state
from tidemirror.operators.typed import routed_rows
from tidemirror.plans import common as c
from tidemirror.session import new_run_dir
from tidemirror.sinks import write_parquet
from tidemirror.sources.records import read_records
from tidemirror.spec import TableSpec, spark_type, specs_dataframe

LOG_ORDER = ["offset", "partition", "topic"]

# Column types of the source by the spec type that holds them; others become STRING.
SOURCE_TYPES = {"tinyint": "INT", "smallint": "INT", "mediumint": "INT", "int": "INT", "integer": "INT", "bool": "INT",
                "boolean": "INT", "int unsigned": "BIGINT", "integer unsigned": "BIGINT", "bigint": "BIGINT",
                "bigint unsigned": "DECIMAL(20,0)", "float": "DOUBLE", "double": "DOUBLE", "date": "DATE"}

_NAME = r"`?(\w+)`?"
_TYPE = r"(\w+\s*(?:\([^)]*\))?(?:\s+unsigned)?)"
# After ADD or DROP these begin something other than a column.
_COLUMN = r"(?:COLUMN\s+)?(?!(?:INDEX|KEY|UNIQUE|PRIMARY|CONSTRAINT|FULLTEXT|SPATIAL|FOREIGN|CHECK|PARTITION)\b)"
_ALTER = re.compile(rf"\s*ALTER\s+TABLE\s+(?:{_NAME}\s*\.\s*)?{_NAME}\s+(.*?);?\s*$", re.I | re.S)
_ACTIONS = {kind: re.compile(pattern, re.I | re.S) for kind, pattern in (
    ("add", rf"ADD\s+{_COLUMN}{_NAME}\s+{_TYPE}"), ("drop", rf"DROP\s+{_COLUMN}{_NAME}"),
    ("rename", rf"RENAME\s+COLUMN\s+{_NAME}\s+TO\s+{_NAME}"), ("modify", rf"MODIFY\s+(?:COLUMN\s+)?{_NAME}\s+{_TYPE}"),
    ("change", rf"CHANGE\s+(?:COLUMN\s+)?{_NAME}\s+{_NAME}\s+{_TYPE}"))}


def spec_type(source_type: str) -> str:
    """The spec type for a column type of the source, such as ``decimal(10, 2)`` or ``int(11) unsigned``."""
    name, size, rest = re.fullmatch(r"(\w+)\s*(?:\(([^)]*)\))?\s*(.*)", source_type.strip().lower(), re.S).groups()
    if name in ("decimal", "numeric"):
        digits, _, scale = (size or "10").replace(" ", "").partition(",")
        return f"DECIMAL({digits},{scale or 0})" if int(digits) <= 38 else "STRING"
    return SOURCE_TYPES.get(f"{name} {rest}".strip(), "STRING")


def altered(spec: TableSpec, sql: str) -> TableSpec:
    """The spec after an ``ALTER TABLE`` of its source.

    A renamed column keeps its stored name, so stored rows stay valid.  A
    column that exists already isn't added again, so a repeated statement
    changes nothing.  Dropping a key column has no effect: rows without it are
    rejected, and the spec needs a new key.  Nor have statements about
    anything but columns.
    """
    statement = _ALTER.match(sql)
    for action in re.split(r",(?![^()]*\))", statement.group(3)) if statement else ():
        for kind, pattern in _ACTIONS.items():
            if found := pattern.match(action.strip()):
                spec = _altered_column(spec, kind, *found.groups())
                break
    return spec


def _altered_column(spec: TableSpec, kind: str, name: str, *more: str) -> TableSpec:
    known = name in spec.column_names
    if kind == "add" and not known:
        taken = {stored for _, stored in spec.mapping}
        stored = next(s for s in (name.upper(), *(f"{name.upper()}_{i}" for i in range(2, len(taken) + 3))) if s not in taken)
        return replace(spec, columns=(*spec.columns, (name, spec_type(more[0]))), mapping=(*spec.mapping, (name, stored)))
    if kind == "drop" and name not in spec.key_columns:
        return replace(spec, columns=tuple(x for x in spec.columns if x[0] != name),
                       mapping=tuple(x for x in spec.mapping if x[0] != name))
    if kind in ("rename", "modify", "change") and known:
        new = name if kind == "modify" else more[0]
        typ = spec.type_of(name) if kind == "rename" else spec_type(more[-1])
        return replace(spec, columns=tuple((new, typ) if x[0] == name else x for x in spec.columns),
                       mapping=tuple((new, x[1]) if x[0] == name else x for x in spec.mapping),
                       key_columns=tuple(new if k == name else k for k in spec.key_columns))
    return spec


@dataclass(frozen=True)
class Version:
    """A spec and the place in the log (offset, partition, topic) after which it holds; none for the first."""
    spec: TableSpec
    after: tuple[int, int, str] | None = None


def schema_changes(records: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """DDL messages in which a source table's statement differs from the one before it.

    Sources send the same statement again and again, so only what is left
    here is as small as a history of schemas.
    """
    ddl = (ddl_messages(with_payload(records).select("topic", "partition", "offset", "payload"))
           .filter("sql IS NOT NULL").select(*LOG_ORDER, "database", "table", "sql").dropDuplicates(LOG_ORDER))
    before = neighbor(ddl, ["database", "table"], LOG_ORDER, offset_bucket("offset", bucket_width), ["sql"], "_prev")
    return before.filter(~F.col("sql").eqNullSafe(F.col("_prev")["sql"])).drop("_prev")


def spec_versions(spec: TableSpec, changes: DataFrame) -> list[Version]:
    """The spec before and after every schema change of its source that alters it, in log order."""
    mine = changes.filter((F.col("database") == spec.source_database) & (F.col("table") == spec.source_table))
    versions = [Version(spec)]
    for row in mine.orderBy(*LOG_ORDER).collect():
        new = altered(versions[-1].spec, row["sql"])
        if new != versions[-1].spec:
            versions.append(Version(new, (row["offset"], row["partition"], row["topic"])))
    return versions


def version_number(versions: list[Version]) -> Column:
    """The place in ``versions`` of the one that holds for a record."""
    place = F.struct("offset", "partition", "topic")
    number = F.lit(0)
    for i, v in enumerate(versions[1:], 1):
        offset, partition, topic = v.after
        start = F.struct(F.lit(offset).cast("bigint").alias("offset"), F.lit(partition).alias("partition"), F.lit(topic).alias("topic"))
        number = F.when(place > start, F.lit(i)).otherwise(number)
    return number


def typed_by_version(rows: DataFrame, versions: list[Version]) -> DataFrame:
    """Row images of one source table, each typed by its version, under the newest version's columns.

    A column that a record's version lacks is null, even if the image has such
    a field, and so is one that was dropped later and then added again.
    Renamed columns keep their values.  Values whose type has changed are cast
    to the newest type.  Adds ``version`` and ``reject_reason``.
    """
    first, last = versions[0].spec, versions[-1].spec
    # Each version is a table of its own for one pass over the rows.
    named = [replace(v.spec, source_table=str(i), target_name=str(i)) for i, v in enumerate(versions)]
    mine = rows.filter((F.col("database") == first.source_database) & (F.col("table") == first.source_table))
    typed = routed_rows(mine.withColumn("table", version_number(versions).cast("string")), named, images=True)

    def value(name: str, typ: str) -> Column:
        stored, held = last.exposed_to_stored()[name], []
        for i, v in reversed(list(enumerate(versions))):
            former = v.spec.stored_to_exposed().get(stored)
            if former is None:
                break
            held.append(F.when(F.col("target_name") == str(i), F.col(f"_image_{i}")[former].try_cast(spark_type(typ))))
        return F.coalesce(*held).alias(name)

    return typed.select("topic", "partition", "offset", "pos", "change_type", F.col("target_name").cast("int").alias("version"),
                        *[value(n, t) for n, t in last.columns], "reject_reason")


def follow_source_schema_changes(spark: SparkSession, folder: str, target: str = c.MEMBER) -> DataFrame:
    """Current rows of a target whose columns follow the ``ALTER TABLE`` messages of its source.

    ``version`` tells which spec typed a row's newest change, 0 being the
    declared one.  The newest specs are written to ``table_specs`` in the run
    folder, and the rejected rows to ``quarantine``.
    """
    records = read_records(spark, folder)
    changes = schema_changes(records)
    root = new_run_dir(spark, "schema-changes")
    changes = spark.read.schema(changes.schema).parquet(write_parquet(changes, f"{root}/schema_changes"))
    history = {s.target_name: spec_versions(s, changes) for s in c.specs(spark, folder)}
    write_parquet(specs_dataframe(spark, [v[-1].spec for v in history.values()]), f"{root}/table_specs")
    versions = history[target]
    spec = versions[-1].spec
    typed = typed_by_version(explode_rows(c.messages(records)), versions)
    typed = spark.read.schema(typed.schema).parquet(write_parquet(typed, f"{root}/typed"))
    write_parquet(c.dedupe_rows(typed.filter("reject_reason IS NOT NULL")).select("topic", "partition", "offset", "pos", "version", "reject_reason"),
                  f"{root}/quarantine")
    accepted = (typed.filter("reject_reason IS NULL").withColumn("is_deleted", F.col("change_type") == "DELETE")
                .withColumn("_order", record_order()))
    return latest_state(accepted, list(spec.key_columns), [*spec.value_columns, "version"])
