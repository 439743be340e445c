"""Declared table specs: which source table feeds which target, and how.

A spec is configuration, one row per mirrored table (the ``table_specs``
table).  It names the source database and table inside the change messages,
the target's typed columns, its key, the mapping between exposed and stored
column names, and the bucket count of its stored layout.  Specs are small and
fixed in number, so they are read once on the driver and turned into column
expressions; the change data itself never leaves the executors.
"""

from __future__ import annotations

import re
import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Column types a spec may declare.
SPEC_TYPES = ("INT", "BIGINT", "STRING", "BOOLEAN", "DOUBLE", "DATE", "TIMESTAMP", "DECIMAL(p,s)")

_DECIMAL = re.compile(r"^DECIMAL\((\d+),\s*(\d+)\)$")
_TOP_LEVEL_COMMA = re.compile(r",(?![^()]*\))")


def split_ddl(schema_ddl: str) -> list[tuple[str, str]]:
    """Split ``'id INT, amount DECIMAL(38,9)'`` into (name, TYPE) pairs."""
    pairs = []
    for part in _TOP_LEVEL_COMMA.split(schema_ddl or ""):
        bits = part.strip().split(None, 1)
        if len(bits) != 2:
            raise ValueError(f"bad column declaration {part!r}")
        pairs.append((bits[0], re.sub(r"\s+", "", bits[1]).upper()))
    return pairs


def parse_mapping(column_mapping: str) -> list[tuple[str, str]]:
    """Split ``'id:ID,name:NAME'`` into (exposed, stored) pairs."""
    pairs = []
    for item in (column_mapping or "").split(","):
        exposed, _, stored = item.partition(":")
        pairs.append((exposed.strip(), stored.strip()))
    return pairs


def spark_type(spec_type: str) -> str:
    """The Spark SQL type name for a spec column type."""
    m = _DECIMAL.match(spec_type)
    if m:
        return f"decimal({m.group(1)},{m.group(2)})"
    return {"INT": "int", "BIGINT": "bigint", "STRING": "string", "BOOLEAN": "boolean",
            "DOUBLE": "double", "DATE": "date", "TIMESTAMP": "timestamp"}[spec_type]


@dataclass(frozen=True)
class TableSpec:
    target_name: str
    source_database: str
    source_table: str
    topic: str
    key_columns: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]
    mapping: tuple[tuple[str, str], ...]
    salt_buckets: int
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.column_names if name not in self.key_columns]

    def type_of(self, name: str) -> str:
        return dict(self.columns)[name]

    def spark_schema(self) -> str:
        return ", ".join(f"`{n}` {spark_type(t)}" for n, t in self.columns)

    def exposed_to_stored(self) -> dict[str, str]:
        return dict(self.mapping)

    def stored_to_exposed(self) -> dict[str, str]:
        return {stored: exposed for exposed, stored in self.mapping}


def specs_from_rows(rows) -> list[TableSpec]:
    """The usable specs; one that cannot be read is reported and skipped, so others still run."""
    specs = []
    for r in rows:
        try:
            columns = tuple(split_ddl(r["schema_ddl"]))
            for _, typ in columns:
                spark_type(typ)
        except (KeyError, ValueError) as problem:
            warnings.warn(f"table spec {r['target_name']!r} is skipped: {problem}", stacklevel=2)
            continue
        specs.append(TableSpec(
            target_name=r["target_name"], source_database=r["source_database"],
            source_table=r["source_table"], topic=r["topic"],
            key_columns=tuple(r["key_columns"] or ()),
            columns=columns,
            mapping=tuple(parse_mapping(r["column_mapping"])),
            salt_buckets=int(r["salt_buckets"])))
    return specs


def load_specs(spec_df: DataFrame) -> list[TableSpec]:
    """Read the spec table on the driver (it is small configuration)."""
    return specs_from_rows(spec_df.collect())


def spec_by_target(specs: list[TableSpec], target_name: str) -> TableSpec:
    for s in specs:
        if s.target_name == target_name:
            return s
    raise KeyError(f"no table spec for {target_name!r}")


def specs_dataframe(spark: SparkSession, specs: list[TableSpec]) -> DataFrame:
    """The specs as a DataFrame in the ``table_specs`` layout."""
    rows = [(s.target_name, s.source_database, s.source_table, s.topic, list(s.key_columns),
             ",".join(f"{a}:{b}" for a, b in s.mapping),
             ", ".join(f"{n} {t}" for n, t in s.columns), s.salt_buckets) for s in specs]
    return spark.createDataFrame(rows, "target_name string, source_database string, source_table string, "
                                       "topic string, key_columns array<string>, column_mapping string, "
                                       "schema_ddl string, salt_buckets int")
