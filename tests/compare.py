"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("change_records", "table_specs", "member_base", "payload_archive", "offset_commits")


# DuckDB's name for each Spark result type (Spark timestamps are instants).
DUCK_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR", "timestamp": "TIMESTAMP WITH TIME ZONE",
              "date": "DATE", "boolean": "BOOLEAN", "double": "DOUBLE", "binary": "BLOB",
              "array<string>": "VARCHAR[]"}


def duck(folder: str, sql: str, with_types: bool = False):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    if with_types:
        return rel.columns, [str(t) for t in rel.types], rel.fetchall()
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return ("D", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("F", round(v, 6))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in values)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str:
    """Empty when the multisets agree, else a short description of the difference."""
    cols, types, expected = duck(folder, sql, with_types=True)
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return f"columns differ: {got_cols} vs {cols}"
    got_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    wrong = [(c, g, t) for c, g, t in zip(got_cols, got_types, types) if DUCK_TYPES.get(g, g.upper()) != t]
    if wrong:
        return f"column types differ: {wrong}"
    got = rows_of(tuple(r) for r in spark_df.collect())
    want = rows_of(expected)
    if got == want:
        return ""
    extra, missing = got - want, want - got
    return (f"{sum(extra.values())} unexpected rows, {sum(missing.values())} missing rows; "
            f"unexpected e.g. {list(extra)[:limit]}; missing e.g. {list(missing)[:limit]}")
