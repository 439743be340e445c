"""Jobs without an exact SQL result: sketches, samples, buckets, spec checks, log scans."""

from __future__ import annotations

import math
import os

import pytest

from tests.compare import duck
from tests.conftest import data_dir
from tidemirror.plans import analytics, tables
from tidemirror.plans.reference_sql import DISTINCT_KEYS_PER_DAY, _ALL


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_approx_distinct_keys_within_five_percent(spark, folder):
    _, exact = duck(folder, DISTINCT_KEYS_PER_DAY)
    want = {(r[0], r[1]): r[2] for r in exact}
    got = {(r["target_name"], r["day"]): r["approx_keys"]
           for r in analytics.distinct_keys_per_day_approx(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_delay_quantiles_within_rank_tolerance(spark, folder):
    sql = _ALL + """,
    d AS (
      SELECT 'ods.member' AS t, "timestamp" AS ts, modify_date FROM member_t WHERE reject_reason IS NULL
      UNION ALL SELECT 'ods.order_head', "timestamp", modify_date FROM order_t WHERE reject_reason IS NULL
      UNION ALL SELECT 'ods.ledger_line', "timestamp", modify_date FROM ledger_t WHERE reject_reason IS NULL)
    SELECT t, (epoch_us(ts) - epoch_us(strptime(modify_date, '%Y-%m-%d %H:%M:%S'))) / 1e6 AS delay
    FROM d WHERE try_strptime(modify_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""
    _, rows = duck(folder, sql)
    by = {}
    for t, d in rows:
        by.setdefault(t, []).append(d)
    got = {r["target_name"]: r for r in analytics.replication_delay_quantiles(spark, folder).collect()}
    assert set(got) == set(by)
    for t, ds in by.items():
        ds.sort()
        n = len(ds)
        assert got[t]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(ds) if abs(d - got[t][col]) < 1e-6]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (t, col)


def test_spec_validation_problems(spark):
    good = ("id INT, name STRING, amount DECIMAL(38,9)", ("id",), "id:ID,name:NAME,amount:AMOUNT", 3)
    cases = {
        "ok": ("s", "ok", *good),
        "dup_a": ("s", "dup", *good), "dup_b": ("s", "dup", *good),
        "bad_type": ("s", "t1", "id INT, x VARCHAR", ("id",), "id:ID,x:X", 1),
        "bad_decimal": ("s", "t2", "id INT, x DECIMAL(40,2)", ("id",), "id:ID,x:X", 1),
        "dup_name": ("s", "t3", "id INT, ID BIGINT", ("id",), "id:ID,ID:ID2", 1),
        "no_key": ("s", "t4", "id INT", (), "id:ID", 1),
        "key_missing": ("s", "t5", "id INT", ("code",), "id:ID", 1),
        "mapping": ("s", "t6", "id INT, name STRING", ("id",), "id:ID", 1),
        "stored_repeat": ("s", "t7", "id INT, name STRING", ("id",), "id:X,name:x", 1),
        "buckets": ("s", "t8", "id INT", ("id",), "id:ID", 0),
    }
    specs = []
    for name, (db, tb, ddl, keys, mapping, buckets) in cases.items():
        specs.append((name, db, tb, "t", list(keys), mapping, ddl, buckets))
    df = spark.createDataFrame(specs, "target_name string, source_database string, source_table string, topic string, "
                                      "key_columns array<string>, column_mapping string, schema_ddl string, salt_buckets int")
    got = {r["target_name"]: r["problem"] for r in tables.validate_specs(df).collect()}
    assert got == {"ok": None, "dup_a": "duplicate_source", "dup_b": "duplicate_source", "bad_type": "bad_schema",
                   "bad_decimal": "bad_schema", "dup_name": "bad_schema", "no_key": "key_not_in_schema",
                   "key_missing": "key_not_in_schema", "mapping": "mapping_mismatch",
                   "stored_repeat": "mapping_mismatch", "buckets": "bad_buckets"}


def test_history_scans_with_tiny_buckets(spark):
    from tests.compare import diff
    from tidemirror.plans.reference_sql import CHANGED_COLUMNS_PER_UPDATE, MODIFY_DATE_REGRESSIONS, SCD2_MEMBER_HISTORY
    d = data_dir("odd")
    assert diff(analytics.modify_date_regressions(spark, d, bucket_width=3), d, MODIFY_DATE_REGRESSIONS) == ""
    assert diff(analytics.changed_columns_per_update(spark, d, bucket_width=3), d, CHANGED_COLUMNS_PER_UPDATE) == ""
    assert diff(analytics.scd2_member_history(spark, d, bucket_width=3), d, SCD2_MEMBER_HISTORY) == ""
