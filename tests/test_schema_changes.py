"""Typing records by the schema valid at their place in the log.  All messages are made up for the tests."""

from __future__ import annotations

import json

import pytest

from tests.builders import MEMBER, msg, records
from tidemirror.operators.envelope import explode_rows
from tidemirror.plans import common as c
from tidemirror.plans.schemas import altered, schema_changes, spec_type, spec_versions, typed_by_version


def ddl(sql, table="member"):
    return json.dumps({"type": "ALTER", "database": "shop", "table": table, "isDdl": True, "data": None, "sql": sql})


@pytest.mark.parametrize(("source", "expected"), [
    ("varchar(16)", "STRING"), ("INT(11)", "INT"), ("int(10) unsigned", "BIGINT"), ("bigint unsigned", "DECIMAL(20,0)"),
    ("decimal(10, 2)", "DECIMAL(10,2)"), ("numeric", "DECIMAL(10,0)"), ("decimal(65,30)", "STRING"), ("datetime", "STRING")])
def test_source_types(source, expected):
    assert spec_type(source) == expected


def test_one_statement_changes_several_columns():
    new = altered(MEMBER, "ALTER TABLE `shop`.`member` ADD COLUMN `level` int(11) NOT NULL DEFAULT 0, DROP create_date,\n"
                          " CHANGE name full_name varchar(80), ADD price decimal(9,2), ADD INDEX by_name (full_name, id);")
    assert new.columns == (("id", "INT"), ("full_name", "STRING"), ("modify_date", "STRING"), ("level", "INT"), ("price", "DECIMAL(9,2)"))
    assert new.exposed_to_stored()["full_name"] == "NAME"
    # A new column that takes the former name of another is stored beside it.
    assert altered(new, "ALTER TABLE member ADD name text").exposed_to_stored()["name"] == "NAME_2"


@pytest.mark.parametrize("sql", ["ALTER TABLE member ADD COLUMN name int", "ALTER TABLE member DROP COLUMN id", "TRUNCATE member", "",
                                 "ALTER TABLE member DROP PRIMARY KEY", "ALTER TABLE member ADD UNIQUE KEY k (name)"])
def test_statements_without_effect(sql):
    assert altered(MEMBER, sql) == MEMBER


def test_renamed_key():
    assert altered(MEMBER, "ALTER TABLE member RENAME COLUMN id TO member_id").key_columns == ("member_id",)


def test_each_record_is_typed_by_its_version(spark):
    rows = [(msg("INSERT", "member", {"id": 1, "name": "a", "tier": 5}), 1),
            (ddl("ALTER TABLE member ADD COLUMN tier int"), 2),
            (ddl("ALTER TABLE order_head ADD COLUMN tier int", "order_head"), 3),
            (msg("INSERT", "member", {"id": 2, "name": "b", "tier": 6}), 4),
            (msg("INSERT", "member", {"id": 3, "name": "c", "tier": "gold"}), 5),
            (ddl("ALTER TABLE member ADD COLUMN tier int"), 6),
            (ddl("ALTER TABLE member MODIFY tier varchar(9), RENAME COLUMN name TO title"), 7),
            (msg("INSERT", "member", {"id": 4, "title": "d", "name": "old", "tier": "gold"}), 8)]
    log = records(spark, rows + rows[1:3])
    changes = schema_changes(log, bucket_width=2)
    assert changes.count() == 3
    versions = spec_versions(MEMBER, changes)
    assert [v.after for v in versions] == [None, (2, 0, "ods.shop"), (7, 0, "ods.shop")]
    typed = typed_by_version(explode_rows(c.messages(log)), versions).orderBy("offset")
    assert [(r.version, r.id, r.title, r.tier, r.reject_reason) for r in typed.collect()] == [
        (0, 1, "a", None, None), (1, 2, "b", "6", None), (1, None, None, None, "bad_value"), (2, 4, "d", "gold", None)]


def test_a_column_added_again_starts_empty(spark):
    log = records(spark, [(ddl("ALTER TABLE member ADD tier int"), 1), (msg("INSERT", "member", {"id": 1, "tier": 1}), 2),
                          (ddl("ALTER TABLE member DROP tier"), 3), (ddl("ALTER TABLE member ADD tier int"), 4),
                          (msg("INSERT", "member", {"id": 2, "tier": 2}), 5)])
    typed = typed_by_version(explode_rows(c.messages(log)), spec_versions(MEMBER, schema_changes(log)))
    assert {r.id: r.tier for r in typed.collect()} == {1: None, 2: 2}
