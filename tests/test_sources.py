"""Source options, start offsets, topic lists and text archives."""

from __future__ import annotations

import os
import random

import pytest

from tests.builders import MEMBER, records
from tidemirror.plans import streams
from tidemirror.plans.streams import validate_mirror_args
from tidemirror.sources.records import apply_starting_offsets, kafka_options, parse_starting_offsets, subscribe


def _log(spark):
    items = []
    for t in ("a", "b"):
        for p in (0, 1):
            for off in range(5):
                items.append(("{}", off, t, p))
    items.append(("{}", 3, "a", 0))   # a copy
    return records(spark, items)


def test_subscribe_exact_names(spark):
    df = _log(spark)
    assert subscribe(df, "a").count() == 11
    assert subscribe(df, "b,a").count() == 21
    assert subscribe(df, "A, b").count() == 0
    assert subscribe(df, "zzz").count() == 0


def test_starting_offsets(spark):
    df = _log(spark)
    assert apply_starting_offsets(df, "a,b", "earliest").count() == 21
    assert apply_starting_offsets(df, "a,b", "latest").count() == 0
    start = '{"a": {"0": 3, "1": -1}, "b": {"0": -2, "1": 4}}'
    got = sorted((r["topic"], r["partition"], r["offset"]) for r in apply_starting_offsets(df, "a,b", start).collect())
    assert got == [("a", 0, 3), ("a", 0, 3), ("a", 0, 4)] + [("b", 0, i) for i in range(5)] + [("b", 1, 4)]
    with pytest.raises(ValueError):
        apply_starting_offsets(df, "a,b", '{"a": {"0": 1, "1": 1}}')       # omits topic b's partitions
    with pytest.raises(ValueError):
        parse_starting_offsets("none")
    with pytest.raises(ValueError):
        parse_starting_offsets('{"a": {"0": "x"}}')


def test_kafka_options_pass_security_through():
    opts = kafka_options("h:9092", "a,b", "earliest", "SASL_PLAINTEXT",
                         **{"kafka.sasl.kerberos.service.name": "kafka", "kafka.sasl.mechanism": "GSSAPI",
                            "minPartitions": "64", "maxTriggerDelay": "5m", "groupIdPrefix": "m"})
    assert opts["kafka.security.protocol"] == "SASL_PLAINTEXT"
    assert opts["kafka.sasl.kerberos.service.name"] == "kafka" and opts["kafka.sasl.mechanism"] == "GSSAPI"
    assert (opts["minPartitions"], opts["maxTriggerDelay"], opts["groupIdPrefix"]) == ("64", "5m", "m")
    assert "group.id" not in " ".join(opts)
    with pytest.raises(ValueError):
        kafka_options("h:9092", "a", "none", "PLAINTEXT")
    with pytest.raises(ValueError):
        kafka_options("h:9092", "a", "earliest", "KERBEROS")


def test_mirror_arguments_are_checked_before_reading():
    ok = dict(brokers="h:9092", topics="ods.shop", offsets="earliest", security="PLAINTEXT")
    assert validate_mirror_args(**ok) == ok
    for bad in ({**ok, "offsets": "none"}, {k: v for k, v in ok.items() if k != "security"}, {**ok, "extra": 1}):
        with pytest.raises(ValueError, match="usage"):
            validate_mirror_args(**bad)


def test_text_roundtrip_keeps_payload_bytes(spark, tmp_dir):
    from tidemirror.functions.payload import decode_utf8, is_blank
    df = records(spark, [('{"a":"x"}\r', 1), ("  ", 2), (None, 3), ('{"b":"é"}', 4), ('{"b":"é"}', 4)])
    lines = df.select(decode_utf8("value").alias("line")).filter(~is_blank("line"))
    lines.write.option("lineSep", "\n").text(f"{tmp_dir}/t")
    back = sorted(r["value"] for r in spark.read.option("lineSep", "\n").text(f"{tmp_dir}/t").collect())
    assert back == sorted(['{"a":"x"}\r', '{"b":"é"}', '{"b":"é"}'])


def test_archive_jobs_read_real_text_files(spark, tmp_dir):
    """The archive table's lines written as text files give the same job results."""
    import shutil
    from tests.conftest import data_dir
    from tidemirror.plans import tables
    src = data_dir("sf0.001")
    for t in ("change_records", "table_specs", "member_base"):
        shutil.copytree(f"{src}/{t}.parquet", f"{tmp_dir}/{t}.parquet") if os.path.isdir(f"{src}/{t}.parquet") \
            else shutil.copy(f"{src}/{t}.parquet", f"{tmp_dir}/{t}.parquet")
    lines = spark.read.parquet(f"{src}/payload_archive.parquet").orderBy("file_name", "line_no").collect()
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["value"]
    for name, by_line in files.items():
        target = f"{tmp_dir}/payload_archive/{name}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        # Lines keep their numbers; numbers missing from the table become blank lines, which are skipped.
        text = [by_line.get(n, "") for n in range(1, max(by_line) + 1)]
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(text) + "\n")
    from_text = sorted(map(tuple, tables.read_archive_messages(spark, tmp_dir).collect()))
    from_table = sorted(map(tuple, tables.read_archive_messages(spark, src).collect()))
    assert from_text == from_table
    assert sorted(map(tuple, tables.backfill_from_archive_member(spark, tmp_dir).collect())) == \
        sorted(map(tuple, tables.backfill_from_archive_member(spark, src).collect()))


def test_launched_kafka_source_gets_all_options(monkeypatch, spark):
    given = {}
    monkeypatch.setattr(streams, "kafka_stream", lambda spark, *args, **options: given.update(options, args=args))
    streams.open_source(spark, "unused", "broker:9092", "ods.shop", "earliest", "SASL_PLAINTEXT",
                        {"maxOffsetsPerTrigger": "1000", "kafka.sasl.kerberos.service.name": "kafka"})
    assert given["args"] == ("broker:9092", "ods.shop", "earliest", "SASL_PLAINTEXT")
    assert given["maxOffsetsPerTrigger"] == "1000" and given["kafka.sasl.kerberos.service.name"] == "kafka"
