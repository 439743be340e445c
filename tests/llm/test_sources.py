"""Mixing, URL lists and web archives."""

from __future__ import annotations

import base64
import hashlib
import zipfile
from datetime import datetime

import pytest
from pyarrow import fs

from tidemirror.llm import mixing, url_lists, web_archive


def test_schedule_stays_within_one_block():
    quotas = {"a": 50, "b": 31, "c": 12, "d": 7}
    served = dict.fromkeys(quotas, 0)
    for slot, (source, k) in enumerate(mixing.fair_schedule(quotas), 1):
        assert k == served[source]
        served[source] += 1
        assert all(abs(served[s] - slot * q / 100) < 1 for s, q in quotas.items())
    assert served == quotas


def test_mix_follows_the_weights(spark):
    counts = {"a": 600, "b": 100, None: 50, "c": 3}
    rows = [(i, s, "x") for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, block string")
    mixed = mixing.mix_sources(docs, {"a": 2.0, "b": 1.0}, block=1, period=300).collect()
    assert len(mixed) == len(rows) and {r.source for r in mixed if r.in_mix} == {"a", "b"}
    order = [r.source for r in sorted((r for r in mixed if r.in_mix), key=lambda r: r.mix_order)]
    assert len(order) == 300
    assert all(abs(order[:n].count("a") - n * 2 / 3) <= 1 for n in range(1, 301))
    default = mixing.mix_sources(docs, largest_share=0.5).where("in_mix").groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in default} == {"a": 153, "b": 100, None: 50, "c": 3}
    assert mixing.mixed_stream(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_stream_keeps_what_the_mix_does_not_take(spark):
    sources = ["large"] * 1000 + ["b"] * 10 + ["c"] * 10
    docs = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")
    mixed = {r.doc_id for r in mixing.mixed_stream(docs, only_mix=True).collect()}
    assert 20 < len(mixed) < 40
    for weights in (None, {"b": 1.0, "c": 1.0}):
        stream = [r.doc_id for r in mixing.mixed_stream(docs, weights=weights).collect()]
        assert sorted(stream) == list(range(1020))
        assert {sources[i] for i in stream[40:]} == {"large"}
    assert set([r.doc_id for r in mixing.mixed_stream(docs).collect()][:len(mixed)]) == mixed


def test_captures_see_the_lists_of_their_day(spark):
    def day(d, h=0):
        return datetime(2025, 1, d, h)

    changes = spark.createDataFrame(
        [("spam", "Bad.example", day(5), True), ("spam", "bad.example", day(5), True), ("spam", "bad.example", day(9), False),
         ("adult", "x.bad.example", day(1), True), ("spam", None, day(1), True), ("spam", "gone.example", day(2), False)],
        "list string, entry string, at timestamp, added boolean")
    captures = [(1, "http://x.bad.example/a", day(4)), (2, "https://user@X.BAD.example:80/", day(5)),
                (3, "http://bad.example", day(9)), (4, "http://notbad.example/", day(6)), (5, None, day(6)),
                (6, "http://bad.example/", None), (7, "no url", day(6)), (8, "http://bad.example?q", day(8, 23)),
                (8, "http://bad.example?q", day(8, 23))]
    found = url_lists.match_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                                     changes).collect()
    assert len(found) == len(captures)
    assert {r.page_id: [m.list for m in r.matches] for r in found} == {
        1: ["adult"], 2: ["adult", "spam"], 3: [], 4: [], 5: [], 6: [], 7: [], 8: ["spam"]}


@pytest.fixture
def pages(spark):
    rows = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "c", None), (4, "d", ""), (5, "e", "x\r\n\r\ny" * 9),
            (None, "f", "<p>é</p>"), (6, "g", "z" * 300_000)]
    return rows, spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_round_trip(spark, pages):
    rows, table = pages
    archives = web_archive.write_archives(table, archive_bytes=1000)
    found = web_archive.read_records(archives, payloads=True).collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: r for r in found}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record = by_id[page_id]
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if record.record_type == "response":
            assert bytes(record.payload) == payload
    assert {i: r.refers_to for i, r in by_id.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: None, 6: None}
    assert web_archive.read_records(web_archive.write_archives(table.limit(0))).count() == 0


def test_members_are_located_without_extraction(tmp_dir):
    path = f"{tmp_dir}/a.zip"
    with zipfile.ZipFile(path, "w") as archive:
        with archive.open("one", "w", force_zip64=True) as member:
            member.write(b"first")
        archive.writestr("two", b"second")
        archive.writestr("packed", b"third" * 9, zipfile.ZIP_DEFLATED)
    with fs.LocalFileSystem().open_input_file(path) as file:
        start, length = web_archive.member_range(file, "two")
        assert file.read_at(length, start) == b"second"
    with fs.LocalFileSystem().open_input_file(path) as file:
        assert web_archive.member_range(file, "one")[1] == 5
    with fs.LocalFileSystem().open_input_file(path) as file, pytest.raises(ValueError):
        web_archive.member_range(file, "packed")
