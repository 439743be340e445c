"""Streaming jobs on small logs split into several files and micro-batches."""

from __future__ import annotations

import os
import random

import pytest

from tests.builders import MEMBER, member, msg, records
from tidemirror.operators.state import latest_state
from tidemirror.plans import common as c


def _log(n=90, seed=11):
    """A made-up member log with a hot key, copies, junk and a rejected row."""
    rnd = random.Random(seed)
    items = []
    for off in range(n):
        i = rnd.choice([10, 10, 10, 20, 30])
        typ = rnd.choice(["INSERT", "UPDATE", "DELETE"])
        items.append((msg(typ, "member", member(i, f"v{off}")), off, "ods.shop", i % 3, off * 30))
    items.append(("\x00junk", n, "ods.shop", 0, n * 30))
    items.append((msg("UPDATE", "member", {"id": "x"}), n + 1, "ods.shop", 0, n * 30))
    items += rnd.sample(items, 15)
    rnd.shuffle(items)
    return items


def _write_files(spark, items, folder, n_files=4):
    os.makedirs(folder, exist_ok=True)
    for k in range(n_files):
        records(spark, items[k::n_files]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{k}")
    return [f"{folder}/part{k}" for k in range(n_files)]


def _stage(spark, items, tmp_dir, n_files=4):
    """Copy the parquet files into one flat folder the file source can stream."""
    import glob
    import shutil
    parts = _write_files(spark, items, f"{tmp_dir}/staged", n_files)
    flat = f"{tmp_dir}/incoming"
    os.makedirs(flat)
    for k, p in enumerate(parts):
        for j, f in enumerate(sorted(glob.glob(f"{p}/*.parquet"))):
            shutil.copy(f, f"{flat}/f{k}-{j}.parquet")
    return flat


def _expected(spark, items):
    ch = c.changes(records(spark, items), MEMBER)
    return sorted(map(tuple, latest_state(ch, ["id"], MEMBER.value_columns).collect()))


def test_console_sink_reports_every_row(spark, capsys):
    from tidemirror.plans.streams import console_debug_sink
    from tests.conftest import data_dir
    d = data_dir("sf0.001")
    out = console_debug_sink(spark, d)
    n = spark.read.parquet(f"{d}/change_records.parquet").count()
    assert out.count() == n
    printed = capsys.readouterr().out
    assert "Batch: 0" in printed
    assert printed.count("\n|ods.") == n          # one printed line per record


@pytest.fixture
def released(spark, monkeypatch):
    """Bytes that all caches held, each time one was released."""
    sizes, frame = [], type(spark.range(0))
    unpersist = frame.unpersist

    def spy(self, *args, **kwargs):
        sizes.append(sum(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        return unpersist(self, *args, **kwargs)
    monkeypatch.setattr(frame, "unpersist", spy)
    return sizes


# Made up for the tests: messages of ten rows.
TEN_ROWS = [(msg("UPDATE", "member", *[member(i * 10 + j, f"name {i}") for j in range(10)]), i) for i in range(3000)]
TEN_ROWS_BYTES = sum(len(text) for text, _ in TEN_ROWS)
