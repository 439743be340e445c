"""Bucketed ordered scans against a brute-force scan of each whole group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemirror.operators.ordered import neighbor, offset_bucket, prefix_count, prefix_max


def _data(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for off in range(n):
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])   # one group holds most rows
        rows.append((g, off * 3 + rnd.randint(0, 2), rnd.choice([None, rnd.randint(0, 1000)]), rnd.random() < 0.3))
    return rows, spark.createDataFrame(rows, "g string, o long, v int, flag boolean")


def _brute(rows):
    by = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by.setdefault(r[0], []).append(r)
    return by


def test_prefix_max_matches_brute_force(spark):
    rows, df = _data(spark)
    out = prefix_max(df, ["g"], ["o"], offset_bucket("o", 16), "v", "pm").collect()
    want = {}
    for g, rs in _brute(rows).items():
        best = None
        for r in rs:
            want[(g, r[1])] = best
            if r[2] is not None:
                best = r[2] if best is None else max(best, r[2])
    assert {(r["g"], r["o"]): r["pm"] for r in out} == want
    inc = prefix_max(df, ["g"], ["o"], offset_bucket("o", 16), "v", "pm", inclusive=True).collect()
    for r in inc:
        prior = want[(r["g"], r["o"])]
        vals = [x for x in (prior, r["v"]) if x is not None]
        assert r["pm"] == (max(vals) if vals else None)


def test_prefix_count_matches_brute_force(spark):
    rows, df = _data(spark)
    out = prefix_count(df, ["g"], ["o"], offset_bucket("o", 8), F.col("flag"), "n").collect()
    want = {}
    for g, rs in _brute(rows).items():
        n = 0
        for r in rs:
            n += 1 if r[3] else 0
            want[(g, r[1])] = n
    assert {(r["g"], r["o"]): r["n"] for r in out} == want


def test_neighbors_match_brute_force(spark):
    rows, df = _data(spark)
    prev = neighbor(df, ["g"], ["o"], offset_bucket("o", 16), ["o", "v"], "p").collect()
    nxt = neighbor(df, ["g"], ["o"], offset_bucket("o", 16), ["o"], "n", direction="next").collect()
    want_prev, want_next = {}, {}
    for g, rs in _brute(rows).items():
        for i, r in enumerate(rs):
            want_prev[(g, r[1])] = (rs[i - 1][1], rs[i - 1][2]) if i else None
            want_next[(g, r[1])] = rs[i + 1][1] if i + 1 < len(rs) else None
    assert {(r["g"], r["o"]): (tuple(r["p"]) if r["p"] else None) for r in prev} == want_prev
    assert {(r["g"], r["o"]): (r["n"]["o"] if r["n"] else None) for r in nxt} == want_next


def test_window_partitions_split_a_hot_group(spark):
    """The per-row window is partitioned by group and bucket, never by the group alone."""
    _, df = _data(spark)
    plan = prefix_max(df, ["g"], ["o"], offset_bucket("o", 16), "v", "pm")._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan


def test_combined_scan_matches_separate_scans(spark):
    from tidemirror.operators.ordered import ordered_scan
    rows, df = _data(spark, seed=9)
    both = ordered_scan(df, ["g"], ["o"], offset_bucket("o", 16), prev=("p", ["o"]), next=("n", ["o"]),
                        max_before=[("v", "pm", False)], count_upto=[(F.col("flag"), "c")]).collect()
    got = {(r["g"], r["o"]): (r["p"]["o"] if r["p"] else None, r["n"]["o"] if r["n"] else None, r["pm"], r["c"])
           for r in both}
    want = {}
    for g, rs in _brute(rows).items():
        best, n = None, 0
        for i, r in enumerate(rs):
            n += 1 if r[3] else 0
            want[(g, r[1])] = (rs[i - 1][1] if i else None, rs[i + 1][1] if i + 1 < len(rs) else None, best, n)
            if r[2] is not None:
                best = r[2] if best is None else max(best, r[2])
    assert got == want


def test_offset_range_join_matches_brute_force(spark):
    from tidemirror.plans.tables import in_offset_ranges
    rnd = random.Random(5)
    recs = [("t", p, o) for p in (0, 1) for o in rnd.sample(range(0, 200), 60)]
    ranges = [("t", 0, 0, 17, 1), ("t", 0, 17, 90, 2), ("t", 1, 5, 6, 3), ("t", 1, 40, 160, 4)]
    rdf = spark.createDataFrame(recs, "topic string, partition int, offset long")
    gdf = spark.createDataFrame(ranges, "topic string, partition int, start_offset long, end_offset long, batch int")
    got = {(r["partition"], r["offset"]): r["batch"] for r in in_offset_ranges(rdf, gdf, width=8).collect()}
    want = {}
    for _, p, o in recs:
        want[(p, o)] = next((b for _, rp, s, e, b in ranges if rp == p and s <= o < e), None)
    assert got == want and len(got) == len(recs)


def test_two_level_summaries_match_brute_force(spark):
    """Tiny buckets and fan-out force every level of summaries to do work."""
    from tidemirror.operators.ordered import ordered_scan
    rows, df = _data(spark, n=500, seed=13)
    for levels in (1, 2, 3):
        out = ordered_scan(df, ["g"], ["o"], offset_bucket("o", 2), prev=("p", ["o"]), next=("n", ["o"]),
                           max_before=[("v", "pm", False)], count_upto=[(F.col("flag"), "c")],
                           fanout=3, levels=levels).collect()
        got = {(r["g"], r["o"]): (r["p"]["o"] if r["p"] else None, r["n"]["o"] if r["n"] else None,
                                  r["pm"], r["c"]) for r in out}
        want = {}
        for g, rs in _brute(rows).items():
            best, n = None, 0
            for i, r in enumerate(rs):
                n += 1 if r[3] else 0
                want[(g, r[1])] = (rs[i - 1][1] if i else None, rs[i + 1][1] if i + 1 < len(rs) else None, best, n)
                if r[2] is not None:
                    best = r[2] if best is None else max(best, r[2])
        assert got == want, levels
