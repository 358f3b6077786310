"""Predecessors, rapid-spend flags and sessions, checked against plain Python
over built rows, with the hot-key split both off and forced on."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventlens.operators.sequences import rapid_spend_flag, sessionize, sessionize_capped
from eventlens.operators.skew import HotSplit, plan_split

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _clicks(spark, pairs):
    rows = [(i, k, T0 + dt.timedelta(seconds=s)) for i, (k, s) in enumerate(pairs)]
    return spark.createDataFrame(rows, "id long, k string, ts timestamp")


def _splits(df):
    """No split, and a split that makes every key hot with many small slices."""
    return [HotSplit("k", "ts"), plan_split(df, "k", "ts", rows_per_slice=3)]


def test_rapid_spend_boundaries(spark):
    rows = [(1, "u", T0, 10001), (2, "u", T0 + dt.timedelta(seconds=120), 10001),
            (3, "u", T0 + dt.timedelta(seconds=241), 10001),
            (4, "v", T0, 20000), (5, "v", T0 + dt.timedelta(seconds=10), 10000),
            (6, "v", T0 + dt.timedelta(seconds=20), 20000)]
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp, amt long")
    for split in [HotSplit("k", "ts"), plan_split(df, "k", "ts", 1)]:
        out = rapid_spend_flag(df, "k", "ts", "amt", "id", 2, 10_000, split)
        got = {r["id"]: (r["fraud_flag"], r["time_diff_min"]) for r in out.collect()}
        assert got == {1: ("NO", None), 2: ("YES", 2.0), 3: ("NO", 2.02),
                       4: ("NO", None), 5: ("NO", 0.17), 6: ("NO", 0.17)}


def test_sessions_share_a_second_and_keep_exact_gap(spark):
    df = _clicks(spark, [("u", 0), ("u", 1800), ("u", 3601), ("u", 3601)])
    for split in _splits(df):
        got = [r["session_new_name"] for r in
               sessionize(df, "k", "ts", "id", 30, split).orderBy("id").collect()]
        assert got == ["u--S0", "u--S0", "u--S1", "u--S1"]


def _python_sessions(pairs, gap, cap):
    """Session start (seconds) per click index, by the literal rule."""
    out = {}
    by_key = {}
    for i, (k, s) in enumerate(pairs):
        by_key.setdefault(k, []).append((s, i))
    for k, items in by_key.items():
        items.sort()
        start = prev = None
        idx = -1
        for s, i in items:
            if prev is None or s - prev > gap or (cap is not None and s - start > cap):
                if not (prev is not None and s == prev):
                    start, idx = s, idx + 1
            out[i] = (start, idx)
            prev = s
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessions_match_python_rule(spark, seed):
    rnd = random.Random(seed)
    pairs = []
    for k in ["hot", "a", "b", None]:
        t = 0
        for _ in range(60 if k == "hot" else 15):
            t += rnd.choice([0, 20, 600, 1799, 1800, 1801, 3000, 7200, 7201])
            pairs.append((k, t))
    df = _clicks(spark, pairs)
    want = _python_sessions(pairs, 1800, None)
    for split in _splits(df):
        out = sessionize(df, "k", "ts", "id", 30, split).collect()
        got = {r["id"]: r["session_new_name"] for r in out}
        assert got == {i: f"{pairs[i][0]}--S{want[i][1]}" if pairs[i][0] is not None else None
                       for i in range(len(pairs))}


@pytest.fixture()
def arrow_batches(spark):
    """Sets how many rows Python workers get at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    yield lambda n: spark.conf.set(name, n)
    spark.conf.unset(name)


@pytest.mark.parametrize("seed", [4, 5])
def test_capped_sessions_match_python_rule(spark, arrow_batches, seed):
    rnd = random.Random(seed)
    pairs = []
    for k in ["hot", "a"]:
        t = 0
        for _ in range(80 if k == "hot" else 20):
            t += rnd.choice([0, 60, 900, 1500, 1800, 1801])
            pairs.append((k, t))
    df = _clicks(spark, pairs)
    want = _python_sessions(pairs, 1800, 7200)
    for split in _splits(df):
        for batch in (10_000, 7):  # runs that fit in a batch, and runs over many
            arrow_batches(batch)
            out = sessionize_capped(df, "k", "ts", "id", 30, 120, split).collect()
            got = {r["id"]: (int(r["session_start"].timestamp() - T0.timestamp()),
                             r["session_index"]) for r in out}
            assert got == want


def test_capped_sessions_every_thirty_minutes(spark, arrow_batches):
    df = _clicks(spark, [("u", m * 60) for m in range(0, 301, 30)])
    for batch in (10_000, 3):
        arrow_batches(batch)
        starts = sorted({int((r["session_start"] - T0).total_seconds() // 60)
                         for r in sessionize_capped(df, "k", "ts", "id").collect()})
        assert starts == [0, 150, 300]
    df25 = _clicks(spark, [("u", m * 60) for m in range(0, 376, 25)])
    starts25 = sorted({int((r["session_start"] - T0).total_seconds() // 60)
                       for r in sessionize_capped(df25, "k", "ts", "id").collect()})
    assert starts25 == [0, 125, 250, 375]
