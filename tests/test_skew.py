"""Sliced windows equal plain per-key windows, whatever the slicing."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators import skew
from eventlens.operators.skew import (
    PART,
    cumsum_split,
    key_shares,
    lag_split,
    plan_split,
    prior_max_split,
)
from eventlens.plans import clicks

T0 = dt.datetime(2024, 1, 1)


def _events(spark, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        k = "hot" if i % 3 else rnd.choice(["a", "b", None])
        ts = T0 + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400))
        rows.append((i, k, ts, rnd.randrange(-50, 100)))
    return spark.createDataFrame(rows, "id long, k string, ts timestamp, v long")


def test_plan_slices_every_key_with_more_rows_than_a_slice(spark):
    df = _events(spark)
    split = plan_split(df, "k", "ts", rows_per_slice=100)
    assert [r[0] for r in split.hot.collect()] == ["hot"]
    assert split.slice_rows_bound >= 4
    assert plan_split(df, "k", "ts", rows_per_slice=600).hot is None
    many = plan_split(df, "k", "ts", rows_per_slice=20)  # NULL is a key like any other
    assert {r[0] for r in many.hot.collect()} == {"hot", "a", "b", None}


def test_sliced_lag_sum_and_max_equal_plain_windows(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("ts", "id")
    rows_w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior_w = w.rowsBetween(Window.unboundedPreceding, -1)
    want = {r["id"]: tuple(r)[1:] for r in df.select(
        "id", F.lag("v").over(w), F.sum("v").over(rows_w), F.max("v").over(prior_w)).collect()}
    for per in (100, 7):
        split = plan_split(df, "k", "ts", rows_per_slice=per)
        assert split.has_hot
        framed = split.assign(df)
        out = lag_split(framed, split, ["ts", "id"], ["v"], prefix="p_")
        out = cumsum_split(out, split, ["ts", "id"], F.col("v"), "run")
        out = prior_max_split(out, split, ["ts", "id"], F.col("v"), "hi").drop(PART)
        got = {r["id"]: (r["p_v"], r["run"], r["hi"]) for r in out.collect()}
        assert got == want


@pytest.mark.parametrize("per", [600, 100])
def test_more_rows_get_more_tasks(spark, monkeypatch, per):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = {tuple(r) for r in df.select("id", F.lag("v").over(w)).collect()}
    monkeypatch.setattr(skew, "TASK_ROWS", 20)
    split = replace(plan_split(df, "k", "ts", per), rows=600)
    out = lag_split(split.assign(df), split, ["ts", "id"], ["v"], prefix="p_").select("id", "p_v")
    assert out.rdd.getNumPartitions() == 30
    assert {tuple(r) for r in out.collect()} == want


def test_session_summary_of_more_clicks_takes_more_tasks(spark, scratch, monkeypatch):
    # Made-up clicks: 40 users with ten each, a minute apart but for one long pause.
    rows = [(u * 10 + i, f"U{u}", T0 + dt.timedelta(minutes=i + 60 * (i > 6)), f"/p/{i % 4}", None, "web", T0)
            for u in range(40) for i in range(10)]
    spark.createDataFrame(rows, "click_id long, user_id string, click_time timestamp, page_url string, "
                          "referrer string, device string, received_ts timestamp"
                          ).write.parquet(f"{scratch}/clickstream.parquet")
    monkeypatch.setattr(skew, "TASK_ROWS", 20)
    got = clicks.session_summary(spark, scratch)
    assert got.rdd.getNumPartitions() == 20
    assert {tuple(r)[4:] for r in got.collect()} == {(7, 4, 360), (3, 3, 120)}
    assert got.count() == 80


def test_key_shares_exclude_null_and_count_all_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    got = {r["k"]: (r["rows"], r["share"]) for r in key_shares(df, "k").collect()}
    assert got == {"a": (2, 0.5), "b": (1, 0.25)}
