"""Totals, ranking, leaders, outcomes, latest records, labels and ledgers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.operators.ledger import conditional_totals, daily_net, running_balance
from eventlens.operators.ranking import (
    rank_bands,
    average_daily_total,
    group_leaders,
    latest_record,
    match_outcome,
    rounded_average,
    top_member,
)
from eventlens.operators.status import days_since, recency_status, risk_level, threshold_count


def test_rounded_average_against_average_of_daily_totals(spark):
    df = spark.createDataFrame([("s", 1, 10), ("s", 1, 20), ("s", 2, 30)], "k string, d int, a long")
    assert rounded_average(df, "k", "a", "x").first()["x"] == 20
    assert average_daily_total(df, "k", "d", "a", "x").first()["x"] == 30
    half = spark.createDataFrame([("s", 2), ("s", 3)], "k string, a long")
    assert rounded_average(half, "k", "a", "x").first()["x"] == 3


def test_top_member_takes_lowest_on_tie_leaders_keep_all(spark):
    df = spark.createDataFrame([("g", "b", 5), ("g", "a", 5), ("h", "c", None)],
                               "g string, m string, s long")
    assert [tuple(r) for r in top_member(df, "g", "m", "s").collect()] == [("g", "a", 5)]
    leaders = sorted(r["m"] for r in group_leaders(df, "g", "s").collect())
    assert leaders == ["a", "b"]


def test_match_outcome_draw_single_winner_and_no_score(spark):
    df = spark.createDataFrame(
        [("g1", "x", 0), ("g1", "y", 0), ("g2", "p", 3), ("g2", "q", 1), ("g2", "r", 1),
         ("g3", "solo", 2), ("g4", "n1", None), ("g4", "n2", None)],
        "game string, team string, goals long")
    got = {r[0]: (r[1], r[2]) for r in match_outcome(df, "game", "team", "goals").collect()}
    assert got == {"g1": (0, "DRAW"), "g2": (5, "p"), "g3": (2, "solo"), "g4": (None, None)}


def test_latest_record_breaks_ties_and_is_idempotent(spark):
    t = dt.datetime(2024, 1, 1, 10, 0)
    df = spark.createDataFrame([("c", t, 1, "old"), ("c", t, 2, "new"), ("c", t, 2, "new")],
                               "k string, ts timestamp, seq long, v string")
    once = latest_record(df, ["k"], ["ts", "seq"])
    assert [r["v"] for r in once.collect()] == ["new"]
    twice = latest_record(once, ["k"], ["ts", "seq"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_recency_bands_and_thresholds(spark):
    as_of = dt.date(2025, 1, 1)
    ago = [-1, 30, 31, 60, 61, 90, 91]
    df = spark.createDataFrame([(as_of - dt.timedelta(days=a),) for a in ago], "d date")
    d = days_since("d", as_of)
    got60 = [r[0] for r in df.select(recency_status(d, 30, 60)).collect()]
    got90 = [r[0] for r in df.select(recency_status(d, 30, 90)).collect()]
    assert got60 == ["Active", "Active", "Dormant", "Dormant", "Inactive", "Inactive", "Inactive"]
    assert got90 == ["Active", "Active", "Dormant", "Dormant", "Dormant", "Dormant", "Inactive"]
    v = spark.createDataFrame([(100.4, 95), (None, None), (100.5, 99), (98.0, 94)],
                              "t double, o long")
    assert v.agg(threshold_count("t", 100.4)).first()[0] == 1
    assert [r[0] for r in v.select(risk_level("t", "o")).collect()] == [
        "Normal", "Normal", "High Risk", "Medium Risk"]


def test_conditional_totals_and_daily_net(spark):
    df = spark.createDataFrame([("u", "OTHER", 5), ("u", None, 7)], "u string, k string, a long")
    row = df.groupBy("u").agg(*conditional_totals("k", "a", {"credit": ["ADD"], "debit": ["SPEND"]}))
    assert tuple(row.first()) == ("u", 0, 0)
    led = spark.createDataFrame([("a", 1, 40), ("a", 1, -40), ("a", 2, 300), ("a", 3, None)],
                                "acct string, d int, amt long")
    daily = running_balance(daily_net(led, "acct", "d", "amt"), "acct", "d", "daily_balance")
    got = [tuple(r) for r in daily.orderBy("d").collect()]
    assert got == [("a", 1, 0, "ZERO", 0), ("a", 2, 300, "CREDIT", 300), ("a", 3, 0, "ZERO", 300)]


def test_conditional_sum_of_null_kind_is_zero(spark):
    df = spark.createDataFrame([("u", None, None)], "u string, k string, a long")
    got = df.groupBy("u").agg(*conditional_totals(F.col("k"), "a", {"c": ["ADD"]})).first()
    assert got["c"] == 0


def test_rank_bands_of_many_rows(spark):
    """Enough rows for the quantiles to be approximate, with heavy ties."""
    values = spark.range(60_000).select((F.xxhash64("id") % 1_000_003).alias("spread"),
                                        F.floor(F.pow(F.col("id") % 97, 0.5)).alias("tied"))
    score = rank_bands(values, ["spread", "tied"])
    found = values.select("*", score["spread"].alias("a"), score["tied"].alias("b")).toPandas()
    for column, band in (("spread", "a"), ("tied", "b")):
        smaller = found[column].rank(method="min") - 1
        assert (found[band] == 1 + 5 * smaller // len(found)).all()
