"""Operators that follow entities over time and links, against plain loops. Each runs
with ordinary windows and with every busy key cut into small slices."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.asof import asof_join
from eventlens.operators.cadence import fill_between
from eventlens.operators.graph import shared_value_groups
from eventlens.operators.ledger import fifo_allocation
from eventlens.operators.quality import column_profile, unknown_keys
from eventlens.operators.sequences import peak_open, rolling_total
from eventlens.plans import customers
from eventlens.plans.clicks import GAP_MIN
from eventlens.plans.traffic import session_checkout_funnel
from eventlens.sources.schemas import CLICKSTREAM
from tests.helpers import multiset, rows

T0 = dt.datetime(2023, 12, 30, 22)


@pytest.fixture(params=["1000000", "9"])
def sliced(request, spark):
    spark.conf.set("eventlens.hotkey.rowsPerSlice", request.param)
    yield
    spark.conf.unset("eventlens.hotkey.rowsPerSlice")


def _times(rng, n, seconds):
    return [T0 + dt.timedelta(seconds=rng.randrange(seconds)) for _ in range(n)]


def test_asof_join_takes_the_last_change(spark, sliced):
    rng = random.Random(1)
    keys = ["busy", "busy", "a", "b", None]
    changes = [(rng.choice(keys), t, i, rng.choice(["x", "y", None])) for i, t in enumerate(_times(rng, 120, 3000))]
    events = [(i, rng.choice(keys), t) for i, t in enumerate(_times(rng, 200, 3300))] + [(900, "busy", None)]
    want = []
    for i, k, t in events:
        seen = [(c[1], c[2], c[3]) for c in changes if None not in (k, t) and c[0] == k and c[1] <= t]
        last = max(seen, key=lambda c: c[:2], default=(None, None, None))
        want.append((i, k, t, last[1], last[2]))
    got = asof_join(spark.createDataFrame(events, "id long, k string, at timestamp"),
                    spark.createDataFrame(changes, "k string, since timestamp, seq long, city string"),
                    "k", "at", "since", "seq", ["seq", "city"])
    assert multiset(rows(got)) == multiset(want)


def test_fifo_allocation_uses_the_oldest_money_first(spark, sliced):
    rng = random.Random(2)
    moves = [(rng.choice(["pool", "pool", "pool", "a"]), t, i, rng.choice([1, 5, 5, 10**9]), rng.random() < .5)
             for i, t in enumerate(_times(rng, 300, 200))]
    want = []
    for k in ("pool", "a"):
        own = sorted((m for m in moves if m[0] == k), key=lambda m: m[1:3])
        credits, debits = ([[m[2], m[3]] for m in own if m[4] == side] for side in (True, False))
        while credits and debits:
            paid = min(credits[0][1], debits[0][1])
            want.append((k, credits[0][0], debits[0][0], paid))
            for queue in (credits, debits):
                queue[0][1] -= paid
                if not queue[0][1]:
                    queue.pop(0)
    got = fifo_allocation(spark.createDataFrame(moves, "k string, t timestamp, id long, v long, credit boolean"),
                          "k", "t", "id", "v", "credit")
    assert multiset(rows(got)) == multiset(want)


def test_fifo_allocation_deals_out_ordinary_keys_once(spark):
    moves = spark.range(200).selectExpr(
        "concat('k', id % 7) AS k", "timestamp_seconds(id) AS t", "id", "1 + id % 5 AS v", "id % 3 = 0 AS credit")
    plan = fifo_allocation(moves, "k", "t", "id", "v", "credit")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ExistingRDD" not in plan


def test_rolling_total_spans_slices(spark, sliced):
    rng = random.Random(3)
    events = [(i, rng.choice(["busy", "busy", "a"]), t, i) for i, t in enumerate(_times(rng, 150, 9000))]
    events += [(500, "busy", T0, 7), (501, "busy", T0 + dt.timedelta(minutes=10), 8),
               (502, "busy", T0 + dt.timedelta(minutes=10, microseconds=1), 9)]
    want = []
    for i, k, t, v in events:
        inside = [e[3] for e in events if e[1] == k and t <= e[2] <= t + dt.timedelta(minutes=10)]
        want.append((i, k, t, v, len(inside), sum(inside)))
    df = spark.createDataFrame(events, "id long, k string, t timestamp, v long")
    assert multiset(rows(rolling_total(df, "k", "t", "v", 10))) == multiset(want)


def test_peak_open_counts_both_ends_and_midnight(spark, sliced):
    rng = random.Random(4)
    spans = [(t, t + dt.timedelta(seconds=rng.choice([0, 60, 20_000, 100_000]))) for t in _times(rng, 80, 90_000)]
    spans += [(T0, T0 + dt.timedelta(hours=2)), (T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=2))]
    want = {}
    midnights = {dt.datetime.combine((a + dt.timedelta(days=d)).date(), dt.time()) for a, _ in spans for d in range(4)}
    for at in sorted({a for a, _ in spans} | midnights):
        n = sum(a <= at <= b for a, b in spans)
        if n > want.get(at.date(), (0,))[0]:
            want[at.date()] = (n, at)
    got = peak_open(spark.createDataFrame(spans, "a timestamp, b timestamp"), "a", "b")
    assert multiset(rows(got)) == multiset([(d, *w) for d, w in want.items()])


def test_groups_follow_chains_and_hubs(spark):
    chain = [(f"c{i:03}", f"v{i + d}") for i in range(70) for d in (0, 1)]
    hub = [(f"h{i:04}", "shared") for i in range(3000)]
    rest = [("single", "own"), ("none", None), ("nil", None), ("twice", "t"), ("twice", "t")]
    members = spark.createDataFrame(chain + hub + rest, "id string, value string")
    got = {(r.group_id, r.group_size): r.n for r in shared_value_groups(members, "id", "value")
           .groupBy("group_id", "group_size").agg(F.count("*").alias("n")).collect()}
    assert got == {("c000", 70): 70, ("h0000", 3000): 3000}
    assert shared_value_groups(members.filter("value IS NULL"), "id", "value").collect() == []


def test_missing_days_lie_on_a_line(spark):
    day = dt.date(2023, 12, 30)
    known = [("a", day, 10.0), ("a", day + dt.timedelta(days=3), 16.0), ("b", day, -1.0)]
    got = fill_between(spark.createDataFrame(known, "k string, d date, v double"), "k", "d", "v")
    want = [("a", day + dt.timedelta(days=i), 10.0 + 2 * i, i in (1, 2)) for i in range(4)]
    assert multiset(rows(got)) == multiset([*want, ("b", day, -1.0, False)])


def test_column_profile_of_odd_values(spark):
    nan = float("nan")
    data = [("a", 0.0, None, 3), (" ", -0.0, None, 3), ("", nan, None, -20), ("A", nan, None, None), (None, None, None, 4)]
    got = column_profile(spark.createDataFrame(data, "s string, d double, empty string, `n.n` long"))
    found = {r.column_name: tuple(r)[1:5] for r in got.collect()}
    assert found == {"s": (5, 1, 2, 4), "d": (5, 1, 0, 2), "empty": (5, 5, 0, 0), "n.n": (5, 1, 0, 3)}
    ranges = {r.column_name: (r.min_value, r.max_value) for r in got.collect()}
    assert ranges["s"] == ("", "a") and ranges["n.n"] == ("-20", "4") and ranges["empty"] == (None, None)
    nothing = column_profile(spark.createDataFrame([], "s string")).collect()
    assert [tuple(r) for r in nothing] == [("s", 0, 0, 0, 0, None, None)]


def test_unknown_keys(spark):
    feed = spark.createDataFrame([("x",)] * 50 + [("y",), ("k",), ("k",), (None,)], "k string")
    master = spark.createDataFrame([("k",), ("k",), (None,)], "id string")
    assert rows(unknown_keys(feed, "k", master, "id")) == [(54, 1, 51, 2)]
    assert rows(unknown_keys(feed.limit(0), "k", master, "id")) == [(0, 0, 0, 0)]


def test_checkout_counts_only_after_the_cart(spark, scratch):
    def visit(user, *pages):
        return [(user * 10 + i, f"U{user}", T0 + dt.timedelta(minutes=m), f"https://shop.example.test/{p}", None, None, T0)
                for i, (m, p) in enumerate(pages)]

    clicks = (visit(1, (0, "checkout"), (5, "cart/p/1?x=/checkout")) + visit(2, (0, "cart"), (0, "checkout#a"))
              + visit(3, (0, "cart"), (GAP_MIN + 1, "checkout")) + visit(4, (0, "home?cart"), (1, "Cart")))
    spark.createDataFrame(clicks, CLICKSTREAM).write.parquet(f"{scratch}/clickstream.parquet")
    assert rows(session_checkout_funnel(spark, scratch)) == [(T0.date(), 5, 3, 1, pytest.approx(2 / 3))]


def test_cohort_laws(spark, odd_dir):
    cohorts = customers.customer_order_cohorts(spark, odd_dir)
    assert cohorts.filter("months_later = 0 AND retention != 1").count() == 0
    assert cohorts.filter("months_later < 0 OR active_customers > cohort_size").count() == 0
