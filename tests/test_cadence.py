"""Calendars, gaps and runs of days, against brute force on built rows."""

from __future__ import annotations

import datetime as dt
import random

from eventlens.operators.cadence import (
    date_islands,
    date_spine,
    missing_date_ranges,
    missing_dates,
    returns_after_idle,
)

D0 = dt.date(2024, 1, 1)


def _days(spark, pairs):
    return spark.createDataFrame(pairs, "k string, d date")


def test_islands_tolerate_repeated_days(spark):
    df = _days(spark, [("a", D0 + dt.timedelta(days=i)) for i in (0, 1, 1, 2, 6)])
    got = sorted(tuple(r) for r in date_islands(df, "k", "d").collect())
    assert got == [("a", D0, D0 + dt.timedelta(days=2), 3),
                   ("a", D0 + dt.timedelta(days=6), D0 + dt.timedelta(days=6), 1)]


def test_gap_over_leap_day(spark):
    df = _days(spark, [("a", dt.date(2024, 2, 28)), ("a", dt.date(2024, 3, 1))])
    got = [tuple(r) for r in missing_date_ranges(df, "k", "d").collect()]
    assert got == [("a", dt.date(2024, 2, 29), dt.date(2024, 2, 29))]


def test_no_gap_rows_for_single_day_null_day_or_consecutive_days(spark):
    df = _days(spark, [("a", D0), ("b", D0), ("b", D0 + dt.timedelta(days=1)), ("b", None),
                       (None, D0), (None, D0 + dt.timedelta(days=1))])
    assert missing_date_ranges(df, "k", "d").count() == 0
    assert missing_dates(df, "k", "d").count() == 0


def test_spine_partitions_span_into_observed_and_missing_days(spark):
    rnd = random.Random(7)
    pairs = []
    for k in ("a", "b", None):
        for _ in range(40):
            pairs.append((k, D0 + dt.timedelta(days=rnd.randrange(0, 90))))
    df = _days(spark, pairs)
    spine = {(r[0], r[1]): r[2] for r in date_spine(df, "k", "d", "day", "n").collect()}
    missing = {(r[0], r[1]) for r in missing_dates(df, "k", "d").collect()}
    for k in ("a", "b", None):
        ds = [d for kk, d in pairs if kk == k]
        lo, hi = min(ds), max(ds)
        span = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
        assert [spine[(k, d)] for d in span] == [ds.count(d) for d in span]
        assert {d for kk, d in missing if kk == k} == {d for d in span if d not in ds}
    assert len(spine) == sum(1 for _ in spine)


def test_returns_after_idle_threshold(spark):
    df = _days(spark, [("a", D0), ("a", D0 + dt.timedelta(days=30)), ("a", D0 + dt.timedelta(days=61))])
    got = [tuple(r) for r in returns_after_idle(df, "k", "d", 30).collect()]
    assert got == [("a", D0 + dt.timedelta(days=61), D0 + dt.timedelta(days=30), 30)]
