"""Column builders: strict dates, UTC days, exact rounding, mean gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions import avg_gap_days, iso_date, round_half_away, utc_day
from eventlens.operators.udf import apply_udf


def test_iso_date_accepts_only_real_padded_days(spark):
    texts = ["2024-01-05", " 2024-01-05 ", "2024-02-29", "2023-02-29", "2024-02-30", "05/01/2024",
             "2024/01/05", "2024–01–05", "", None, "2024-1-5", "20240105", "2024-01-05x"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_date("t")).collect()
    want = [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 2, 29)] + [None] * 10
    assert [r[0] for r in got] == want


def test_round_half_away_is_exact(spark):
    cases = [(5, 2, 3), (-5, 2, -3), (3, 2, 2), (-3, 2, -2), (7, 3, 2), (8, 3, 3), (0, 4, 0),
             (7_499_999, 3_000_000, 2), (9_007_199_254_740_993, 2, 4_503_599_627_370_497),
             (10, 0, None)]
    df = spark.createDataFrame([(t, n) for t, n, _ in cases], "t long, n long")
    got = [r[0] for r in df.select(round_half_away("t", "n")).collect()]
    assert got == [w for *_, w in cases]


def test_utc_day_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)],
                                   "ts timestamp")
        assert df.select(utc_day("ts")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_average_gap_counts_same_day_rows(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 1, 4)], "d date")
    got = df.agg(avg_gap_days(F.min("d"), F.max("d"), F.count("d"))).first()[0]
    assert got == 1.5
    one = df.limit(1).agg(avg_gap_days(F.min("d"), F.max("d"), F.count("d"))).first()[0]
    assert one is None


def test_dates_may_stand_between_white_space(spark):
    padded = spark.createDataFrame([("\t2024-02-29\n",), (" 2024-02-28\r",), ("2024-02 -28",)], "t string")
    assert [str(r[0]) for r in padded.select(iso_date("t")).collect()] == ["2024-02-29", "2024-02-28", "None"]


def test_rules_get_exact_values_beside_nulls(spark):
    big = 9007199254740993  # not a double
    df = spark.createDataFrame([(big, "a"), (None, None)], "n bigint, t string").coalesce(1)
    seen = df.select(apply_udf(lambda n, t: f"{type(n).__name__} {n} {t}", ["n", "t"], "string")).collect()
    assert [r[0] for r in seen] == [f"int {big} a", "NoneType None None"]
