"""Change history, CDC merges, null handling, rule labels and quality reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.operators.history import apply_cdc, scd2_history
from eventlens.operators.quality import (
    apply_rules,
    find_duplicates,
    handle_nulls,
    quality_report,
    split_valid,
)
from eventlens.plans.profiles import merge_into_target, merge_state, visible

T0 = dt.datetime(2024, 5, 1, 8, 0)
SCHEMA = ("customer_id string, full_name string, city string, email string, "
          "last_updated_ts timestamp, change_seq long, op string")


def _changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_scd2_versions_null_equals_null(spark):
    cities = [None, None, "a", "a", None]
    rows = [("c", "n", city, "e", T0 + dt.timedelta(hours=i), i, "UPSERT")
            for i, city in enumerate(cities)]
    hist = scd2_history(_changes(spark, rows), "customer_id", "last_updated_ts", "change_seq",
                        "op", ["full_name", "city", "email"]).orderBy("valid_from").collect()
    assert [r["city"] for r in hist] == [None, "a", None]
    assert [r["is_current"] for r in hist] == [False, False, True]
    assert hist[0]["valid_to"] == hist[1]["valid_from"]


def test_scd2_delete_closes_version(spark):
    rows = [("c", "n", "x", None, T0, 1, " upsert "), ("c", "n", "x", None, T0 + dt.timedelta(1), 2, "DELETE"),
            ("c", "n", "x", None, T0 + dt.timedelta(2), 3, "UPSERT")]
    hist = scd2_history(_changes(spark, rows), "customer_id", "last_updated_ts", "change_seq",
                        "op", ["full_name", "city", "email"]).orderBy("valid_from").collect()
    assert [(r["valid_from"], r["valid_to"]) for r in hist] == [
        (T0, T0 + dt.timedelta(1)), (T0 + dt.timedelta(2), None)]


def test_cdc_last_change_wins_and_is_idempotent(spark):
    rows = [("k", "a", "x", None, T0, 1, "UPSERT"), ("k", "b", "y", None, T0, 2, "delete"),
            ("k", "c", "z", None, T0, 3, "UPSERT"), ("gone", "g", None, None, T0, 4, "UPSERT"),
            ("gone", "g", None, None, T0, 5, "DELETE")]
    ch = _changes(spark, rows)
    cols = ["full_name", "city", "email", "last_updated_ts"]
    once = apply_cdc(None, ch, ["customer_id"], "change_seq", "op", cols)
    assert sorted((r["customer_id"], r["full_name"], r["deleted"]) for r in once.collect()) == [
        ("gone", "g", True), ("k", "c", False)]
    twice = apply_cdc(once, ch, ["customer_id"], "change_seq", "op", cols)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_tombstone_blocks_older_upsert(spark):
    newer = _changes(spark, [("k", "a", None, None, T0, 9, "DELETE")])
    older = _changes(spark, [("k", "b", None, None, T0, 3, "UPSERT")])
    state = merge_state(merge_state(None, newer), older)
    assert visible(state).count() == 0


def test_merge_into_target_resumes_and_skips_applied(spark, scratch):
    rows = [("k", "a", None, None, T0, 1, "UPSERT"), ("k", "b", None, None, T0, 2, "UPSERT"),
            ("j", "c", None, None, T0, 3, "UPSERT")]
    ch = _changes(spark, rows)
    merge_into_target(spark, ch.filter("change_seq <= 2"), f"{scratch}/t")
    merge_into_target(spark, ch, f"{scratch}/t")
    again = merge_into_target(spark, ch, f"{scratch}/t")
    assert sorted((r["customer_id"], r["full_name"]) for r in again.collect()) == [
        ("j", "c"), ("k", "b")]


def test_null_handling_rules_and_quality(spark):
    df = spark.createDataFrame([(1, "c", "2024-01-01", None, None), (2, None, "x", 5, "S"),
                                (3, "c", "", -1, "s"), (3, "c", "", -1, "s")],
                               "id long, c string, d string, a long, s string")
    filled = handle_nulls(df, ["c", "d"], {"a": 0, "s": "UNKNOWN"}).orderBy("id").collect()
    assert [(r["id"], r["a"], r["s"]) for r in filled] == [(1, 0, "UNKNOWN"), (3, -1, "s"),
                                                          (3, -1, "s")]
    assert [tuple(r) for r in find_duplicates(df, ["id"]).collect()] == [(3, 2)]
    labels = [r[0] for r in df.select(apply_rules([(F.col("a") > 4, "BIG"),
                                                   (F.col("s") == "s", "SMALL")], "OTHER"))
              .collect()]
    assert labels == ["OTHER", "BIG", "SMALL", "SMALL"]
    rep = {r["rule"]: (r["rows_checked"], r["rows_failed"]) for r in
           quality_report(df, {"has_c": F.col("c").isNotNull(), "a_pos": F.col("a") > 0}).collect()}
    assert rep == {"has_c": (4, 1), "a_pos": (4, 3)}
    good, bad = split_valid(df, [("has_c", F.col("c").isNotNull()), ("a_pos", F.col("a") > 0)])
    assert good.count() == 0
    assert sorted((r["id"], r["failed_check"]) for r in bad.collect()) == [
        (1, "a_pos"), (2, "has_c"), (3, "a_pos"), (3, "a_pos")]
