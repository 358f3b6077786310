"""Landing round trips: CSV, JSON Lines and arrays, partitioned and bucketed
storage. Text values below are made up for the test to stress quoting."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq

from eventlens.sources import (
    read_csv,
    read_json,
    read_json_array,
    write_bucketed,
    write_csv,
    write_json_array,
    write_json_lines,
    write_partitioned,
)
from eventlens.sources.schemas import PROFILE_CHANGES, WALLET_USERS
from tests.helpers import multiset, rows

TRICKY = ["plain", " padded ", "", None, 'say "hi"', "a,b", "line\nbreak", "Zoë Ødegård-Ñúñez",
          "back\\slash", "😀 emoji", "tab\there"]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    ts = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    data = [(i, f"C{i:09d}", t, t, t, ts, "UPSERT", "crm") for i, t in enumerate(TRICKY)]
    df = spark.createDataFrame(data, PROFILE_CHANGES)
    write_csv(df.coalesce(1), f"{scratch}/csv", max_rows_per_file=4)
    assert len(glob.glob(f"{scratch}/csv/*.csv")) == 3
    back = read_csv(spark, f"{scratch}/csv", schema=PROFILE_CHANGES)
    assert multiset(rows(back)) == multiset(rows(df))


def test_json_lines_and_arrays_agree(spark, scratch):
    data = [(f"U{i:09d}", t, t, "FULL" if i % 2 else None, dt.date(2023, 1, 1 + i))
            for i, t in enumerate(TRICKY)]
    df = spark.createDataFrame(data, WALLET_USERS)
    write_json_lines(df, f"{scratch}/jl")
    write_json_array(df.repartition(5), f"{scratch}/arr")
    (file,) = glob.glob(f"{scratch}/arr/part-*")
    assert len(json.load(open(file))) == len(data)
    write_json_array(df.limit(0), f"{scratch}/none")
    assert read_json(spark, f"{scratch}/none", schema=WALLET_USERS, multiline=True).count() == 0
    lines = read_json(spark, f"{scratch}/jl", schema=WALLET_USERS)
    arrays = read_json(spark, f"{scratch}/arr", schema=WALLET_USERS, multiline=True)
    assert multiset(rows(lines)) == multiset(rows(df)) == multiset(rows(arrays))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64b")  # a file is read in many splits
    try:
        split = read_json_array(spark, f"{scratch}/arr", WALLET_USERS)
        assert split.rdd.getNumPartitions() > 3
        assert multiset(rows(split)) == multiset(rows(df))
        assert read_json_array(spark, f"{scratch}/none", WALLET_USERS).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_partitioned_write_caps_files_and_places_rows(spark, scratch):
    data = [(i, dt.date(2024, 1, 1 + i % 3)) for i in range(50)]
    df = spark.createDataFrame(data, "id long, day date")
    back = write_partitioned(df, f"{scratch}/p", ["day"], max_rows_per_file=7)
    assert multiset(rows(back)) == multiset(rows(df))
    for f in glob.glob(f"{scratch}/p/day=*/*.parquet"):
        day = os.path.basename(os.path.dirname(f)).split("=")[1]
        t = pq.read_table(f)
        assert t.num_rows <= 7
        assert all(str(data[i][1]) == day for i in t.column("id").to_pylist())
    # rewriting one day replaces only that day's folder
    write_partitioned(df.filter("day = DATE'2024-01-01'").limit(2), f"{scratch}/p", ["day"], 7)
    again = spark.read.parquet(f"{scratch}/p")
    assert again.filter("day = DATE'2024-01-01'").count() == 2
    assert again.filter("day <> DATE'2024-01-01'").count() == 33


def test_bucketed_table_keeps_keys_together(spark, scratch):
    data = [(i, None if i % 7 == 0 else f"u{i % 5}") for i in range(100)]
    df = spark.createDataFrame(data, "id long, user_id string")
    df = df.repartition(12)  # the number of files does not follow the input's splits
    back = write_bucketed(df, "bucket_case", f"{scratch}/b", ["user_id"], 4, ["user_id", "id"])
    assert multiset(rows(back)) == multiset(rows(df))
    files = glob.glob(f"{scratch}/b/*.parquet")
    assert len(files) <= 4
    owner = {}
    for f in files:
        for u in set(pq.read_table(f).column("user_id").to_pylist()):
            bucket = f.rsplit("_", 1)[-1].split(".")[0]
            owner.setdefault(u, set()).add(bucket)
    assert all(len(b) == 1 for b in owner.values())
    desc = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED bucket_case").collect()}
    assert desc.get("Num Buckets") == "4"
