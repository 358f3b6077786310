"""Streaming jobs over a feed landed in arrival order as several files, run
in one-file micro-batches, stopped and restarted from the checkpoint: the
final tables equal the batch reference over the whole table, and alerts and
sessions are emitted exactly once."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.jobs import REFERENCE_SQL
from eventlens.sources.fs import committed_versions
from eventlens.sources.schemas import CLICKSTREAM, PROFILE_CHANGES, WALLET_TXNS
from eventlens.streaming.jobs import (
    ClickSessions,
    HourlyKinds,
    ProfileCdc,
    RapidSpendAlerts,
    WalletTotals,
    click_sessions_stream,
    feed_stream,
    rapid_spend_stream,
    run_stream,
    txn_type_hourly_stream,
)
from eventlens.streaming.state import SeenKeys
from eventlens.sources.readers import feed_glob
from tests.helpers import duckdb_rows, multiset, rows

CASES = {
    "wallet_user_totals_stream": ("wallet_txns", "ingest_ts", WALLET_TXNS, WalletTotals),
    "rapid_spend_stream": ("wallet_txns", "ingest_ts", WALLET_TXNS, RapidSpendAlerts),
    "txn_type_hourly_stream": ("wallet_txns", "ingest_ts", WALLET_TXNS, HourlyKinds),
    "click_sessions_stream": ("clickstream", "received_ts", CLICKSTREAM, ClickSessions),
    "profile_cdc_stream": ("profile_changes", "change_seq", PROFILE_CHANGES, ProfileCdc),
}


def _land(src: str, dest_dir: str, order: str, parts: int, descending: bool = False) -> list:
    """Split the table into ``parts`` arrival-ordered chunks (not yet visible)."""
    table = pq.read_table(src).sort_by([(order, "descending" if descending else "ascending")])
    step = -(-table.num_rows // parts)
    os.makedirs(dest_dir, exist_ok=True)
    return [(table.slice(i * step, step), f"{dest_dir}/part-{i:04d}.parquet")
            for i in range(parts)]


def _publish(chunks, t0: int) -> None:
    for n, (tbl, path) in enumerate(chunks):
        pq.write_table(tbl, path)
        os.utime(path, (t0 + n, t0 + n))


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_resumes_and_matches_batch(spark, odd_dir, scratch, name):
    feed, order, schema, job_cls = CASES[name]
    landing = f"{scratch}/landing"
    chunks = _land(f"{odd_dir}/{feed}.parquet", f"{landing}/{feed}.parquet", order, 5,
                   descending=(name == "profile_cdc_stream"))
    _publish(chunks[:2], 1_700_000_000)
    root, ckpt = f"{scratch}/job", f"{scratch}/job/checkpoint"
    extra = {"compact_every": 2} if job_cls in (WalletTotals, ProfileCdc) else {}
    first = job_cls(spark, root, **extra)
    run_stream(feed_stream(spark, feed_glob(landing, feed), schema, 1), first, ckpt, finish=False)
    _publish(chunks[2:], 1_700_000_100)
    resumed = job_cls(spark, root, **extra)  # a new process picking up the same checkpoint
    out = run_stream(feed_stream(spark, feed_glob(landing, feed), schema, 1), resumed, ckpt)
    got = multiset(rows(out))
    assert got == multiset(duckdb_rows(odd_dir, REFERENCE_SQL[name]))
    assert len(os.listdir(f"{ckpt}/commits")) >= 5
    if extra:  # the delta log was folded into a base snapshot along the way
        log = "totals" if job_cls is WalletTotals else "state"
        assert committed_versions(spark, f"{root}/{log}/base")


def test_rerun_of_a_batch_changes_nothing(spark, odd_dir, scratch):
    """A batch Spark replays after a crash overwrites its own outputs."""
    job = RapidSpendAlerts(spark, f"{scratch}/job")
    batch = spark.read.schema(WALLET_TXNS).parquet(f"{odd_dir}/wallet_txns.parquet")
    job(batch, 0)
    job(batch, 0)
    got = rows(job.result().unionByName(job.open_rows()))
    assert len(got) == len({r[0] for r in got})
    assert multiset(got) == multiset(duckdb_rows(odd_dir, REFERENCE_SQL["rapid_spend_stream"]))


def test_new_rows_are_computed_once(spark, scratch):
    """Ids that change with each computation: those recorded are those returned."""
    seen = SeenKeys(spark, f"{scratch}/seen")
    for batch_id in range(2):
        fresh = spark.range(50).select((F.rand() * 2**60).cast("long").alias("id"),
                                       F.lit(dt.date(2024, 1, 31)).alias("day"))
        new = seen.first_seen(fresh, "id", "day", batch_id, keep=DataFrame.persist)
        recorded = spark.read.parquet(f"{scratch}/seen/batch={batch_id}").select("_id")
        assert multiset(rows(new.select("id"))) == multiset(rows(recorded))


def test_rapid_spend_batch_caches_new_transactions_as_it_records_them(spark, odd_dir, scratch, monkeypatch):
    job, new, cached = RapidSpendAlerts(spark, f"{scratch}/job"), [], []
    first_seen, write = job.seen.first_seen, job.too_late.write

    def seen(*args):
        new.append(first_seen(*args))
        return new[0]

    def too_late(rows, batch_id):
        cached.append(new[0].storageLevel.useMemory)
        return write(rows, batch_id)

    monkeypatch.setattr(job.seen, "first_seen", seen)
    monkeypatch.setattr(job.too_late, "write", too_late)
    job(spark.read.schema(WALLET_TXNS).parquet(f"{odd_dir}/wallet_txns.parquet"), 0)
    assert cached == [True]
    assert not new[0].storageLevel.useMemory  # released with the batch


def test_too_late_rows_go_to_side_table(spark, odd_dir, scratch):
    job = RapidSpendAlerts(spark, f"{scratch}/job")
    stream = feed_stream(spark, feed_glob(odd_dir, "wallet_txns"), WALLET_TXNS)
    run_stream(stream, job, f"{scratch}/job/checkpoint")
    got = sorted(r[0] for r in job.too_late.read().select("txn_id").collect())
    want = sorted(r[0] for r in duckdb_rows(odd_dir, """
        SELECT txn_id FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) AS rn
                            FROM wallet_txns)
        WHERE rn = 1 AND epoch_us(ingest_ts) - epoch_us(txn_ts) > 86400000000"""))
    assert got == want and len(got) > 0


PUBLIC = {"rapid_spend_stream": rapid_spend_stream, "click_sessions_stream": click_sessions_stream,
          "txn_type_hourly_stream": txn_type_hourly_stream}


@pytest.mark.parametrize("name", sorted(PUBLIC))
def test_public_job_resumes_where_input_ended(spark, odd_dir, scratch, name):
    """The input ends amid sessions and hours, goes on, and then stays the same."""
    feed, order, _, _ = CASES[name]
    landing = f"{scratch}/landing"
    chunks = _land(f"{odd_dir}/{feed}.parquet", f"{landing}/{feed}.parquet", order, 2)
    want = multiset(duckdb_rows(odd_dir, REFERENCE_SQL[name]))
    _publish(chunks[:1], 1_700_000_000)
    PUBLIC[name](spark, landing, f"{scratch}/job").count()
    _publish(chunks[1:], 1_700_000_100)
    for _ in range(2):
        assert multiset(rows(PUBLIC[name](spark, landing, f"{scratch}/job"))) == want
