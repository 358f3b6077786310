"""Streaming jobs over the wallet, click and profile feeds.

Each job reads its feed with ``readStream`` (declared schema) and handles
every micro-batch in ``foreachBatch`` with ordinary DataFrame operators,
keeping what must outlive a batch in versioned tables (see ``state``):

* ``wallet_user_totals_stream``: per-user totals updated as rows arrive;
* ``rapid_spend_stream``: rapid high-value spend alerts, too-late rows set aside;
* ``click_sessions_stream``: sessions emitted once closed;
* ``profile_cdc_stream``: change feed merged into a customer table;
* ``txn_type_hourly_stream``: hourly counts per kind, each hour emitted once final.

Progress lives in the query's checkpoint, so a restarted job resumes after
the last committed batch. Event-time completeness follows from the feeds'
arrival order: rows arrive in ingest (received) order, so once the stream
has reached arrival time ``A``, no on-time row with event time before
``A - allowed lateness`` can still come. Windows and sessions older than that
horizon are final and are emitted exactly once. What is still open at the end of
a run is added to the returned result, as if the input ended there, but never
stored: the next run goes on with it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions import norm_upper, utc_day
from eventlens.operators.ledger import conditional_sum
from eventlens.operators.skew import cumsum_split, lag_split, plan_split, prior_max_split
from eventlens.plans.feeds import first_delivery
from eventlens.plans.output import job_dir
from eventlens.plans.profiles import STATE_COLUMNS, merge_state, visible
from eventlens.session import checkpoint_root
from eventlens.sources.readers import feed_glob
from eventlens.sources.schemas import CLICKSTREAM, PROFILE_CHANGES, WALLET_TXNS
from eventlens.streaming.state import (
    BatchOutput,
    DeltaLog,
    SeenKeys,
    VersionedTable,
)

# Files that a micro-batch takes at most, so a backlog is worked off in steps.
FILES_PER_BATCH = 64

CREDIT_KINDS = ["ADD", "CASHBACK"]
DEBIT_KINDS = ["SPEND"]


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "timestamp": T.TimestampType(),
          "boolean": T.BooleanType(), "date": T.DateType()}


def _schema(ddl: str) -> T.StructType:
    """A nullable schema from ``"name type, ..."`` (built without a session)."""
    fields = [f.split() for f in ddl.split(",")]
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


# --------------------------------------------------------------- the runner

class BatchJob:
    """A ``foreachBatch`` handler and the table it keeps."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.clock = VersionedTable(spark, f"{self.root}/clock",
                                    _schema("arrived_until timestamp"))
        self._kept: list[DataFrame] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        try:
            self.process(self.keep(batch), int(batch_id))
        finally:
            while self._kept:
                self._kept.pop().unpersist()

    def keep(self, df: DataFrame) -> DataFrame:
        """``df``, cached until the batch is done."""
        self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def result(self) -> DataFrame:
        """What is final so far."""
        raise NotImplementedError

    def open_rows(self) -> DataFrame | None:
        """What would follow if the input ended now; None if nothing waits."""
        return None

    def advance_clock(self, batch: DataFrame, arrival: str, batch_id: int) -> dt.datetime | None:
        """Greatest arrival time seen up to and including this batch."""
        prev = self.clock.latest(below=batch_id)
        both = (prev.select(F.col("arrived_until").alias("t"))
                .unionByName(batch.select(F.col(arrival).alias("t"))))
        now = both.agg(F.max("t").alias("arrived_until"))
        return self.clock.write(now, batch_id).first()[0]


def run_stream(stream: DataFrame, job: BatchJob, checkpoint: str,
               finish: bool = True) -> DataFrame:
    """Run ``job`` over everything available in ``stream``.

    Uses an ``availableNow`` trigger: all data present at start is processed
    in micro-batches and the query stops; the checkpoint lets the next run
    continue from there. With ``finish`` the result also has the rows still open.
    """
    query = (stream.writeStream.foreachBatch(job)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    still_open = job.open_rows() if finish else None
    return job.result() if still_open is None else job.result().unionByName(still_open)


def feed_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A folder (or file) of Parquet feed files read as a stream."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def _new_txns(seen: SeenKeys, batch: DataFrame, batch_id: int, columns: list[str] | None = None,
              keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One row per transaction not taken in before (first delivery), carrying
    ``columns`` (all when None). ``keep`` may cache them, see ``first_seen``."""
    cols = None if columns is None else ["txn_ts", *columns]
    first = first_delivery(batch, columns=cols).withColumn("_day", utc_day("txn_ts"))
    return seen.first_seen(first, "txn_id", "_day", batch_id, keep).drop("_day")


# ------------------------------------------------------- per-user totals

TOTALS = _schema("user_id string, txn_count bigint, total_credit bigint, "
                 "total_debit bigint, last_txn_ts timestamp")


def fold_totals(rows: DataFrame) -> DataFrame:
    """Per-user totals from rows of partial totals."""
    return (rows.groupBy("user_id")
                .agg(F.sum("txn_count").alias("txn_count"),
                     F.sum("total_credit").alias("total_credit"),
                     F.sum("total_debit").alias("total_debit"),
                     F.max("last_txn_ts").alias("last_txn_ts")))


class WalletTotals(BatchJob):
    """Per-user count, credits, debits and last transaction time.

    Each batch appends one row per user it touched (that batch's totals) to a
    compacted delta log, so a batch costs what it touched, not the whole
    table; the totals table is the per-user sum of the log.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 50):
        super().__init__(spark, root)
        self.seen = SeenKeys(spark, f"{self.root}/seen")
        self.totals = DeltaLog(spark, f"{self.root}/totals", TOTALS, fold_totals, compact_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = (_new_txns(self.seen, batch, batch_id, ["user_id", "amount", "txn_type"])
               .withColumn("kind", norm_upper("txn_type")))
        delta = new.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("txn_count"),
            conditional_sum("kind", "amount", CREDIT_KINDS).alias("total_credit"),
            conditional_sum("kind", "amount", DEBIT_KINDS).alias("total_debit"),
            F.max("txn_ts").alias("last_txn_ts"))
        self.totals.append(delta, batch_id)

    def result(self) -> DataFrame:
        return self.totals.current()


def wallet_user_totals_stream(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None,
                              max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Per-user wallet totals kept current from the transaction feed as a stream."""
    root = job_dir(spark, "wallet_user_totals_stream", out_dir, persistent=True)
    job = WalletTotals(spark, root)
    stream = feed_stream(spark, feed_glob(data_dir, "wallet_txns"), WALLET_TXNS,
                         max_files_per_trigger)
    return run_stream(stream, job, f"{root}/checkpoint")


# ----------------------------------------------------- rapid-spend alerts

TXN_STATE = _schema("txn_id bigint, user_id string, txn_ts timestamp, amount bigint")
ALERTS = _schema("txn_id bigint, user_id string, txn_ts timestamp, amount bigint, "
                 "prev_amount bigint, prev_ts timestamp")


def latest_per_user(rows: DataFrame) -> DataFrame:
    """Each user's latest transaction in (txn_ts, txn_id) order."""
    return (rows.groupBy("user_id")
                .agg(F.max_by(F.struct(*TXN_STATE.names), F.struct("txn_ts", "txn_id")).alias("_r"))
                .select("_r.*"))


class RapidSpendAlerts(BatchJob):
    """Alerts when a transaction follows the user's previous one within
    ``within_sec`` whole seconds and both amounts exceed ``above``.

    Transactions landing more than ``late_after`` after they happened go to
    a side table and take no part. On-time transactions wait in a pending
    table until no on-time transaction can still arrive before them; then
    their predecessors are final and their alerts are emitted.
    """

    def __init__(self, spark: SparkSession, root: str, within_sec: int = 120,
                 above: int = 1_000_000, late_after: dt.timedelta = dt.timedelta(hours=24)):
        super().__init__(spark, root)
        self.within_sec, self.above, self.late_after = within_sec, above, late_after
        self.seen = SeenKeys(spark, f"{self.root}/seen")
        self.pending = VersionedTable(spark, f"{self.root}/pending", TXN_STATE)
        self.last_final = DeltaLog(spark, f"{self.root}/last_final", TXN_STATE, latest_per_user)
        self.alerts = BatchOutput(spark, f"{self.root}/alerts", ALERTS)
        self.too_late = BatchOutput(spark, f"{self.root}/too_late", WALLET_TXNS)

    def _late(self) -> F.Column:
        return (F.unix_micros("ingest_ts") - F.unix_micros("txn_ts")
                > int(self.late_after.total_seconds() * 1_000_000))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrived = self.advance_clock(batch, "ingest_ts", batch_id)
        new = _new_txns(self.seen, batch, batch_id, keep=self.keep)
        batch.unpersist()  # from here on only the new transactions are read
        self.too_late.write(new.filter(self._late()), batch_id)
        horizon = arrived - self.late_after if arrived else None
        pending = (self.pending.latest(below=batch_id)
                   .unionByName(new.filter(~self._late()).select(*TXN_STATE.names)))
        self._settle(pending, horizon, batch_id)

    def _alerts(self, ready: DataFrame, carry: DataFrame) -> DataFrame:
        """Alerts of ``ready`` rows, whose predecessors are among them or in ``carry``."""
        rows = ready.withColumn("_known", F.lit(False)).unionByName(
            carry.withColumn("_known", F.lit(True)))
        split = plan_split(rows.select("user_id", "txn_ts"), "user_id", "txn_ts")
        seq = lag_split(split.assign(rows), split, ["txn_ts", "txn_id"], ["amount", "txn_ts"],
                        prefix="prev_").drop("_slice")
        gap = F.unix_seconds("txn_ts") - F.unix_seconds("prev_txn_ts")
        hit = ((gap <= self.within_sec) & (F.col("amount") > self.above)
               & (F.col("prev_amount") > self.above) & ~F.col("_known"))
        return seq.filter(hit).select("txn_id", "user_id", "txn_ts", "amount", "prev_amount",
                                      F.col("prev_txn_ts").alias("prev_ts"))

    def _settle(self, pending: DataFrame, horizon: dt.datetime | None, batch_id: int) -> None:
        """Emit the alerts of pending rows before ``horizon`` (none when None)."""
        past = F.lit(False) if horizon is None else F.col("txn_ts") < F.lit(horizon)
        ready = pending.filter(past)
        # One row for each user with ready rows, so it also tells whose last rows to look up.
        latest = self.last_final.append(latest_per_user(ready.select(*TXN_STATE.names)), batch_id)
        users = latest.select(F.col("user_id").alias("_u"))
        carry = self.last_final.current(below=batch_id).join(
            users, F.col("user_id").eqNullSafe(F.col("_u")), "left_semi")
        self.alerts.write(self._alerts(ready, self.keep(carry)), batch_id)
        self.pending.write(pending.filter(~past), batch_id, keys=["user_id"])

    def open_rows(self) -> DataFrame:
        checkpoint_root(self.spark)
        return self._alerts(self.pending.latest(), self.last_final.current().checkpoint())

    def result(self) -> DataFrame:
        return self.alerts.read()


def rapid_spend_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Rapid high-value spend alerts raised as wallet transactions stream in."""
    root = job_dir(spark, "rapid_spend_stream", out_dir, persistent=True)
    job = RapidSpendAlerts(spark, root)
    stream = feed_stream(spark, feed_glob(data_dir, "wallet_txns"), WALLET_TXNS,
                         max_files_per_trigger)
    return run_stream(stream, job, f"{root}/checkpoint")


# ------------------------------------------------------------- sessions

SESSIONS = _schema("user_id string, session_start timestamp, session_end timestamp, "
                   "click_count bigint")


class ClickSessions(BatchJob):
    """Gap sessions emitted once no further click can join them.

    Open sessions are kept as (start, end, clicks) summaries. Each batch
    merges new clicks with them as points (a summary stands for its two
    ends), splits at gaps over ``gap``, and emits sessions whose end is more
    than ``gap`` before the completeness horizon.
    """

    def __init__(self, spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(minutes=30),
                 drop_after: dt.timedelta = dt.timedelta(days=3)):
        super().__init__(spark, root)
        self.gap, self.drop_after = gap, drop_after
        self.seen = SeenKeys(spark, f"{self.root}/seen")
        self.open = VersionedTable(spark, f"{self.root}/open", SESSIONS)
        self.sessions = BatchOutput(spark, f"{self.root}/sessions", SESSIONS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clicks = (batch.select("click_id", "user_id", "click_time", "received_ts")
                       .dropDuplicates(["click_id"])
                       .withColumn("_day", utc_day("click_time")))
        new = self.seen.first_seen(clicks, "click_id", "_day", batch_id)
        too_late = (F.unix_micros("received_ts") - F.unix_micros("click_time")
                    > int(self.drop_after.total_seconds() * 1_000_000))
        kept = new.filter(~too_late).persist(StorageLevel.MEMORY_AND_DISK)
        arrived = self.advance_clock(batch, "received_ts", batch_id)
        horizon = arrived - self.drop_after if arrived else None
        self._settle(self.open.latest(below=batch_id), kept, horizon, batch_id)
        kept.unpersist()

    def _settle(self, open_: DataFrame, clicks: DataFrame, horizon, batch_id: int) -> None:
        spans = open_.select("user_id", F.col("session_start").alias("s"),
                             F.col("session_end").alias("e"), F.col("click_count").alias("n"),
                             F.lit(-1).cast("long").alias("tie"))
        spans = spans.unionByName(clicks.select(
            "user_id", F.col("click_time").alias("s"), F.col("click_time").alias("e"),
            F.lit(1).cast("long").alias("n"), F.col("click_id").alias("tie")))
        merged = merge_spans(spans, self.gap).persist(StorageLevel.MEMORY_AND_DISK)
        past = (F.lit(False) if horizon is None
                else F.col("session_end") < F.lit(horizon - self.gap))
        self.sessions.write(merged.filter(past), batch_id)
        self.open.write(merged.filter(~past), batch_id, keys=["user_id"])
        merged.unpersist()

    def open_rows(self) -> DataFrame:
        return self.open.latest()

    def result(self) -> DataFrame:
        return self.sessions.read()


def merge_spans(spans: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Merge (user_id, s, e, n, tie) spans into sessions: sorted by start, a
    span opens a new session when it starts more than ``gap`` after the
    latest end so far. Runs on a hot-key split with exact slice carries."""
    split = plan_split(spans.select("user_id", "s"), "user_id", "s")
    framed = split.assign(spans)
    order = ["s", "e", "tie"]
    framed = prior_max_split(framed, split, order, F.col("e"), "_prior_end")
    opens = F.when(F.col("_prior_end").isNull()
                   | (F.unix_micros("s") - F.unix_micros("_prior_end")
                      > int(gap.total_seconds() * 1_000_000)), 1).otherwise(0)
    framed = framed.withColumn("_opens", opens)
    framed = cumsum_split(framed, split, order, F.col("_opens"), "_session")
    return (framed.groupBy("user_id", "_session")
                  .agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"),
                       F.sum("n").alias("click_count"))
                  .drop("_session"))


def click_sessions_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """User sessions closed and emitted as the clickstream streams in."""
    root = job_dir(spark, "click_sessions_stream", out_dir, persistent=True)
    job = ClickSessions(spark, root)
    stream = feed_stream(spark, feed_glob(data_dir, "clickstream"), CLICKSTREAM,
                         max_files_per_trigger)
    return run_stream(stream, job, f"{root}/checkpoint")


# -------------------------------------------------------------- profile CDC

MERGE_STATE = _schema("customer_id string, full_name string, city string, email string, "
                      "last_updated_ts timestamp, change_seq bigint, deleted boolean")


class ProfileCdc(BatchJob):
    """Changes merged into the customer table batch by batch.

    Each batch appends, per customer it touched, its change with the greatest
    change_seq (deletes kept as tombstones) to a compacted delta log; the
    table is the greatest change_seq per customer over the log, shown when it
    is an upsert. An older upsert arriving later therefore cannot revive a
    deleted customer, and a batch costs what it touched.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 50):
        super().__init__(spark, root)
        self.state = DeltaLog(spark, f"{self.root}/state", MERGE_STATE, merge_state_log,
                              compact_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.state.append(merge_state(None, batch), batch_id)

    def result(self) -> DataFrame:
        return visible(self.state.current())


def merge_state_log(log: DataFrame) -> DataFrame:
    """The merge state from rows of partial states (greatest change_seq)."""
    return (log.groupBy("customer_id")
               .agg(F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS]), F.col("change_seq"))
                    .alias("_r"))
               .select(*[F.col("_r")[c].alias(c) for c in STATE_COLUMNS]))


def profile_cdc_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The profile change feed, read as a stream, merged into a customer table."""
    root = job_dir(spark, "profile_cdc_stream", out_dir, persistent=True)
    job = ProfileCdc(spark, root)
    stream = feed_stream(spark, feed_glob(data_dir, "profile_changes"), PROFILE_CHANGES,
                         max_files_per_trigger)
    return run_stream(stream, job, f"{root}/checkpoint")


# ------------------------------------------------------------ hourly kinds

HOURLY_OPEN = _schema("window_start timestamp, kind string, txns bigint, amount_sum bigint, "
                      "amounts bigint")
HOURLY = _schema("window_start timestamp, kind string, txns bigint, total_amount bigint")


class HourlyKinds(BatchJob):
    """Hourly transaction counts and amounts per kind; an hour is emitted once
    no on-time transaction can still fall into it."""

    def __init__(self, spark: SparkSession, root: str,
                 late_after: dt.timedelta = dt.timedelta(hours=6)):
        super().__init__(spark, root)
        self.late_after = late_after
        self.seen = SeenKeys(spark, f"{self.root}/seen")
        self.open = VersionedTable(spark, f"{self.root}/open", HOURLY_OPEN)
        self.hours = BatchOutput(spark, f"{self.root}/hours", HOURLY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = _new_txns(self.seen, batch, batch_id, ["amount", "txn_type"])
        late = (F.unix_micros("ingest_ts") - F.unix_micros("txn_ts")
                > int(self.late_after.total_seconds() * 1_000_000))
        delta = (new.filter(~late)
                    .groupBy(F.window("txn_ts", "1 hour").start.alias("window_start"),
                             norm_upper("txn_type").alias("kind"))
                    .agg(F.count(F.lit(1)).alias("txns"),
                         F.coalesce(F.sum("amount"), F.lit(0).cast("long")).alias("amount_sum"),
                         F.count("amount").alias("amounts")))
        arrived = self.advance_clock(batch, "ingest_ts", batch_id)
        horizon = arrived - self.late_after if arrived else None
        merged = (self.open.latest(below=batch_id).unionByName(delta)
                  .groupBy("window_start", "kind")
                  .agg(F.sum("txns").alias("txns"), F.sum("amount_sum").alias("amount_sum"),
                       F.sum("amounts").alias("amounts")))
        self._settle(merged, horizon, batch_id)

    def _settle(self, merged: DataFrame, horizon, batch_id: int) -> None:
        merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        past = F.lit(False) if horizon is None else end <= F.lit(horizon)
        self.hours.write(self._totals(merged.filter(past)), batch_id)
        self.open.write(merged.filter(~past), batch_id)
        merged.unpersist()

    @staticmethod
    def _totals(hours: DataFrame) -> DataFrame:
        return hours.select("window_start", "kind", "txns",
                            F.when(F.col("amounts") > 0, F.col("amount_sum")).alias("total_amount"))

    def open_rows(self) -> DataFrame:
        return self._totals(self.open.latest())

    def result(self) -> DataFrame:
        return self.hours.read()


def txn_type_hourly_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Hourly counts and amounts per kind from the wallet feed as a stream."""
    root = job_dir(spark, "txn_type_hourly_stream", out_dir, persistent=True)
    job = HourlyKinds(spark, root)
    stream = feed_stream(spark, feed_glob(data_dir, "wallet_txns"), WALLET_TXNS,
                         max_files_per_trigger)
    return run_stream(stream, job, f"{root}/checkpoint")


# Reference results in DuckDB SQL over the whole tables (the final state once
# everything has arrived), used by the tests.

_FIRST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) AS rn_
             FROM wallet_txns) WHERE rn_ = 1)"""

WALLET_USER_TOTALS_STREAM_SQL = f"""
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS txn_count,
  CAST(coalesce(SUM(amount) FILTER (WHERE upper(trim(txn_type)) IN ('ADD', 'CASHBACK')), 0) AS BIGINT)
    AS total_credit,
  CAST(coalesce(SUM(amount) FILTER (WHERE upper(trim(txn_type)) = 'SPEND'), 0) AS BIGINT)
    AS total_debit,
  MAX(txn_ts) AS last_txn_ts
FROM {_FIRST} GROUP BY user_id
"""

RAPID_SPEND_STREAM_SQL = f"""
WITH o AS (SELECT * FROM {_FIRST} WHERE epoch_us(ingest_ts) - epoch_us(txn_ts) <= 86400000000),
l AS (SELECT *, lag(amount) OVER w AS prev_amount, lag(txn_ts) OVER w AS prev_ts
      FROM o WINDOW w AS (PARTITION BY user_id ORDER BY txn_ts, txn_id))
SELECT txn_id, user_id, txn_ts, amount, prev_amount, prev_ts FROM l
WHERE epoch_us(txn_ts) // 1000000 - epoch_us(prev_ts) // 1000000 <= 120
  AND amount > 1000000 AND prev_amount > 1000000
"""

CLICK_SESSIONS_STREAM_SQL = """
WITH c AS (SELECT * FROM (SELECT DISTINCT ON (click_id) * FROM clickstream)
           WHERE epoch_us(received_ts) - epoch_us(click_time) <= 259200000000),
g AS (SELECT *, CASE WHEN epoch_us(click_time) - lag(epoch_us(click_time)) OVER w > 1800000000
                     THEN 1 ELSE 0 END AS brk
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY click_time, click_id)),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY user_id ORDER BY click_time, click_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, MIN(click_time) AS session_start, MAX(click_time) AS session_end,
       CAST(COUNT(*) AS BIGINT) AS click_count
FROM s GROUP BY user_id, sid
"""

PROFILE_CDC_STREAM_SQL = """
SELECT customer_id, full_name, city, email, last_updated_ts, change_seq
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) AS rn
      FROM profile_changes) WHERE rn = 1 AND upper(trim(op)) = 'UPSERT'
"""

TXN_TYPE_HOURLY_STREAM_SQL = f"""
SELECT date_trunc('hour', txn_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, upper(trim(txn_type)) AS kind,
       CAST(COUNT(*) AS BIGINT) AS txns, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM {_FIRST} WHERE epoch_us(ingest_ts) - epoch_us(txn_ts) <= 21600000000
GROUP BY 1, 2
"""
