"""Event-sequence operators: predecessors, rapid-spend flags, rolling totals,
sessions, and how many are open at once.

Each works per key in time order. The ordered windows run on a ``HotSplit``
frame (see ``skew``), so a key holding a large share of the events is spread
over time slices with exact results at slice boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import utc_day, whole_seconds
from eventlens.operators.skew import DAY_US, PART, HotSplit, cumsum_split, lag_split, plan_split
from eventlens.session import checkpoint_root


def previous_event(df: DataFrame, key: str, ts: str, amount: str, tie: str,
                   split: HotSplit | None = None) -> DataFrame:
    """Adds ``prev_amount``, ``prev_ts`` and ``time_diff_min`` per key.

    Order is ``ts`` then ``tie``. Times are cut to whole seconds before the
    difference is taken; minutes are rounded half up to 2 places. NULL on the
    first event of a key.
    """
    split = split or plan_split(df, key, ts)
    framed = split.assign(df)
    out = lag_split(framed, split, [ts, tie], [amount, ts], prefix="_p_")
    diff_sec = whole_seconds(ts) - whole_seconds(F.col("_p_" + ts))
    return (out.withColumn("_diff_sec", diff_sec)
               .withColumnRenamed("_p_" + amount, "prev_amount")
               .withColumnRenamed("_p_" + ts, "prev_ts")
               .withColumn("time_diff_min",
                           F.round(F.col("_diff_sec").cast("decimal(20,0)") / 60, 2)
                            .cast("double"))
               .drop(PART))


def rapid_spend_flag(df: DataFrame, key: str, ts: str, amount: str, tie: str,
                     within_min: float = 2, above: int = 10_000,
                     split: HotSplit | None = None) -> DataFrame:
    """Every event plus ``fraud_flag``: YES when it comes at most ``within_min``
    minutes (whole seconds) after the key's previous event and both amounts
    are strictly above ``above``; otherwise NO (NULLs give NO).
    """
    out = previous_event(df, key, ts, amount, tie, split)
    hit = ((F.col("_diff_sec") <= F.lit(int(round(within_min * 60))))
           & (F.col(amount) > F.lit(above)) & (F.col("prev_amount") > F.lit(above)))
    return (out.withColumn("fraud_flag", F.when(hit, "YES").otherwise("NO"))
               .drop("_diff_sec"))


def sessionize(df: DataFrame, key: str, ts: str, tie: str, gap_min: float = 30,
               split: HotSplit | None = None) -> DataFrame:
    """Labels every event with its session; a gap over ``gap_min`` opens one.

    Adds ``click_timestamp`` (epoch seconds), ``prev_click_timestamp``,
    ``timestamp_diff`` (minutes, 0 on a key's first event), ``session_new``
    (0/1), ``session_index`` (from 0) and ``session_new_name`` =
    ``<key>--S<index>``. Events at the same second share a session: the index
    counts session starts at or before the event's second.
    """
    split = split or plan_split(df, key, ts)
    framed = split.assign(df.withColumn("click_timestamp", whole_seconds(ts)))
    # Seconds lead the order, so the running count below needs no sort of its own.
    out = lag_split(framed, split, ["click_timestamp", ts, tie], ["click_timestamp"], prefix="prev_")
    diff = (F.col("click_timestamp") - F.col("prev_click_timestamp")) / F.lit(60.0)
    out = (out.withColumn("timestamp_diff", F.coalesce(diff, F.lit(0.0)))
              .withColumn("session_new",
                          F.when(F.col("timestamp_diff") > F.lit(float(gap_min)), 1)
                           .otherwise(0)))
    out = cumsum_split(out, split, ["click_timestamp"], F.col("session_new"),
                       "session_index", peers_together=True)
    return (out.withColumn("session_index", F.col("session_index").cast("int"))
               .withColumn("session_new_name",
                           F.concat(F.col(key), F.lit("--S"), F.col("session_index")))
               .drop(PART))


def rolling_total(df: DataFrame, key: str, ts: str, amount: str, span_min: float,
                  split: HotSplit | None = None) -> DataFrame:
    """Adds ``window_count`` and ``window_total``: the key's events from this one's
    time to exactly ``span_min`` minutes later, both included.

    An event near the start of a busy key's slice also counts for windows that
    begin in the slices before, so it is lent to every slice within reach.
    """
    split = split or plan_split(df, key, ts)
    reach = int(round(span_min * 60_000_000))
    lent = split.assign(df).withColumnRenamed(PART, "_home")
    if split.has_hot:
        early = lent.withColumn("_from", F.timestamp_micros(F.unix_micros(ts) - reach))
        lent = (replace(split, ts="_from").assign(early).drop("_from")
                .withColumn(PART, F.explode(F.sequence(
                    F.when(F.col("_home") > 0, F.greatest(F.col(PART), F.lit(1))).otherwise(0), "_home"))))
    else:
        lent = lent.withColumn(PART, F.col("_home"))
    w = split.window(F.unix_micros(ts)).rangeBetween(0, reach)
    return (lent.withColumn("window_count", F.count(F.lit(1)).over(w))
                .withColumn("window_total", F.sum(amount).over(w))
                .filter(F.col(PART) == F.col("_home")).drop(PART, "_home"))


def peak_open(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Per UTC day, the most intervals open at one instant (``peak``) and when that
    was first reached (``peak_at``). Both ends of an interval belong to it.

    Openings and closings are summed per instant, and a running total over the
    day gives the number open. A busy day is cut into slices whose totals are
    carried on, so no task has to order a whole day.
    """
    midnight = F.timestamp_micros(F.unix_date("_day").cast("long") * DAY_US)
    days = intervals.select(start, end, F.explode(F.sequence(utc_day(start), utc_day(end))).alias("_day"))
    after = F.timestamp_micros(F.unix_micros(end) + 1)
    steps = days.select("_day", F.inline(F.array(
        F.struct(F.greatest(F.col(start), midnight).alias("_at"), F.lit(1).alias("_step")),
        F.struct(after.alias("_at"), F.lit(-1).alias("_step"))))).filter(utc_day("_at") == F.col("_day"))
    steps = steps.groupBy("_day", "_at").agg(F.sum("_step").alias("_step"))
    split = plan_split(steps, "_day", "_at")
    level = cumsum_split(split.assign(steps), split, ["_at"], F.col("_step"), "_open")
    return level.groupBy(F.col("_day").alias("day")).agg(
        F.max("_open").alias("peak"),
        F.max_by("_at", F.struct("_open", F.negative(F.unix_micros("_at")))).alias("peak_at"))


def capped_starts(seconds: DataFrame, key: str, cap_sec: int) -> DataFrame:
    """The seconds at which capped sessions begin. ``seconds`` has the different
    seconds (``_t``) of each key and run of clicks without a long gap (``_run``).

    Each start depends on the one before, so every run is scanned in time order, jumping
    from start to start. A scan holds one batch of rows and the current start. A run has
    at most one row a second, however many clicks it has.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, start = None, 0
        for batch in batches:
            t = batch.column("_t").to_numpy()
            codes = np.stack([pc.fill_null(batch.column(key).dictionary_encode().indices, -1).to_numpy(),
                              batch.column("_run").to_numpy()])
            edges = np.flatnonzero(np.any(codes[:, 1:] != codes[:, :-1], axis=0)) + 1
            opens = []
            for low, high in zip([0, *edges.tolist()], [*edges.tolist(), len(t)], strict=True):
                at, this = low, (batch.column(key)[low].as_py(), codes[1, low])
                if this == run:  # goes on from the batch before
                    at += int(np.searchsorted(t[low:high], start + cap_sec, side="right"))
                while at < high:
                    opens.append(at)
                    start = int(t[at])
                    at += int(np.searchsorted(t[at:high], start + cap_sec, side="right"))
                run = this
            yield batch.take(pa.array(opens, pa.int64()))

    ordered = seconds.repartition(key, "_run").sortWithinPartitions(key, "_run", "_t")
    return ordered.mapInArrow(scan, ordered.schema)


def sessionize_capped(df: DataFrame, key: str, ts: str, tie: str, gap_min: float = 30,
                      cap_min: float = 120, split: HotSplit | None = None) -> DataFrame:
    """Sessions that also end once ``cap_min`` minutes have passed since they began.

    A click opens a session when it is the key's first, comes more than
    ``gap_min`` after the previous click, or more than ``cap_min`` after the
    current session's first click; a click exactly at either limit stays. The
    cap is a recurrence (each start depends on the previous start): gap
    sessions are found first with the sliced window, then the capped starts
    of each gap session come from ``capped_starts``. Starts are joined back by
    second, and the session number is a running count of starts. Adds
    ``session_start``, ``session_index`` (from 0) and ``session_id`` =
    ``<key>--S<index>``.
    """
    split = split or plan_split(df, key, ts)
    # Checkpointed: the scan for starts and the final numbering both read the gap
    # sessions.
    checkpoint_root(df.sparkSession)
    gap = sessionize(df, key, ts, tie, gap_min, split).checkpoint()
    seconds = gap.select(key, F.col("session_index").alias("_run"),
                         F.col("click_timestamp").alias("_t")).distinct()
    starts = (capped_starts(seconds, key, int(round(cap_min * 60)))
              .select(F.col(key).alias("_skey"), F.col("_t").alias("_start_sec")))
    marked = gap.join(starts, on=[F.col(key).eqNullSafe(F.col("_skey")),
                                  F.col("click_timestamp") == F.col("_start_sec")],
                      how="left")
    first_peer = (F.col("prev_click_timestamp").isNull()
                  | (F.col("prev_click_timestamp") < F.col("click_timestamp")))
    opens = F.when(F.col("_start_sec").isNotNull() & first_peer, 1).otherwise(0)
    framed = split.assign(marked.withColumn("_opens", opens)
                                .drop("_skey", "_start_sec", "session_index",
                                      "session_new_name"))
    numbered = cumsum_split(framed, split, ["click_timestamp"], F.col("_opens"), "_n",
                            peers_together=True)
    idx = (F.col("_n") - 1).cast("int")
    w = Window.partitionBy(key, "session_index")
    return (numbered.withColumn("session_index", idx)
                    .withColumn("session_start", F.min(ts).over(w))
                    .withColumn("session_id",
                                F.concat(F.col(key), F.lit("--S"), F.col("session_index")))
                    .drop("_n", "_opens", PART))
