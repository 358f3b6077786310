"""As-of join: each event takes the state that was in force at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.skew import HotSplit, plan_split, prior_max_split


def asof_join(events: DataFrame, changes: DataFrame, key: str, at: str, since: str, tie: str,
              take: list[str], split: HotSplit | None = None) -> DataFrame:
    """``events`` with the columns ``take`` of the key's last change at or before ``at``.

    Changes are ordered by ``since``, then ``tie``. Both frames are merged in
    time order and the latest change is carried forward, so an event never
    meets more than one change, however many its key has; slices of a busy key
    hand their last change on. Every event comes out once. ``take`` is NULL
    without a change in force, and where ``key`` or ``at`` is NULL.
    """
    change = F.struct(F.col(since), F.col(tie), *[F.col(c).alias(f"take_{c}") for c in take])
    event = F.struct(*[F.col(c) for c in events.columns])
    timed = F.col(key).isNotNull() & F.col(at).isNotNull()
    stream = (changes.filter(F.col(key).isNotNull() & F.col(since).isNotNull())
              .select(F.col(key).alias("_key"), F.col(since).alias("_at"), F.lit(0).alias("_order"),
                      change.alias("_change"))
              .unionByName(events.filter(timed).select(
                  F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_order"),
                  event.alias("_event")), allowMissingColumns=True))
    split = split or plan_split(stream.select("_key", "_at"), "_key", "_at")
    carried = prior_max_split(split.assign(stream), split, ["_at", "_order"], F.col("_change"),
                              "_seen").filter(F.col("_order") == 1)
    joined = carried.select("_event.*", *[F.col(f"_seen.take_{c}").alias(c) for c in take])
    return joined.unionByName(events.filter(~timed), allowMissingColumns=True)
