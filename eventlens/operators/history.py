"""Change history: change-data-capture merges and type 2 history.

A change log holds upserts and deletes per key. The merged snapshot keeps,
per key, the change with the greatest sequence number when it is an upsert;
a later delete removes the key and a stale upsert cannot revive it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import norm_upper


def last_change(changes: DataFrame, keys: list[str], seq: str) -> DataFrame:
    """The change with the greatest ``seq`` per key (a partial aggregate)."""
    cols = changes.columns
    return (changes.groupBy(*keys)
                   .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("_r"))
                   .select(*[F.col("_r")[c].alias(c) for c in cols]))


def apply_cdc(state: DataFrame | None, changes: DataFrame, keys: list[str], seq: str, op: str,
              columns: list[str], delete: str = "DELETE") -> DataFrame:
    """Fold changes into ``state`` (empty when None): per key, the change with
    the greatest ``seq``, with ``deleted`` set where that is a delete.

    Deletes stay in the state, so an older upsert arriving later cannot revive
    a key. Applying the same changes twice leaves the state unchanged.
    """
    kept = [*keys, *columns, seq, "deleted"]
    rows = changes.withColumn("deleted", norm_upper(op) == delete).select(*kept)
    if state is not None:
        rows = state.select(*kept).unionByName(rows)
    return last_change(rows, keys, seq).select(*kept)


def scd2_history(changes: DataFrame, key: str, ts: str, seq: str, op: str,
                 tracked: list[str], upsert: str = "UPSERT",
                 delete: str = "DELETE") -> DataFrame:
    """Type 2 versions: a new version per change in the tracked columns.

    Per key, in order of ``ts`` then ``seq``: an upsert opens a version when
    none is open or a tracked value differs from the open version (NULL equals
    NULL); a delete closes the open version. Output: the tracked values,
    ``valid_from``, ``valid_to`` (next version's start or the closing delete;
    NULL while open) and ``is_current``.

    An upsert equal to the row before it (an upsert, so the open version
    holds its values) changes nothing; the rows that open or close versions
    are then paired with ``lead`` in the same per-key order.
    """
    w = Window.partitionBy(key).orderBy(ts, seq)
    kind = norm_upper(op)
    rows = changes.select(key, ts, seq, *tracked, kind.alias("_op"))
    prev_op = F.lag("_op").over(w)
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else (same & eq)
    opens = ((F.col("_op") == upsert)
             & (prev_op.isNull() | (prev_op != upsert) | ~same))
    marked = rows.withColumn("_opens", opens)
    # Each version ends at the next row that opens a version or deletes.
    ev = marked.filter(F.col("_opens") | (F.col("_op") == delete))
    nxt = F.lead(ts).over(Window.partitionBy(key).orderBy(ts, seq))
    return (ev.withColumn("valid_to", nxt)
              .filter(F.col("_opens"))
              .select(key, *tracked, F.col(ts).alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current")))
