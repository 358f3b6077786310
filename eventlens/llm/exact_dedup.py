"""Exact duplicates by a cuckoo-filter index of live text digests.

Texts are equal when they are identical without white space. Every document is
reduced to a SHA-256 digest where it is read. Digests then pass a
:class:`CuckooIndex` twice: in the task that read them, which folds a group of
copies to one entry however large it is, and in the task that owns the digest.
The filter answers most new digests alone; a hit is verified against the full
digest stored in its bucket, and an overflow rebuilds the filter at twice the
size from the stored keys.

Null texts count as empty. Of equal texts the longest original stays, then the
smallest id (null ids last), then the first row, so of rows that repeat both id
and text exactly one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import arrow_types, checkpointed, keep_numbered, numbered, table

SLOTS = 4  # fingerprints in a bucket
MAX_KICKS = 200
# Digests that one task holds: bounds its memory to about 200 MB.
KEYS_PER_TASK = 250_000

LIVE, DELETED, NEW = 0, 1, 2


class CuckooIndex:
    """Digests with a record each: membership from 16-bit fingerprints in one
    of two buckets, verified against the digests stored by home bucket."""

    def __init__(self, buckets: int = 1024):
        self.size = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints: list[list[int]] = [[] for _ in range(buckets)]
        self._content: dict[int, dict[bytes, list]] = {}

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big")
        home = int.from_bytes(digest[2:10], "big") & self._mask
        return mark, home, self._other(home, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark + 1) * 0x5BD1E995 & self._mask)

    def get(self, digest: bytes) -> list | None:
        mark, home, other = self._places(digest)
        if mark not in self._prints[home] and mark not in self._prints[other]:
            return None
        return self._content.get(home, {}).get(digest)

    def insert(self, digest: bytes, record: list) -> None:
        """Adds a digest that :meth:`get` does not find."""
        mark, home, other = self._places(digest)
        self._content.setdefault(home, {})[digest] = record
        self.size += 1
        at = home if len(self._prints[home]) < SLOTS else other
        for kick in range(MAX_KICKS):
            if len(self._prints[at]) < SLOTS:
                self._prints[at].append(mark)
                return
            spot = kick % SLOTS
            mark, self._prints[at][spot] = self._prints[at][spot], mark
            at = self._other(at, mark)
        self._resize()

    def _resize(self) -> None:
        stored = list(self.items())
        self._clear(2 * (self._mask + 1))
        self.size = 0
        for digest, record in stored:
            self.insert(digest, record)

    def delete(self, digest: bytes) -> bool:
        """Takes a live digest out; false if it isn't there."""
        if self.get(digest) is None:
            return False
        mark, home, other = self._places(digest)
        self._prints[home if mark in self._prints[home] else other].remove(mark)
        del self._content[home][digest]
        self.size -= 1
        return True

    def items(self) -> Iterator[tuple[bytes, list]]:
        for bucket in self._content.values():
            yield from bucket.items()


def _rank(record: list) -> tuple:
    _, chars, doc, row = record
    return -chars, doc is None, 0 if doc is None else doc, row


def _fold(entries: DataFrame, flush: bool) -> DataFrame:
    """Entries with those of one digest merged, partition by partition. With
    ``flush`` a full index is handed on and begun anew."""
    names = entries.columns
    types = arrow_types(entries.schema)

    def emit(index: CuckooIndex) -> Iterator[pa.RecordBatch]:
        rows = [(digest, LIVE, *record) for digest, record in index.items()]
        for i in range(0, len(rows), 10_000):
            columns = zip(*rows[i:i + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for digest, change, *record in zip(*(c.to_pylist() for c in batch.columns),
                                               strict=True):
                if change == DELETED:
                    index.delete(digest)
                    continue
                known = index.get(digest)
                if known is None:
                    index.insert(digest, record)
                else:
                    copies = known[0] + record[0]
                    if _rank(record) < _rank(known):
                        known[:] = record
                    known[0] = copies
            if flush and index.size >= KEYS_PER_TASK:
                yield from emit(index)
                index = CuckooIndex()
        yield from emit(index)

    return entries.mapInArrow(run, entries.schema)


def digests(docs: DataFrame, row: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One entry per row: the digest of its text without white space, one copy,
    the original's length in characters, its id and its row number."""
    own = F.coalesce(F.col(text), F.lit(""))
    bare = own
    for space in " \n\t\r\x0b\f":
        bare = F.replace(bare, F.lit(space), F.lit(""))
    return docs.select(F.unhex(F.sha2(bare, 256)).alias("digest"), F.lit(NEW).alias("change"),
                       F.lit(1).cast("long").alias("copies"), F.length(own).alias("chars"),
                       F.col(doc_id).alias("keep_id"), F.col(row).alias("keep_row"))


def update_index(index: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The index of live digests after ``changes``, entries as :func:`digests`
    makes them; ``index`` is an earlier result, or None.

    Changes of kind DELETED take their digests out first, so that the next
    document with such a text counts as new; then the others come in.
    """
    held = changes.count() + (0 if index is None else index.count())
    tasks = max(int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                -(-held // KEYS_PER_TASK))
    entries = _fold(changes.where(F.col("change") != DELETED), flush=True).withColumn(
        "change", F.lit(NEW))
    if index is not None:
        entries = index.unionByName(
            changes.where(F.col("change") == DELETED)).unionByName(entries)
    return _fold(entries.repartition(tasks, "digest").sortWithinPartitions("change"),
                 flush=False)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one of its equal texts that stays."""
    entries = checkpointed(digests(numbered(table(spark, data_dir, "documents"), "row"), "row"))
    index = update_index(None, entries).select(
        "digest", F.col("copies").alias("group_size"), F.col("keep_id").alias("kept_id"),
        F.col("keep_row").alias("kept_row"))
    return entries.join(index, "digest").select(
        F.col("keep_id").alias("doc_id"), F.col("kept_id").alias("keep_id"), "group_size",
        (F.col("keep_row") == F.col("kept_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text; a plain table read."""
    def first_rows(rows: DataFrame, row: str) -> DataFrame:
        entries = checkpointed(digests(rows, row))
        return update_index(None, entries).select(F.col("keep_row").alias(row))

    return keep_numbered(docs, first_rows)
