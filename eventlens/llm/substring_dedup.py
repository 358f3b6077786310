"""Passages that repeat across documents, by seed and extend.

A window is 20 consecutive words. A document loses every word that a window
covers whose words also start earlier: in a document with a smaller id, or
earlier in the same one.

Seeds: each window picks the least hash among its 8-word runs, so equal windows
pick equal anchors; consecutive windows with one anchor make a stretch. Anchors
are joined across documents. Where all stretches of an anchor are alike, all but
the first are repeats as they stand. Where they differ, each is extended both
ways from the anchor, window by window, as far as it agrees with an earlier one.
The repeated windows of a document merge into maximal repeats.

The task that reads documents keeps one stretch of each kind for the join, so a
passage that a third of all documents share arrives as a few rows.

Words stand between white space, unchanged. Null and empty texts have none; null
ids come last; rows that repeat an id and text are one document and don't repeat
each other. Very long texts are read whole. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.rows import checkpointed, expand_texts, free_name, stored_rows, table
from eventlens.llm.words import SPACED, U, Words, find_words, mix, run_hashes, word_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
LAST = 2**63 - 1  # stands for a null id

# Kinds of rows on the way: a seed to compare across tasks, windows that repeat
# earlier ones, windows to extend.
SEED, REPEAT, EXTEND = 0, 1, 2
# They are shuffled with start, windows and kind in one number: START and WINDOWS
# are where the first two begin in it.
FOUND = "key bigint, content bigint, doc bigint, row bigint, span bigint"
START, WINDOWS = 33, 2


def _window_starts(words: Words, size: int) -> np.ndarray:
    """The first word of every window, in order."""
    count = np.maximum(words.counts - size + 1, 0)
    return np.arange(count.sum()) + np.repeat(words.bounds[:-1] - np.cumsum(count) + count, count)


def _first_and_later(keys: tuple, doc: np.ndarray,
                     start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ordered by keys, document and start; which of them begin a group of
    equal keys; and which come later than the first of their group."""
    order = np.lexsort((start, doc, *reversed(keys)))
    begins = np.ones(len(order), bool)
    begins[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = order[np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
    return order, begins, (doc[order] != doc[first]) | (start[order] != start[first])


def _merged(row: np.ndarray, doc: np.ndarray, start: np.ndarray,
            windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of windows with those that touch joined."""
    order = np.lexsort((start, row))
    row, doc, start, end = row[order], doc[order], start[order], (start + windows)[order]
    apart = np.ones(len(row), bool)
    apart[1:] = (row[1:] != row[:-1]) | (start[1:] != end[:-1])
    first = np.flatnonzero(apart)
    last = np.append(first[1:], len(row))[:len(first)] - 1
    return row[first], doc[first], start[first], end[last] - start[first]


def _packed(parts: list[tuple]) -> list[np.ndarray]:
    """The FOUND columns of (keys, contents, kinds, docs, rows, starts, windows),
    by document and place: neighbours then repeat most of their bytes, which the
    shuffle packs away."""
    key, content, kind, doc, row, start, windows = map(np.concatenate, parts)
    order = np.lexsort((start, row))
    return [c[order] for c in (key, content, doc, row, start << START | windows << WINDOWS | kind)]


def _unpacked(found: DataFrame) -> DataFrame:
    span = F.col("span")
    return found.select(
        "key", "content", span.bitwiseAND(F.lit((1 << WINDOWS) - 1)).alias("kind"), "doc", "row",
        F.shiftright(span, START).alias("start"),
        F.shiftright(span, WINDOWS).bitwiseAND(F.lit((1 << START - WINDOWS) - 1)).alias("windows"))


def find_seeds(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Stretches of a block of documents (doc, row, text): seeds to compare with
    other tasks', and what is already known to repeat or to need extension."""
    doc, row = (batch.column(i).to_numpy() for i in (0, 1))
    words = find_words(batch.column(2), SPACED)
    hashes, text = word_hashes(words), words.text_of()
    at = _window_starts(words, WINDOW_WORDS)
    none = np.zeros(0, np.int64)
    if not len(at):
        return [none] * 5
    runs = run_hashes(hashes, ANCHOR_WORDS)
    within = np.lib.stride_tricks.sliding_window_view(runs, WINDOW_WORDS - ANCHOR_WORDS + 1)
    anchor_at = at + within[at].argmin(axis=1)
    begins = np.ones(len(at), bool)
    begins[1:] = (anchor_at[1:] != anchor_at[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(begins)
    size = np.diff(np.append(first, len(at)))
    step = (np.arange(len(at)) - np.repeat(first, size)).astype(np.uint64)
    content = np.add.reduceat(mix(run_hashes(hashes, WINDOW_WORDS)[at] + step), first)
    anchor, where = runs[anchor_at[first]], at[first]
    doc, row, start = doc[text[where]], row[text[where]], where - words.bounds[text[where]]

    order, begins, later = _first_and_later((anchor, content), doc, start)
    anchor, content, doc, row, start, size = (
        a[order] for a in (anchor, content, doc, row, start, size))
    repeats = _merged(row[later], doc[later], start[later], size[later])
    anchor, content, doc, row, start, size = (
        a[~later] for a in (anchor, content, doc, row, start, size))
    head = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))  # of each anchor's rows
    count = np.diff(np.append(head, len(anchor)))
    mixed = np.repeat(content[head] != content[head + count - 1], count)
    seed = ~mixed
    seed[head] = True  # one of an anchor's different stretches tells other tasks
    spread = np.concatenate([mix(repeats[0].astype(np.uint64)), mix(row[mixed].astype(np.uint64))])
    parts = [
        (anchor[seed].view(np.int64), spread.view(np.int64)),
        (np.where(mixed, none.dtype.type(0), content.view(np.int64))[seed], np.zeros(len(spread), np.int64)),
        (np.full(seed.sum(), SEED), np.full(len(repeats[0]), REPEAT), np.full(mixed.sum(), EXTEND)),
        (doc[seed], repeats[1], doc[mixed]), (row[seed], repeats[0], row[mixed]),
        (start[seed], repeats[2], start[mixed]), (size[seed], repeats[3], size[mixed])]
    return _packed(parts)


def extend_windows(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Windows of the asked spans (doc, row, starts, sizes, text), each with two
    independent hashes: the first of its kind here, or a repeat of it."""
    doc, row = (batch.column(i).to_numpy() for i in (0, 1))
    words = find_words(batch.column(4), SPACED)
    hashes = word_hashes(words)
    asked, size = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
    owner = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
    start = np.arange(size.sum()) + np.repeat(asked - np.cumsum(size) + size, size)
    owner = np.repeat(owner, size)
    at = start + words.bounds[owner]
    keys = tuple(run_hashes(h, WINDOW_WORDS)[at] for h in (hashes, mix(hashes + U(1))))
    order, _, later = _first_and_later(keys, doc[owner], start)
    owner, start = owner[order], start[order]
    repeats = _merged(row[owner[later]], doc[owner[later]], start[later], np.ones(later.sum(), int))
    kept = ~later
    spread = mix(repeats[0].astype(np.uint64))
    parts = [
        (keys[0][order][kept].view(np.int64), spread.view(np.int64)),
        (keys[1][order][kept].view(np.int64), np.zeros(len(spread), np.int64)),
        (np.full(kept.sum(), SEED), np.full(len(spread), REPEAT)),
        (doc[owner[kept]], repeats[1]), (row[owner[kept]], repeats[0]),
        (start[kept], repeats[2]), (np.ones(kept.sum(), int), repeats[3])]
    return _packed(parts)


def _place(kind: int):
    return F.when(F.col("kind") == kind, F.struct("doc", "start"))


def repeated_windows(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     row: str = "row") -> DataFrame:
    """Spans of windows (row, start, windows) whose words also start earlier.

    ``docs`` must be a plain table read, numbered in ``row`` by ``stored_rows``.
    """
    ids = {"doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)), "row": F.col(row)}
    seeds = expand_texts(docs, ids, F.col(text), FOUND, find_seeds).repartition("key")
    # Seeds meet by anchor; the other rows have keys of their own and only pass through.
    group = Window.partitionBy("key")
    seed = F.when(F.col("kind") == SEED, F.col("content"))
    met = _unpacked(seeds).select(
        "*", F.min(seed).over(group).alias("low"), F.max(seed).over(group).alias("high"),
        F.min(_place(SEED)).over(group).alias("first"))
    mixed = (F.col("low") != F.col("high")) | (F.col("low") == 0)
    kind = F.when(F.col("kind") != SEED, F.col("kind")).when(
        mixed, F.when(F.col("content") != 0, EXTEND)).when(_place(SEED) > F.col("first"), REPEAT)
    spans = checkpointed(met.select(kind.alias("kind"), "row", "start", "windows").where("kind IS NOT NULL"))

    asked = spans.where(F.col("kind") == EXTEND).groupBy(F.col("row").alias("asked_row")).agg(
        F.collect_list(F.struct("start", "windows")).alias("asked"))
    # Joined as they are, documents are shuffled once for this and for the removal.
    texts = docs.join(asked, F.col(row) == F.col("asked_row"))
    windows = expand_texts(texts, {**ids, "starts": F.col("asked.start"),
                                   "sizes": F.col("asked.windows")},
                           F.col(text), FOUND, extend_windows).repartition("key", "content")
    alike = Window.partitionBy("key", "content")
    later = _unpacked(windows).withColumn("first", F.min(_place(SEED)).over(alike))
    return spans.where(F.col("kind") == REPEAT).select("row", "start", "windows").union(
        later.where((F.col("kind") == REPEAT) | (_place(SEED) > F.col("first"))).select(
            "row", "start", "windows"))


def _without(batch: pa.RecordBatch) -> list:
    """Each text (doc_id, starts, sizes, text) without the words of its repeats."""
    counts, removed, kept = [], [], []
    for starts, sizes, text in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
        words = text.encode().split()
        counts.append(len(words))
        if starts:
            depth = np.zeros(len(words) + 1, np.int64)
            first = np.array(starts)
            np.add.at(depth, first, 1)
            np.add.at(depth, first + np.array(sizes) + WINDOW_WORDS - 1, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
        removed.append(counts[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return [batch.column(0), counts, removed, kept]


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: its words, how many repeat earlier passages, and the text
    that is left (``kept``), joined by one space. ``docs`` must be a plain table read."""
    row = free_name(docs, "row")
    rows = stored_rows(docs, row).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(row).alias("row"))
    repeats = repeated_windows(rows, "text", "doc_id").groupBy(F.col("row").alias("span_row")).agg(
        F.collect_list(F.struct("start", "windows")).alias("spans"))
    joined = rows.join(repeats, F.col("row") == F.col("span_row"), "left")
    return expand_texts(joined, {"doc_id": F.col("doc_id"), "starts": F.col("spans.start"),
                                 "sizes": F.col("spans.windows")}, F.col("text"),
                        "doc_id bigint, n_words bigint, n_removed bigint, kept string", _without)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones."""
    found = remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
