"""Benchmark passages in a training corpus, by an FM-index of each shard.

Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.
A phrase is any 13 consecutive words of a benchmark item, or all words of a
shorter item. A shard is some megabytes of documents inside a task: its word
sequence, with words that no phrase has as separators, is indexed; all phrases
are searched backwards at once and their places merge into removal spans.

A document is contaminated when phrases cover some of its words and at least a
twentieth. Null and empty texts have no words and are clean; an empty benchmark
leaves every document clean; rows that repeat are judged alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.fm_index import FmIndex
from eventlens.llm.rows import map_texts, stored, table
from eventlens.llm.words import ALNUM, find_words, word_hashes
from eventlens.session import work_path

PHRASE_WORDS = 13
MIN_SHARE = 20  # one word in so many
# Characters of the benchmark whose phrases every task holds at a time, at about 30
# bytes each. A larger benchmark is taken in parts, each with a pass over the documents.
PART_CHARS = 10_000_000

RESULT = ("n_words bigint, n_hit bigint, items array<string>, "
          "span_starts array<int>, span_ends array<int>")


@dataclass
class Phrases:
    """Different phrases as symbols: phrase p is text[start[p]:start[p] + length[p]]
    and stands in items owners[first_owner[p]:first_owner[p + 1]]."""

    vocabulary: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    owners: np.ndarray
    first_owner: np.ndarray
    items: list[str]


def find_phrases(items: list[str], texts: list[str], size: int = PHRASE_WORDS) -> Phrases:
    words = find_words(pa.array(texts, pa.string()), ALNUM, lower=True)
    vocabulary, text = np.unique(word_hashes(words), return_inverse=True)
    text = text.astype(np.int64) + 1
    known: dict[bytes, int] = {}
    start, length, owners = [], [], []
    for item, (low, high) in enumerate(zip(words.bounds, words.bounds[1:])):
        span = min(size, high - low)
        for at in range(low, high - span + 1) if span else ():
            phrase = known.setdefault(text[at:at + span].tobytes(), len(start))
            if phrase == len(start):
                start.append(at)
                length.append(span)
                owners.append([])
            if not owners[phrase] or owners[phrase][-1] != item:
                owners[phrase].append(item)
    counts = np.array([len(o) for o in owners], np.int64)
    return Phrases(vocabulary, text, np.array(start, np.int64), np.array(length, np.int64),
                   np.array([i for o in owners for i in o], np.int64),
                   np.concatenate([[0], np.cumsum(counts)]), items)


def _stretches(words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the shard's stretches that could hold a phrase, each ended by
    a separator, and the word that each symbol stands for."""
    hashes = word_hashes(words)
    near = np.searchsorted(phrases.vocabulary, hashes)
    near[near == len(phrases.vocabulary)] = 0
    symbols = np.where(phrases.vocabulary[near] == hashes, near + 1, 0)
    begins = np.zeros(len(symbols), bool)
    begins[words.bounds[:-1][words.counts > 0]] = True
    known = symbols > 0
    first = np.flatnonzero(known & (begins | ~np.concatenate([[False], known[:-1]])))
    last = np.flatnonzero(known & np.concatenate([begins[1:] | ~known[1:], [True]]))
    long = last - first + 1 >= phrases.length.min()
    first, size = first[long], (last - first)[long] + 2  # with the separator
    begin = np.cumsum(size) - size
    origin = np.arange(size.sum()) + np.repeat(first - begin, size)
    made = symbols[np.minimum(origin, len(symbols) - 1)]
    made[begin + size - 1] = 0
    return made, origin


def _lists(values: np.ndarray, owner: np.ndarray, texts: int, kind: pa.DataType) -> pa.Array:
    """``values``, ordered by ``owner``, as one list for each text."""
    offsets = np.searchsorted(owner, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def scan_shard(texts: pa.Array, phrases: Phrases, *before: pa.Array) -> list[pa.Array]:
    """The RESULT columns of each text. ``before`` has the items and removal spans that
    other parts of the benchmark gave; the new ones are merged with them."""
    words = find_words(texts, ALNUM, lower=True)
    total, n = len(words.start), len(texts)
    place = phrase = np.zeros(0, np.int64)
    if len(phrases.start) and total:
        symbols, origin = _stretches(words, phrases)
        if len(symbols):
            index = FmIndex(symbols, len(phrases.vocabulary) + 1)
            low, high = index.search(phrases.text, phrases.start, phrases.length)
            count = high - low
            phrase = np.repeat(np.arange(len(count)), count)
            rows = np.arange(len(phrase)) + np.repeat(low - np.cumsum(count) + count, count)
            place = origin[index.locate(rows)]
    depth = np.bincount(place, minlength=total + 1) - np.bincount(
        place + phrases.length[phrase], minlength=total + 1)
    if before:
        begin, end = (b.flatten().to_numpy() for b in before[1:])
        held = words.bounds[np.repeat(np.arange(n), before[1].value_lengths().to_numpy())]
        depth += np.bincount(held + begin, minlength=total + 1) - np.bincount(held + end, minlength=total + 1)
    hit = np.cumsum(depth[:total]) > 0
    hits = np.concatenate([[0], np.cumsum(hit)])
    begins = np.zeros(total + 1, bool)
    begins[words.bounds] = True
    first = np.flatnonzero(hit & (begins[:-1] | ~np.concatenate([[False], hit[:-1]])[:total]))
    last = np.flatnonzero(hit & (begins[1:] | ~np.concatenate([hit[1:], [False]])[:total]))
    inside = np.searchsorted(words.bounds, first, side="right") - 1
    # Items are looked up once for each different phrase of a text, not for each hit.
    owner, phrase = np.divmod(np.unique((np.searchsorted(words.bounds, place, side="right") - 1)
                                        * max(1, len(phrases.length)) + phrase), max(1, len(phrases.length)))
    shared = phrases.first_owner[phrase + 1] - phrases.first_owner[phrase]
    item = phrases.owners[np.arange(shared.sum()) + np.repeat(
        phrases.first_owner[phrase] - np.cumsum(shared) + shared, shared)]
    pairs = np.unique(np.repeat(owner, shared) * max(1, len(phrases.items)) + item)
    who, item = np.divmod(pairs, max(1, len(phrases.items)))
    items = _lists(np.array(phrases.items, object)[item], who, n, pa.string())
    if before:
        items = [a + b for a, b in zip(before[0].to_pylist(), items.to_pylist(), strict=True)]
    return [pa.array(words.counts), pa.array(hits[words.bounds[1:]] - hits[words.bounds[:-1]]), items,
            _lists(first - words.bounds[inside], inside, n, pa.int32()),
            _lists(last + 1 - words.bounds[inside], inside, n, pa.int32())]


def scan_documents(docs: DataFrame, benchmark: DataFrame, keep: dict[str, Column],
                   text: str = "text") -> DataFrame:
    """``keep`` columns and, for each text, its words, words hit, items whose
    phrases occur, and removal spans as word numbers, ends exclusive.

    ``benchmark`` has item_id and text.
    """
    own = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                           F.coalesce("text", F.lit("")).alias("text"))
    parts = math.ceil((own.agg(F.sum(F.length("text"))).first()[0] or 1) / PART_CHARS)
    folder = work_path(docs.sparkSession, "decontamination", fresh=True)
    found, source, given = docs, F.col(text), {}
    for part in range(parts):
        items = own.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).distinct().collect()
        phrases = find_phrases([i for i, _ in items], [t for _, t in items])
        more = {"text_to_scan": source} if part + 1 < parts else {}
        found = map_texts(found, source, {**keep, **more}, RESULT,
                          lambda texts, *before, phrases=phrases: scan_shard(texts, phrases, *before), given)
        if more:  # written, so that no worker holds the phrases of two parts
            found = stored(found, f"{folder}/part-{part}")
            keep, source = {k: F.col(f"`{k}`") for k in keep}, F.col("text_to_scan")
            given = {f"before_{c}": F.col(c) for c in ("items", "span_starts", "span_ends")}
    return found


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * MIN_SHARE >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that benchmark phrases cover, and the verdict."""
    found = scan_documents(table(spark, data_dir, "documents"),
                           table(spark, data_dir, "benchmark"), {"doc_id": F.col("doc_id")})
    items = F.array_distinct(F.array_sort("items"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), "span_starts", "span_ends")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = scan_documents(docs, benchmark, {"document": whole})
    return found.where(~is_contaminated()).select("document.*")
