"""Ranked lexical search: the best documents for each item of a query set, by
blocked matrix multiplication.

A document's score for an item sums, over the item's words, the word's weight
times its impact in the document. Weights fall with the number of documents that
hold the word; impacts rise with its occurrences and fall with the document's
length.

The corpus is read once for each group of items and reduced to postings of the
items' words. Items are then taken in tiles, each with a compact vocabulary of its
own, and documents in tiles of impacts over that vocabulary. The product of two
tiles holds all their scores. It is taken in float64, in parts whose sums stay below
2^53, so every score is exact. Each task keeps the best documents of every item over
all its tiles, equal scores by the smaller id, and only those are shuffled.

Null and empty texts match nothing. Rows that repeat are documents of their own, of
equal score and id; a null id comes last among equal scores. Texts of one item id
make up one item. Texts are read whole, whatever their length. An empty table on
either side gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.rows import map_texts, stored, table
from eventlens.llm.words import ALNUM, find_words, word_strings
from eventlens.session import work_path
from eventlens.sources.fs import remove

TOP = 20
#: Characters of items that go to every task at a time: bounds a worker's memory.
GROUP_CHARS = 4_000_000
TILE_ITEMS = 64
TILE_WORDS = 4096  # a tile closes beyond so many different words
TILE_CELLS = 2 << 20  # impacts held at a time

IMPACT = 1_000_000  # no impact reaches this
#: Weights whose products with impacts add up to less than 2^53.
MAX_WEIGHTS = 2**53 // IMPACT
NO_ID = 2**63 - 1


@dataclass
class Tile:
    """Items and their words' weights. ``column`` has each word of the vocabulary's
    column in this tile, or -1; ``parts`` are columns with their weights."""

    items: list
    column: np.ndarray
    width: int
    parts: list[tuple[np.ndarray, np.ndarray]]


def exact_parts(weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """``weights`` (items by words) as a sum of parts (columns, their weights), each
    small enough that its products with impacts add up exactly in float64."""
    left, parts = weights.copy(), []
    while len(columns := np.flatnonzero(left.any(axis=0))):
        part = np.minimum(left[:, columns], MAX_WEIGHTS - 1)
        fits = np.cumsum(part.max(axis=0)) < MAX_WEIGHTS
        parts.append((columns[fits], part[:, fits].astype(np.float64)))
        left[:, columns[fits]] -= part[:, fits]
    return parts


def make_tiles(items: list, words: list[np.ndarray], weight: np.ndarray) -> list[Tile]:
    """Tiles of items, given the words (with repeats) of each and every word's weight."""
    tiles, start = [], 0
    while start < len(items):
        end, held = start, set()
        while end < len(items) and end - start < TILE_ITEMS and len(held) < TILE_WORDS:
            held.update(words[end].tolist())
            end += 1
        own = np.array(sorted(held), np.int64)
        column = np.full(len(weight), -1)
        column[own] = np.arange(len(own))
        weights = np.zeros((end - start, len(own)), np.int64)
        for row, w in enumerate(words[start:end]):
            np.add.at(weights[row], column[w], weight[w])
        tiles.append(Tile(items[start:end], column, len(own), exact_parts(weights)))
        start = end
    return tiles


def count_postings(texts: pa.Array, vocabulary: pa.Array) -> list[pa.Array]:
    """Words of each text, and its different vocabulary words with their occurrences."""
    words = find_words(texts, ALNUM, lower=True)
    known = pc.index_in(word_strings(words, ALNUM), value_set=vocabulary)
    at = np.flatnonzero(known.is_valid())
    keys, tf = np.unique(words.text_of()[at] * len(vocabulary) + known.drop_null().to_numpy(),
                         return_counts=True)
    bounds = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
    return [pa.array(words.counts),
            pa.ListArray.from_arrays(bounds, pa.array(keys % len(vocabulary), pa.int32())),
            pa.ListArray.from_arrays(bounds, pa.array(tf, pa.int32()))]


def best_in_tile(scores: np.ndarray, ids: np.ndarray, held: tuple, top: int) -> tuple:
    """The ``top`` (item, score, id) of each item among ``held`` and ``scores``
    (items by documents): highest score first, then smallest id."""
    least = np.zeros(len(scores), np.int64)
    item, score, _ = held
    full = np.bincount(item, minlength=len(scores)) >= top
    np.copyto(least, score[np.searchsorted(item, np.arange(len(scores)), side="right") - 1]
              if len(item) else 0, where=full)
    row, column = np.nonzero((scores > 0) & (scores >= least[:, None]))
    item, score, doc = (np.concatenate(pair) for pair in zip(
        held, (row, scores[row, column], ids[column]), strict=True))
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    first = np.searchsorted(item, item)
    keep = np.arange(len(item)) - first < top
    return item[keep], score[keep], doc[keep]


def best_documents(postings: DataFrame, tiles: list[Tile], top: int) -> DataFrame:
    """Every task's ``top`` documents of each item. ``postings`` has id, m, words, tf."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        held = [(none, none, none) for _ in tiles]
        for batch in batches:
            ids, m = (batch.column(i).to_numpy() for i in (0, 1))
            doc = np.repeat(np.arange(len(ids)), pc.list_value_length(batch.column(2)).to_numpy())
            word, tf = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            impact = 1_000_000_000 * tf // (1000 * tf + 12 * m[doc])
            for i, tile in enumerate(tiles):
                column = tile.column[word]
                inside = column >= 0
                docs, columns, impacts = doc[inside], column[inside], impact[inside]
                step = max(1, TILE_CELLS // max(1, tile.width))
                for start in range(0, len(ids), step):
                    low, high = np.searchsorted(docs, [start, start + step])
                    size = min(step, len(ids) - start)
                    dense = np.zeros((tile.width, size))
                    dense[columns[low:high], docs[low:high] - start] = impacts[low:high]
                    scores = np.zeros((len(tile.items), size), np.int64)
                    for own, weights in tile.parts:
                        scores += (weights @ dense[own]).astype(np.int64)
                    held[i] = best_in_tile(scores, ids[start:start + size], held[i], top)
        for tile, (item, score, doc) in zip(tiles, held, strict=True):
            yield pa.RecordBatch.from_arrays(
                [pa.array([tile.items[i] for i in item], pa.string()), pa.array(doc), pa.array(score)],
                names=["item_id", "id", "score"])

    return postings.mapInArrow(run, "item_id string, id bigint, score bigint")


def _search_group(docs: DataFrame, items: list, texts: list[str], top: int, doc_id: str, text: str,
                  folder: str) -> DataFrame:
    found = find_words(pa.array(texts, pa.string()), ALNUM, lower=True)
    spelled = word_strings(found, ALNUM).dictionary_encode()
    vocabulary = spelled.dictionary
    words = np.split(spelled.indices.to_numpy().astype(np.int64), found.bounds[1:-1])
    postings = stored(map_texts(
        docs, F.col(text), {"id": F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))},
        "n bigint, words array<int>, tf array<int>", lambda t: count_postings(t, vocabulary)),
        f"{folder}/postings")
    filled, total = postings.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for word, holding in postings.select(F.explode("words").alias("w")).groupBy("w").count().collect():
        weight[word] = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding + 1)))
    length = F.expr(f"75 + (CAST(25 * n AS DECIMAL(19, 0)) * {filled}) DIV {total or 1}")
    best = stored(best_documents(
        postings.where(F.size("words") > 0).select("id", length.cast("long").alias("m"), "words", "tf"),
        make_tiles(items, words, weight), top), f"{folder}/best")
    remove(docs.sparkSession, f"{folder}/postings")
    return best


def search(docs: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents with a
    score above 0 for each of ``items`` (item_id, text).

    Items go to every task in groups of about GROUP_CHARS characters, each of which
    reads the documents once more.
    """
    spark = docs.sparkSession
    own = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text != ''")
    groups = math.ceil((own.agg(F.sum(F.length("text"))).first()[0] or 0) / GROUP_CHARS)
    folder = work_path(spark, "ranked_search", fresh=True)
    best = spark.createDataFrame([], "item_id string, id bigint, score bigint")
    for group in range(groups):
        rows = (own.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group)
                .groupBy("item_id").agg(F.concat_ws("\n", F.array_sort(F.collect_set("text")))).collect())
        if rows:
            best = best.union(_search_group(docs, [r[0] for r in rows], [r[1] for r in rows], top,
                                            doc_id, text, f"{folder}/{group}"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("item_id").cast(items.schema["item_id"].dataType).alias("item_id"), "rank",
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
