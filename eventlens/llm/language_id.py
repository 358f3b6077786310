"""Language identification by nearest centroid.

A text becomes a vector of its byte n-grams, hashed to DIMENSIONS buckets and weighted
by TF-IDF, of length 1. Each language has several centroids, found by clustering a
bounded sample of its texts, so that prose, lists or dialects need not share one. A
text gets the language of the centroid with the greatest cosine. It is ``rejected``
if it is further from that centroid than nearly all texts the centroid was made of:
it may be in a language that was not learned.

How many texts hold each n-gram is counted over all labelled texts; only the clusters
come from a sample. Null texts and texts without a letter are ``und`` with score 0,
and so is every text if nothing is labelled. Very long texts are counted whole, some
megabytes at a time. Repeated rows are judged alike, ties between languages go to the
first in order, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.rows import map_texts, table, text_blocks
from eventlens.llm.words import LOWER, U, text_bytes

UNKNOWN = "und"
DIMENSIONS = 1 << 14
GRAMS = (2, 3, 4)  # bytes
CENTROIDS = 3
#: Texts of each language that its centroids are made of, at most.
SAMPLE_TEXTS = 1000
REJECTED_SHARE = 0.005  # of a centroid's own texts
ROUNDS = 12
TEXTS_AT_ONCE = 64
BYTES_AT_ONCE = 1 << 20

_byte = np.arange(256)
#: Letters in lower case; every other ASCII byte is a space.
LETTERS = np.where((LOWER >= 97) & (LOWER <= 122) | (_byte >= 128), LOWER, 32).astype(np.uint8)


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Occurrences of each n-gram bucket in each text. Runs of other characters than
    letters count as one space."""
    data, offsets = text_bytes(texts)
    counts = np.zeros(len(texts) * DIMENSIONS, np.int64)
    for start in range(0, len(data), BYTES_AT_ONCE):
        end = start + BYTES_AT_ONCE
        part = LETTERS[data[start:end + max(GRAMS) - 1]]
        owner = np.searchsorted(offsets, np.arange(start, start + len(part)), side="right") - 1
        single = np.ones(len(part), bool)
        single[1:] = (part[1:] != 32) | (part[:-1] != 32) | (owner[1:] != owner[:-1])
        own = np.count_nonzero(single[:end - start])  # n-grams that begin in this part
        part, owner = part[single].astype(U), owner[single]
        for size in GRAMS:
            n = min(own, len(part) - size + 1)
            if n <= 0:
                continue
            gram = np.full(n, size, U)
            for i in range(size):
                gram = gram << U(8) | part[i:i + n]
            bucket = (gram * U(0x9E3779B97F4A7C15) >> U(50)).astype(np.int64)
            whole = owner[:n] == owner[size - 1:size - 1 + n]
            counts += np.bincount((owner[:n] * DIMENSIONS + bucket)[whole], minlength=len(counts))
    return counts.reshape(len(texts), DIMENSIONS)


def vectors(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1 (or zero, for a text without n-grams)."""
    made = np.log1p(gram_counts(texts).astype(np.float32)) * rarity
    return made / np.maximum(np.linalg.norm(made, axis=1, keepdims=True), 1e-12)


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts.slice(i, TEXTS_AT_ONCE) for i in range(0, len(texts), TEXTS_AT_ONCE))


def gram_rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The inverse document frequency of each n-gram bucket over all of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n = np.zeros(DIMENSIONS, np.int64), 0
        for texts in (g for b in batches for part in text_blocks(b) for g in _groups(part.column(0))):
            holding += np.count_nonzero(gram_counts(texts), axis=0)
            n += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)),
                                          pa.array(np.concatenate([[n], holding]))], names=["bucket", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(run, "bucket bigint, n bigint")
    n = np.zeros(DIMENSIONS + 1)
    for bucket, held in counted.groupBy("bucket").agg(F.sum("n")).collect():
        n[bucket] = held  # the number of texts comes last, as bucket -1
    return (np.log((1 + n[-1]) / (1 + n[:-1])) + 1).astype(np.float32)


def cluster(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids of length 1 by cosine, and the cosine that all but
    REJECTED_SHARE of each one's points reach."""
    chosen = [int(np.argmax(points @ points.mean(axis=0)))]
    while len(chosen) < min(k, len(points)):
        chosen.append(int(np.argmin((points @ points[chosen].T).max(axis=1))))
    centres = points[chosen]
    for _ in range(ROUNDS):
        member = np.argmax(points @ centres.T, axis=1)
        sums = np.stack([points[member == i].sum(axis=0) for i in np.unique(member)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    near = points @ centres.T
    member = np.argmax(near, axis=1)
    return centres, np.array([np.quantile(near[member == i, i], REJECTED_SHARE) if (member == i).any()
                              else 1.0 for i in range(len(centres))])


@dataclass
class Model:
    """Centroids (a row each) with their languages and the least cosine they accept."""

    rarity: np.ndarray
    langs: np.ndarray
    centres: np.ndarray
    least: np.ndarray


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """The model of the languages that ``docs`` are labelled with."""
    own = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"),
                      F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("hash")).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    rarity = gram_rarity(own)

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.concatenate([vectors(g, rarity) for g in _groups(pa.array(rows["text"], pa.string()))])
        centres, least = cluster(points, CENTROIDS)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": list(centres), "least": least})

    # A row's hash decides whether it may be sampled, so few texts are shuffled.
    labels = own.groupBy("lang").count().collect()
    if not labels:
        return Model(rarity, np.array([], object), np.zeros((0, DIMENSIONS), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(v) for lang, n in labels for v in (lang, 4 * SAMPLE_TEXTS / n)])
    drawn = own.where(F.pmod("hash", F.lit(1 << 30)) < (1 << 30) * share[F.col("lang")])
    order = Window.partitionBy("lang").orderBy("hash")
    sample = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_TEXTS)
    found = sorted(sample.select("lang", "text").groupBy("lang").applyInPandas(
        centroids, "lang string, centre array<float>, least double").collect())
    return Model(rarity, np.array([r[0] for r in found], object),
                 np.array([r[1] for r in found], np.float32).reshape(len(found), DIMENSIONS),
                 np.array([r[2] for r in found]))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: Model, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """``keep`` columns and each text's ``lang_pred``, the ``score`` (its cosine with
    the nearest centroid, 0 to 1) and whether it is ``rejected``."""
    def nearest(texts: pa.Array) -> list:
        near = np.zeros((len(texts), 1))
        if len(model.langs):
            near = np.concatenate([vectors(g, model.rarity) @ model.centres.T for g in _groups(texts)])
        best = np.argmax(near, axis=1)
        score = near[np.arange(len(near)), best].astype(float)
        known = score > 0
        if not len(model.langs):
            return [[UNKNOWN] * len(texts), score, ~known]
        return [np.where(known, model.langs[best], UNKNOWN), np.clip(score, 0, 1),
                ~known | (score < model.least[best])]

    own = F.col(text).cast("string")
    return map_texts(docs, F.when(has_letter(own), own), keep,
                     "lang_pred string, score double, rejected boolean", nearest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of
    them; ``held_out`` marks the others, for measuring."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs, model, {"doc_id": F.col("doc_id"),
                                  "held_out": F.coalesce(held_out, F.lit(False))})
