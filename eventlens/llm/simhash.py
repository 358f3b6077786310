"""Near-duplicates by SimHash, found with deletion-variant signatures.

A text's fingerprint has 64 bits: bit i is set where more than half of its
4-word shingles have bit i in their XXH64. Texts are near when their fingerprints
differ in at most four bits, and groups are the components of that relation.

To find near fingerprints, the 64 bits are cut into three segments. Four
differences over three segments leave one segment with at most one, so two near
fingerprints agree in that segment once the right bit is left out. Each
fingerprint is indexed under every segment with each of its bits left out in
turn; equal entries are joined and every pair is verified on all 64 bits.

Copies share a fingerprint, and only different fingerprints are joined. Null and
empty texts have fingerprint zero, which links like any other. An empty table
gives an empty result.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventlens.llm.components import components
from eventlens.llm.rows import checkpointed, keep_numbered, map_texts, table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
SEED = 42
LANES = np.uint64(0x0101010101010101)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits. Eight bits are counted at once,
    one in each byte of a number, in runs too short to overflow a byte."""
    counts = np.zeros(64, np.int64)
    runs = np.arange(0, len(hashes), 255)
    for i in range(8):
        lanes = np.add.reduceat(hashes >> np.uint64(i) & LANES, runs)
        counts[i::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as a signed 64-bit number."""
    words = b" ".join(text.encode().lower().split())  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    space = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    start = [0, *(space + 1).tolist()]
    end = [*space.tolist(), len(words)][min(shingle, len(start)) - 1:]
    pieces = map(words.__getitem__, map(slice, start, end))
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(end))
    bits = 2 * bit_counts(hashes) > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """``keep`` columns and the fingerprint of every text."""
    return map_texts(docs, F.col(text), keep, "fingerprint bigint",
                     lambda texts: [[fingerprint(t.as_py()) for t in texts]])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints at most ``max_bits`` apart.

    A pair meets under several entries; it is taken from the first segment with
    at most one difference, and there from the differing bit, or the segment's
    first bit if there is none, so each pair comes out once.
    """
    if max_bits >= 2 * SEGMENTS:
        raise ValueError(f"{SEGMENTS} segments find at most {2 * SEGMENTS - 1} differing bits")
    edges = [64 * i // SEGMENTS for i in range(SEGMENTS + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    entries = [F.struct(F.lit(segment).alias("segment"), F.lit(_signed(1 << bit)).alias("left_out"),
                        F.col("fingerprint").bitwiseAND(F.lit(_signed(mask & ~(1 << bit)))).alias("rest"))
               for segment, mask in enumerate(masks) for bit in range(edges[segment], edges[segment + 1])]
    index = prints.select("fingerprint", F.inline(F.array(*entries)))
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    segment, left_out = F.col("l.segment"), F.col("l.left_out")
    chosen = (differing.bitwiseAND(left_out) != 0) | left_out.isin(
        [_signed(1 << low) for low in edges[:-1]])
    for i, mask in enumerate(masks[:-1]):
        chosen &= (segment <= i) | (F.bit_count(differing.bitwiseAND(F.lit(_signed(mask)))) > 1)
    return index.alias("l").join(index.alias("r"), on=(
        (segment == F.col("r.segment")) & (left_out == F.col("r.left_out"))
        & (F.col("l.rest") == F.col("r.rest")) & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & (F.bit_count(differing) <= max_bits) & chosen)).select(
        F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))


def group_leaders(prints: DataFrame, rank: Column, max_bits: int = MAX_BITS) -> DataFrame:
    """Each different fingerprint and the least ``rank`` in its component."""
    own = checkpointed(prints.groupBy("fingerprint").agg(F.min(rank).alias("least")))
    roots = components(near_pairs(own.select("fingerprint"), max_bits))
    own = own.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    return own.join(own.groupBy("root").agg(F.min("least").alias("leader")), "root").select(
        "fingerprint", "leader")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id in its component."""
    prints = checkpointed(fingerprints(table(spark, data_dir, "documents"),
                                       {"doc_id": F.col("doc_id")}))
    leaders = group_leaders(prints, F.col("doc_id"))
    return prints.join(leaders, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("leader").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs``, a plain table read, with one row of each component: the one
    with the smallest id (null ids last), then the first."""
    def leading_rows(rows: DataFrame, row: str) -> DataFrame:
        prints = checkpointed(fingerprints(rows, {"id": F.col(doc_id), "row": F.col(row)}))
        rank = F.struct(F.col("id").isNull(), "id", "row")
        return group_leaders(prints, rank).select(F.col("leader.row").alias(row)).distinct()

    return keep_numbered(docs, leading_rows)
