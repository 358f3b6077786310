"""Collocations of each language: phrases whose words stand together more often
than chance, mined length by length over the whole corpus.

Texts are cut into pieces at punctuation and line ends. An occurrence relation
holds where each phrase of one length stands, sorted by piece and position. Each
length takes these steps, and every relation is a stored table:

1. group-count: occurrences of each phrase, summed over the corpus;
2. semi-join: occurrences of phrases that are too rare are dropped;
3. merge-join: two occurrences at adjacent positions of a piece overlap in all
   but their outer words and make one of the next length.

A relation is stored in blocks of some hundred thousand occurrences, so joins and
counts work on sorted arrays, and only each block's different phrases pass
through shuffles, however often they occur. Nothing is sent to all tasks. Shuffles
take their keys in shares, one after another, so that only one share's rows are on
disk at a time. A relation is removed once the next is stored.

Repeated rows count each time. Null texts are empty, and a null language is
``und``. Very long texts are read whole; a text of any length is one block. An
empty table, or one without frequent phrases, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.rows import checkpointed, stored, table, text_blocks
from eventlens.llm.words import SPACED, find_words, word_strings
from eventlens.session import work_path
from eventlens.sources.fs import remove

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
BLOCK_BYTES = 4 << 20
TASK_BITS = 40  # a group's number holds its task above so many bits
SHARES = 4  # of a shuffle's keys

#: Bytes that end a piece: . , ; : ! ? and line feed to carriage return.
ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
IN_WORD = SPACED & ~ENDS_PIECE

# A block of occurrences. first: number of the block's first group; gap: steps
# from one occurrence's position to the next, 2 where anything lies between or a
# piece ends; member: each occurrence's group, counted from first.
BLOCK = "first bigint, gap binary, member binary, "
WORD_GROUPS = "groups array<struct<lang: string, word: string, n: bigint>>"
PAIR_GROUPS = "groups array<struct<head: bigint, tail: bigint, n: bigint>>"


def _block(first: int, gap: np.ndarray, member: np.ndarray, groups: dict) -> pa.RecordBatch:
    items = pa.StructArray.from_arrays([pa.array(v) for v in groups.values()], names=list(groups))
    return pa.RecordBatch.from_arrays(
        [pa.array([first]), pa.array([gap.astype(np.uint8).tobytes()]),
         pa.array([member.astype(np.int32).tobytes()]),
         pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)],
        names=["first", "gap", "member", "groups"])


def in_share(share: int, *key: str) -> Column:
    """Whether a row's key belongs to the share of that number."""
    return F.pmod(F.xxhash64(*key), F.lit(SHARES)) == share


def stored_by_share(make: Callable[[int], DataFrame], path: str) -> DataFrame:
    """What ``make`` gives for all shares, each stored before the next begins."""
    parts = [stored(make(share), f"{path}/{share}") for share in range(SHARES)]
    return parts[0].sparkSession.read.schema(parts[0].schema).parquet(
        *[f"{path}/{share}" for share in range(SHARES)])


def word_occurrences(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The occurrence relation of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        for batch in batches:
            for part in text_blocks(batch, BLOCK_BYTES):
                words = find_words(part.column(2), IN_WORD, lower=True)
                if not len(words.start):
                    continue
                owner = words.text_of()
                piece = np.cumsum(ENDS_PIECE[words.data])[words.start] + owner
                gap = 1 + (np.diff(piece, prepend=-1) > 0)
                spelled = word_strings(words, IN_WORD).dictionary_encode()
                langs = part.column(1).dictionary_encode()
                size = len(spelled.dictionary)
                key, member, n = np.unique(
                    langs.indices.to_numpy().astype(np.int64)[owner] * size + spelled.indices.to_numpy(),
                    return_inverse=True, return_counts=True)
                yield _block((part.column(0)[0].as_py() << TASK_BITS) + made, gap, member, {
                    "lang": langs.dictionary.take(pa.array(key // size)),
                    "word": spelled.dictionary.take(pa.array(key % size)), "n": n})
                made += len(key)

    return docs.select(F.spark_partition_id().alias("task"),
                       F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")
                       ).mapInArrow(run, BLOCK + WORD_GROUPS)


def longer_occurrences(relation: DataFrame, frequent: DataFrame, share: int) -> DataFrame:
    """The occurrence relation of the next length, for a share of the blocks: the
    semi-join of ``relation`` with its ``frequent`` groups, merge-joined with itself
    by adjacent position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        for batch in batches:
            for row in range(batch.num_rows):
                task, gap, member, kept = (batch.column(i)[row] for i in range(4))
                member = np.frombuffer(member.as_buffer(), np.int32)
                place = np.cumsum(np.frombuffer(gap.as_buffer(), np.uint8), dtype=np.int64)
                number = kept.values.field("number").to_numpy()
                rank = np.full(member.max() + 1, -1)
                rank[kept.values.field("at").to_numpy()] = np.arange(len(number))
                member = rank[member]
                place, member = place[member >= 0], member[member >= 0]
                adjacent = np.flatnonzero(np.diff(place) == 1)
                if not len(adjacent):
                    continue
                key, pair, n = np.unique(member[adjacent] * len(number) + member[adjacent + 1],
                                         return_inverse=True, return_counts=True)
                yield _block((task.as_py() << TASK_BITS) + made,
                             np.minimum(np.diff(place[adjacent], prepend=-1), 2), pair,
                             {"head": number[key // len(number)], "tail": number[key % len(number)],
                              "n": n})
                made += len(key)

    own = in_share(share, "first")
    kept = frequent.where(own).groupBy("first").agg(F.collect_list(F.struct("at", "number")).alias("kept"))
    return relation.where(own).join(kept, "first").select(
        (F.spark_partition_id() * SHARES + share).alias("task"), "gap", "member", "kept").mapInArrow(
            run, BLOCK + PAIR_GROUPS)


def frequent_groups(relation: DataFrame, key: list[str], min_count: int, share: int) -> DataFrame:
    """A share of every block's groups that occur ``min_count`` times in the corpus.
    ``a`` is that count, and ``number`` the same in all blocks: the least of the group's."""
    # Both are below 2^31; in one number they make the widest shuffle a sixth smaller.
    packed = F.shiftleft(F.col("at").cast("long"), 32) + F.col("group.n")
    at, n = F.shiftright("packed", 32), F.col("packed").bitwiseAND(F.lit(2**32 - 1))
    own = F.col("first") + at
    same = Window.partitionBy(*key)
    return (relation.select("first", F.posexplode("groups").alias("at", "group"))
            .select("first", packed.alias("packed"), *[F.col(f"group.{k}") for k in key])
            .where(in_share(share, *key))
            .repartition(*key)
            .select("first", at.alias("at"), *key, F.sum(n).over(same).alias("a"),
                    F.min(own).over(same).alias("number"))
            .where(F.col("a") >= min_count)
            .withColumn("leads", F.col("first") + F.col("at") == F.col("number")))


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang",
                     min_count: int = MIN_COUNT, max_words: int = MAX_WORDS
                     ) -> tuple[DataFrame, list[DataFrame]]:
    """Words of each language (``lang``, ``n``), and for each length from one word
    the frequent phrases: ``number``, ``lang``, ``phrase``, its count ``a``, the
    numbers of its ``head`` and ``tail`` (all but the last and the first word),
    and the counts of all its beginnings and endings by length."""
    spark = docs.sparkSession
    folder = work_path(spark, "collocations", fresh=True)
    relation = stored(word_occurrences(docs, text, lang), f"{folder}/occurrences-1")
    totals = checkpointed(relation.select(F.inline("groups")).groupBy("lang").agg(F.sum("n").alias("n")))
    found = stored_by_share(partial(frequent_groups, relation, ["lang", "word"], min_count),
                            f"{folder}/frequent-1")
    one = F.array("a")
    levels = [checkpointed(found.where("leads").select(
        "number", "lang", F.col("word").alias("phrase"), "a", one.alias("beginnings"), one.alias("endings")))]
    for length in range(2, max_words + 1):
        relation = stored_by_share(partial(longer_occurrences, relation, found),
                                   f"{folder}/occurrences-{length}")
        for past in ("occurrences", "frequent"):
            remove(spark, f"{folder}/{past}-{length - 1}")
        found = stored_by_share(partial(frequent_groups, relation, ["head", "tail"], min_count),
                                f"{folder}/frequent-{length}")
        head, tail = levels[-1].alias("h"), levels[-1].alias("t")
        levels.append(checkpointed(
            found.where("leads").alias("p")
            .join(head, F.col("p.head") == F.col("h.number"))
            .join(tail, F.col("p.tail") == F.col("t.number"))
            .select("p.number", "h.lang",
                    F.concat_ws(" ", "h.phrase", F.substring_index("t.phrase", " ", -1)).alias("phrase"),
                    "p.a", F.concat("h.beginnings", F.array("p.a")).alias("beginnings"),
                    F.concat("t.endings", F.array("p.a")).alias("endings"), "p.head", "p.tail")))
    return totals, levels


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang",
                 min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score.

    A phrase's score is 1000 times how much more often it occurs than its two
    parts would meet by chance, rounded down, at the cut where that is least (the
    first such cut). ``l`` and ``r`` are the counts of the parts. A phrase that
    only occurs inside a longer frequent one is left out. Ties go to the more
    frequent phrase, then to the first in byte order.
    """
    totals, levels = frequent_phrases(docs, text, lang, min_count, max_words)
    kept = []
    for short, long in zip(levels[1:], [*levels[2:], None]):
        if long is not None:
            # A phrase within a longer one of the same count is within one that is a word longer.
            around = long.select(F.explode(F.array("head", "tail")).alias("number"), F.col("a").alias("most"))
            short = short.join(around.groupBy("number").agg(F.max("most").alias("most")), "number", "left"
                               ).where("most IS NULL OR most < a")
        kept.append(short.select("lang", "phrase", "a", "beginnings", "endings"))
    cuts = F.expr("""array_min(transform(sequence(1, size(beginnings) - 1), k -> struct(
        (CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0)))
        DIV (CAST(beginnings[k - 1] AS DECIMAL(19, 0))
             * CAST(endings[size(endings) - k - 1] AS DECIMAL(19, 0))) AS score,
        k, beginnings[k - 1] AS l, endings[size(endings) - k - 1] AS r)))""")
    scored = reduce(DataFrame.union, kept).join(totals, "lang").withColumn("cut", cuts)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
        F.col("cut.score").alias("score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in ``documents``."""
    return collocations(table(spark, data_dir, "documents"))
