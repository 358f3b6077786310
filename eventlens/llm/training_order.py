"""Token sequences written in training order, as binary shards of fixed stride.

The token ids of all documents, each closed by an end token, are packed into
sequences of equal length. Sequences are numbered, and a keyed Feistel
permutation of the numbers gives each its slot in the training order: no table
of the order is kept, and the same key gives the same order again. A shard holds
a range of slots in one file without headers, so the place of a slot follows
from its number and a reader resumes anywhere by seeking.

Ids may be of any width. Documents are written in the byte-level BPE vocabulary,
two bytes for each id, low byte first; the first id after it is the end token.

Documents are read and encoded once. Each task encodes and packs its split in a
single Python step, as every further one would take a worker with a tokenizer of its
own. It stores the sequences with the split and their place in it, so that all can be
counted before the first gets its slot. The shards are then written range by range, so
that only one range of sequences is in a shuffle at a time.

A task writes each shard under a name of its own and renames it when whole, so a
lost or repeated task leaves the same files. Packing follows the order and splits
in which the documents are read; the last sequence of a split is filled with end
tokens. Null and empty texts give an end token alone, very long ones run through as
many sequences as they need, and repeated rows are all written. An empty table writes
nothing and gives an empty result.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.byte_bpe import bulk_encoder, codec, load_tokenizer
from eventlens.llm.rows import stored, table, text_blocks
from eventlens.session import work_path

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
WRITING_TASKS = 20_000  # at most
RANGES = 4  # of slots, written one after another
KEY = 20_240_501
ROUNDS = 6

PACKED = "split int, place bigint, doc_ids array<bigint>, tokens binary"
WRITTEN = "slot bigint, shard bigint, byte_offset bigint, doc_ids array<bigint>, sha256 string"


def training_slots(numbers: np.ndarray, count: int, key: int = KEY) -> np.ndarray:
    """The slot of each number below ``count``: a permutation of them all.

    A Feistel network permutes the least even count of bits that holds
    ``count``. Results outside walk on through it until they fall inside.
    """
    half = np.uint64(max(1, (max(1, count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [np.frombuffer(hashlib.sha256(f"{key}:{i}".encode()).digest(), np.uint64)
            for i in range(ROUNDS)]
    slots = numbers.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for add, multiply, *_ in keys:
            mixed = (right + add) * (multiply | np.uint64(1))
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= count]
    return slots.astype(np.int64)


def pack_sequences(docs: DataFrame, tokens: Column, end: bytes, length: int,
                   key: int = KEY, encode: Callable[[pa.Array], Iterable[bytes]] | None = None,
                   ) -> tuple[DataFrame, int]:
    """Every sequence with its slot and the documents it holds parts of, and how
    many sequences there are.

    ``tokens`` is a binary column of ids, or a column of texts whose ids ``encode``
    gives one after another. ``end`` is one id and ``length`` a sequence's bytes.
    Sequences are compressed one by one, as they are stored and shuffled before they
    are written out.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(tokens, F.lit("" if encode else b"")).alias("tokens"))
    ids_of = encode or pa.Array.to_pylist

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        split, number, rest = TaskContext.get().partitionId(), 0, b""
        held: list[tuple[int | None, int]] = []  # documents in ``rest``, and where they end

        def sequences(data: bytes, ends: list[tuple[int | None, int]]) -> pa.RecordBatch:
            count = len(data) // length
            place = np.array([e for _, e in ends])
            low = np.searchsorted(place, np.arange(count) * length, side="right")
            high = np.searchsorted(place, np.arange(1, count + 1) * length, side="left")
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(count, split, np.int32)),
                pa.array(np.arange(number, number + count)),
                pa.array([[d for d, _ in ends[a:b + 1]] for a, b in zip(low, high)],
                         pa.list_(pa.int64())),
                pa.array([compress(data[i * length:(i + 1) * length]) for i in range(count)], pa.binary())],
                names=["split", "place", "doc_ids", "tokens"])

        for block in (b for batch in batches for b in text_blocks(batch)):
            parts, at = [rest], len(rest)
            for doc, ids in zip(block.column(0).to_pylist(), ids_of(block.column(1)), strict=True):
                parts += (ids, end)
                at += len(ids) + len(end)
                held.append((doc, at))
            data = b"".join(parts)
            whole = len(data) // length * length
            if whole:
                made = sequences(data[:whole], held)
                yield made
                number += len(made)
            rest = data[whole:]
            held = [(d, e - whole) for d, e in held if e > whole]
        if rest:
            yield sequences(rest + end * ((length - len(rest)) // len(end)), held)

    folder = work_path(spark, "token_sequences", fresh=True)
    rows.mapInArrow(run, PACKED).write.option("compression", "none").parquet(folder)
    packed = spark.read.schema(PACKED).parquet(folder)
    first, total = {}, 0  # one entry for each split
    for split, count in packed.groupBy("split").count().orderBy("split").collect():
        first[split], total = total, total + count

    @F.arrow_udf("long")
    def slot(splits: pa.Array, places: pa.Array) -> pa.Array:
        before = np.array([first[s] for s in splits.to_pylist()], np.int64)
        return pa.array(training_slots(before + places.to_numpy(), total, key))

    # Spark would compute a deterministic function again, in a worker more, for each filter by slot.
    once = slot.asNondeterministic()
    return packed.select(once("split", "place").alias("slot"), "doc_ids", "tokens"), total


def write_shards(sequences: DataFrame, count: int, folder: str, length: int,
                 per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Writes ``shard-<number>.bin`` files below ``folder``; one row for each of the
    ``count`` sequences says where it is. Each task writes a range of slots: one
    shard, or some that follow each other where there are very many."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        expand = zstandard.ZstdDecompressor().decompress

        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        for shard, members in groupby(rows(), lambda row: row[0] // per_shard):
            own = f"{root}/.{uuid.uuid4().hex}"
            written = []
            with store.open_output_stream(own) as out:
                for slot, doc_ids, packed in members:
                    tokens = expand(packed)
                    out.write(tokens)
                    written.append((slot, shard, slot % per_shard * length, doc_ids,
                                    hashlib.sha256(tokens).hexdigest()))
            store.move(own, f"{root}/shard-{shard:08d}.bin")
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) if i != 3 else pa.array(c, pa.list_(pa.int64()))
                 for i, c in enumerate(zip(*written, strict=True))],
                names=["slot", "shard", "byte_offset", "doc_ids", "sha256"])

    spark = sequences.sparkSession
    shards = max(1, -(-count // per_shard))
    slots = per_shard * -(-shards // WRITING_TASKS)
    tasks = max(1, -(-count // slots))
    task = F.floor(F.col("slot") / slots).cast("int")
    places = work_path(spark, "sequence_places", fresh=True)
    bounds = sorted({tasks * i // RANGES for i in range(RANGES + 1)})
    for low, high in pairwise(bounds):
        stored(sequences.where((F.col("slot") >= low * slots) & (F.col("slot") < high * slots))
               .repartitionById(high - low, task - low)
               .sortWithinPartitions("slot").mapInArrow(run, WRITTEN), f"{places}/{low}")
    return spark.read.schema(WRITTEN).parquet(*[f"{places}/{low}" for low in bounds[:-1]])


def read_slots(folder: str, first: int, count: int, length: int,
               per_shard: int = SHARD_SEQUENCES) -> Iterator[bytes]:
    """Up to ``count`` sequences from slot ``first`` on, in training order."""
    store, root = fs.FileSystem.from_uri(folder)
    while count > 0:
        path = f"{root}/shard-{first // per_shard:08d}.bin"
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return
        with store.open_input_file(path) as shard:
            shard.seek(first % per_shard * length)
            while count > 0 and (tokens := shard.read(length)):
                yield tokens
                first, count = first + 1, count - 1
            if first % per_shard:
                return


def write_training_order(docs: DataFrame, made: str, folder: str,
                         tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Shards below ``folder`` with all documents in the vocabulary of ``made``,
    in sequences of so many tokens."""
    own = codec(made)
    width = own.dtype.itemsize
    end, length = len(own.tokens).to_bytes(width, "little"), tokens * width

    def encode(texts: pa.Array) -> Iterator[bytes]:
        ids = bulk_encoder(made)
        return (ids(t.as_py()) for t in texts)

    packed = pack_sequences(docs, F.col("text").cast("string"), end, length, encode=encode)
    return write_shards(*packed, folder, length)


def document_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in a fresh folder of shards."""
    return write_training_order(table(spark, data_dir, "documents"), load_tokenizer(),
                                work_path(spark, "training_order", fresh=True))
