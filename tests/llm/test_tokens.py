"""Encoding against tiktoken, decoding and shards by exact round trip."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from eventlens.llm import byte_bpe as bb
from eventlens.llm import training_order as to

from .conftest import DOCS, by_id

TEXTS = ["It's  42 été\n\n  x \t ", "<|endoftext|> 東京\U0001F600\u200d!", "\u00a0 \u2003a", "", "ab" * 4000]


@pytest.fixture(scope="module")
def tokenizer():
    return bb.load_tokenizer()


def test_documents_match_tiktoken(stored, odd_docs, tokenizer):
    ranks = bb.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bb.RANK_FILE))
    plain = tiktoken.Encoding("plain", pat_str=bb.SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = odd_docs + list(enumerate(TEXTS, 300))

    def want(doc, text):
        ids = plain.encode_ordinary(text or "")
        return (doc, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256((text or "").encode()).hexdigest())

    rows = bb.encode_documents(stored([(*d, "x", [1]) for d in docs], DOCS + ", starts string, ids array<int>"),
                               tokenizer).collect()
    assert by_id((r.doc_id, len(r.ids), r.ids_sha256, r.decoded_sha256) for r in rows) == by_id(
        want(*d) for d in docs)
    assert bb.encode_documents(stored([]), tokenizer).collect() == []


def test_ascii_texts_are_split_alike():
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choices("ab Z09'st llve\n\t\r\x0b\x1c\x1f\x00_.-!", k=30))
        assert re.findall(bb.ASCII_SPLIT, text) == regex.findall(bb.SPLIT, text)


def test_bulk_encoder_gives_the_same_ids(tokenizer):
    rng, codec, encode = random.Random(9), bb.codec(tokenizer), bb.bulk_encoder(tokenizer)
    texts = ["".join(rng.choices("ab Z9é東'st   \n\n\t\r\x0b\x1c\x1f\x85\xa0\u2003\u3000\u200b\0_.-!\U0001F600", k=40))
             for _ in range(3000)]
    for text in [*TEXTS, " " * 100_000 + "x", *texts]:
        assert encode(text) == codec.encode_bytes(text)


def test_full_cache_is_forgotten(tokenizer, monkeypatch):
    texts = [f"piece{i} other{i * 7}" for i in range(200)]
    want = [bb.Codec(tokenizer).encode(t) for t in texts]
    monkeypatch.setattr(bb, "CACHE_BYTES", 2000)
    small = bb.Codec(tokenizer)
    assert [small.encode(t) for t in texts] == want
    assert len(small._ids) < 20


def test_offsets_and_split_characters(tokenizer):
    codec, text = bb.codec(tokenizer), "né \U00013000 x"  # a rare character takes several tokens
    ids = codec.encode(text)
    assert codec.decode(ids) == text
    for i, (start, end) in enumerate(codec.offsets(text, ids)):
        assert codec.decode([ids[i]]) in (text[start:end], *("\ufffd" * n for n in (1, 2, 3)),
                                          " \ufffd") and end > start


def test_slots_are_a_permutation():
    for count in (1, 2, 3, 5, 17, 1000, 4097):
        slots = to.training_slots(np.arange(count), count)
        assert sorted(slots) == list(range(count))
    assert (to.training_slots(np.arange(1000), 1000, key=1) != to.training_slots(np.arange(1000), 1000, key=2)).any()


def test_shards_hold_every_text_and_resume(stored, odd_docs, tmp_path):
    packed, count = to.pack_sequences(stored(odd_docs), F.encode("text", "utf-8"), b"\xff", 64)
    rows = {r.slot: r for r in to.write_shards(packed, count, str(tmp_path), 64, per_shard=50).collect()}
    assert all((r.shard, r.byte_offset) == (r.slot // 50, r.slot % 50 * 64) for r in rows.values())
    assert {d for r in rows.values() for d in r.doc_ids} == {d for d, _ in odd_docs}
    shards = list(to.read_slots(str(tmp_path), 0, 10**6, 64, per_shard=50))
    assert [hashlib.sha256(s).hexdigest() for s in shards] == [rows[i].sha256 for i in range(len(rows))]
    assert list(to.read_slots(str(tmp_path), 70, 45, 64, per_shard=50)) == shards[70:115]
    order = to.training_slots(np.arange(len(shards)), len(shards))
    texts = b"".join(shards[s] for s in order).split(b"\xff")
    assert Counter(filter(None, texts)) == Counter(t.encode() for _, t in odd_docs if t)
    nothing, none = to.pack_sequences(stored([]), F.encode("text", "utf-8"), b"\xff", 64)
    assert none == 0 and to.write_shards(nothing, none, str(tmp_path / "empty"), 64).collect() == []


def test_shards_are_written_range_by_range(stored, odd_docs, tmp_path, monkeypatch):
    sizes, store = [], to.stored

    def counted(df, path):
        written = store(df, path)
        sizes.append(written.count())
        return written

    monkeypatch.setattr(to, "stored", counted, raising=False)
    packed, count = to.pack_sequences(stored(odd_docs), F.encode("text", "utf-8"), b"\xff", 64)
    slots = [r.slot for r in to.write_shards(packed, count, str(tmp_path), 64, per_shard=50).collect()]
    assert sorted(slots) == list(range(count)) and sum(sizes) == count
    assert max(sizes) <= count // 3


def test_shards_hold_vocabulary_ids(stored, odd_docs, tokenizer, tmp_path):
    docs, codec = odd_docs + list(enumerate(TEXTS, 300)), bb.codec(tokenizer)
    rows = to.write_training_order(stored(docs), tokenizer, str(tmp_path), tokens=32).collect()
    shards = list(to.read_slots(str(tmp_path), 0, 10**6, 64))
    assert len(shards) == len(rows) and {len(s) for s in shards} == {64}
    order = to.training_slots(np.arange(len(shards)), len(shards))
    ids = np.frombuffer(b"".join(shards[s] for s in order), "<u2")
    found = np.split(ids, np.flatnonzero(ids == len(codec.tokens)) + 1)
    assert Counter(tuple(f[:-1].tolist()) for f in found if len(f) > 1) == Counter(
        tuple(codec.encode(t)) for _, t in docs if t)


def test_each_task_needs_one_python_worker(stored, odd_docs, tokenizer, tmp_path, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def seen(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        write(writer, *args, **options)

    docs = stored(odd_docs)
    monkeypatch.setattr(DataFrameWriter, "parquet", seen)
    to.write_training_order(docs, tokenizer, str(tmp_path), tokens=32)
    assert plans and all(plan.count("MapInArrow") == 1 for plan in plans)
    # Slots are computed before the shuffle, so in a stage of their own.
    assert all(plan.count("ArrowEvalPython") <= 1 for plan in plans)
