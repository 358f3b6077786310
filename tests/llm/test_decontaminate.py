"""Benchmark passages: the FM-index against plain search, documents against plain windows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from eventlens.llm import decontaminate as dc
from eventlens.llm.fm_index import FmIndex

from .conftest import DOCS, by_id

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    for _ in range(60):
        text = np.append(rng.integers(0, 4, rng.integers(1, 80)), 0)
        index = FmIndex(text, 4)
        phrases = [rng.integers(1, 4, rng.integers(1, 5)) for _ in range(8)]
        length = np.array([len(p) for p in phrases])
        low, high = index.search(np.concatenate(phrases), np.cumsum(length) - length, length)
        for phrase, a, b in zip(phrases, low, high, strict=True):
            want = [i for i in range(len(text) - len(phrase) + 1)
                    if (text[i:i + len(phrase)] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b))) == want


def plain(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    found |= windows[tuple(w[i:i + size])]
                    hit.update(range(i, i + size))
        yield (doc, len(w), len(hit), len(found),
               hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
               len(hit) > 0 and 20 * len(hit) >= len(w))


def test_documents_match_plain_windows(spark, stored, odd_docs, tmp_path, monkeypatch):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 13, 14, 30])))) for i in range(25)]
    items += [(30, None), (31, "?!"), (32, items[3][1]), items[4]]
    docs = odd_docs + [(1000 + i, ". ".join(rng.choice(items)[1] or "" for _ in range(rng.randint(1, 4)))
                        + " other words" * rng.randint(0, 300)) for i in range(60)]
    stored(docs, name="documents", folder=str(tmp_path))
    stored(items, "item_id bigint, text string", name="benchmark", folder=str(tmp_path))
    whole = dc.benchmark_overlap(spark, str(tmp_path)).collect()
    assert by_id(tuple(r)[:6] for r in whole) == by_id(plain(docs, items))
    monkeypatch.setattr(dc, "PART_CHARS", 700)  # a benchmark taken in parts gives the same rows
    assert by_id(dc.benchmark_overlap(spark, str(tmp_path)).collect()) == by_id(whole)


def test_stage_drops_contaminated_only(stored):
    passage = " ".join(f"q{i}" for i in range(20))
    docs = stored([(1, passage, "a"), (2, "clean text", "b"), (3, None, "c"), (4, passage + " w" * 500, "d")],
                  DOCS + ", n_hit string")
    kept = dc.drop_contaminated(docs, stored([(1, passage)], "item_id bigint, text string"))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    none = stored([], "item_id bigint, text string")
    assert dc.drop_contaminated(docs, none).count() == 4 and dc.drop_contaminated(stored([]), none).count() == 0
