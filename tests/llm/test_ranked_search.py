"""Ranked search against a plain scan of all documents for each item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import ranked_search as rs

from .conftest import by_id

ITEMS = "item_id string, text string"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain(docs, items, top):
    counts = [Counter(words_of(t)) for _, t in docs]
    sizes = [c.total() for c in counts]
    filled, total = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(w for c in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for (doc, _), c, n in zip(docs, counts, sizes):
            m = 75 + 25 * n * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * df[w] + 1)))
                        * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w in words_of(text) if c[w])
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if null else doc, -score)
                for rank, (score, null, doc) in enumerate(sorted(scores)[:top], 1)]
    return out


def test_matches_plain_scan(stored, odd_docs, monkeypatch):
    docs = odd_docs + [(1000 + i, "tie of words") for i in range(30)]
    items = [("a", "The gamma, délta 東京!"), ("b", "tie"), ("c", None), ("d", "..."), ("e", "unknown"),
             ("f", "of " * 3000 + "alpha beta"), (None, "and to a")] + [(f"n{i}", f"a{'bcd'[i % 3]} e f g h beta")
                                                                       for i in range(9)]
    want = by_id(plain(docs, items, 20))
    table = stored([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, id string, n int")
    assert by_id(rs.search(table, stored(items + items[:2], ITEMS)).collect()) == want
    # Small tiles, several groups of items and many parts give the same.
    for name, value in [("TILE_ITEMS", 3), ("TILE_WORDS", 5), ("TILE_CELLS", 64), ("GROUP_CHARS", 3000)]:
        monkeypatch.setattr(rs, name, value)
    assert by_id(rs.search(table, stored(items, ITEMS)).collect()) == want


def test_parts_stay_exact():
    weights = np.array([[3, rs.MAX_WEIGHTS * 2 + 5, 0, 7], [rs.MAX_WEIGHTS - 1, 1, 0, 9]])
    total = np.zeros_like(weights)
    for columns, part in rs.exact_parts(weights):
        assert part.max(axis=0).sum() * rs.IMPACT < 2**53
        total[:, columns] += part.astype(np.int64)
    assert (total == weights).all()


def test_empty_tables(spark, stored, tmp_path):
    docs, items = stored([(1, "some words")]), stored([("a", "some words")], ITEMS)
    assert rs.search(docs, items.where(F.lit(False))).collect() == []
    assert rs.search(docs.where(F.lit(False)), items).collect() == []
    stored([(1, None), (2, "")], name="documents", folder=str(tmp_path))
    stored([("a", "some")], ITEMS, "benchmark", str(tmp_path))
    found = rs.benchmark_search(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.collect() == []
