"""Repeated passages against a plain scan of all windows."""

from __future__ import annotations

import hashlib
import random

from eventlens.llm import substring_dedup as sd

from .conftest import by_id


def plain(docs):
    texts = [((doc is None, doc or 0), (text or "").encode().split()) for doc, text in docs]
    first = {}
    for doc, words in texts:
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            first[window] = min(first.get(window, (doc, i)), (doc, i))
    for (doc, _), (order, words) in zip(docs, texts):
        gone = {j for i in range(len(words) - 19) if first[tuple(words[i:i + 20])] < (order, i)
                for j in range(i, i + 20)}
        yield doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_passages_match_plain_scan(stored, odd_docs):
    rng = random.Random(3)
    passages = [rng.choices("a b c dd eee".split(), k=60) for _ in range(6)]
    docs = list(odd_docs)
    for i in range(1000, 1250):
        words = []
        for _ in range(rng.randint(0, 4)):
            start = rng.randint(0, 40)
            words += rng.choice(passages)[start:start + rng.randint(5, 60)]
            words += rng.choices("x y z a b c q".split(), k=rng.randint(0, 6))
        docs.append((rng.choice([None, i, i // 2]), rng.choice([" ", "\n"]).join(words)))
    assert by_id(sd.remove_repeats(stored(docs)).collect()) == by_id(plain(docs))


def test_query_returns_digests(spark, stored, odd_docs, tmp_path):
    stored(odd_docs, name="documents", folder=str(tmp_path))
    want = [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in plain(odd_docs)]
    assert by_id(sd.document_repeats(spark, str(tmp_path)).collect()) == by_id(want)


def test_empty_table(stored):
    assert sd.remove_repeats(stored([])).collect() == []
