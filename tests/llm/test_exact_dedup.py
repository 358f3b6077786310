"""Exact duplicates: the cuckoo index against a dict, results against plain grouping."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventlens.llm import exact_dedup as ed
from eventlens.llm.rows import numbered

from .conftest import DOCS, by_id

SPACES = {ord(c): None for c in " \t\n\r\x0b\x0c"}


def test_index_follows_inserts_and_deletes():
    rng, index, known = random.Random(1), ed.CuckooIndex(buckets=2), {}
    for step in range(6000):
        digest = hashlib.sha256(str(rng.randrange(2500)).encode()).digest()
        assert index.get(digest) == known.get(digest)
        if rng.random() < 0.3:
            assert index.delete(digest) == (known.pop(digest, None) is not None)
        elif digest not in known:
            known[digest] = [step]
            index.insert(digest, known[digest])
    assert index.size == len(known) and dict(index.items()) == known


def test_groups_match_plain_grouping(spark, stored, odd_docs, tmp_path):
    stored(odd_docs, name="documents", folder=str(tmp_path))
    groups = defaultdict(list)
    for doc, text in odd_docs:
        bare = (text or "").translate(SPACES)
        groups[hashlib.sha256(bare.encode()).hexdigest()].append((doc, len(text or "")))
    best = {k: min(v, key=lambda d: (-d[1], d[0] is None, d[0] or 0))[0] for k, v in groups.items()}
    rows = ed.exact_duplicates(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == Counter(
        (doc, best[k], len(v), k) for k, v in groups.items() for doc, _ in v)
    kept = [r for r in rows if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_stage_keeps_one_row_for_each_text_and_all_columns(stored, odd_docs):
    docs = stored([(d, t, i, "z") for i, (d, t) in enumerate(odd_docs)],
                  DOCS + ", row_number int, digest string")
    kept = ed.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = {(t or "").translate(SPACES) for _, t in odd_docs}
    assert sorted((r.text or "").translate(SPACES) for r in kept.collect()) == sorted(texts)


def test_index_is_updated_with_deletions(spark):
    def changes(texts, kind):
        rows = numbered(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], DOCS), "row")
        return ed.digests(rows, "row").withColumn("change", F.lit(kind))

    index = ed.update_index(None, changes(["a", "b", "b"], ed.NEW))
    index = ed.update_index(index, changes(["a"], ed.DELETED).union(changes(["b", "c"], ed.NEW)))
    assert sorted((r.digest.hex(), r.copies) for r in index.collect()) == sorted(
        (hashlib.sha256(t.encode()).hexdigest(), n) for t, n in (("b", 3), ("c", 1)))


def test_empty_table(stored):
    assert by_id(ed.drop_exact_duplicates(stored([])).collect()) == []
