"""The corpus pipeline over a small table that is made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
ITEMS = "item_id bigint, text string"


def run(spark, stored, folder, docs, labels, items):
    stored([(i, t, "en", "made up", len(t or "")) for i, t in docs], DOCUMENTS, "documents", str(folder))
    stored(labels, LABELS, "labels", str(folder))
    stored(items, ITEMS, "benchmark", str(folder))
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_effect(spark, stored, tmp_path):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(400)]
    clean = [(i, " ".join(rng.choices(words, k=80))) for i in range(40)]
    passage = " ".join(f"question{i}" for i in range(20))
    long = " ".join(rng.choices(words, k=300))
    docs = clean + [(100, clean[0][1].replace(" ", "\n")), clean[1], (101, passage), (102, "on " + passage),
                    (103, None), (104, ""), (105, long), (106, long + " more"), (None, clean[2][1])]
    found = run(spark, stored, tmp_path, docs, [(i, 1, 0) for i in range(30)], [(1, passage), (2, None)])
    rows = found.collect()
    assert all(len(r.ids) == len(r.starts) for r in rows)
    kept = sorted(r.doc_id for r in rows)
    # Of texts without words, one stays.
    assert kept == [*range(40), 103, 105]


def test_empty_tables(spark, stored, tmp_path):
    assert run(spark, stored, tmp_path, [], [], []).collect() == []
