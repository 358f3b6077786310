"""Toxicity scores on made-up documents: held-out accuracy and odd tables."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from eventlens.llm import toxicity as tx

from .conftest import DOCS

LABELS = "doc_id bigint, quality int, toxic int"


def made_up(count):
    """Documents of invented words; half the toxic ones use insults, half a stem."""
    rng = random.Random(7)
    plain = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(count):
        words, toxic = rng.choices(plain, k=rng.randint(5, 120)), i % 6 == 0
        if toxic:
            bad = ["zgrump", "zblorf"] if i % 12 else ["vexq" + rng.choice(plain) for _ in range(3)]
            words += rng.choices(bad, k=3)
        rng.shuffle(words)
        docs.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic)))
    return docs, labels


def test_held_out_documents_are_told_apart(spark, stored, tmp_path):
    docs, labels = made_up(1500)
    stored(docs + [(9000, None), (9001, ""), (None, "a b"), docs[0]], name="documents", folder=str(tmp_path))
    stored([x for x in labels if x[0] % 5], LABELS, name="labels", folder=str(tmp_path))
    rows = tx.document_toxicity(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs) + 4 and all(0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, labels[r.doc_id][2]) for r in rows if r.held_out and r.doc_id < 9000]
    assert sum(p == y for p, y in held) >= 0.98 * len(held)
    assert {r.predicted for r in rows if r.doc_id in (9000, 9001, None)} == {0}


def test_posterior_follows_votes_not_labels():
    """Two documents with the same votes get the same posterior, whatever their labels."""
    votes = np.array([[1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 1]] * 50, float)
    toxic = np.array([1, 0, 0, 0] * 50, float)
    toxic[0], toxic[2] = 0, 1  # wrong labels
    chance = tx.label_posteriors(votes, toxic)
    assert chance[0] == chance[4] > 0.8 and chance[2] == chance[6] < 0.2


def test_patterns_vote():
    texts = pa.array(["YOU ARE ALL WRONG", "what an i***t", "an id1ot", "go!!!", "Plain text, really?", "zgrumps"])
    assert tx.Voters([b"zgrump"]).fired(texts) == [[1], [2], [3], [4], [], [0]]


def test_stage_keeps_clean_documents_and_columns(stored):
    docs, labels = made_up(1500)
    table = stored([(d, t, 1.5) for d, t in docs], DOCS + ", score double")
    kept = tx.drop_toxic(table, stored(labels, LABELS))
    assert kept.columns == table.columns
    clean = {d for d, _, toxic in labels if not toxic}
    left = {r.doc_id for r in kept.collect()}
    assert len(clean - left) <= 5 and len(left - clean) <= 5


def test_without_labels_nothing_is_toxic(stored):
    docs = stored([(1, "a b c"), (2, None)])
    assert tx.drop_toxic(docs, stored([], LABELS)).count() == 2
    assert tx.drop_toxic(stored([]), stored([], LABELS)).count() == 0
