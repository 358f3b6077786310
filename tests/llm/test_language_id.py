"""Language identification: n-gram counts against a plain count, and the share of
held-out texts of made-up languages that it gets right."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm import language_id as li

SCHEMA = "doc_id bigint, text string, lang string, score int"
SYLLABLES = {"en": "the ing wh ou th ly", "de": "sch ein ch ü ung der", "fr": "eau é ai que ou la"}


def made_up(lang, rng, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    rows = [(i, made_up(lang, rng, rng.randint(3, 90)), lang, i)
            for i, lang in enumerate(rng.choices(list(SYLLABLES), k=400))]
    odd = [(900, None, "en", 1), (901, "", "de", 1), (902, "12 !? 34", "fr", 1), (903, rows[0][1], None, 1),
           (None, rows[1][1], "de", 1), (904, made_up("de", rng, 60_000), "de", 1), rows[5], rows[5]]
    return rows + odd


def test_counts_match_plain_version(monkeypatch):
    texts = ["Eau,  eau", "", "a", "--", "ÉÉ xyz" * 30, "b  "]

    def grams(text):
        clean = bytes(li.LETTERS[list(text.encode())].tolist())
        while b"  " in clean:
            clean = clean.replace(b"  ", b" ")
        return Counter(len(clean[i:i + n]) for n in li.GRAMS for i in range(len(clean) - n + 1))

    whole = li.gram_counts(pa.array(texts))
    assert whole.sum(axis=1).tolist() == [grams(t).total() for t in texts]
    monkeypatch.setattr(li, "BYTES_AT_ONCE", 7)
    assert (li.gram_counts(pa.array(texts)) == whole).all()
    assert (li.gram_counts(pa.array(texts[4:5])) == whole[4]).all()


def test_held_out_texts_get_their_language(spark, stored, docs, tmp_path):
    stored(docs, SCHEMA, "documents", str(tmp_path))
    found = li.document_languages(spark, str(tmp_path)).collect()
    assert len(found) == len(docs)
    lang = {d: (l if t and any(c.isalpha() for c in t) else "und") for d, t, l, _ in docs}
    got = [(r.lang_pred, lang[r.doc_id]) for r in found if r.held_out and lang[r.doc_id]]
    assert len(got) > 80 and np.mean([a == b for a, b in got]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)
    assert {(r.lang_pred, r.score, r.rejected) for r in found if r.doc_id in (900, 901, 902)} == {("und", 0, True)}


def test_strange_language_is_rejected(stored, docs):
    model = li.train(stored(docs, SCHEMA))
    texts = [(1, "жизнь моя, иль ты приснилась мне " * 9), (2, made_up("fr", random.Random(8), 80))]
    found = li.identify(stored(texts), model, {"doc_id": F.col("doc_id")})
    assert {r.doc_id: r.rejected for r in found.collect()} == {1: True, 2: False}


def test_nothing_learned(stored):
    docs = stored([(1, "some words", None, 1)], SCHEMA)
    found = li.identify(docs, li.train(docs), {"doc_id": F.col("doc_id")}).collect()
    assert [tuple(r) for r in found] == [(1, "und", 0.0, True)]
    assert li.identify(docs.limit(0), li.train(docs), {}).collect() == []
