"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

from eventlens.llm import collocations as module
from eventlens.llm.collocations import collocations, document_collocations

from .conftest import by_id

SCHEMA = "doc_id bigint, text string, lang string, word string, n bigint, number int"


def plain(docs, min_count, max_words, top):
    f, n = Counter(), Counter()
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i:i + k]) for k in range(1, max_words + 1)
                     for i in range(len(words) - k + 1))
    many = {p: a for p, a in f.items() if a >= min_count}
    inside = set()
    for (lang, *words), a in many.items():
        for i in range(len(words)):
            for j in range(i + 1, len(words) + 1):
                if j - i < len(words) and a >= f[(lang, *words[i:j])]:
                    inside.add((lang, *words[i:j]))
    rows = []
    for key, a in many.items():
        lang, *words = key
        if len(words) > 1 and key not in inside:
            score, _, left, right = min(
                (1000 * a * n[lang] // (f[(lang, *words[:k])] * f[(lang, *words[k:])]), k,
                 f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words)))
            rows.append((lang, -score, -a, " ".join(words).encode(), left, right, n[lang]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, total in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, total, -score))
    return out


def made_up_docs():
    rng = random.Random(4)
    words = "the of New york CITY is état 東京 a \x0bb c".split(" ")
    texts = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"])
                      for _ in range(rng.randint(0, 80))), rng.choice(["en", "de", None]))
             for _ in range(80)]
    texts += [("in New York City today", "en")] * 9 + [(None, "en"), ("", None), (" .. ", "fr")]
    return texts + [("so to say " * 4000, "en"), ("x" * 70_000 + " y", "en")]


def test_matches_plain_counts(stored):
    docs = made_up_docs()
    rows = [(i, t, lang, "w", 1, 2) for i, (t, lang) in enumerate(docs)]
    table = stored(rows, SCHEMA)
    for min_count, max_words, top in [(4, 5, 2000), (2, 3, 7), (9, 2, 2000)]:
        got = collocations(table, min_count=min_count, max_words=max_words, top=top).collect()
        want = plain(docs, min_count, max_words, top)
        assert want and by_id(got) == by_id(want)


def test_nothing_frequent(spark, stored, tmp_path):
    assert collocations(stored([], SCHEMA)).collect() == []
    stored([(1, "only once", "en", None, None, None)], SCHEMA, "documents", str(tmp_path))
    found = document_collocations(spark, str(tmp_path))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert found.collect() == []


def test_groups_are_counted_in_shares(stored, monkeypatch):
    sizes, store = {}, module.stored

    def counted(df, path):
        written = store(df, path)
        if "/frequent-" in path:
            sizes.setdefault(path.split("/frequent-")[1][0], []).append(written.count())
        return written

    monkeypatch.setattr(module, "stored", counted)
    rows = [(i, t, lang, "w", 1, 2) for i, (t, lang) in enumerate(made_up_docs())]
    assert collocations(stored(rows, SCHEMA), min_count=2, max_words=3).count()
    assert sorted(sizes) == ["1", "2", "3"]
    assert all(max(own) < 0.7 * sum(own) for own in sizes.values())
