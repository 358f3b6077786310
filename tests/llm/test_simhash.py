"""SimHash: fingerprints, near pairs and components against plain versions."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from eventlens.llm import simhash as sh
from eventlens.llm.components import components

from .conftest import by_id


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_near_pairs_are_complete(spark):
    rng = np.random.default_rng(2)
    prints = [int(p) for p in rng.integers(-2**63, 2**63, 30)]
    for base in prints[:30]:
        for flips in (1, 3, 4, 5):
            bits = sum(1 << int(b) for b in rng.choice(64, flips, replace=False))
            prints.append(int(np.uint64(base & (2**64 - 1) ^ bits).astype(np.int64)))
    prints = sorted({*prints, 0, 1, -1})
    unsigned = [p & (2**64 - 1) for p in prints]
    want = [(a, b) for i, a in enumerate(prints) for j, b in enumerate(prints)
            if i < j and (unsigned[i] ^ unsigned[j]).bit_count() <= 4]
    found = sh.near_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"))
    assert by_id(found.collect()) == by_id(want)


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    links += [(200 + i, 200 + (i + 1) % 7) for i in range(7)] + [(300, 301), (301, 300), (300, 301)]
    least = plain_components({n for pair in links for n in pair}, links)
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {n: root for n, root in least.items() if n != root}


def test_documents_match_plain_version(spark, stored, odd_docs, tmp_path):
    near = [(500 + i, odd_docs[0][1] * 9 + " changed" * i) for i in range(3)]
    docs = odd_docs + near
    stored(docs, name="documents", folder=str(tmp_path))
    prints = [plain_fingerprint(t) for _, t in docs]
    linked = [(a, b) for a in {*prints} for b in {*prints} if (a ^ b).bit_count() <= 4]
    least = plain_components({*prints}, linked)
    first = {root: min(d for (d, _), p in zip(docs, prints) if least[p] == root and d is not None)
             for root in {least[p] for (d, _), p in zip(docs, prints) if d is not None}}
    want = [(d, f"{p:016x}", first.get(least[p])) for (d, _), p in zip(docs, prints)]
    assert by_id(sh.near_duplicates(spark, str(tmp_path)).collect()) == by_id(want)
    kept = sh.drop_near_duplicates(spark.read.parquet(f"{tmp_path}/documents.parquet")).collect()
    assert len(kept) == len({least[p] for p in prints})


def test_empty_table(stored):
    assert sh.drop_near_duplicates(stored([])).collect() == []
