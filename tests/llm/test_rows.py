"""Row numbers that outlast a change of the input's splits."""

from __future__ import annotations

import pytest

from eventlens.llm import substring_dedup as sd
from eventlens.llm.rows import checkpointed, keep_numbered, stored_rows

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


@pytest.fixture()
def resplit(spark):
    """Makes later reads split their files into many small parts."""
    before = spark.conf.get(SPLIT_BYTES)
    yield lambda: spark.conf.set(SPLIT_BYTES, "1000")
    spark.conf.set(SPLIT_BYTES, before)


def test_numbers_are_unique_and_last(stored, resplit):
    docs = stored([(i, f"text {i}") for i in range(600)])
    before = {r.n: r.doc_id for r in stored_rows(docs, "n").collect()}
    resplit()
    assert len(before) == 600
    assert {r.n: r.doc_id for r in stored_rows(docs, "n").collect()} == before
    assert stored_rows(stored([]), "n").collect() == []


def test_chosen_rows_stay_when_splits_change(stored, resplit):
    def even(rows, row):
        chosen = checkpointed(rows.where("doc_id % 2 = 0").select(row))
        resplit()
        return chosen

    kept = keep_numbered(stored([(i, f"text {i}") for i in range(600)]), even)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 600, 2))


def test_repeats_are_cut_from_their_own_documents(stored, resplit, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = stored([(i, f"{passage} own{i}" if i % 3 == 0 else f"own{i}") for i in range(300)])

    def then_resplit(df):
        done = checkpointed(df)
        resplit()
        return done

    monkeypatch.setattr(sd, "checkpointed", then_resplit)
    removed = {r.doc_id for r in sd.remove_repeats(docs).collect() if r.n_removed == 30}
    assert removed == set(range(3, 300, 3))
