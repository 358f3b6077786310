"""Small document tables for the corpus operators, all made up for the tests."""

from __future__ import annotations

import random
import tempfile

import pytest

DOCS = "doc_id bigint, text string"


@pytest.fixture(scope="session")
def stored(spark):
    """Writes rows as a Parquet table and returns its plain read."""
    def write(rows, schema=DOCS, name=None, folder=None):
        folder = folder or tempfile.mkdtemp(prefix="eventlens-llm-")
        path = f"{folder}/{name or 'table'}.parquet"
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    return write


@pytest.fixture(scope="session")
def odd_docs():
    """Null and empty texts, a null id, one long text, repeated rows and ids."""
    rng = random.Random(5)
    words = "alpha Beta gamma délta 東京 e f g.h i-j \U0001F600 the of and a to".split()
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, " \t\n\x0b"), (None, "the of and"), (103, "x" * 5000)]
    docs += [(104, " ".join(rng.choices(words, k=20_000))), docs[3], docs[4], (5, "another text"),
             (106, docs[7][1].replace(" ", "\n  ")), (107, docs[7][1])]
    return docs


def by_id(rows):
    """Rows in an order that nulls don't upset."""
    return sorted((tuple(r) for r in rows), key=repr)
