"""Every job runs on empty feeds, and exact jobs agree with their reference."""

from __future__ import annotations

import pytest

from eventlens.jobs import JOBS, REFERENCE_SQL
from eventlens.sources.schemas import FEEDS
from tests.helpers import duckdb_rows, multiset, rows


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("empty-feeds"))
    for name, schema in FEEDS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    return d


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_empty_feeds(spark, empty_dir, name):
    out = JOBS[name](spark, empty_dir)
    got = multiset(rows(out))
    if name in REFERENCE_SQL:
        assert got == multiset(duckdb_rows(empty_dir, REFERENCE_SQL[name]))
    elif name == "feed_column_profile":  # has a row for every column, whatever the feed holds
        assert len(got) == sum(len(schema) for schema in FEEDS.values())
        assert {r[2:] for r in got} == {("0", "0", "0", "0", "None", "None")}
    else:
        assert got == []
