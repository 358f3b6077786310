"""Every job with reference SQL returns exactly the rows DuckDB computes from
the raw tables, on the dirty sample (nulls, repeats, hot keys) and on the
smallest regular sample."""

from __future__ import annotations

import pytest

from eventlens.jobs import JOBS, REFERENCE_SQL
from tests.helpers import duckdb_rows, local_rows, multiset

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_dirty_sample(spark, odd_dir, name):
    got = local_rows(JOBS[name](spark, odd_dir))
    want = multiset(duckdb_rows(odd_dir, REFERENCE_SQL[name]))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_small_sample(spark, sample_dir, name):
    got = local_rows(JOBS[name](spark, sample_dir))
    want = multiset(duckdb_rows(sample_dir, REFERENCE_SQL[name]))
    assert got == want


def test_every_job_is_listed():
    assert len(JOBS) == 95
    assert set(REFERENCE_SQL) <= set(JOBS)


@pytest.mark.parametrize("name", ["sql_rapid_spend_flags", "sql_click_sessions"])
def test_sql_windows_span_slices(spark, odd_dir, name):
    spark.conf.set("eventlens.hotkey.rowsPerSlice", "100")
    try:
        got = local_rows(JOBS[name](spark, odd_dir))
    finally:
        spark.conf.unset("eventlens.hotkey.rowsPerSlice")
    assert got == multiset(duckdb_rows(odd_dir, REFERENCE_SQL[name]))
