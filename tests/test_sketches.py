"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import pytest

from eventlens.plans.clicks import approx_daily_distinct_users
from eventlens.plans.monitoring import hot_key_report
from eventlens.plans.wallet import txn_amount_quantiles
from tests.conftest import DATA_ROOT
from tests.helpers import duckdb_rows

DIRS = [f"{DATA_ROOT}/odd", f"{DATA_ROOT}/sf0.01"]


@pytest.mark.parametrize("data_dir", DIRS)
def test_distinct_users_within_error(spark, data_dir):
    est = {r[0]: r[1] for r in approx_daily_distinct_users(spark, data_dir).collect()}
    exact = dict(duckdb_rows(data_dir, """
        SELECT (click_time AT TIME ZONE 'UTC')::DATE, COUNT(DISTINCT user_id)
        FROM clickstream GROUP BY 1"""))
    assert set(est) == set(exact)
    errs = [abs(est[d] - n) / n for d, n in exact.items()]
    assert max(errs) <= 0.05
    assert sum(e <= 0.02 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("data_dir", DIRS)
def test_quantiles_within_rank_error(spark, data_dir):
    got = {r["kind"]: r for r in txn_amount_quantiles(spark, data_dir).collect()}
    amounts = duckdb_rows(data_dir, """
        SELECT upper(trim(txn_type)), amount FROM (
          SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts) AS rn
          FROM wallet_txns) WHERE rn = 1 AND amount IS NOT NULL AND txn_type IS NOT NULL""")
    by_kind: dict[str, list[int]] = {}
    for k, a in amounts:
        by_kind.setdefault(k, []).append(a)
    assert set(got) == set(by_kind)
    for k, vals in by_kind.items():
        vals.sort()
        n = len(vals)
        assert got[k]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[k][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r / n - q) for r in ranks) <= 0.01


@pytest.mark.parametrize("data_dir", DIRS)
def test_hot_keys_reported_by_share(spark, data_dir):
    got = {(r[0], r[1], r[2]): r[3] for r in hot_key_report(spark, data_dir).collect()}
    for table, col in [("wallet_txns", "user_id"), ("clickstream", "user_id"),
                       ("customer_orders", "customer_id")]:
        shares = dict(duckdb_rows(data_dir, f"""
            SELECT {col}, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM {table})
            FROM {table} WHERE {col} IS NOT NULL GROUP BY 1"""))
        for key, share in shares.items():
            if share >= 0.01:
                assert abs(got[(table, col, key)] - share) <= 0.002
            if share < 0.005:
                assert (table, col, key) not in got
