"""Dispute risk: useful order, fair level, and no part for a transaction's own outcome."""

from __future__ import annotations

import datetime as dt
import os
import random

from eventlens.plans.disputes import txn_dispute_risk
from eventlens.sources.schemas import WALLET_TXNS


def test_settled_transactions_are_ranked_and_level(spark, sample_dir):
    risks = txn_dispute_risk(spark, os.path.join(os.path.dirname(sample_dir), "sf0.01")).filter("disputed IN (0, 1)").toPandas()
    rank, bad = risks.dispute_risk.rank(), risks.disputed == 1
    pairs = bad.sum() * (~bad).sum()
    assert (rank[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / pairs >= 0.65
    assert abs(risks.dispute_risk.mean() / bad.mean() - 1) <= 0.1


def made_up(spark, folder, outcomes):
    """Transactions that are made up for the test, with NULLs in every other column."""
    rng, at = random.Random(3), dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(i, rng.choice(["a", None]), at + dt.timedelta(minutes=i), rng.choice([None, -5, 0, 70, 10**7]),
             rng.choice(["SPEND", " add", None]), rng.choice(["CARD", "?", None]), None, at, outcome)
            for i, outcome in enumerate(outcomes)]
    spark.createDataFrame(rows, WALLET_TXNS).write.parquet(f"{folder}/wallet_txns.parquet")
    return {r.txn_id: r.dispute_risk for r in txn_dispute_risk(spark, str(folder)).collect()}


def test_own_outcome_has_no_part(spark, tmp_path):
    rng = random.Random(4)
    outcomes = [rng.choice([0, 0, 1, None]) for _ in range(400)]
    first = made_up(spark, tmp_path / "a", outcomes)
    assert len(first) == 400 and all(0 <= r <= 1 for r in first.values())
    outcomes[7] = 1 - (outcomes[7] or 0)
    assert abs(made_up(spark, tmp_path / "b", outcomes)[7] - first[7]) < 1e-9


def test_without_outcomes_nothing_is_at_risk(spark, tmp_path):
    assert set(made_up(spark, tmp_path / "a", [None] * 9).values()) == {0.0}
    assert made_up(spark, tmp_path / "b", []) == {}
