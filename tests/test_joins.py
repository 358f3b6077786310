"""Skew-safe joins give exactly the rows of the plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.operators.joins import broadcast_enrich, salted_join
from eventlens.operators.sketches import heavy_hitters
from eventlens.plans import feeds
from eventlens.plans.wallet import txn_user_skew_join
from tests.helpers import multiset, rows


def test_salted_join_equals_plain_join(spark, odd_dir):
    txns = feeds.feed(spark, odd_dir, "wallet_txns")
    users = feeds.feed(spark, odd_dir, "wallet_users").select("user_id", "kyc_tier")
    hot = [r["key_value"] for r in heavy_hitters(txns, "user_id", 0.01).collect()]
    assert "U000000000" in hot
    for how in ("inner", "left"):
        salted = salted_join(txns, users, "user_id", hot, salts=7, how=how)
        plain = txns.join(users, "user_id", how)
        assert multiset(rows(salted.select(*plain.columns))) == multiset(rows(plain))


def test_skew_join_job_uses_salting_beyond_broadcast_limit(spark, odd_dir):
    big = txn_user_skew_join(spark, odd_dir, broadcast_rows=0)
    small = txn_user_skew_join(spark, odd_dir)
    assert multiset(rows(big)) == multiset(rows(small))
    assert big.filter(F.col("user_id") == "U000000000").count() == (
        feeds.feed(spark, odd_dir, "wallet_txns").filter(F.col("user_id") == "U000000000").count())


def test_broadcast_enrich_falls_back_to_shuffle_join(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    dim = spark.createDataFrame([(1, "x"), (2, "y")], "k int, d string")
    want = multiset(rows(facts.join(dim, "k", "left")))
    assert multiset(rows(broadcast_enrich(facts, dim, ["k"]))) == want
    assert multiset(rows(broadcast_enrich(facts, dim, ["k"], max_rows=1))) == want
