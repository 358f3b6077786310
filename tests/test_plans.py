"""Physical plans have the intended shape: pruned scans, no Python in the
hot path, one aggregate per summary, hot-key windows on (key, slice)."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from eventlens.operators.quality import quality_report
from eventlens.plans import (
    billing,
    clicks,
    feeds,
    ledger,
    matches,
    orders,
    stores,
    vitals,
    wallet,
)


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PURE_JOBS = [orders.customer_activity_status, orders.city_order_totals, billing.billing_date_spine,
             billing.meter_monthly_consumption, stores.top_store_per_city, stores.store_sales_rollup,
             vitals.peak_pulse_with_date, ledger.monthly_account_statement, matches.league_table,
             wallet.wallet_user_summary, wallet.wallet_running_balance, wallet.fraud_alert_digest,
             clicks.session_summary, clicks.session_spend_conversion]


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sample_dir, job):
    text = plan(job(spark, sample_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_custom_rule_runs_in_arrow_batches(spark, sample_dir):
    text = plan(orders.order_label_custom_rule(spark, sample_dir))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_scans_read_only_needed_columns(spark, sample_dir):
    text = plan(orders.customer_activity_status(spark, sample_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas == ["struct<customer_id:string,order_date:string>"]


def test_summaries_have_no_join(spark, sample_dir):
    for df in [orders.order_summary(orders.feeds.orders(spark, sample_dir)),
               wallet.wallet_user_summary(spark, sample_dir),
               matches.match_outcomes(spark, sample_dir)]:
        text = plan(df)
        assert "Join" not in text


def test_match_reports_shuffle_once(spark, sample_dir):
    text = plan(matches.match_outcomes(spark, sample_dir))
    assert text.count("Exchange hashpartitioning") + text.count("hashpartitioning(game_id") >= 1
    assert len(re.findall(r"\(\d+\) Exchange", text)) == 1


def test_hot_key_window_is_partitioned_by_slice(spark, odd_dir):
    spark.conf.set("eventlens.hotkey.rowsPerSlice", "1000")
    try:
        text = plan(wallet.wallet_running_balance(spark, odd_dir))
    finally:
        spark.conf.unset("eventlens.hotkey.rowsPerSlice")
    assert re.search(r"hashpartitioning\(user_id#\d+, _slice#\d+", text)
    assert "BroadcastHashJoin" in text


def test_first_delivery_reads_only_needed_columns(spark, sample_dir):
    for df in [wallet.wallet_user_summary(spark, sample_dir),
               wallet.txn_arrival_lateness(spark, sample_dir),
               clicks.session_spend_conversion(spark, sample_dir)]:
        for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan(df)):
            if "txn_id" in schema:
                assert "note" not in schema and "channel" not in schema


def test_quality_report_joins_no_rows(spark, sample_dir):
    raw = feeds.feed(spark, sample_dir, "customer_orders")
    text = plan(quality_report(raw, orders.order_quality_rules(), ("order_id_unique", "order_id")))
    assert "Join" not in text
