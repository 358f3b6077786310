"""Small published samples of the feeds, each with the whole table that its job returns."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlens.jobs import JOBS
from eventlens.sources.schemas import FEEDS


def _at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _txns(rows):
    return [{"txn_id": i, "user_id": user, "txn_ts": _at(ts), "ingest_ts": _at(ts), "amount": amount,
             "txn_type": kind} for i, (user, ts, amount, kind) in enumerate(rows)]


def _table(id_column, columns, rows):
    return [{id_column: i, **dict(zip(columns, row, strict=True))} for i, row in enumerate(rows)]


SHOPS = _table("store_id", ["store_name", "city"], [
    ("StoreA", "Mumbai"), ("StoreB", "Mumbai"), ("StoreC", "Delhi"), ("StoreD", "Delhi"), ("StoreE", "Chennai")])
RECEIPTS = _table("receipt_id", ["store_id", "sale_date", "sale_amount"], [
    (0, "2025-11-01", 1000), (0, "2025-11-02", 1500), (1, "2025-11-01", 2000), (2, "2025-11-01", 1200),
    (2, "2025-11-02", 1300), (3, "2025-11-01", 1100), (4, "2025-11-01", 900)])

# Job, options, feeds, columns looked at, expected rows with dates as text.
EXAMPLES = [
    ("customer_order_summary", {}, {"customer_orders": _table("order_id", ["customer_id", "order_date", "amount"], [
        ("C001", "2024-01-01", 500), ("C001", "2024-01-10", 1000), ("C001", "2024-01-04", 700),
        ("C002", "2024-01-02", 300), ("C002", "2024-01-15", 1200), ("C002", "2024-01-20", 500),
        ("C003", "2024-01-05", 900)])},
     "customer_id total_spent first_order last_order avg_days_gap",
     [("C001", 2200, "2024-01-01", "2024-01-10", 4.5), ("C002", 2000, "2024-01-02", "2024-01-20", 9.0),
      ("C003", 900, "2024-01-05", "2024-01-05", None)]),
    ("billing_gap_report", {}, {"meter_bills": _table("bill_id", ["account_no", "billing_date"], [
        ("C001", "2024-01-01"), ("C001", "2024-01-02"), ("C001", "2024-01-04"), ("C001", "2024-01-06"),
        ("C002", "2024-01-03"), ("C002", "2024-01-05")])},
     "account_no missing_from missing_to",
     [("C001", "2024-01-03", "2024-01-03"), ("C001", "2024-01-05", "2024-01-05"), ("C002", "2024-01-04", "2024-01-04")]),
    ("city_sales_totals", {}, {"shops": SHOPS, "store_receipts": RECEIPTS}, "city total_sales",
     [("Mumbai", 4500), ("Delhi", 3600), ("Chennai", 900)]),
    ("store_average_daily_sales", {}, {"shops": SHOPS, "store_receipts": RECEIPTS}, "store_name avg_daily_sales",
     [("StoreA", 1250), ("StoreB", 2000), ("StoreC", 1250), ("StoreD", 1100), ("StoreE", 900)]),
    ("top_store_per_city", {}, {"shops": SHOPS, "store_receipts": RECEIPTS}, "city store_name total_sales",
     [("Delhi", "StoreC", 2500), ("Mumbai", "StoreA", 2500), ("Chennai", "StoreE", 900)]),
    ("transaction_gap_report", {}, {"wallet_txns": _txns([
        (user, day, 1, "SPEND") for user, days in {
            "U001": ["2024-02-01", "2024-02-02", "2024-02-05", "2024-02-08"],
            "U002": ["2024-03-10", "2024-03-12", "2024-03-14", "2024-03-18"],
            "U003": ["2024-01-01", "2024-01-01", "2024-01-04"]}.items() for day in days])},
     "user_id missing_from missing_to",
     [("U001", "2024-02-03", "2024-02-04"), ("U001", "2024-02-06", "2024-02-07"), ("U002", "2024-03-11", "2024-03-11"),
      ("U002", "2024-03-13", "2024-03-13"), ("U002", "2024-03-15", "2024-03-17"), ("U003", "2024-01-02", "2024-01-03")]),
    ("inactivity_ranking", {"as_of": "2025-12-15"}, {"customer_orders": _table("order_id", ["customer_id", "order_date"], [
        ("C001", "2025-06-01"), ("C001", "2025-10-10"), ("C002", "2025-11-15"), ("C002", "2025-12-01"),
        ("C003", "2025-07-01"), ("C004", "2025-02-27"), ("C005", "2025-10-20")])},
     "customer_id latest_activity_date status",
     [("C001", "2025-10-10", "Dormant"), ("C002", "2025-12-01", "Active"), ("C003", "2025-07-01", "Inactive"),
      ("C004", "2025-02-27", "Inactive"), ("C005", "2025-10-20", "Dormant")]),
    ("wallet_user_summary", {}, {"wallet_txns": _txns([
        ("U001", "2025-01-01", 2000, "ADD"), ("U001", "2025-01-05", 500, "SPEND"), ("U001", "2025-01-03", 200, "CASHBACK"),
        ("U002", "2025-01-02", 3000, "ADD"), ("U002", "2025-01-15", 1000, "SPEND"), ("U002", "2025-01-10", 300, "CASHBACK"),
        ("U003", "2025-01-08", 900, "ADD")])},
     "user_id total_credit total_debit first_txn_date last_txn_date avg_days_gap",
     [("U001", 2200, 500, "2025-01-01", "2025-01-05", 2.0), ("U002", 3300, 1000, "2025-01-02", "2025-01-15", 6.5),
      ("U003", 900, 0, "2025-01-08", "2025-01-08", None)]),
    ("rapid_spend_flags", {}, {"wallet_txns": _txns([
        ("C001", "2024-03-01 10:00:00", 1_900_000, "SPEND"), ("C001", "2024-03-01 10:01:30", 1_500_000, "SPEND"),
        ("C001", "2024-03-01 10:04:10", 2_000_000, "SPEND"), ("C002", "2024-03-02 09:00:00", 1_200_000, "SPEND"),
        ("C002", "2024-03-02 09:10:00", 1_300_000, "SPEND"), ("C003", "2024-03-03 11:00:00", 500_000, "SPEND")])},
     "user_id amount prev_amount time_diff_min fraud_flag",
     [("C001", 1_900_000, None, None, "NO"), ("C001", 1_500_000, 1_900_000, 1.5, "YES"),
      ("C001", 2_000_000, 1_500_000, 2.67, "NO"), ("C002", 1_200_000, None, None, "NO"),
      ("C002", 1_300_000, 1_200_000, 10.0, "NO"), ("C003", 500_000, None, None, "NO")]),
    ("patient_vitals_summary", {}, {"vital_readings": _table(
        "reading_id", ["patient_id", "reading_date", "temperature", "pulse", "bp", "oxygen"], [
            ("P001", "2025-01-01", 98.5, 80, 120, 98), ("P001", "2025-01-03", 99.1, 82, 118, 97),
            ("P001", "2025-01-02", 101.0, 90, 130, 94), ("P002", "2025-01-01", 101.8, 78, 122, 99),
            ("P002", "2025-01-10", 102.0, 95, 140, 92), ("P003", "2025-01-05", 100.5, 88, 135, 93),
            ("P003", "2025-01-17", 99.5, 89, 130, 92)])},
     "patient_id first_reading_date latest_reading_date spike_count avg_days_gap max_pulse risk_level",
     [("P001", "2025-01-01", "2025-01-03", 1, 1.0, 90, "Normal"), ("P002", "2025-01-01", "2025-01-10", 2, 9.0, 95, "High Risk"),
      ("P003", "2025-01-05", "2025-01-17", 1, 12.0, 89, "Medium Risk")]),
    ("latest_profile", {}, {"profile_changes": [
        {"change_seq": i, "customer_id": c, "full_name": n, "city": city, "last_updated_ts": _at(ts), "op": "UPSERT"}
        for i, (c, n, city, ts) in enumerate([
            ("C001", "Rahul", "Mumbai", "2024-01-01 10:00:00"), ("C001", "Rahul K", "Mumbai", "2024-01-02 09:00:00"),
            ("C002", "Sneha", "Pune", "2024-01-05 12:00:00"), ("C002", "Sneha", "Pune", "2024-01-05 12:00:00"),
            ("C003", "Amit", "Delhi", "2024-01-03 08:30:00"), ("C003", "Amit", "New Delhi", "2024-01-04 11:15:00")])]},
     "customer_id full_name city", [("C001", "Rahul K", "Mumbai"), ("C002", "Sneha", "Pune"), ("C003", "Amit", "New Delhi")]),
    ("match_outcomes", {}, {"match_results": [
        {"game_id": g, "team_name": t, "goals_scored": n} for g, t, n in [
            ("G101", "Team A", 2), ("G101", "Team B", 1), ("G102", "Team C", 0), ("G102", "Team D", 3),
            ("G103", "Team A", 1), ("G103", "Team C", 1), ("G104", "Team B", 4), ("G104", "Team D", 0)]]},
     "game_id total_goals winning_team",
     [("G101", 3, "Team A"), ("G102", 3, "Team D"), ("G103", 2, "DRAW"), ("G104", 4, "Team B")]),
    ("account_running_balance", {}, {"ledger_entries": _table("entry_id", ["account_id", "transaction_date", "amount"], [
        ("A001", "2024-01-01", 500), ("A001", "2024-01-01", -200), ("A001", "2024-01-03", -100), ("A001", "2024-01-04", 300),
        ("A002", "2024-01-02", 1000), ("A002", "2024-01-02", -500), ("A002", "2024-01-05", -200),
        ("A003", "2024-01-01", 400), ("A003", "2024-01-02", 600)])},
     "account_id transaction_date daily_balance transaction_type running_balance",
     [("A001", "2024-01-01", 300, "CREDIT", 300), ("A001", "2024-01-03", -100, "DEBIT", 200),
      ("A001", "2024-01-04", 300, "CREDIT", 500), ("A002", "2024-01-02", 500, "CREDIT", 500),
      ("A002", "2024-01-05", -200, "DEBIT", 300), ("A003", "2024-01-01", 400, "CREDIT", 400),
      ("A003", "2024-01-02", 600, "CREDIT", 1000)]),
    ("account_overdraft_days", {}, {"ledger_entries": _table("entry_id", ["account_id", "transaction_date", "amount"], [
        ("A", "2024-01-01", -5), ("A", "2024-01-04", 5), ("A", "2024-01-06", -2), ("B", "2024-01-01", 1)])},
     "account_id overdrawn_from overdrawn_to overdrawn_days lowest_balance",
     [("A", "2024-01-01", "2024-01-03", 3, -5), ("A", "2024-01-06", "2024-01-06", 1, -2)]),
]


@pytest.mark.parametrize(("job", "options", "tables", "columns", "want"), EXAMPLES, ids=[e[0] for e in EXAMPLES])
def test_worked_example(spark, scratch, job, options, tables, columns, want):
    for name, rows in tables.items():
        schema = FEEDS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(
            f"{scratch}/{name}.parquet")
    found = JOBS[job](spark, scratch, **options).select(*columns.split()).collect()
    shown = [tuple(str(v) if isinstance(v, dt.date) else v for v in row) for row in found]
    assert sorted(shown, key=repr) == sorted(want, key=repr)
