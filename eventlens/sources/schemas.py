"""Declared schemas of the raw feeds.

Feeds are read with these schemas instead of inference, so a drifting file
fails loudly or yields NULLs rather than silently changing column types.
Times are UTC instants; dates arrive as text and are parsed by the jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS, DT = (T.StringType(), T.LongType(), T.IntegerType(),
                      T.DoubleType(), T.TimestampType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WALLET_TXNS = _schema(
    ("txn_id", L), ("user_id", S), ("txn_ts", TS), ("amount", L), ("txn_type", S),
    ("channel", S), ("note", S), ("ingest_ts", TS), ("disputed", I))

WALLET_USERS = _schema(
    ("user_id", S), ("full_name", S), ("city", S), ("kyc_tier", S), ("signup_date", DT))

CLICKSTREAM = _schema(
    ("click_id", L), ("user_id", S), ("click_time", TS), ("page_url", S),
    ("referrer", S), ("device", S), ("received_ts", TS))

CUSTOMER_ORDERS = _schema(
    ("order_id", L), ("customer_id", S), ("order_date", S), ("amount", L),
    ("status", S), ("priority", S), ("loaded_at", TS))

PROFILE_CHANGES = _schema(
    ("change_seq", L), ("customer_id", S), ("full_name", S), ("city", S),
    ("email", S), ("last_updated_ts", TS), ("op", S), ("source_system", S))

METER_BILLS = _schema(
    ("bill_id", L), ("account_no", S), ("billing_date", S), ("units_kwh", D),
    ("bill_amount", L), ("meter_status", S))

SHOPS = _schema(
    ("store_id", I), ("store_name", S), ("city", S), ("store_format", S),
    ("floor_sqm", I), ("opened_on", DT))

STORE_RECEIPTS = _schema(
    ("receipt_id", L), ("store_id", I), ("store_name", S), ("city", S),
    ("sale_date", S), ("sale_amount", L), ("till_no", I))

VITAL_READINGS = _schema(
    ("reading_id", L), ("patient_id", S), ("reading_date", S), ("temperature", D),
    ("pulse", L), ("bp", L), ("oxygen", L), ("ward", S))

MATCH_RESULTS = _schema(
    ("game_id", S), ("team_name", S), ("goals_scored", L), ("match_date", S),
    ("league", S))

LEDGER_ENTRIES = _schema(
    ("entry_id", L), ("account_id", S), ("transaction_date", S), ("amount", L),
    ("narration", S))

FEEDS: dict[str, T.StructType] = {
    "wallet_txns": WALLET_TXNS,
    "wallet_users": WALLET_USERS,
    "clickstream": CLICKSTREAM,
    "customer_orders": CUSTOMER_ORDERS,
    "profile_changes": PROFILE_CHANGES,
    "meter_bills": METER_BILLS,
    "shops": SHOPS,
    "store_receipts": STORE_RECEIPTS,
    "vital_readings": VITAL_READINGS,
    "match_results": MATCH_RESULTS,
    "ledger_entries": LEDGER_ENTRIES,
}
