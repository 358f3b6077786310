"""Catalog of the jobs, for the command line and for tests.

``JOBS`` maps each job name to its function of ``(spark, data_dir)``.
``REFERENCE_SQL`` maps job names to DuckDB SQL over the raw feed tables that
states the same result independently; jobs with approximate or
storage-shaped results (sketches, streams) have none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import (
    billing,
    clicks,
    customers,
    disputes,
    incremental,
    ingest,
    ledger,
    matches,
    monitoring,
    orders,
    profiles,
    spending,
    stores,
    traffic,
    vitals,
    wallet,
)
from eventlens.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # orders
    "customer_order_summary": orders.customer_order_summary,
    "sql_customer_order_summary": orders.sql_customer_order_summary,
    "customer_activity_status": orders.customer_activity_status,
    "inactivity_ranking": orders.inactivity_ranking,
    "orders_validated_load": orders.orders_validated_load,
    "order_quality_report": orders.order_quality_report,
    "order_null_handling": orders.order_null_handling,
    "order_priority_labels": orders.order_priority_labels,
    "order_label_custom_rule": orders.order_label_custom_rule,
    "customer_360": orders.customer_360,
    "city_order_totals": orders.city_order_totals,
    "daily_order_incremental_load": incremental.daily_order_incremental_load,
    "late_order_summary_refresh": incremental.late_order_summary_refresh,
    "sql_customer_activity_status": orders.sql_customer_activity_status,
    # billing
    "billing_date_spine": billing.billing_date_spine,
    "billing_active_runs": billing.billing_active_runs,
    "billing_gap_report": billing.billing_gap_report,
    "meter_monthly_consumption": billing.meter_monthly_consumption,
    "meter_reread_audit": billing.meter_reread_audit,
    "sql_billing_gap_report": billing.sql_billing_gap_report,
    # stores
    "city_sales_totals": stores.city_sales_totals,
    "store_average_receipt": stores.store_average_receipt,
    "store_average_daily_sales": stores.store_average_daily_sales,
    "top_store_per_city": stores.top_store_per_city,
    "store_sales_rollup": stores.store_sales_rollup,
    "receipt_shop_enrich": stores.receipt_shop_enrich,
    "sql_top_store_per_city": stores.sql_top_store_per_city,
    "store_refund_rate": stores.store_refund_rate,
    # vitals
    "patient_vitals_summary": vitals.patient_vitals_summary,
    "peak_pulse_with_date": vitals.peak_pulse_with_date,
    "patient_missing_days": vitals.patient_missing_days,
    "ward_daily_fever": vitals.ward_daily_fever,
    "ward_fever_streaks": vitals.ward_fever_streaks,
    "vitals_validated_load": vitals.vitals_validated_load,
    "sql_patient_vitals_summary": vitals.sql_patient_vitals_summary,
    # ledger
    "account_running_balance": ledger.account_running_balance,
    "sql_account_running_balance": ledger.sql_account_running_balance,
    "monthly_account_statement": ledger.monthly_account_statement,
    "account_overdraft_days": ledger.account_overdraft_days,
    # matches
    "match_outcomes": matches.match_outcomes,
    "sql_match_outcomes": matches.sql_match_outcomes,
    "match_top_scorers": matches.match_top_scorers,
    "league_table": matches.league_table,
    # wallet
    "wallet_user_summary": wallet.wallet_user_summary,
    "sql_wallet_user_summary": wallet.sql_wallet_user_summary,
    "transaction_gap_report": wallet.transaction_gap_report,
    "user_active_streaks": wallet.user_active_streaks,
    "user_reactivations": wallet.user_reactivations,
    "txn_arrival_lateness": wallet.txn_arrival_lateness,
    "rapid_spend_flags": wallet.rapid_spend_flags,
    "fraud_alert_digest": wallet.fraud_alert_digest,
    "rapid_spend_rule_precision": wallet.rapid_spend_rule_precision,
    "wallet_running_balance": wallet.wallet_running_balance,
    "wallet_txns_validated_load": wallet.wallet_txns_validated_load,
    "txn_duplicate_keys": wallet.txn_duplicate_keys,
    "txn_user_skew_join": wallet.txn_user_skew_join,
    "user_span_and_totals": wallet.user_span_and_totals,
    "txn_amount_quantiles": wallet.txn_amount_quantiles,
    "txn_partitioned_write": wallet.txn_partitioned_write,
    "txn_bucketed_table": wallet.txn_bucketed_table,
    "sql_transaction_gap_report": wallet.sql_transaction_gap_report,
    # clickstream
    "click_sessions": clicks.click_sessions,
    "click_sessions_capped": clicks.click_sessions_capped,
    "capped_session_summary": clicks.capped_session_summary,
    "session_summary": clicks.session_summary,
    "daily_active_users": clicks.daily_active_users,
    "approx_daily_distinct_users": clicks.approx_daily_distinct_users,
    "session_spend_conversion": clicks.session_spend_conversion,
    # profiles
    "latest_profile": profiles.latest_profile,
    "sql_latest_profile": profiles.sql_latest_profile,
    "profile_cdc_merge": profiles.profile_cdc_merge,
    "profile_scd2_history": profiles.profile_scd2_history,
    # landing
    "profile_csv_ingest": ingest.profile_csv_ingest,
    "wallet_users_json_ingest": ingest.wallet_users_json_ingest,
    # monitoring
    "hot_key_report": monitoring.hot_key_report,
    # streams (replayed from the feed tables to completion)
    "wallet_user_totals_stream": streams.wallet_user_totals_stream,
    "rapid_spend_stream": streams.rapid_spend_stream,
    "click_sessions_stream": streams.click_sessions_stream,
    "profile_cdc_stream": streams.profile_cdc_stream,
    "txn_type_hourly_stream": streams.txn_type_hourly_stream,
    "order_profile_at_purchase": customers.order_profile_at_purchase,
    "customer_duplicate_groups": customers.customer_duplicate_groups,
    "meter_daily_usage_filled": billing.meter_daily_usage_filled,
    "wallet_fifo_allocation": spending.wallet_fifo_allocation,
    "session_checkout_funnel": traffic.session_checkout_funnel,
    "peak_concurrent_sessions": traffic.peak_concurrent_sessions,
    "rolling_hour_spend": spending.rolling_hour_spend,
    "feed_column_profile": monitoring.feed_column_profile,
    "feed_orphan_keys": monitoring.feed_orphan_keys,
    "customer_order_cohorts": customers.customer_order_cohorts,
    "customer_rfm_scores": customers.customer_rfm_scores,
    "order_month_restatement": customers.order_month_restatement,
    "txn_dispute_risk": disputes.txn_dispute_risk,
    "sql_rapid_spend_flags": wallet.sql_rapid_spend_flags,
    "sql_click_sessions": clicks.sql_click_sessions,
}

REFERENCE_SQL: dict[str, str] = {
    "customer_order_summary": orders.CUSTOMER_ORDER_SUMMARY_SQL,
    "sql_customer_order_summary": orders.CUSTOMER_ORDER_SUMMARY_SQL,
    "customer_activity_status": orders.CUSTOMER_ACTIVITY_STATUS_SQL,
    "inactivity_ranking": orders.INACTIVITY_RANKING_SQL,
    "orders_validated_load": orders.ORDERS_VALIDATED_LOAD_SQL,
    "order_quality_report": orders.ORDER_QUALITY_REPORT_SQL,
    "order_null_handling": orders.ORDER_NULL_HANDLING_SQL,
    "order_priority_labels": orders.ORDER_PRIORITY_LABELS_SQL,
    "order_label_custom_rule": orders.ORDER_PRIORITY_LABELS_SQL,
    "customer_360": orders.CUSTOMER_360_SQL,
    "city_order_totals": orders.CITY_ORDER_TOTALS_SQL,
    "daily_order_incremental_load": incremental.DAILY_ORDER_INCREMENTAL_LOAD_SQL,
    "late_order_summary_refresh": incremental.LATE_ORDER_SUMMARY_REFRESH_SQL,
    "billing_date_spine": billing.BILLING_DATE_SPINE_SQL,
    "billing_active_runs": billing.BILLING_ACTIVE_RUNS_SQL,
    "billing_gap_report": billing.BILLING_GAP_REPORT_SQL,
    "meter_monthly_consumption": billing.METER_MONTHLY_CONSUMPTION_SQL,
    "meter_reread_audit": billing.METER_REREAD_AUDIT_SQL,
    "sql_billing_gap_report": billing.BILLING_GAP_REPORT_SQL,
    "sql_top_store_per_city": stores.TOP_STORE_PER_CITY_SQL,
    "sql_patient_vitals_summary": vitals.PATIENT_VITALS_SUMMARY_SQL,
    "sql_wallet_user_summary": wallet.WALLET_USER_SUMMARY_SQL,
    "sql_latest_profile": profiles.LATEST_PROFILE_SQL,
    "city_sales_totals": stores.CITY_SALES_TOTALS_SQL,
    "store_average_receipt": stores.STORE_AVERAGE_RECEIPT_SQL,
    "store_average_daily_sales": stores.STORE_AVERAGE_DAILY_SALES_SQL,
    "top_store_per_city": stores.TOP_STORE_PER_CITY_SQL,
    "store_sales_rollup": stores.STORE_SALES_ROLLUP_SQL,
    "receipt_shop_enrich": stores.RECEIPT_SHOP_ENRICH_SQL,
    "patient_vitals_summary": vitals.PATIENT_VITALS_SUMMARY_SQL,
    "peak_pulse_with_date": vitals.PEAK_PULSE_WITH_DATE_SQL,
    "patient_missing_days": vitals.PATIENT_MISSING_DAYS_SQL,
    "ward_daily_fever": vitals.WARD_DAILY_FEVER_SQL,
    "ward_fever_streaks": vitals.WARD_FEVER_STREAKS_SQL,
    "vitals_validated_load": vitals.VITALS_VALIDATED_LOAD_SQL,
    "account_running_balance": ledger.ACCOUNT_RUNNING_BALANCE_SQL,
    "sql_account_running_balance": ledger.ACCOUNT_RUNNING_BALANCE_SQL,
    "monthly_account_statement": ledger.MONTHLY_ACCOUNT_STATEMENT_SQL,
    "match_outcomes": matches.MATCH_OUTCOMES_SQL,
    "sql_match_outcomes": matches.MATCH_OUTCOMES_SQL,
    "match_top_scorers": matches.MATCH_TOP_SCORERS_SQL,
    "league_table": matches.LEAGUE_TABLE_SQL,
    "wallet_user_summary": wallet.WALLET_USER_SUMMARY_SQL,
    "transaction_gap_report": wallet.TRANSACTION_GAP_REPORT_SQL,
    "user_active_streaks": wallet.USER_ACTIVE_STREAKS_SQL,
    "user_reactivations": wallet.USER_REACTIVATIONS_SQL,
    "txn_arrival_lateness": wallet.TXN_ARRIVAL_LATENESS_SQL,
    "rapid_spend_flags": wallet.RAPID_SPEND_FLAGS_SQL,
    "fraud_alert_digest": wallet.FRAUD_ALERT_DIGEST_SQL,
    "rapid_spend_rule_precision": wallet.RAPID_SPEND_RULE_PRECISION_SQL,
    "wallet_running_balance": wallet.WALLET_RUNNING_BALANCE_SQL,
    "wallet_txns_validated_load": wallet.WALLET_TXNS_VALIDATED_LOAD_SQL,
    "txn_duplicate_keys": wallet.TXN_DUPLICATE_KEYS_SQL,
    "txn_user_skew_join": wallet.TXN_USER_SKEW_JOIN_SQL,
    "user_span_and_totals": wallet.USER_SPAN_AND_TOTALS_SQL,
    "txn_partitioned_write": wallet.TXN_PARTITIONED_WRITE_SQL,
    "txn_bucketed_table": wallet.TXN_BUCKETED_TABLE_SQL,
    "click_sessions": clicks.CLICK_SESSIONS_SQL,
    "click_sessions_capped": clicks.CLICK_SESSIONS_CAPPED_SQL,
    "capped_session_summary": clicks.CAPPED_SESSION_SUMMARY_SQL,
    "session_summary": clicks.SESSION_SUMMARY_SQL,
    "daily_active_users": clicks.DAILY_ACTIVE_USERS_SQL,
    "session_spend_conversion": clicks.SESSION_SPEND_CONVERSION_SQL,
    "latest_profile": profiles.LATEST_PROFILE_SQL,
    "profile_cdc_merge": profiles.PROFILE_CDC_MERGE_SQL,
    "profile_scd2_history": profiles.PROFILE_SCD2_HISTORY_SQL,
    "profile_csv_ingest": ingest.PROFILE_CSV_INGEST_SQL,
    "wallet_users_json_ingest": ingest.WALLET_USERS_JSON_INGEST_SQL,
    "hot_key_report": monitoring.HOT_KEY_REPORT_SQL,
    "wallet_user_totals_stream": streams.WALLET_USER_TOTALS_STREAM_SQL,
    "rapid_spend_stream": streams.RAPID_SPEND_STREAM_SQL,
    "click_sessions_stream": streams.CLICK_SESSIONS_STREAM_SQL,
    "profile_cdc_stream": streams.PROFILE_CDC_STREAM_SQL,
    "txn_type_hourly_stream": streams.TXN_TYPE_HOURLY_STREAM_SQL,
    "sql_customer_activity_status": orders.CUSTOMER_ACTIVITY_STATUS_SQL,
    "store_refund_rate": stores.STORE_REFUND_RATE_SQL,
    "account_overdraft_days": ledger.ACCOUNT_OVERDRAFT_DAYS_SQL,
    "sql_transaction_gap_report": wallet.TRANSACTION_GAP_REPORT_SQL,
    "order_profile_at_purchase": customers.ORDER_PROFILE_AT_PURCHASE_SQL,
    "customer_duplicate_groups": customers.CUSTOMER_DUPLICATE_GROUPS_SQL,
    "meter_daily_usage_filled": billing.METER_DAILY_USAGE_FILLED_SQL,
    "wallet_fifo_allocation": spending.WALLET_FIFO_ALLOCATION_SQL,
    "session_checkout_funnel": traffic.SESSION_CHECKOUT_FUNNEL_SQL,
    "peak_concurrent_sessions": traffic.PEAK_CONCURRENT_SESSIONS_SQL,
    "rolling_hour_spend": spending.ROLLING_HOUR_SPEND_SQL,
    "feed_orphan_keys": monitoring.FEED_ORPHAN_KEYS_SQL,
    "customer_order_cohorts": customers.CUSTOMER_ORDER_COHORTS_SQL,
    "customer_rfm_scores": customers.CUSTOMER_RFM_SCORES_SQL,
    "order_month_restatement": customers.ORDER_MONTH_RESTATEMENT_SQL,
    "sql_rapid_spend_flags": wallet.RAPID_SPEND_FLAGS_SQL,
    "sql_click_sessions": clicks.CLICK_SESSIONS_SQL,
}
