"""Every job with a reference SQL statement returns exactly the rows DuckDB computes from that statement.

The statements are written in plain correlated form (subqueries, NOT
EXISTS, row_number) so they do not share the Spark plans' tricks.  Both
sides read the same Parquet tables; rows are compared as multisets.
"""

from __future__ import annotations

import pytest

from conftest import table_dirs
from ledgerlens import jobs
from ledgerlens.plans import reconciliation_sql as R
from ledgerlens.plans import tables_sql as T
from oracle import diff, duck, rows_of_spark, rows_of_sql

CASES = [
    (jobs.reconcile_cash_ledger, R.CASH_LEDGER_RECONCILIATION_SQL),
    (jobs.reconcile_cash_settled, R.CASH_SETTLED_RECONCILIATION_SQL),
    (jobs.reconcile_cash_hold, R.CASH_HOLD_RECONCILIATION_SQL),
    (jobs.reconcile_positions_ledger, R.POSITION_LEDGER_RECONCILIATION_SQL),
    (jobs.reconcile_positions_settled, R.POSITION_SETTLED_RECONCILIATION_SQL),
    (jobs.reconcile_positions_hold, R.POSITION_HOLD_RECONCILIATION_SQL),
    (jobs.daily_reconciliation_run, R.DAILY_RECONCILIATION_SQL),
    (jobs.reconciliation_summary, R.RECONCILIATION_SUMMARY_SQL),
    (jobs.client_break_history, R.CLIENT_BREAK_HISTORY_SQL),
    (jobs.cash_report_export, R.CASH_LEDGER_REPORT_SQL),
    (jobs.position_report_export, R.POSITION_LEDGER_REPORT_SQL),
    (jobs.account_map, R.ACCOUNT_MAP_SQL),
    (jobs.eligible_source_clients, R.ELIGIBLE_SOURCE_CLIENTS_SQL),
    (jobs.map_markets, R.MAPPED_MARKETS_SQL),
    (jobs.cash_source_totals, R.CASH_SOURCE_TOTALS_SQL),
    (jobs.position_source_totals, R.POSITION_SOURCE_TOTALS_SQL),
    (jobs.source_only_balances, R.SOURCE_ONLY_BALANCES_SQL),
    (jobs.target_only_accounts, R.TARGET_ONLY_ACCOUNTS_SQL),
    (jobs.inflight_gap_check, R.CASH_INFLIGHT_GAP_SQL),
    (jobs.position_inflight_gap_check, R.POSITION_INFLIGHT_GAP_SQL),
    (jobs.cash_queue_gap, R.CASH_QUEUE_GAP_SQL),
    (jobs.position_queue_gap, R.POSITION_QUEUE_GAP_SQL),
    (jobs.cash_known_issue, R.CASH_KNOWN_ISSUE_SQL),
    (jobs.position_known_issue, R.POSITION_KNOWN_ISSUE_SQL),
    (jobs.cash_closing_as_at, T.CASH_CLOSING_SQL),
    (jobs.position_closing_as_at, T.POSITION_CLOSING_SQL),
    (jobs.active_client_accounts, T.ACTIVE_CLIENT_ACCOUNTS_SQL),
    (jobs.cheque_settled_clients, T.CHEQUE_SETTLED_CLIENTS_SQL),
    (jobs.trim_columns, T.TRIMMED_CASH_ACCOUNTS_SQL),
    (jobs.alias_currencies, T.ALIASED_CURRENCIES_SQL),
    (jobs.encode_account_types, T.ENCODED_ACCOUNT_TYPES_SQL),
    (jobs.eligible_orders, T.ELIGIBLE_ORDERS_SQL),
    (jobs.filter_null_measures, T.NULL_MEASURES_SQL),
    (jobs.filter_compare_orders, T.SUCCESS_ORDERS_SINCE_CUTOFF_SQL),
    (jobs.filter_like_subaccount, T.SUBACCOUNT_LIKE_SQL),
    (jobs.filter_like_insensitive_names, T.NAME_LIKE_INSENSITIVE_SQL),
    (jobs.filter_in_markets, T.POSITIONS_IN_MARKETS_SQL),
    (jobs.filter_between_amounts, T.LEDGER_BETWEEN_SQL),
    (jobs.filter_any_of_groups, T.LOG_ANY_OF_GROUPS_SQL),
    (jobs.filter_orders_by_date, T.ORDERS_ON_DATES_SQL),
    (jobs.project_log_columns, T.LOG_WITHOUT_BINARY_SQL),
    (jobs.distinct_rows, T.DISTINCT_ACCOUNT_TYPES_SQL),
    (jobs.count_rows, T.ROW_COUNTS_SQL),
    (jobs.update_where, T.UPDATED_JPY_ACCOUNTS_SQL),
    (jobs.patch_where, T.PATCHED_JPY_ACCOUNTS_SQL),
    (jobs.delete_where, T.ORDERS_WITHOUT_FAILED_SQL),
    (jobs.changed_keys, T.CHANGED_KEYS_SQL),
    (jobs.change_sets, T.CHANGE_SETS_SQL),
    (jobs.version_day, T.VERSION_DAY_SQL),
    (jobs.change_activity_by_user, T.CHANGE_ACTIVITY_SQL),
    (jobs.normalize_log_columns, T.LOWER_CAMEL_LOG_COLUMNS_SQL),
    (jobs.normalize_log_columns_upper, T.UPPER_CAMEL_LOG_COLUMNS_SQL),
    (jobs.usable_log_cells, T.USABLE_LOG_CELLS_SQL),
    (jobs.hot_instrument_changes, T.HOT_INSTRUMENT_CHANGES_SQL),
    (jobs.page_orders, T.PAGE_OF_ORDERS_SQL),
    (jobs.align_key_types, T.ALIGNED_KEY_TYPES_SQL),
    (jobs.dedupe_target_accounts, T.DEDUPED_TARGET_ACCOUNTS_SQL),
    (jobs.order_deltas_parsed, T.PARSED_ORDER_DELTAS_SQL),
    (jobs.sql_issue_source, R.CASH_KNOWN_ISSUE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    dirs = {d.rsplit("/", 1)[-1]: d for d in table_dirs(data_dir)}
    if request.param not in dirs:
        pytest.skip(f"no {request.param} tables")
    root = dirs[request.param]
    return root, duck(root)


@pytest.mark.parametrize("job, sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    root, con = tables
    got = rows_of_spark(job(spark, root))
    want = rows_of_sql(con, sql)
    assert got == want, diff(got, want)
