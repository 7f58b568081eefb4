"""Ready-to-run jobs over a folder of tables, one function per job.

Every function takes a ``SparkSession`` and the folder that holds the
tables as ``<name>.parquet`` and returns the job's result as a DataFrame.
Dates and parameters are those of the daily run (as-at 2025-12-31, order
cut-off 2025-12-20 00:00); the functions in ``ledgerlens.plans`` take them
as arguments for other runs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import balances, controls, explanations, history, holdings, reasons, reconciliation, reports, tables, targets
from ledgerlens.plans.reconciliation import DEFAULT_DATES
from ledgerlens.session import state_path
from ledgerlens.sources.catalog import ParquetCatalog, Sides, two_database_read as read_two_sides
from ledgerlens.streaming import instrument_state, queue_totals

COUNTED_TWICE_SQL = """
SELECT trim(clientid) AS clientid, marketid AS ttlmarketid, instrumentid AS instrument,
       2 * tsettled AS issueamt, 'counted twice' AS rem
FROM position_accounts
"""


def _sides(spark: SparkSession, root: str) -> Sides:
    return Sides.one_folder(spark, root)


def _cat(spark: SparkSession, root: str) -> ParquetCatalog:
    return ParquetCatalog(spark, root)


# Reconciliations.

def reconcile_cash_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger cash balances against the target, with Timegap / MQTimegap / known-issue reasons."""
    return reconciliation.cash_result(_sides(spark, root), "L")


def reconcile_cash_settled(spark: SparkSession, root: str) -> DataFrame:
    """Settled cash balances against the target, with known-issue reasons."""
    return reconciliation.cash_result(_sides(spark, root), "O")


def reconcile_cash_hold(spark: SparkSession, root: str) -> DataFrame:
    """Cash holds against the target; mismatches are not explained."""
    return reconciliation.cash_result(_sides(spark, root), "D")


def reconcile_positions_ledger(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.position_result(_sides(spark, root), "L")


def reconcile_positions_settled(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.position_result(_sides(spark, root), "O")


def reconcile_positions_hold(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.position_result(_sides(spark, root), "D")


def daily_reconciliation_run(spark: SparkSession, root: str) -> DataFrame:
    """All six reconciliations of the as-at date in one table."""
    return reports.daily_reconciliation(_sides(spark, root))


def reconcile_merged(spark: SparkSession, root: str) -> DataFrame:
    """All six reconciliations with every movement counted once per account."""
    return reports.merged_reconciliation(_sides(spark, root))


def break_aging(spark: SparkSession, root: str) -> DataFrame:
    """Series of run dates on which a balance failed to reconcile; the runs of all dates are stored first."""
    runs, sides = f"{_state_dir(spark, 'reconciliation_runs', root)}/runs", _sides(spark, root)
    reports.store_runs(sides, runs)
    return reports.break_aging(spark.read.parquet(runs).where(F.col("asatdate").isin(reports.target_dates(sides))))


def missing_posting_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Single movements whose absence from the target would explain a mismatch."""
    return explanations.missing_posting_candidates(_sides(spark, root))


def cutoff_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Mismatches where the target shows the source's balance of an earlier or later date."""
    return explanations.cutoff_date_gaps(_sides(spark, root))


def movement_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """How many source movements are reconciled, and why the others are not."""
    return controls.movement_control_totals(_sides(spark, root))


def month_end_holdings_value(spark: SparkSession, root: str) -> DataFrame:
    """Clients' securities at the month ends of 2023 to 2025, at that day's prices."""
    return holdings.holdings_value(_cat(spark, root), holdings.month_ends(2023, 2025))


def position_break_value(spark: SparkSession, root: str) -> DataFrame:
    """Ledger position breaks, valued at the as-at date's price."""
    return explanations.position_break_value(_sides(spark, root))


def reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.reconciliation_summary(reports.daily_reconciliation(_sides(spark, root)))


def break_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.break_amount_quantiles(reports.daily_reconciliation(_sides(spark, root)))


def client_break_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.client_break_history(reports.daily_reconciliation(_sides(spark, root)))


def cash_report_export(spark: SparkSession, root: str) -> DataFrame:
    return reports.cash_report(_sides(spark, root), "L")


def position_report_export(spark: SparkSession, root: str) -> DataFrame:
    return reports.position_report(_sides(spark, root), "L")


# Pieces of the reconciliation.

def cash_closing_as_at(spark: SparkSession, root: str) -> DataFrame:
    return balances.cash_closing_as_at(_cat(spark, root).read("cash_movements"), DEFAULT_DATES.as_at)


def position_closing_as_at(spark: SparkSession, root: str) -> DataFrame:
    return balances.position_closing_as_at(_cat(spark, root).read("position_movements"), DEFAULT_DATES.as_at)


def eligible_source_clients(spark: SparkSession, root: str) -> DataFrame:
    return balances.eligible_source_clients(cash_closing_as_at(spark, root))


def active_client_accounts(spark: SparkSession, root: str) -> DataFrame:
    c = _cat(spark, root)
    return balances.active_client_accounts(c.read("client_register"), c.read("client_account_types"))


def cheque_settled_clients(spark: SparkSession, root: str) -> DataFrame:
    return balances.cheque_settled_clients(_cat(spark, root).read("client_settlement"))


def account_map(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.source_account_map(_sides(spark, root))


def cash_source_totals(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.cash_source_totals(_sides(spark, root), "L")


def position_source_totals(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.position_source_totals(_sides(spark, root), "L")


def map_markets(spark: SparkSession, root: str) -> DataFrame:
    return balances.map_markets(position_closing_as_at(spark, root), _cat(spark, root).read("market_map"))


def dedupe_target_accounts(spark: SparkSession, root: str) -> DataFrame:
    return targets.dedupe_target_accounts(_cat(spark, root).read("cash_accounts"))


def align_key_types(spark: SparkSession, root: str) -> DataFrame:
    return targets.align_key_types(_cat(spark, root).read("cash_accounts"))


def source_only_balances(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.source_only_balances(_sides(spark, root))


def target_only_accounts(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.target_only_accounts(_sides(spark, root))


def inflight_gap_check(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.inflight_gap_check(_sides(spark, root))


def position_inflight_gap_check(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.position_inflight_gap_check(_sides(spark, root))


def eligible_orders(spark: SparkSession, root: str) -> DataFrame:
    return reasons.eligible_orders(_cat(spark, root).read("queued_orders"), DEFAULT_DATES.cutoff)


def cash_queue_gap(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.cash_queue_gap(_sides(spark, root))


def position_queue_gap(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.position_queue_gap(_sides(spark, root))


def cash_known_issue(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.cash_known_issue(_sides(spark, root))


def position_known_issue(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.position_known_issue(_sides(spark, root))


def order_deltas_parsed(spark: SparkSession, root: str) -> DataFrame:
    return reasons.order_deltas_parsed(_cat(spark, root).read("queued_orders"))


def sql_issue_source(spark: SparkSession, root: str) -> DataFrame:
    """Ledger cash mismatches matched to issues listed by SQL over the target tables."""
    return reconciliation.sql_issue_source(spark, _sides(spark, root))


def reconcile_with_issue_sql(spark: SparkSession, root: str) -> DataFrame:
    """Settled mismatches; positions that the target counted twice are explained, cash has no issue list."""
    return reconciliation.explained_by_sql(spark, _sides(spark, root), cash_sql="", position_sql=COUNTED_TWICE_SQL)


def two_database_read(spark: SparkSession, root: str) -> DataFrame:
    """Source and target tables read through their own catalogs in one job (here both in ``root``)."""
    return read_two_sides(_sides(spark, root))


# Cleaning.

def trim_columns(spark: SparkSession, root: str) -> DataFrame:
    return tables.trim_columns(_cat(spark, root))


def alias_currencies(spark: SparkSession, root: str) -> DataFrame:
    return tables.alias_currencies(_cat(spark, root))


def encode_account_types(spark: SparkSession, root: str) -> DataFrame:
    return tables.encode_account_types(_cat(spark, root))


def normalize_log_columns(spark: SparkSession, root: str) -> DataFrame:
    return tables.normalize_log_columns(_cat(spark, root))


def normalize_log_columns_upper(spark: SparkSession, root: str) -> DataFrame:
    return tables.normalize_log_columns(_cat(spark, root), upper=True)


# History.

def instrument_history(spark: SparkSession, root: str) -> DataFrame:
    return history.instrument_history(_cat(spark, root))


def instrument_ext_history(spark: SparkSession, root: str) -> DataFrame:
    return history.instrument_ext_history(_cat(spark, root))


def history_rejects(spark: SparkSession, root: str) -> DataFrame:
    return history.history_rejects(_cat(spark, root))


def log_cell_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How many cells of the change log reached a version, and why the others did not."""
    return controls.log_cell_outcomes(_cat(spark, root))


def latest_instrument_versions(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_instrument_versions(_cat(spark, root))


def instrument_as_of(spark: SparkSession, root: str) -> DataFrame:
    return history.instrument_as_of(_cat(spark, root))


def instrument_field_history(spark: SparkSession, root: str) -> DataFrame:
    return history.instrument_field_history(_cat(spark, root))


def change_sets(spark: SparkSession, root: str) -> DataFrame:
    return history.change_sets(_cat(spark, root))


def pivot_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.pivot_changes(_cat(spark, root))


def changed_keys(spark: SparkSession, root: str) -> DataFrame:
    return history.changed_keys(_cat(spark, root))


def usable_log_cells(spark: SparkSession, root: str) -> DataFrame:
    return history.usable_log_cells(_cat(spark, root))


def typed_log_values(spark: SparkSession, root: str) -> DataFrame:
    return history.typed_log_values(_cat(spark, root))


def parse_mixed_dates(spark: SparkSession, root: str) -> DataFrame:
    return history.parse_mixed_dates(_cat(spark, root))


def version_day(spark: SparkSession, root: str) -> DataFrame:
    return history.version_day(_cat(spark, root))


def change_activity_by_user(spark: SparkSession, root: str) -> DataFrame:
    return history.change_activity_by_user(_cat(spark, root))


def approx_changed_keys_per_day(spark: SparkSession, root: str) -> DataFrame:
    return history.approx_changed_keys_per_day(_cat(spark, root))


def hot_instrument_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.hot_instrument_changes(_cat(spark, root))


def version_table_validation(spark: SparkSession, root: str) -> DataFrame:
    return history.validated_instrument_versions(_cat(spark, root))


# Streams.

def _state_dir(spark: SparkSession, job: str, root: str) -> str:
    tag = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
    return state_path(spark, "jobs", job, tag)


def streaming_queue_totals(spark: SparkSession, root: str) -> DataFrame:
    base = _state_dir(spark, "queue_totals", root)
    return queue_totals.run_queue_totals(spark, root, f"{base}/out", f"{base}/checkpoint", DEFAULT_DATES.cutoff)


def streaming_instrument_state(spark: SparkSession, root: str) -> DataFrame:
    base = _state_dir(spark, "instrument_state", root)
    state = instrument_state.run_instrument_state(
        spark, root, f"{base}/state", f"{base}/cells", f"{base}/checkpoint"
    )
    return state.select("logkey", "logaction", "logdatetime")


# Table work.

def filter_null_measures(spark: SparkSession, root: str) -> DataFrame:
    return tables.filter_null_measures(_cat(spark, root))


def filter_compare_orders(spark: SparkSession, root: str) -> DataFrame:
    return tables.filter_compare_orders(_cat(spark, root))


def filter_like_subaccount(spark: SparkSession, root: str) -> DataFrame:
    return tables.filter_like_subaccount(_cat(spark, root))


def filter_like_insensitive_names(spark: SparkSession, root: str) -> DataFrame:
    return tables.filter_like_insensitive_names(_cat(spark, root))


def filter_in_markets(spark: SparkSession, root: str) -> DataFrame:
    return tables.filter_in_markets(_cat(spark, root))


def filter_between_amounts(spark: SparkSession, root: str) -> DataFrame:
    return tables.filter_between_amounts(_cat(spark, root))


def filter_any_of_groups(spark: SparkSession, root: str) -> DataFrame:
    return tables.filter_any_of_groups(_cat(spark, root))


def filter_orders_by_date(spark: SparkSession, root: str) -> DataFrame:
    return tables.filter_orders_by_date(_cat(spark, root))


def project_log_columns(spark: SparkSession, root: str) -> DataFrame:
    return tables.project_log_columns(_cat(spark, root))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return tables.distinct_rows(_cat(spark, root))


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    return tables.count_rows(_cat(spark, root))


def resent_order_messages(spark: SparkSession, root: str) -> DataFrame:
    return tables.resent_order_messages(_cat(spark, root))


def page_orders(spark: SparkSession, root: str) -> DataFrame:
    return tables.page_orders(_cat(spark, root))


def update_where(spark: SparkSession, root: str) -> DataFrame:
    return tables.update_where(_cat(spark, root))


def patch_where(spark: SparkSession, root: str) -> DataFrame:
    return tables.patch_where(_cat(spark, root))


def delete_where(spark: SparkSession, root: str) -> DataFrame:
    return tables.delete_where(_cat(spark, root))
