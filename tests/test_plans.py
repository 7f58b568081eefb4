"""Plan checks: no Python in the plans, no nested-loop or cartesian joins, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from ledgerlens import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    """The plan as ``explain("formatted")`` prints it, with untruncated scan details."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", [
    jobs.reconcile_cash_ledger, jobs.reconcile_positions_ledger, jobs.daily_reconciliation_run,
    jobs.instrument_history, jobs.latest_instrument_versions, jobs.hot_instrument_changes,
    jobs.cash_queue_gap, jobs.position_queue_gap,
], ids=lambda f: f.__name__)
def test_no_python_and_no_nested_loops(spark, small, job):
    plan = _plan(job(spark, small))
    for word in FORBIDDEN:
        assert word not in plan, word


def _read_schemas(plan: str, table: str) -> list[list[str]]:
    """Column lists of the Parquet scans of ``table`` in a plan string."""
    out = []
    for m in re.finditer(r"FileScan parquet \[([^\]]*)\].*?Location: [^\[]*\[([^\]]*)\]", plan, re.S):
        if m.group(2).endswith(f"{table}.parquet"):
            out.append([c.split("#")[0] for c in m.group(1).split(",")])
    return out


def test_target_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.reconcile_cash_ledger(spark, small))
    schemas = _read_schemas(plan, "cash_accounts")
    assert schemas and all(len(s) <= 12 and "lastupdate" not in s for s in schemas)
    plan = _plan(jobs.reconcile_positions_ledger(spark, small))
    schemas = _read_schemas(plan, "position_accounts")
    assert schemas and all(len(s) <= 13 and "lastupdate" not in s for s in schemas)


def test_filters_reach_the_scans(spark, small):
    plan = _formatted(jobs.eligible_orders(spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(mqdatetime", plan)
    plan = _formatted(jobs.cash_closing_as_at(spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(movedate", plan)
    plan = _formatted(jobs.pivot_changes(spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(logtable,Instrument\)", plan)
