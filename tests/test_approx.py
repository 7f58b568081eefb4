"""Approximate jobs stay within their stated error of the exact answer computed on DuckDB."""

from __future__ import annotations

import bisect

from conftest import table_dirs
from ledgerlens import jobs
from ledgerlens.plans import reconciliation_sql as R
from oracle import duck


def test_break_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    for root in table_dirs(data_dir):
        con = duck(root)
        gaps = {}
        sql = f"""SELECT domain, balancetype, CAST(abs(abs(balance) - abs(ttl_balance)) AS DOUBLE)
                  FROM ({R.DAILY_RECONCILIATION_SQL})
                  WHERE status = 'mismatch' AND balance IS NOT NULL AND ttl_balance IS NOT NULL"""
        for d, b, g in con.execute(sql).fetchall():
            gaps.setdefault((d, b), []).append(g)
        got = {(r.domain, r.balancetype): r for r in jobs.break_amount_quantiles(spark, root).collect()}
        assert set(got) == set(gaps)
        for key, values in gaps.items():
            values.sort()
            n = len(values)
            for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")):
                v = getattr(got[key], name)
                lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
                want = q * n
                assert lo - 0.01 * n - 1 <= want <= hi + 0.01 * n + 1, (key, name, v, lo, hi, want)


def test_approx_changed_keys_within_six_percent(spark, data_dir):
    for root in table_dirs(data_dir):
        con = duck(root)
        exact = {
            (d, t): k for d, t, k in con.execute(
                r"""SELECT CAST(logdatetime AS DATE), logtable,
                           COUNT(DISTINCT regexp_replace(tablekey1, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
                    FROM change_log GROUP BY 1, 2"""
            ).fetchall()
        }
        got = {(r.day, r.logtable): r.keys for r in jobs.approx_changed_keys_per_day(spark, root).collect()}
        assert set(got) == set(exact)
        for key, k in exact.items():
            assert abs(got[key] - k) <= 0.06 * k, (key, got[key], k)
