"""Reference SQL for the reconciliation jobs, written in plain correlated form.

These statements state what the jobs return without sharing their plan:
the queue gap is a correlated ``contains`` subquery and the known issue a
correlated ``ORDER BY ... LIMIT 1``.  They run on DuckDB over the input
tables registered as views, and the tests compare the Spark jobs with them.
"""

from __future__ import annotations

AS_AT = "2025-12-31"
CUTOFF = "2025-12-20 00:00:00"

# In-flight amounts on the target: inactive, today and today-confirmed, buy and sell.
CASH_INFLIGHT = ("cinactivebuy", "cinactivesell", "ctodaybuy", "ctodaysell", "ctodayconfirmbuy", "ctodayconfirmsell")
POSITION_INFLIGHT = (
    "tinactivebuy", "tinactivesell", "ttodaybuy", "ttodaysell", "ttodayconfirmbuy", "ttodayconfirmsell"
)


def _t(col: str) -> str:
    """Trim characters at or below U+0020 from both ends (DuckDB)."""
    return rf"regexp_replace({col}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


_DECIMAL = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"

_ACCOUNT_MAP = f"""
types AS (
  SELECT {_t('clntcode')} AS clntcode, {_t('accttype')} AS accttype, {_t('lender')} AS lender,
         {_t('borrower')} AS borrower, {_t('active')} AS active
  FROM client_account_types
),
active_accounts AS (
  SELECT DISTINCT clntcode, accttype, lender, borrower FROM types
  WHERE active = 'Yes' AND clntcode IN (SELECT {_t('clntcode')} FROM client_register)
),
cheque AS (
  SELECT DISTINCT {_t('clntcode')} AS clntcode FROM client_settlement
  WHERE {_t('settlemethod')} = 'CHEQUE' AND {_t('accttype')} = 'CASH'
),
amap AS (
  SELECT clntcode AS accountcode,
    CASE WHEN clntcode IN (SELECT clntcode FROM cheque) THEN '3'
         WHEN accttype IN ('CASH', 'CUST') THEN '1'
         WHEN accttype = 'MRGN' THEN '2'
         WHEN lender = 'Y' OR borrower = 'Y' THEN '4' END AS defaulttradingacc
  FROM active_accounts
)"""


def _cash_sql(balance_type: str, measure: str) -> str:
    inflight_sum = " + ".join(f"abs(c.{c})" for c in CASH_INFLIGHT)
    if balance_type == "L":
        explain = f"""CASE
            WHEN abs(abs(c.balance) - abs(c.ttl_balance)) = {inflight_sum} THEN 'Timegap'
            WHEN abs(c.balance) = COALESCE((
                SELECT SUM(abs(CAST({_t('o.cashledgerdelta')} AS DECIMAL(28,8)))) FROM queued_orders o
                WHERE o.mqstatus <> 'Fail' AND o.mqdatetime >= TIMESTAMP '{CUTOFF}'
                  AND contains(o.subaccountid, c.clntcode)
                  AND regexp_matches({_t('o.cashledgerdelta')}, {_DECIMAL})), 0) THEN 'MQTimegap'
            ELSE (SELECT i.rem FROM cash_issues i
                  WHERE i.clientid = c.clntcode AND i.ccy = c.ccy AND abs(i.issueamt) = abs(c.balance)
                  ORDER BY i.issueamt, i.rem NULLS LAST LIMIT 1)
          END"""
    elif balance_type == "O":
        explain = """(SELECT i.rem FROM cash_issues i
                  WHERE i.clientid = c.clntcode AND i.ccy = c.ccy AND abs(i.issueamt) = abs(c.balance)
                  ORDER BY i.issueamt, i.rem NULLS LAST LIMIT 1)"""
    else:
        explain = "NULL"
    return _cash_with(balance_type, measure) + f"""
SELECT c.clntcode, c.accounts, c.ccy, c.balance, c.ttl_clientid, c.ttl_accountseq, c.ttl_currencyid,
       c.ttl_balance, c.status,
       CASE WHEN c.accounts IS NULL THEN 'Abnormal account'
            WHEN c.status = 'matched' THEN 'Match'
            WHEN c.status = 'mismatch' THEN {explain}
       END AS reason
FROM classified c
UNION ALL
SELECT NULL, NULL, NULL, NULL, t.clientid, t.accountseq, t.currencyid, t.measure, 'target_only', NULL
FROM tgt t
WHERE NOT EXISTS (SELECT 1 FROM src s
                  WHERE s.clntcode = t.clientid AND s.accounts = CAST(t.accountseq AS VARCHAR) AND s.ccy = t.currencyid)
"""


def _cash_with(balance_type: str, measure: str) -> str:
    """The cash reconciliation up to the classified joined rows, as a WITH clause."""
    inflight = CASH_INFLIGHT
    order_rest = ", ".join(f"{c} NULLS FIRST" for c in inflight)
    return f"""
WITH closing AS (
  SELECT clntcode, accttype, market, ccy, balancetype, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,8)) AS asat
  FROM cash_movements
  WHERE accountnature = 'client' AND movedate <= DATE '{AS_AT}'
  GROUP BY clntcode, accttype, market, ccy, balancetype
),
eligible AS (
  SELECT {_t('clntcode')} AS clntcode, ccy, asat FROM closing
  WHERE clntcode IS NOT NULL AND substr(clntcode, 1, 1) NOT IN ('C', 'c') AND balancetype = '{balance_type}'
),{_ACCOUNT_MAP},
src AS (
  SELECT e.clntcode, m.defaulttradingacc AS accounts,
         CASE e.ccy WHEN 'RMB' THEN 'CNY' WHEN 'YEN' THEN 'JPY' ELSE e.ccy END AS ccy,
         CAST(SUM(e.asat) AS DECIMAL(28,8)) AS balance
  FROM eligible e JOIN amap m ON m.accountcode = e.clntcode
  GROUP BY e.clntcode, m.defaulttradingacc, e.ccy
),
tgt AS (
  SELECT {_t('clientid')} AS clientid, accountseq, {_t('currencyid')} AS currencyid, {measure} AS measure,
         {", ".join(inflight)}
  FROM cash_accounts
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY clientid, accountseq, currencyid
                                 ORDER BY measure NULLS LAST, {order_rest}) AS rn
    FROM tgt) WHERE rn = 1
),
classified AS (
  SELECT s.clntcode, s.accounts, s.ccy, s.balance, b.clientid AS ttl_clientid, b.accountseq AS ttl_accountseq,
         b.currencyid AS ttl_currencyid, b.measure AS ttl_balance, {", ".join("b." + c for c in inflight)},
         CASE WHEN s.accounts IS NULL THEN 'mismatch'
              WHEN b.clientid IS NULL THEN 'source_only'
              WHEN abs(s.balance) = abs(b.measure) THEN 'matched'
              ELSE 'mismatch' END AS status
  FROM src s LEFT JOIN best b
    ON s.clntcode = b.clientid AND s.accounts = CAST(b.accountseq AS VARCHAR) AND s.ccy = b.currencyid
)"""


def _position_sql(balance_type: str, measure: str) -> str:
    inflight_sum = " + ".join(f"abs(c.{c})" for c in POSITION_INFLIGHT)
    issue = """(SELECT i.rem FROM position_issues i
                  WHERE i.clientid = c.clntcode AND i.ttlmarketid = c.marketid AND i.instrument = c.instrument
                    AND abs(i.issueamt) = c.balance
                  ORDER BY i.issueamt, i.rem NULLS LAST LIMIT 1)"""
    if balance_type == "L":
        explain = f"""CASE
            WHEN abs(abs(c.balance) - abs(c.ttl_balance)) = {inflight_sum} THEN 'Timegap'
            WHEN abs(c.balance) = COALESCE((
                SELECT SUM(abs(CAST({_t('o.instledgerdelta')} AS DECIMAL(28,8)))) FROM queued_orders o
                WHERE o.mqstatus <> 'Fail' AND o.mqdatetime >= TIMESTAMP '{CUTOFF}'
                  AND contains(o.subaccountid, c.clntcode) AND {_t('o.instrumentid')} = c.instrument
                  AND regexp_matches({_t('o.instledgerdelta')}, {_DECIMAL})), 0) THEN 'MQTimegap'
            ELSE {issue}
          END"""
    elif balance_type == "O":
        explain = issue
    else:
        explain = "NULL"
    return _position_with(balance_type, measure) + f"""
SELECT c.clntcode, c.accounts, c.instrument, c.marketid, c.balance, c.ttl_clientid, c.ttl_accountseq,
       c.ttl_instrument, c.ttl_marketid, c.ttl_balance, c.status,
       CASE WHEN c.accounts IS NULL THEN 'Abnormal account'
            WHEN c.status = 'matched' THEN 'Match'
            WHEN c.status = 'mismatch' THEN {explain}
       END AS reason
FROM classified c
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, t.clientid, t.tradingaccseq, t.instrumentid, t.marketid, t.measure,
       'target_only', NULL
FROM tgt t
WHERE NOT EXISTS (SELECT 1 FROM src s
                  WHERE s.clntcode = t.clientid AND s.accounts = CAST(t.tradingaccseq AS VARCHAR)
                    AND s.marketid = t.marketid AND s.instrument = t.instrumentid)
"""


def _position_with(balance_type: str, measure: str) -> str:
    """The position reconciliation up to the classified joined rows, as a WITH clause."""
    inflight = POSITION_INFLIGHT
    order_rest = ", ".join(f"{c} NULLS FIRST" for c in inflight)
    return f"""
WITH closing AS (
  SELECT clntcode, accttype, market, tradingccy, instrument, balancetype,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,8)) AS asat
  FROM position_movements
  WHERE accountnature = 'client' AND movedate <= DATE '{AS_AT}'
  GROUP BY clntcode, accttype, market, tradingccy, instrument, balancetype
),
eligible AS (
  SELECT {_t('clntcode')} AS clntcode, market, instrument, asat FROM closing
  WHERE clntcode IS NOT NULL AND substr(clntcode, 1, 1) NOT IN ('C', 'c') AND balancetype = '{balance_type}'
),{_ACCOUNT_MAP},
mapped AS (
  SELECT e.clntcode, mm.ttlmarketid AS marketid, e.instrument, e.asat
  FROM eligible e JOIN market_map mm ON mm.market = e.market
  WHERE mm.ttlmarketid IS NOT NULL AND mm.ttlmarketid <> ''
),
src AS (
  SELECT e.clntcode, m.defaulttradingacc AS accounts, e.marketid, {_t('e.instrument')} AS instrument,
         CAST(SUM(e.asat) AS DECIMAL(28,8)) AS balance
  FROM mapped e JOIN amap m ON m.accountcode = e.clntcode
  GROUP BY e.clntcode, m.defaulttradingacc, e.marketid, e.instrument
),
tgt AS (
  SELECT {_t('clientid')} AS clientid, tradingaccseq, {_t('marketid')} AS marketid,
         {_t('instrumentid')} AS instrumentid, {measure} AS measure, {", ".join(inflight)}
  FROM position_accounts
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY clientid, tradingaccseq, marketid, instrumentid
                                 ORDER BY measure NULLS LAST, {order_rest}) AS rn
    FROM tgt) WHERE rn = 1
),
classified AS (
  SELECT s.clntcode, s.accounts, s.instrument, s.marketid, s.balance, b.clientid AS ttl_clientid,
         b.tradingaccseq AS ttl_accountseq, b.instrumentid AS ttl_instrument, b.marketid AS ttl_marketid,
         b.measure AS ttl_balance, {", ".join("b." + c for c in inflight)},
         CASE WHEN s.accounts IS NULL THEN 'mismatch'
              WHEN b.clientid IS NULL THEN 'source_only'
              WHEN abs(s.balance) = abs(b.measure) THEN 'matched'
              ELSE 'mismatch' END AS status
  FROM src s LEFT JOIN best b
    ON s.clntcode = b.clientid AND s.accounts = CAST(b.tradingaccseq AS VARCHAR)
   AND s.marketid = b.marketid AND s.instrument = b.instrumentid
)"""


CASH_LEDGER_RECONCILIATION_SQL = _cash_sql("L", "ledgerbal")
CASH_SETTLED_RECONCILIATION_SQL = _cash_sql("O", "csettled")
CASH_HOLD_RECONCILIATION_SQL = _cash_sql("D", "cmanualhold")
POSITION_LEDGER_RECONCILIATION_SQL = _position_sql("L", "ledgerqty")
POSITION_SETTLED_RECONCILIATION_SQL = _position_sql("O", "tsettled")
POSITION_HOLD_RECONCILIATION_SQL = _position_sql("D", "tmanualhold")


def _abs_sum(prefix: str, columns) -> str:
    return " + ".join(f"abs({prefix}{c})" for c in columns)


# Pieces of the ledger reconciliations, each stated on its own.

ACCOUNT_MAP_SQL = f"WITH {_ACCOUNT_MAP.strip()}\nSELECT accountcode, defaulttradingacc FROM amap"

ELIGIBLE_SOURCE_CLIENTS_SQL = f"""
WITH closing AS (
  SELECT clntcode, accttype, market, ccy, balancetype, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,8)) AS asat
  FROM cash_movements
  WHERE accountnature = 'client' AND movedate <= DATE '{AS_AT}'
  GROUP BY clntcode, accttype, market, ccy, balancetype
)
SELECT {_t('clntcode')} AS clntcode, accttype, market, ccy, balancetype, asat FROM closing
WHERE clntcode IS NOT NULL AND substr(clntcode, 1, 1) NOT IN ('C', 'c')
"""

MAPPED_MARKETS_SQL = f"""
WITH closing AS (
  SELECT clntcode, accttype, market, tradingccy, instrument, balancetype,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,8)) AS asat
  FROM position_movements
  WHERE accountnature = 'client' AND movedate <= DATE '{AS_AT}'
  GROUP BY clntcode, accttype, market, tradingccy, instrument, balancetype
)
SELECT c.*, m.ttlmarketid AS marketid, m.ttlboardid AS boardid
FROM closing c JOIN market_map m ON m.market = c.market
WHERE m.ttlmarketid IS NOT NULL AND m.ttlmarketid <> ''
"""

CASH_SOURCE_TOTALS_SQL = _cash_with("L", "ledgerbal") + "\nSELECT clntcode, accounts, ccy, balance FROM src"

POSITION_SOURCE_TOTALS_SQL = (
    _position_with("L", "ledgerqty") + "\nSELECT clntcode, accounts, marketid, instrument, balance FROM src"
)

SOURCE_ONLY_BALANCES_SQL = _cash_with("L", "ledgerbal") + """
SELECT s.clntcode, s.accounts, s.ccy, s.balance FROM src s
WHERE s.accounts IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tgt t
                  WHERE t.clientid = s.clntcode AND CAST(t.accountseq AS VARCHAR) = s.accounts
                    AND t.currencyid = s.ccy)
"""

TARGET_ONLY_ACCOUNTS_SQL = _cash_with("L", "ledgerbal") + f"""
SELECT {_t('a.clientid')} AS clientid, a.accountseq, {_t('a.currencyid')} AS currencyid,
       a.ledgerbal, a.csettled, a.cmanualhold
FROM cash_accounts a
WHERE NOT EXISTS (SELECT 1 FROM src s
                  WHERE s.clntcode = {_t('a.clientid')} AND s.accounts = CAST(a.accountseq AS VARCHAR)
                    AND s.ccy = {_t('a.currencyid')})
"""

CASH_INFLIGHT_GAP_SQL = _cash_with("L", "ledgerbal") + f"""
SELECT clntcode, accounts, ccy, balance, ttl_balance,
       CAST({_abs_sum('', CASH_INFLIGHT)} AS DECIMAL(28,8)) AS inflight,
       abs(abs(balance) - abs(ttl_balance)) = ({_abs_sum('', CASH_INFLIGHT)}) AS timegap
FROM classified WHERE ttl_clientid IS NOT NULL
"""

POSITION_INFLIGHT_GAP_SQL = _position_with("L", "ledgerqty") + f"""
SELECT clntcode, accounts, marketid, instrument, balance, ttl_balance,
       CAST({_abs_sum('', POSITION_INFLIGHT)} AS DECIMAL(28,8)) AS inflight,
       abs(abs(balance) - abs(ttl_balance)) = ({_abs_sum('', POSITION_INFLIGHT)}) AS timegap
FROM classified WHERE ttl_clientid IS NOT NULL
"""

_CASH_QSUM = f"""CAST(COALESCE((
    SELECT SUM(abs(CAST({_t('o.cashledgerdelta')} AS DECIMAL(28,8)))) FROM queued_orders o
    WHERE o.mqstatus <> 'Fail' AND o.mqdatetime >= TIMESTAMP '{CUTOFF}'
      AND contains(o.subaccountid, c.clntcode)
      AND regexp_matches({_t('o.cashledgerdelta')}, {_DECIMAL})), 0) AS DECIMAL(28,8))"""

_POSITION_QSUM = f"""CAST(COALESCE((
    SELECT SUM(abs(CAST({_t('o.instledgerdelta')} AS DECIMAL(28,8)))) FROM queued_orders o
    WHERE o.mqstatus <> 'Fail' AND o.mqdatetime >= TIMESTAMP '{CUTOFF}'
      AND contains(o.subaccountid, c.clntcode) AND {_t('o.instrumentid')} = c.instrument
      AND regexp_matches({_t('o.instledgerdelta')}, {_DECIMAL})), 0) AS DECIMAL(28,8))"""

CASH_QUEUE_GAP_SQL = _cash_with("L", "ledgerbal") + f"""
SELECT clntcode, accounts, ccy, balance, qsum, qsum = abs(balance) AS mqtimegap
FROM (SELECT c.*, {_CASH_QSUM} AS qsum FROM classified c WHERE c.status = 'mismatch')
"""

POSITION_QUEUE_GAP_SQL = _position_with("L", "ledgerqty") + f"""
SELECT clntcode, accounts, marketid, instrument, balance, qsum, qsum = abs(balance) AS mqtimegap
FROM (SELECT c.*, {_POSITION_QSUM} AS qsum FROM classified c WHERE c.status = 'mismatch')
"""

CASH_KNOWN_ISSUE_SQL = _cash_with("L", "ledgerbal") + """
SELECT c.clntcode, c.accounts, c.ccy, c.balance,
       (SELECT i.rem FROM cash_issues i
        WHERE i.clientid = c.clntcode AND i.ccy = c.ccy AND abs(i.issueamt) = abs(c.balance)
        ORDER BY i.issueamt, i.rem NULLS LAST LIMIT 1) AS remark
FROM classified c WHERE c.status = 'mismatch'
"""

POSITION_KNOWN_ISSUE_SQL = _position_with("L", "ledgerqty") + """
SELECT c.clntcode, c.accounts, c.marketid, c.instrument, c.balance,
       (SELECT i.rem FROM position_issues i
        WHERE i.clientid = c.clntcode AND i.ttlmarketid = c.marketid AND i.instrument = c.instrument
          AND abs(i.issueamt) = c.balance
        ORDER BY i.issueamt, i.rem NULLS LAST LIMIT 1) AS remark
FROM classified c WHERE c.status = 'mismatch'
"""

# The daily run and what is built on it.


def _daily_part(domain: str, balance_type: str) -> str:
    if domain == "Cash":
        sql = {"L": CASH_LEDGER_RECONCILIATION_SQL, "O": CASH_SETTLED_RECONCILIATION_SQL,
               "D": CASH_HOLD_RECONCILIATION_SQL}[balance_type]
        cols = "clntcode, accounts, ccy, NULL AS instrument, NULL AS marketid"
    else:
        sql = {"L": POSITION_LEDGER_RECONCILIATION_SQL, "O": POSITION_SETTLED_RECONCILIATION_SQL,
               "D": POSITION_HOLD_RECONCILIATION_SQL}[balance_type]
        cols = "clntcode, accounts, NULL AS ccy, instrument, marketid"
    return f"""SELECT '{domain}' AS domain, '{balance_type}' AS balancetype, {cols}, balance, ttl_clientid,
       ttl_accountseq, ttl_balance, status, reason
FROM ({sql})"""


DAILY_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    _daily_part(d, b) for d in ("Cash", "Instrument") for b in ("L", "O", "D")
)

_GAP = "CASE WHEN balance IS NOT NULL AND ttl_balance IS NOT NULL THEN abs(abs(balance) - abs(ttl_balance)) END"

RECONCILIATION_SUMMARY_SQL = f"""
SELECT domain, balancetype, status, reason, COUNT(*) AS rows,
       CAST(COALESCE(SUM(abs(balance)), 0) AS DECIMAL(38,8)) AS source_total,
       CAST(COALESCE(SUM(abs(ttl_balance)), 0) AS DECIMAL(38,8)) AS target_total,
       CAST(COALESCE(SUM({_GAP}), 0) AS DECIMAL(38,8)) AS gap_total
FROM ({DAILY_RECONCILIATION_SQL})
GROUP BY domain, balancetype, status, reason
"""

CLIENT_BREAK_HISTORY_SQL = f"""
SELECT clntcode, domain, balancetype,
       COUNT(*) FILTER (WHERE status = 'mismatch') AS mismatches,
       COUNT(*) FILTER (WHERE status = 'mismatch' AND reason IS NULL) AS unexplained,
       COUNT(*) FILTER (WHERE status = 'source_only') AS source_only,
       CAST(COALESCE(SUM(CASE WHEN status = 'mismatch' THEN {_GAP} END), 0) AS DECIMAL(38,8)) AS gap
FROM ({DAILY_RECONCILIATION_SQL})
WHERE clntcode IS NOT NULL
GROUP BY clntcode, domain, balancetype
"""

_SECTION = "CAST(CASE status WHEN 'mismatch' THEN 1 WHEN 'source_only' THEN 2 WHEN 'target_only' THEN 3 ELSE 4 END AS INTEGER)"

CASH_LEDGER_REPORT_SQL = f"""
SELECT clntcode, accounts, ccy, balance, ttl_clientid, ttl_accountseq, ttl_currencyid, ttl_balance AS ttl_ledgerbal,
       reason, {_SECTION} AS section_rank
FROM ({CASH_LEDGER_RECONCILIATION_SQL})
"""

POSITION_LEDGER_REPORT_SQL = f"""
SELECT clntcode, accounts, instrument, marketid, balance, ttl_clientid AS ttl_clntcode, ttl_accountseq AS ttl_accounts,
       ttl_instrument, ttl_marketid, ttl_balance, reason, {_SECTION} AS section_rank
FROM ({POSITION_LEDGER_RECONCILIATION_SQL})
"""
