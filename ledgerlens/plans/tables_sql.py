"""Reference SQL for the table, cleaning and change-log jobs, run on DuckDB over the input tables.

Each constant states in plain SQL what the job of the same purpose returns;
the tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from ledgerlens.plans.reconciliation_sql import AS_AT, CUTOFF, _t

_LOG_COLUMNS = (
    "seqno, logtable, tablekey1, tablekey2, tablekey3, tablekey4, tablekey5, tablekey6, tablekey7, "
    "logcolumn, logaction, fielddescription, beforevalue, aftervalue, logdatetime, loghostname, logusername"
)
_CASH_ACCOUNT_COLUMNS = (
    "clientid, accountseq, currencyid, ledgerbal, csettled, cmanualhold, cinactivebuy, cinactivesell, "
    "ctodaybuy, ctodaysell, ctodayconfirmbuy, ctodayconfirmsell, lastupdate"
)

CASH_CLOSING_SQL = f"""
SELECT clntcode, accttype, market, ccy, balancetype, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,8)) AS asat
FROM cash_movements
WHERE accountnature = 'client' AND movedate <= DATE '{AS_AT}'
GROUP BY clntcode, accttype, market, ccy, balancetype
"""

POSITION_CLOSING_SQL = f"""
SELECT clntcode, accttype, market, tradingccy, instrument, balancetype,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,8)) AS asat
FROM position_movements
WHERE accountnature = 'client' AND movedate <= DATE '{AS_AT}'
GROUP BY clntcode, accttype, market, tradingccy, instrument, balancetype
"""

TRIMMED_CASH_ACCOUNTS_SQL = f"""
SELECT {_t('clientid')} AS clientid, accountseq, {_t('currencyid')} AS currencyid, ledgerbal, csettled,
       cmanualhold, cinactivebuy, cinactivesell, ctodaybuy, ctodaysell, ctodayconfirmbuy, ctodayconfirmsell,
       lastupdate
FROM cash_accounts
"""

ALIASED_CURRENCIES_SQL = """
SELECT clntcode, accttype, market, CASE ccy WHEN 'RMB' THEN 'CNY' WHEN 'YEN' THEN 'JPY' ELSE ccy END AS ccy,
       balancetype, amount, movedate, accountnature
FROM cash_movements
"""

ENCODED_ACCOUNT_TYPES_SQL = """
SELECT clntcode, accttype,
       CAST(CASE accttype WHEN 'CASH' THEN 1 WHEN 'MRGN' THEN 2 WHEN 'DVP' THEN 3 WHEN 'SBL' THEN 4
                          WHEN 'SBLLender' THEN 5 END AS INTEGER) AS acctcode
FROM client_account_types
"""

ELIGIBLE_ORDERS_SQL = f"""
SELECT * FROM queued_orders
WHERE mqstatus IS NOT NULL AND mqstatus <> 'Fail' AND mqdatetime >= TIMESTAMP '{CUTOFF}'
"""

NULL_MEASURES_SQL = """
SELECT * FROM cash_accounts WHERE ledgerbal IS NULL OR csettled IS NULL OR cmanualhold IS NULL
"""

SUCCESS_ORDERS_SINCE_CUTOFF_SQL = f"""
SELECT * FROM queued_orders WHERE mqdatetime >= TIMESTAMP '{CUTOFF}' AND mqstatus = 'Success'
"""

SUBACCOUNT_LIKE_SQL = "SELECT * FROM queued_orders WHERE subaccountid LIKE 'K%01'"

NAME_LIKE_INSENSITIVE_SQL = "SELECT * FROM client_register WHERE upper(clntname) LIKE '%KA%'"

POSITIONS_IN_MARKETS_SQL = "SELECT * FROM position_accounts WHERE marketid IN ('HKEX', 'US')"

LEDGER_BETWEEN_SQL = "SELECT * FROM cash_accounts WHERE ledgerbal BETWEEN 0 AND 10000"

LOG_ANY_OF_GROUPS_SQL = f"""
SELECT {_LOG_COLUMNS} FROM change_log
WHERE (logtable = 'Instrument' AND logaction = 'UPDATE' AND logcolumn = 'Price')
   OR (logtable = 'InstrumentExt' AND aftervalue IS NULL)
"""

ORDERS_ON_DATES_SQL = "SELECT * FROM queued_orders WHERE mqdate IN (DATE '2025-12-22', DATE '2025-12-23')"

LOG_WITHOUT_BINARY_SQL = f"SELECT {_LOG_COLUMNS} FROM change_log"

DISTINCT_ACCOUNT_TYPES_SQL = "SELECT DISTINCT * FROM client_account_types"

ROW_COUNTS_SQL = f"""
SELECT 'cash_accounts' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE ledgerbal <> 0) AS filtered
FROM cash_accounts
UNION ALL
SELECT 'queued_orders', COUNT(*),
       COUNT(*) FILTER (WHERE mqstatus IS NOT NULL AND mqstatus <> 'Fail' AND mqdatetime >= TIMESTAMP '{CUTOFF}')
FROM queued_orders
UNION ALL
SELECT 'change_log', COUNT(*), COUNT(*) FILTER (WHERE logtable = 'Instrument') FROM change_log
"""

UPDATED_JPY_ACCOUNTS_SQL = f"""
SELECT clientid, accountseq, currencyid, ledgerbal, csettled,
       CASE WHEN {_t('currencyid')} = 'JPY' THEN CAST(0 AS DECIMAL(28,8)) ELSE cmanualhold END AS cmanualhold,
       cinactivebuy, cinactivesell,
       CASE WHEN {_t('currencyid')} = 'JPY' THEN NULL ELSE ctodaybuy END AS ctodaybuy,
       ctodaysell, ctodayconfirmbuy, ctodayconfirmsell, lastupdate
FROM cash_accounts
"""

PATCHED_JPY_ACCOUNTS_SQL = f"""
SELECT clientid, accountseq, currencyid, ledgerbal, csettled,
       CASE WHEN {_t('currencyid')} = 'JPY' THEN CAST(0 AS DECIMAL(28,8)) ELSE cmanualhold END AS cmanualhold,
       cinactivebuy, cinactivesell, ctodaybuy, ctodaysell, ctodayconfirmbuy, ctodayconfirmsell, lastupdate
FROM cash_accounts
"""

ORDERS_WITHOUT_FAILED_SQL = "SELECT * FROM queued_orders WHERE mqstatus IS NULL OR mqstatus <> 'Fail'"

CHANGED_KEYS_SQL = f"""
SELECT DISTINCT logtable, logaction, {_t('tablekey1')} AS logkey FROM change_log
WHERE {_t('tablekey1')} <> ''
"""

CHANGE_SETS_SQL = f"""
SELECT logtable, {_t('tablekey1')} AS logkey, logaction, logdatetime, COUNT(*) AS cells,
       COUNT(aftervalue) AS set_cells, MIN(seqno) AS first_seqno, MAX(seqno) AS last_seqno
FROM change_log
WHERE {_t('tablekey1')} <> ''
GROUP BY logtable, {_t('tablekey1')}, logaction, logdatetime
"""

VERSION_DAY_SQL = """
SELECT DISTINCT logdatetime, CAST(CAST(logdatetime AS DATE) AS TIMESTAMP) AS day FROM change_log
"""

CHANGE_ACTIVITY_SQL = f"""
SELECT CAST(logdatetime AS DATE) AS day, logusername, logtable, COUNT(*) AS cells,
       COUNT(DISTINCT ({_t('tablekey1')}, logaction, logdatetime)) AS change_sets,
       COUNT(DISTINCT {_t('tablekey1')}) AS keys
FROM change_log
GROUP BY CAST(logdatetime AS DATE), logusername, logtable
"""

CHEQUE_SETTLED_CLIENTS_SQL = f"""
SELECT DISTINCT {_t('clntcode')} AS clntcode FROM client_settlement
WHERE {_t('settlemethod')} = 'CHEQUE' AND {_t('accttype')} = 'CASH'
"""

ACTIVE_CLIENT_ACCOUNTS_SQL = f"""
SELECT DISTINCT {_t('clntcode')} AS clntcode, {_t('accttype')} AS accttype, {_t('lender')} AS lender,
       {_t('borrower')} AS borrower
FROM client_account_types
WHERE {_t('active')} = 'Yes'
  AND {_t('clntcode')} IN (SELECT {_t('clntcode')} FROM client_register)
"""

# Lower camel case of a logged column name: split on '_', '-' and white space; the first part
# lower-cased whole, every later part with an upper-case first letter.
_CAMEL_PARTS = (
    r"list_transform(regexp_split_to_array({col}, '[_\-\s]+'), "
    r"lambda p, i: CASE WHEN i = 1 THEN lower(p) ELSE upper(substr(p, 1, 1)) || lower(substr(p, 2)) END)"
)


def _camel(col: str) -> str:
    return f"array_to_string({_CAMEL_PARTS.format(col=col)}, '')"


LOWER_CAMEL_LOG_COLUMNS_SQL = f"SELECT DISTINCT logcolumn, {_camel('logcolumn')} AS name FROM change_log"

UPPER_CAMEL_LOG_COLUMNS_SQL = f"""
SELECT logcolumn, upper(substr(name, 1, 1)) || substr(name, 2) AS name
FROM (SELECT DISTINCT logcolumn, {_camel('logcolumn')} AS name FROM change_log)
"""

USABLE_LOG_CELLS_SQL = f"""
SELECT seqno, {_t('logtable')} AS logtable, {_t('tablekey1')} AS logkey, {_t('logaction')} AS logaction,
       {_camel(_t('logcolumn'))} AS "column", {_t('aftervalue')} AS aftervalue, logdatetime
FROM change_log
WHERE {_t('tablekey1')} <> '' AND aftervalue IS NOT NULL
"""

HOT_INSTRUMENT_CHANGES_SQL = f"""
WITH cells AS ({USABLE_LOG_CELLS_SQL}),
pairs AS (
  SELECT logkey, "column", COUNT(*) AS cells, MAX(logdatetime) AS last_change
  FROM cells WHERE logtable = 'Instrument' GROUP BY logkey, "column"
),
cut AS (SELECT MIN(cells) AS c FROM (SELECT cells FROM pairs ORDER BY cells DESC LIMIT 100))
SELECT logkey, "column", cells, last_change,
       CAST(DENSE_RANK() OVER (ORDER BY cells DESC) AS INTEGER) AS rank
FROM pairs WHERE cells >= (SELECT c FROM cut)
"""

PAGE_OF_ORDERS_SQL = """
SELECT position, mqdatetime, hostname, orderrefid, subaccountid, instrumentid, cashledgerdelta, instledgerdelta,
       mqstatus, mqdate, msgtext
FROM (SELECT *, row_number() OVER (ORDER BY mqdatetime NULLS FIRST, hostname NULLS FIRST, orderrefid NULLS FIRST,
                                           subaccountid NULLS FIRST, instrumentid NULLS FIRST,
                                           cashledgerdelta NULLS FIRST, instledgerdelta NULLS FIRST,
                                           mqstatus NULLS FIRST, mqdate NULLS FIRST, msgtext NULLS FIRST) AS position
      FROM queued_orders)
WHERE position BETWEEN 1001 AND 1100
"""

ALIGNED_KEY_TYPES_SQL = f"""
SELECT {_t('clientid')} AS clientid, CAST(accountseq AS VARCHAR) AS account, {_t('currencyid')} AS currencyid
FROM cash_accounts
"""

DEDUPED_TARGET_ACCOUNTS_SQL = f"""
SELECT {_CASH_ACCOUNT_COLUMNS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY clientid, accountseq, currencyid
    ORDER BY ledgerbal NULLS LAST, csettled NULLS LAST, cmanualhold NULLS LAST, cinactivebuy NULLS FIRST,
             cinactivesell NULLS FIRST, ctodaybuy NULLS FIRST, ctodaysell NULLS FIRST, ctodayconfirmbuy NULLS FIRST,
             ctodayconfirmsell NULLS FIRST, lastupdate NULLS FIRST) AS rn
  FROM ({TRIMMED_CASH_ACCOUNTS_SQL}))
WHERE rn = 1
"""

_DELTA = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"

PARSED_ORDER_DELTAS_SQL = f"""
SELECT mqdatetime, hostname, orderrefid,
       CASE WHEN regexp_matches({_t('cashledgerdelta')}, {_DELTA})
            THEN CAST({_t('cashledgerdelta')} AS DECIMAL(28,8)) END AS cash,
       CASE WHEN regexp_matches({_t('instledgerdelta')}, {_DELTA})
            THEN CAST({_t('instledgerdelta')} AS DECIMAL(28,8)) END AS qty,
       cashledgerdelta IS NULL OR regexp_matches({_t('cashledgerdelta')}, {_DELTA}) AS cash_ok,
       instledgerdelta IS NULL OR regexp_matches({_t('instledgerdelta')}, {_DELTA}) AS qty_ok
FROM queued_orders
"""

QUEUE_TOTALS_SQL = f"""
SELECT subaccountid, COUNT(*) AS orders,
       CAST(COALESCE(SUM(CASE WHEN regexp_matches({_t('cashledgerdelta')}, {_DELTA})
                              THEN abs(CAST({_t('cashledgerdelta')} AS DECIMAL(28,8))) END), 0) AS DECIMAL(28,8))
         AS cash_abs,
       CAST(COALESCE(SUM(CASE WHEN regexp_matches({_t('instledgerdelta')}, {_DELTA})
                              THEN abs(CAST({_t('instledgerdelta')} AS DECIMAL(28,8))) END), 0) AS DECIMAL(28,8))
         AS qty_abs
FROM queued_orders
WHERE mqstatus IS NOT NULL AND mqstatus <> 'Fail' AND mqdatetime >= TIMESTAMP '{CUTOFF}'
GROUP BY subaccountid
"""
