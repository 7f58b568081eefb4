"""Declared schemas of every table the jobs read or write.

Amounts are ``decimal(28,8)`` and never floating point; change times are
timestamps without zone.  Version tables are described by ``StructType``s
that drive both the pivot of the change log and the casts of its values.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(28, 8)
STR = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
INT = T.IntegerType()
LONG = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLIENT_REGISTER = _struct(("clntcode", STR), ("clntname", STR), ("status", STR), ("opendate", DATE))
CLIENT_ACCOUNT_TYPES = _struct(
    ("clntcode", STR), ("accttype", STR), ("lender", STR), ("borrower", STR), ("active", STR)
)
CLIENT_SETTLEMENT = _struct(("clntcode", STR), ("accttype", STR), ("settlemethod", STR))
MARKET_MAP = _struct(("market", STR), ("ttlmarketid", STR), ("ttlboardid", STR))

CASH_MOVEMENTS = _struct(
    ("clntcode", STR), ("accttype", STR), ("market", STR), ("ccy", STR), ("balancetype", STR),
    ("amount", DEC), ("movedate", DATE), ("accountnature", STR),
)
POSITION_MOVEMENTS = _struct(
    ("clntcode", STR), ("accttype", STR), ("market", STR), ("tradingccy", STR), ("instrument", STR),
    ("balancetype", STR), ("amount", DEC), ("movedate", DATE), ("accountnature", STR),
)

CASH_ACCOUNTS = _struct(
    ("clientid", STR), ("accountseq", INT), ("currencyid", STR),
    ("ledgerbal", DEC), ("csettled", DEC), ("cmanualhold", DEC),
    ("cinactivebuy", DEC), ("cinactivesell", DEC), ("ctodaybuy", DEC), ("ctodaysell", DEC),
    ("ctodayconfirmbuy", DEC), ("ctodayconfirmsell", DEC), ("lastupdate", TS),
)
POSITION_ACCOUNTS = _struct(
    ("clientid", STR), ("tradingaccseq", INT), ("marketid", STR), ("instrumentid", STR),
    ("ledgerqty", DEC), ("tsettled", DEC), ("tmanualhold", DEC),
    ("tinactivebuy", DEC), ("tinactivesell", DEC), ("ttodaybuy", DEC), ("ttodaysell", DEC),
    ("ttodayconfirmbuy", DEC), ("ttodayconfirmsell", DEC), ("lastupdate", TS),
)

# Target balances as they were on several as-at dates.
CASH_ACCOUNTS_DAILY, POSITION_ACCOUNTS_DAILY = (
    T.StructType([T.StructField("asatdate", DATE), *(f for f in today.fields if f.name != "lastupdate")])
    for today in (CASH_ACCOUNTS, POSITION_ACCOUNTS)
)

QUEUED_ORDERS = _struct(
    ("mqdatetime", TS), ("hostname", STR), ("orderrefid", STR), ("subaccountid", STR),
    ("instrumentid", STR), ("cashledgerdelta", STR), ("instledgerdelta", STR), ("mqstatus", STR),
    ("mqdate", DATE), ("msgtext", STR),
)
CASH_ISSUES = _struct(("clientid", STR), ("ccy", STR), ("issueamt", DEC), ("rem", STR))
POSITION_ISSUES = _struct(
    ("clientid", STR), ("ttlmarketid", STR), ("instrument", STR), ("issueamt", DEC), ("rem", STR)
)

CHANGE_LOG = _struct(
    ("seqno", LONG), ("logtable", STR),
    ("tablekey1", STR), ("tablekey2", STR), ("tablekey3", STR), ("tablekey4", STR),
    ("tablekey5", STR), ("tablekey6", STR), ("tablekey7", STR),
    ("logcolumn", STR), ("logaction", STR), ("fielddescription", STR), ("beforevalue", STR),
    ("aftervalue", STR), ("logdatetime", TS), ("loghostname", STR), ("logusername", STR),
    ("timestamp", T.BinaryType()),
)

TABLES: dict[str, T.StructType] = {
    "client_register": CLIENT_REGISTER,
    "client_account_types": CLIENT_ACCOUNT_TYPES,
    "client_settlement": CLIENT_SETTLEMENT,
    "market_map": MARKET_MAP,
    "cash_movements": CASH_MOVEMENTS,
    "position_movements": POSITION_MOVEMENTS,
    "cash_accounts": CASH_ACCOUNTS,
    "position_accounts": POSITION_ACCOUNTS,
    "cash_accounts_daily": CASH_ACCOUNTS_DAILY,
    "position_accounts_daily": POSITION_ACCOUNTS_DAILY,
    "queued_orders": QUEUED_ORDERS,
    "cash_issues": CASH_ISSUES,
    "position_issues": POSITION_ISSUES,
    "change_log": CHANGE_LOG,
}

# Version tables, listed by type: strings, decimals, timestamps, integers.
_INSTRUMENT_STRINGS = (
    "instrument market name shortname cname cshortname instrumentclass prodcode active series "
    "suspended tradingccy exchangecode exchangeinternalcode bloomberg reuter isin sedol "
    "electronicclearing shortsell fee1 fee2 fee3 fee4 fee5 fee6 fee7 fee8 fee9 fee10 category "
    "spreadtablecode statusflag instrumenttype illiquidcollateralcalculation syncref undermarket "
    "understock instdepotcode instlocation interestratecategory nobuy nosell sellonlybycsc "
    "globalinstrumenttype idcinstrumenttype tier loghostname logusername"
).split()
_INSTRUMENT_DECIMALS = (
    "lotsize price transactionvaluelimit transactionqtylimit dailyvaluelimit dailyqtylimit "
    "marginpercent pricecap calculationprice parvalue lastsuspendprice collateralratio"
).split()
_INSTRUMENT_TIMESTAMPS = (
    "date expirydate firstdealingdate lastdealingdate dateoflisted suspendfrom navdate logdatetime"
).split()

_EXT_STRINGS = (
    "instrument market defaultchargeccy priceinpercentoramount fundhouse instrumentsection "
    "couponperiod convertinstrument convertmarket convertdepot convertlocation elitype settlemode "
    "issuer roundingtype syncref underindex aastocks pshk isstaffexemption virtualasset "
    "loghostname logusername"
).split()
_EXT_DECIMALS = (
    "couponrate totalissuedshares issueprice strikeprice strikepriceupper fundhousefee "
    "additionalfee minredemptedamount minremainingamount callprice"
).split()
_EXT_TIMESTAMPS = "date lastcoupondate nextcoupondate instsettledate logdatetime".split()
_EXT_INTS = "rateperiod confirmdays settledays unitrounding shorttradedays".split()

INSTRUMENT_VERSION = T.StructType(
    [T.StructField(n, STR) for n in _INSTRUMENT_STRINGS]
    + [T.StructField(n, DEC) for n in _INSTRUMENT_DECIMALS]
    + [T.StructField(n, TS) for n in _INSTRUMENT_TIMESTAMPS]
)
INSTRUMENT_EXT_VERSION = T.StructType(
    [T.StructField(n, STR) for n in _EXT_STRINGS]
    + [T.StructField(n, DEC) for n in _EXT_DECIMALS]
    + [T.StructField(n, TS) for n in _EXT_TIMESTAMPS]
    + [T.StructField(n, INT) for n in _EXT_INTS]
)

# Logged table name -> version row schema.
VERSION_TABLES: dict[str, T.StructType] = {
    "Instrument": INSTRUMENT_VERSION,
    "InstrumentExt": INSTRUMENT_EXT_VERSION,
}

# Columns of a version row that come from the change set itself, not from its cells.
STAMP_COLUMNS = ("date", "logdatetime", "loghostname", "logusername")

CASH_REPORT_HEADER = (
    "clntCode", "accounts", "ccy", "balance", "ttl-clientid", "ttl-accountseq",
    "ttl-currencyid", "ttl-ledgerbal", "reason",
)
POSITION_REPORT_HEADER = (
    "clntCode", "accounts", "instrument", "marketId", "balance", "ttl-clntCode",
    "ttl-accounts", "ttl-instrument", "ttl-marketId", "ttl-balance", "reason",
)
