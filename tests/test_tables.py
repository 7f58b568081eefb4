"""Cleaning expressions, filters and bulk edits on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.text import alias_currency, encode_account_type, lower_camel_case, trim_ascii, upper_camel_case
from ledgerlens.functions.values import decimal_text, integer_text, read_as, signed_decimal_text
from ledgerlens.operators import edits, filters
from ledgerlens.schemas import DEC
from pyspark.sql import types as T


def _one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("name, lower, upper", [
    ("user_info_list", "userInfoList", "UserInfoList"),
    ("LotSize", "lotsize", "Lotsize"),
    ("Lot_Size", "lotSize", "LotSize"),
    ("_lot", "Lot", "Lot"),
    (" Price", "Price", "Price"),
    ("last-update-by", "lastUpdateBy", "LastUpdateBy"),
    ("a  b\tc", "aBC", "ABC"),
    (None, None, None),
])
def test_camel_case(spark, name, lower, upper):
    assert _one(spark, name, lower_camel_case) == lower
    assert _one(spark, name, upper_camel_case) == upper


def test_trim_keeps_inner_and_non_ascii_blanks(spark):
    assert _one(spark, "\t\n K1 \x00\x1f ", trim_ascii) == "K1"
    assert _one(spark, " K 1　", trim_ascii) == " K 1　"
    assert _one(spark, None, trim_ascii) is None


@pytest.mark.parametrize("code, iso", [("RMB", "CNY"), ("YEN", "JPY"), ("rmb", "rmb"), (" RMB", " RMB"), (None, None)])
def test_currency_aliases(spark, code, iso):
    assert _one(spark, code, alias_currency) == iso


@pytest.mark.parametrize("code, num", [("CASH", 1), ("MRGN", 2), ("DVP", 3), ("SBL", 4), ("SBLLender", 5),
                                       ("cash", None), ("CASH ", None), (None, None)])
def test_account_type_codes(spark, code, num):
    assert _one(spark, code, encode_account_type) == num


@pytest.mark.parametrize("text, want", [
    ("12.50", Decimal("12.5")), ("-1e3", Decimal("-1000")), (".5", Decimal("0.5")), ("1.", Decimal("1")),
    ("0.000000005", Decimal("0.00000001")), ("1.2.3", None), ("1,200.00", None), ("", None), ("N/A", None),
    ("1" * 21, None), ("1" * 20, Decimal("1" * 20)),
])
def test_decimal_text(spark, text, want):
    assert _one(spark, text, decimal_text) == want


@pytest.mark.parametrize("text, want", [("12", 12), ("-3", -3), ("T+2", None), ("1.0", None), ("", None),
                                        ("99999999999", None)])
def test_integer_text(spark, text, want):
    assert _one(spark, text, integer_text) == want


def test_order_delta_text(spark):
    assert _one(spark, "-19.50", signed_decimal_text) == Decimal("-19.5")
    assert _one(spark, "1e3", signed_decimal_text) is None


def test_boolean_text(spark):
    assert [_one(spark, t, lambda c: read_as(c, T.BooleanType())) for t in ("TRUE", "yes", "1", None)] == [
        True, False, False, None
    ]


def _accounts(spark):
    return spark.createDataFrame(
        [("A", "JPY", Decimal(1), Decimal(2)), ("B", " JPY", Decimal(3), Decimal(4)), ("C", None, Decimal(5), None),
         ("D", "USD", None, Decimal(6))],
        "id string, ccy string, hold decimal(28,8), buy decimal(28,8)",
    )


def test_update_and_patch_where(spark):
    df = _accounts(spark)
    cond = trim_ascii("ccy") == "JPY"
    upd = {r.id: (r.hold, r.buy) for r in edits.update_where(df, cond, {"hold": 0, "buy": None}).collect()}
    assert upd == {"A": (0, None), "B": (0, None), "C": (5, None), "D": (None, 6)}
    pat = {r.id: (r.hold, r.buy) for r in edits.patch_where(df, cond, {"hold": 0, "buy": None}).collect()}
    assert pat == {"A": (0, 2), "B": (0, 4), "C": (5, None), "D": (None, 6)}


def test_delete_where_keeps_unknown(spark):
    df = _accounts(spark)
    assert sorted(r.id for r in edits.delete_where(df, F.col("ccy") == "USD").collect()) == ["A", "B", "C"]
    assert edits.delete_where(df, None).count() == 0


def test_key_edits(spark):
    markets = spark.createDataFrame([("HK", "HKEX", "MAIN"), ("US", "US", "NYSE"), ("SG", "SGX", None)],
                                    "market string, ttlmarketid string, ttlboardid string")
    changes = spark.createDataFrame([("HK", "hkex", None), ("ZZ", "ZZX", "MAIN")],
                                    "market string, ttlmarketid string, ttlboardid string")
    upd = sorted(tuple(r) for r in edits.update_by_key(markets, changes, ["market"]).collect())
    assert upd == [("HK", "hkex", None), ("SG", "SGX", None), ("US", "US", "NYSE")]
    pat = sorted(tuple(r) for r in edits.patch_by_key(markets, changes, ["market"]).collect())
    assert pat == [("HK", "hkex", "MAIN"), ("SG", "SGX", None), ("US", "US", "NYSE")]
    once = edits.upsert_by_key(markets, changes, ["market"])
    twice = edits.upsert_by_key(once, changes, ["market"])
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect()) == [
        ("HK", "hkex", None), ("SG", "SGX", None), ("US", "US", "NYSE"), ("ZZ", "ZZX", "MAIN")
    ]
    keys = spark.createDataFrame([("US",), ("US",), ("XX",)], "market string")
    assert sorted(r.market for r in edits.delete_by_key(markets, keys, ["market"]).collect()) == ["HK", "SG"]
    assert [r.market for r in filters.lookup_by_key(markets, keys, ["market"]).collect()] == ["US"]


def test_append_with_defaults(spark):
    table = spark.createDataFrame([("a", "Success")], "id string, status string")
    batch = spark.createDataFrame([("b", None), ("c", "Fail")], "id string, status string")
    out = sorted(tuple(r) for r in edits.append_with_defaults(table, batch, {"status": "Pending"}).collect())
    assert out == [("a", "Success"), ("b", "Pending"), ("c", "Fail")]


def test_filters_follow_sql_nulls(spark):
    df = spark.createDataFrame([("HKEX", Decimal(0)), ("US", Decimal(10001)), ("SGX", None), (None, Decimal(5))],
                               "m string, amt decimal(28,8)")
    ids = lambda cond: sorted((r.m or "-") for r in filters.keep(df, cond).collect())
    assert ids(filters.in_list("m", ["HKEX", "US"])) == ["HKEX", "US"]
    assert ids(filters.in_list("m", ["HKEX", "US"], negate=True)) == ["SGX"]
    assert ids(filters.in_list("m", ["HKEX", None], negate=True)) == []
    assert ids(filters.between("amt", 0, 10000)) == ["-", "HKEX"]
    assert ids(filters.between("amt", 0, 10000, negate=True)) == ["US"]
    assert ids(filters.any_of([])) == ["-", "HKEX", "SGX", "US"]
    assert ids(filters.any_of([[], [F.col("m") == "US"], [F.col("amt") > 1, F.col("m").isNull()]])) == ["-", "US"]
    assert ids(filters.like_insensitive("m", "%e%")) == ["HKEX"]
    assert ids(filters.like("m", "_S%")) == ["US"]
    assert ids(filters.like("m", "_S%", negate=True)) == ["HKEX", "SGX"]
    with pytest.raises(ValueError):
        filters.compare("m", "=", None)
    with pytest.raises(ValueError):
        filters.on_dates("m", [])


def test_page_numbers_rows_over_the_whole_order(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)] + [(3, 3)], "a int, b int")
    page = filters.page(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()], 10, 5).collect()
    everything = sorted((r.a, r.b) for r in df.collect())
    assert [(r.position, r.a, r.b) for r in page] == [(11 + i, *everything[10 + i]) for i in range(5)]


def test_dec_type_is_exact():
    assert DEC == T.DecimalType(28, 8)


def test_order_dates(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 22),), (dt.date(2025, 12, 24),)], "d date")
    assert filters.keep(df, filters.on_dates("d", ["2025-12-22", "2025-12-23"])).count() == 1
