"""Version-history replay: hand-worked cases and a full comparison with the plain-Python rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from conftest import table_dirs
from ledgerlens.operators.replay import ReplaySpec, latest_versions, replay
from ledgerlens.plans.history import INSTRUMENT, INSTRUMENT_EXT
from ledgerlens.schemas import CHANGE_LOG
from replay_reference import parse_date, replay_reference

T0 = dt.datetime(2025, 3, 1, 9, 0)


def _log(spark, cells):
    """Change-log rows from (seqno, key, action, column, value, time) tuples; made up for the test."""
    rows = []
    for seq, key, action, column, value, when in cells:
        rows.append((seq, "Instrument", key, "HK", None, None, None, None, None, column, action, None, None,
                     value, when, "ws-1", f"user{seq % 3}", b"\x00" * 8))
    return spark.createDataFrame(rows, CHANGE_LOG)


def _versions(spark, cells, spec=INSTRUMENT):
    out = replay(_log(spark, cells), spec)
    v = {(r.logkey, r.logaction, r.logdatetime): r for r in out.versions.collect()}
    rej = {(r.logkey, r.phase, r.logdatetime): r.error for r in out.rejects.collect()}
    return v, rej


def test_update_carries_earlier_values_and_insert_starts_empty(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=1)
    v, rej = _versions(spark, [
        (1, "0001", "INSERT", "Instrument", "0001", t1),
        (2, "0001", "INSERT", "LotSize", "100", t1),
        (3, "0001", "INSERT", "Price", "12.50", t1),
        (4, "0001", "UPDATE", "Price", "13", t2),
        (5, "0001", "INSERT", "Name", "Re-listed", t3),
    ])
    assert not rej
    assert v[("0001", "INSERT", t1)].lotsize == Decimal("100")
    upd = v[("0001", "UPDATE", t2)]
    assert (upd.lotsize, upd.price, upd.instrument) == (Decimal("100"), Decimal("13"), "0001")
    again = v[("0001", "INSERT", t3)]
    assert (again.name, again.lotsize, again.price) == ("Re-listed", None, None)
    assert again.date == dt.datetime(2025, 3, 2)


def test_successive_updates_are_distinct_versions(spark):
    times = [T0 + dt.timedelta(minutes=i) for i in range(4)]
    cells = [(1, "K", "INSERT", "Price", "1", times[0])]
    cells += [(10 + i, "K", "UPDATE", "Price", str(i + 2), times[i + 1]) for i in range(3)]
    v, _ = _versions(spark, cells)
    assert [v[("K", "UPDATE", t)].price for t in times[1:]] == [Decimal(2), Decimal(3), Decimal(4)]


def test_least_seqno_value_wins_and_null_never_resets(spark):
    t1, t2 = T0, T0 + dt.timedelta(hours=1)
    v, _ = _versions(spark, [
        (5, "K", "INSERT", "Price", "7", t1),
        (3, "K", "INSERT", "Price", "6", t1),
        (4, "K", "INSERT", "Name", "n", t1),
        (8, "K", "UPDATE", "Name", None, t2),
        (9, "K", "UPDATE", "Unknown_Column", "x", t2),
    ])
    assert v[("K", "INSERT", t1)].price == Decimal(6)
    upd = v[("K", "UPDATE", t2)]
    assert (upd.name, upd.price) == ("n", Decimal(6))


def test_insert_before_update_at_equal_time(spark):
    v, rej = _versions(spark, [
        (2, "K", "UPDATE", "Price", "2", T0),
        (1, "K", "INSERT", "Price", "1", T0),
    ])
    assert not rej
    assert v[("K", "UPDATE", T0)].price == Decimal(2)


def test_rejects_orphan_bad_value_and_failed_base(spark):
    t = [T0 + dt.timedelta(hours=i) for i in range(6)]
    v, rej = _versions(spark, [
        (1, "K", "UPDATE", "Price", "1", t[0]),          # no insert yet
        (2, "K", "INSERT", "Price", "abc", t[1]),        # unreadable number
        (3, "K", "UPDATE", "Name", "x", t[2]),           # its insert was rejected
        (4, "K", "UPDATE", "LotSize", "", t[3]),         # empty text for a number, and base failed
        (5, "K", "INSERT", "Price", "5", t[4]),
        (6, "K", "UPDATE", "Name", "y", t[5]),
    ])
    assert rej == {
        ("K", "UPDATE", t[0]): "orphan_update",
        ("K", "INSERT", t[1]): "bad_value",
        ("K", "UPDATE", t[2]): "failed_base",
        ("K", "UPDATE", t[3]): "bad_value",
    }
    last = v[("K", "UPDATE", t[5])]
    assert (last.price, last.name) == (Decimal(5), "y")


def test_rejected_update_contributes_nothing(spark):
    t = [T0 + dt.timedelta(hours=i) for i in range(3)]
    v, rej = _versions(spark, [
        (1, "K", "INSERT", "Price", "1", t[0]),
        (2, "K", "UPDATE", "Price", "2", t[1]),
        (3, "K", "UPDATE", "Name", "kept?", t[1]),
        (4, "K", "UPDATE", "ExpiryDate", "31/02/2025", t[1]),
        (5, "K", "UPDATE", "Name", "z", t[2]),
    ])
    assert rej == {("K", "UPDATE", t[1]): "bad_value"}
    last = v[("K", "UPDATE", t[2])]
    assert (last.price, last.name) == (Decimal(1), "z")


def test_keys_are_trimmed_and_empty_keys_dropped(spark):
    v, _ = _versions(spark, [
        (1, " K\t", "INSERT", "Price", " 3 ", T0),
        (2, "  ", "INSERT", "Price", "4", T0),
    ])
    assert list(v) == [("K", "INSERT", T0)]
    assert v[("K", "INSERT", T0)].price == Decimal(3)


def test_busy_key_spanning_many_chunks(spark):
    """One key changed over many days gives the same rows whatever the scan chunk."""
    cells = [(1, "HOT", "INSERT", "Price", "1", T0)]
    for i in range(1, 60):
        cells.append((10 * i, "HOT", "UPDATE", "Price" if i % 2 else "Name", str(i), T0 + dt.timedelta(hours=7 * i)))
    log = _log(spark, cells)
    by_day = replay(log, INSTRUMENT).versions
    by_hour = replay(log, ReplaySpec("Instrument", INSTRUMENT.schema, chunk="hour")).versions
    assert Counter(by_day.collect()) == Counter(by_hour.collect())
    ref, _ = replay_reference([r.asDict() for r in log.collect()], "Instrument", INSTRUMENT.schema)
    assert Counter(tuple(r) for r in by_day.collect()) == Counter(ref)


def test_keys_go_on_from_task_to_task_and_batch_to_batch(spark):
    """Change sets cut by batches, and a key whose history many tasks share, give the rows of the plain rules."""
    cells, texts = [], ("1", "2.5", None, "bad")
    for i in range(160):
        action = "INSERT" if i % 37 == 5 else "UPDATE"
        for j, column in enumerate(("Price", "Name", "LotSize", "Price")[: 1 + i % 4]):
            value = texts[(i // 11 + j) % 4] if i % 9 == 0 else str(i + j)
            cells.append((4 * i + j, "HOT" if i % 8 else f"K{i % 3}", action, column, value, T0 + dt.timedelta(hours=9 * i)))
    log = _log(spark, cells)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    was, adaptive = spark.conf.get(name), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set(name, 3)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        out = replay(log, INSTRUMENT)
        got = Counter(tuple(r) for r in out.versions.collect()), Counter(tuple(r) for r in out.rejects.collect())
    finally:
        spark.conf.set(name, was)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    want = replay_reference([r.asDict() for r in log.collect()], "Instrument", INSTRUMENT.schema)
    assert got == tuple(Counter(w) for w in want) and got[0] and got[1]


def _shuffled(df) -> str:
    """What the plan's shuffles move, as the plan's text names it."""
    text = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return "\n".join(part for part in text.split("\n\n") if ") Exchange" in part.split("\n")[0])


def test_version_rows_are_not_shuffled(spark):
    """Values are carried without a shuffle of version rows, and checking these moves no texts but their key."""
    from ledgerlens.plans.history import version_table_validation

    versions = replay(_log(spark, [(1, "K", "INSERT", "Name", "n", T0), (2, "K", "UPDATE", "Price", "2", T0)]), INSTRUMENT).versions
    checked = version_table_validation(versions).select("logkey", "valid", "problems")
    moved = [part for part in _shuffled(checked).split("Input")[1:] if "_part" not in part]
    assert moved and not any("name#" in part for part in moved)
    assert [(r.valid, r.problems) for r in checked.collect()] == [(False, ["null_key"])] * 2


def test_latest_versions_prefers_update_at_equal_time(spark):
    v = replay(_log(spark, [
        (1, "K", "INSERT", "Price", "1", T0),
        (2, "K", "UPDATE", "Price", "2", T0),
        (3, "L", "INSERT", "Price", "3", T0 + dt.timedelta(days=400)),
    ]), INSTRUMENT).versions
    latest = {r.logkey: (r.logaction, r.price) for r in latest_versions(v).collect()}
    assert latest == {"K": ("UPDATE", Decimal(2)), "L": ("INSERT", Decimal(3))}
    import pyspark.sql.functions as F
    as_of = latest_versions(v, F.lit(T0 + dt.timedelta(days=1)).cast("timestamp_ntz")).collect()
    assert [(r.logkey, r.logaction) for r in as_of] == [("K", "UPDATE")]


@pytest.mark.parametrize("text, want", [
    ("Sep 12 2025  9:22PM", dt.datetime(2025, 9, 12, 21, 22)),
    ("September 12 2025 9:22 am", dt.datetime(2025, 9, 12, 9, 22)),
    ("20 Aug 2035", dt.datetime(2035, 8, 20)),
    ("20 August 2035", dt.datetime(2035, 8, 20)),
    ("2035-08-20", dt.datetime(2035, 8, 20)),
    ("2025/08/20", dt.datetime(2025, 8, 20)),
    ("20/08/2035", dt.datetime(2035, 8, 20)),
    ("2025-08-20 13:14:15", dt.datetime(2025, 8, 20)),
    ("1/2/2024", dt.datetime(2024, 2, 1)),
    ("31/02/2025", None),
    ("01/02/03", None),
    ("TBC", None),
    ("", None),
    ("2025-13-01", None),
])
def test_mixed_dates(spark, text, want):
    from ledgerlens.functions.values import parse_mixed_date

    got = spark.createDataFrame([(text,)], "t string").select(parse_mixed_date("t").alias("p")).first().p
    assert got == want
    assert parse_date(text) == want


@pytest.fixture(scope="module")
def logs(spark, data_dir):
    out = []
    for root in table_dirs(data_dir):
        log = spark.read.schema(CHANGE_LOG).parquet(f"{root}/change_log.parquet")
        out.append((log, [r.asDict() for r in log.collect()]))
    return out


@pytest.mark.parametrize("spec", [INSTRUMENT, INSTRUMENT_EXT], ids=["Instrument", "InstrumentExt"])
def test_replay_equals_plain_rules_on_tables(logs, spec):
    for log, rows in logs:
        out = replay(log, spec)
        want_v, want_r = replay_reference(rows, spec.table, spec.schema)
        got_v = Counter(tuple(r) for r in out.versions.collect())
        got_r = Counter(tuple(r) for r in out.rejects.collect())
        assert got_r == Counter(want_r), (got_r - Counter(want_r), Counter(want_r) - got_r)
        assert got_v == Counter(want_v), (list(got_v - Counter(want_v))[:3], list(Counter(want_v) - got_v)[:3])


def test_latest_and_as_of_equal_plain_rules_on_tables(logs):
    moment = dt.datetime(2025, 6, 30)
    for log, rows in logs:
        versions = replay(log, INSTRUMENT).versions
        want_v, _ = replay_reference(rows, "Instrument", INSTRUMENT.schema)
        t_at = 2 + [f.name for f in INSTRUMENT.schema.fields].index("logdatetime")

        def pick(rows_, upto=None):
            best = {}
            for r in rows_:
                if upto is not None and r[t_at] > upto:
                    continue
                k = (r[t_at], r[1] == "UPDATE")
                if r[0] not in best or k > best[r[0]][0]:
                    best[r[0]] = (k, r)
            return Counter(r for _, r in best.values())

        import pyspark.sql.functions as F
        assert Counter(tuple(r) for r in latest_versions(versions).collect()) == pick(want_v)
        as_of = latest_versions(versions, F.lit(moment).cast("timestamp_ntz"))
        assert Counter(tuple(r) for r in as_of.collect()) == pick(want_v, moment)


def test_typed_values_and_dates_equal_plain_rules(spark, data_dir):
    from ledgerlens import jobs
    from replay_reference import read_value

    kinds = {f.name: f.dataType for f in INSTRUMENT.schema.fields}
    for root in table_dirs(data_dir):
        for r in jobs.typed_log_values(spark, root).collect():
            want, ok = read_value(r.aftervalue, kinds[r.column])
            assert r.ok == ok, r
            assert r.coltype == kinds[r.column].simpleString()
            if not ok:
                assert r.value_text is None
            elif isinstance(want, Decimal):
                assert Decimal(r.value_text) == want, r
            elif isinstance(want, dt.datetime):
                assert dt.datetime.fromisoformat(r.value_text) == want, r
            else:
                assert r.value_text == str(want), r
        for r in jobs.parse_mixed_dates(spark, root).collect():
            assert r.parsed == parse_date(r.text), r


def test_pivot_changes_take_each_columns_first_value(spark, data_dir):
    from collections import defaultdict

    from ledgerlens import jobs
    from replay_reference import camel, trim

    text_cols = [c for c in INSTRUMENT.columns if c not in ("date", "logdatetime", "loghostname", "logusername")]
    for root in table_dirs(data_dir):
        rows = spark.read.schema(CHANGE_LOG).parquet(f"{root}/change_log.parquet").collect()
        sets = defaultdict(list)
        for r in rows:
            key = trim(r.tablekey1)
            if r.logtable == "Instrument" and r.logaction in ("INSERT", "UPDATE") and key:
                sets[(key, r.logaction, r.logdatetime)].append(r)
        want = {}
        for k, cells in sets.items():
            cells.sort(key=lambda c: c.seqno)
            values = {}
            for c in cells:
                name = camel(trim(c.logcolumn))
                if name in text_cols and name not in values and c.aftervalue is not None:
                    values[name] = trim(c.aftervalue)
            want[k] = tuple(values.get(c) for c in text_cols)
        got = {(r.logkey, r.logaction, r.logdatetime): tuple(r[c] for c in text_cols)
               for r in jobs.pivot_changes(spark, root).collect()}
        assert got == want
