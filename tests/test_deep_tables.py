"""Deep pages and lookups by key on stored tables: right rows, without sorting or reading all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import filters


@pytest.fixture(scope="module")
def numbers(spark):
    """1,000 rows: every value of ``v`` repeats 7 times, and a few are null."""
    v = F.when(F.col("id") % 250 != 0, F.floor(F.col("id") / 7).cast("int"))
    return spark.range(1000).select(v.alias("v"), "id").repartition(6).cache()


@pytest.mark.parametrize("skip, take", [(0, 5), (2, 4), (3, 30), (97, 8), (500, 100), (995, 20), (1000, 5), (4000, 5)])
def test_deep_pages_equal_ordinary_pages(numbers, skip, take):
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    ranges = [F.floor(F.col("v") / 50), F.floor(F.col("v") / 5)]  # pages and ties cross their borders
    got = filters.deep_page(numbers, order, skip, take, ranges)
    want = filters.page(numbers, order, skip, take)
    assert got.schema["position"].dataType == want.schema["position"].dataType
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_lookups_skip_files_outside_the_range_of_keys(spark, tmp_path):
    path = str(tmp_path / "log")
    spark.range(0, 80_000, 1, 8).selectExpr("id AS seqno", "id * 2 AS twice").write.parquet(path)
    keys = spark.createDataFrame([(41_000,), (41_007,), (41_007,), (None,)], "seqno long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = filters.lookup_by_key(spark.read.parquet(path), keys, ["seqno"])
        assert sorted(r.seqno for r in found.collect()) == [41_000, 41_007]
        leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
        read = [leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size())
                if leaves.apply(i).nodeName().startswith("Scan parquet")]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert read and max(read) <= 10_000
    assert filters.lookup_by_key(spark.read.parquet(path), keys.where("seqno < 0"), ["seqno"]).count() == 0
