"""Reconcile two tables that should agree: classify every row and explain the breaks.

``reconcile`` compares a source table (one row per group, with an amount)
with a target table (rows keyed the same way, with a measure).  Every source
row and every unjoined target row lands in exactly one class:

* ``matched`` - both sides present and equal in absolute value (reason ``Match``);
* ``mismatch`` - both present but different, or the target measure is null;
  also any source row whose account is null (reason ``Abnormal account``);
* ``source_only`` - no target row with the same key;
* ``target_only`` - target rows with no source row, all repeats kept.

When a key has several target rows, the source row is compared with one of
them, chosen by the least measure (nulls last).  That choice is a partial
aggregation, so a key with very many repeated rows is collapsed map-side
instead of being gathered into one task; the target-only rows come from a
left-anti join, which adaptive execution can split when a key is skewed.

Mismatches are explained by *evidence*: functions that add columns to the
joined rows (in-flight amounts, queued orders, known issues), followed by a
reason expression that picks the first explanation that holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Evidence = Callable[[DataFrame], DataFrame]

MATCHED, MISMATCH, SOURCE_ONLY, TARGET_ONLY = "matched", "mismatch", "source_only", "target_only"
ABNORMAL_ACCOUNT = "Abnormal account"


@dataclass
class ReconcileSpec:
    """How two tables line up.

    ``keys`` pairs a source column with the target column it must equal
    (plain equality: a null key never joins).  ``amount`` is the source value
    and ``measure`` the target value compared with it.  ``choose_by`` lists
    target columns that pick one row among repeats, least first, nulls last;
    the measure always comes first.  ``account`` names the source column whose
    null marks an abnormal account.  Target columns appear in the result with
    ``target_prefix``; helper key columns listed in ``drop_target`` do not.
    """

    keys: Sequence[tuple[str, str]]
    amount: str
    measure: str
    choose_by: Sequence[str] = ()
    account: str | None = None
    target_prefix: str = "ttl_"
    drop_target: Sequence[str] = ()
    evidence: Sequence[Evidence] = field(default_factory=tuple)
    explain: Column | None = None


def choose_one_per_key(target: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One target row per key: the least by ``order`` (nulls last), then by every other column.

    Written as ``min(struct(...))`` so Spark aggregates map-side before the
    shuffle; fully equal rows are interchangeable, and ties on ``order`` are
    broken by the remaining columns so the choice is deterministic.
    """
    rest = [c for c in target.columns if c not in keys and c not in order]
    ranking = []
    for c in order:
        ranking += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_ord_{c}")]
    packed = F.struct(*ranking, F.struct(*[F.col(c) for c in target.columns if c not in keys]).alias("_row"))
    best = target.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in list(order) + rest])


def status_of(abnormal: Column, present: Column, amount: Column, measure: Column) -> Column:
    """Class of a source row; ``present`` tells whether it has a target row."""
    return (
        F.when(abnormal, F.lit(MISMATCH))
        .when(~present, F.lit(SOURCE_ONLY))
        .when(F.abs(amount) == F.abs(measure), F.lit(MATCHED))
        .otherwise(F.lit(MISMATCH))
    )


def reason_of(status: Column, abnormal: Column, explained: Column) -> Column:
    """Reason of a source row's class; ``explained`` is that of an ordinary mismatch."""
    return (
        F.when(abnormal, F.lit(ABNORMAL_ACCOUNT))
        .when(status == MATCHED, F.lit("Match"))
        .when(status == MISMATCH, explained)
        .cast("string")
    )


def reconcile(source: DataFrame, target: DataFrame, spec: ReconcileSpec) -> DataFrame:
    """Classify source and target rows; see the module docstring for the classes.

    Returns the source columns, the target columns with ``spec.target_prefix``,
    ``<prefix>balance`` (the measure), any evidence columns, ``status`` and
    ``reason``.  Unjoined sides are null.
    """
    p = spec.target_prefix
    tgt_keys = [t for _, t in spec.keys]
    order = [spec.measure] + [c for c in spec.choose_by if c != spec.measure]

    def prefixed(df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(c).alias(f"_tk{tgt_keys.index(c)}") for c in tgt_keys],
            *[F.col(c).alias(p + c) for c in target.columns if c not in spec.drop_target],
            F.col(spec.measure).alias(p + "balance"),
            F.lit(True).alias("_target"),
        )

    best = prefixed(choose_one_per_key(target, tgt_keys, order))
    cond = [source[s] == best[f"_tk{i}"] for i, (s, _) in enumerate(spec.keys)]
    joined = source.join(best, cond, "left").drop(*[f"_tk{i}" for i in range(len(tgt_keys))])

    amount, measure = F.col(spec.amount), F.col(p + "balance")
    present = F.col("_target").isNotNull()
    abnormal = F.col(spec.account).isNull() if spec.account else F.lit(False)
    joined = joined.withColumn("status", status_of(abnormal, present, amount, measure))
    for add in spec.evidence:
        joined = add(joined)
    explained = spec.explain if spec.explain is not None else F.lit(None).cast("string")
    joined = joined.withColumn("reason", reason_of(F.col("status"), abnormal, explained)).drop("_target")

    source_keys = source.select(*[F.col(s).alias(f"_sk{i}") for i, (s, _) in enumerate(spec.keys)])
    tgt_all = prefixed(target)
    anti = [tgt_all[f"_tk{i}"] == source_keys[f"_sk{i}"] for i in range(len(tgt_keys))]
    target_only = (
        tgt_all.join(source_keys, anti, "left_anti")
        .drop(*[f"_tk{i}" for i in range(len(tgt_keys))], "_target")
        .withColumn("status", F.lit(TARGET_ONLY))
        .withColumn("reason", F.lit(None).cast("string"))
    )
    return joined.unionByName(target_only, allowMissingColumns=True)
