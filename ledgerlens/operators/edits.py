"""Bulk edits of a table, each returning the edited table as a new DataFrame.

Plain Parquet tables are immutable, so an edit is a transformation whose
result is written to a new location (or appended, for inserts).  Conditions
follow SQL: a row whose condition is unknown is neither updated nor deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _value(df: DataFrame, name: str, value) -> Column:
    dtype = df.schema[name].dataType
    return (value if isinstance(value, Column) else F.lit(value)).cast(dtype)


def append_rows(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Every row of ``df`` and of ``batch``, all columns as given, nulls and repeats kept."""
    return df.unionByName(batch.select(*df.columns))


def apply_defaults(batch: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Null values of the listed columns take the table defaults; other nulls stay."""
    return batch.select(
        *[
            F.coalesce(F.col(c), _value(batch, c, defaults[c])).alias(c) if c in defaults else F.col(c)
            for c in batch.columns
        ]
    )


def append_with_defaults(df: DataFrame, batch: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return append_rows(df, apply_defaults(batch.select(*df.columns), defaults))


def update_where(df: DataFrame, condition: Column, values: Mapping[str, object]) -> DataFrame:
    """Set every given column on matching rows, a null value written as null."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, _value(df, c, v)).otherwise(F.col(c)) for c, v in values.items()})


def patch_where(df: DataFrame, condition: Column, values: Mapping[str, object]) -> DataFrame:
    """Set only the non-null given values on matching rows."""
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, F.coalesce(_value(df, c, v), F.col(c))).otherwise(F.col(c)) for c, v in values.items()}
    )


def _keyed(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    renamed = changes.select(
        *[F.col(c).alias(c) for c in key],
        *[F.col(c).alias(f"_new_{c}") for c in changes.columns if c not in key],
        F.lit(True).alias("_changed"),
    )
    return df.join(renamed, list(key), "left")


def update_by_key(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Existing rows whose key has a change take all its columns, nulls included; nothing is inserted.

    ``changes`` must have unique keys.
    """
    joined = _keyed(df, changes, key)
    cols = [
        F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c not in key and c in changes.columns else F.col(c)
        for c in df.columns
    ]
    return joined.select(*cols)


def patch_by_key(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Existing rows take the non-null columns of the change with their key."""
    joined = _keyed(df, changes, key)
    cols = [
        F.when(F.col("_changed"), F.coalesce(F.col(f"_new_{c}"), F.col(c))).otherwise(F.col(c)).alias(c)
        if c not in key and c in changes.columns else F.col(c)
        for c in df.columns
    ]
    return joined.select(*cols)


def upsert_by_key(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge: a key in ``changes`` takes the change row entirely, new keys are inserted, others stay.

    Running the merge twice gives the same table.
    """
    marked = changes.select(*df.columns).withColumn("_changed", F.lit(True))
    kept = df.join(marked.select(*key), list(key), "left_anti")
    return kept.unionByName(marked.drop("_changed"))


def delete_where(df: DataFrame, condition: Column | None) -> DataFrame:
    """Remove rows where ``condition`` is true; unknown keeps the row; no condition removes all."""
    if condition is None:
        return df.where(F.lit(False))
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_by_key(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove rows whose key is in ``keys``; keys not present change nothing."""
    return df.join(keys.select(*key), list(key), "left_anti")
