"""What the trained operators share: the split into learning and held-out rows, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str | Column) -> Column:
    """True for the third of ids that no model learns from: CRC-32 of the id as text leaves 1 modulo 3."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sample_ids(rows: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """``(id, label)`` of at most ``per_label`` rows per label, spread evenly by a hash of the id.

    A label's rows are thinned out by its count first, so that only about as
    many as are wanted ever meet in one task.
    """
    known = rows.select(id_col, label_col).where(f"`{id_col}` IS NOT NULL AND `{label_col}` IS NOT NULL")
    place = f"xxhash64(`{id_col}`, 7)"
    return known.join(known.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n")), label_col).where(
        f"pmod({place}, 1000000) * _n < {int(1.2 * per_label) * 1_000_000}"
    ).withColumn(
        "_place", F.expr(f"row_number() OVER (PARTITION BY `{label_col}` ORDER BY {place}, `{id_col}`)")
    ).where(F.col("_place") <= per_label).select(id_col, label_col)
