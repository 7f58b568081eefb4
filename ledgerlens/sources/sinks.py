"""Where results are written, and how reruns and stops are made safe.

* partitioned results replace everything their run owns, such as one as-at
  date, and leave the rest alone;
* full refreshes overwrite the whole table;
* appends add files without rewriting existing ones;
* a merge writes a new snapshot and switches one pointer file, so readers see
  either the old or the new table, never a mix;
* reports are headed CSV folders written in report order.

Every write goes through Spark's commit protocol: tasks write to a staging
area and the job commits at the end, so a stopped run leaves no partial
partition behind and a rerun produces the same output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import state_path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote and no longer reads."""
    fs, p, _ = _hadoop_fs(spark, path)
    fs.delete(p, True)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder name in the session's shared checkpoint folder; what was written there is removed at the end."""
    path = state_path(spark, f"scratch-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        remove_own(spark, path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    fs, p, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def replace_owned(df: DataFrame, path: str, owned: dict[str, str], partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as everything a partitioned table holds for ``owned``, such as ``{"asat_date": "2025-12-31"}``.

    All older partitions below it are replaced, also those for which the new
    result has no rows.
    """
    folder = "/".join([path.rstrip("/"), *(f"{name}={value}" for name, value in owned.items())])
    writer = df.drop(*owned).write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def full_refresh(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Add ``df``'s rows as new files; existing files are not rewritten."""
    df.write.mode("append").parquet(path)


def write_when_any(df: DataFrame, path: str, owned: dict[str, str], partition_by: Sequence[str]) -> bool:
    """``replace_owned`` if ``df`` has rows or replaces older ones; returns whether it has rows."""
    some = not df.isEmpty()
    if some or path_exists(df.sparkSession, "/".join([path.rstrip("/"), *(f"{k}={v}" for k, v in owned.items())])):
        replace_owned(df, path, owned, partition_by)
    return some


def write_report(df: DataFrame, path: str, header: Sequence[str], order: Sequence[str]) -> None:
    """Write a headed CSV report: columns renamed to ``header``, rows in ``order``.

    The sort is a range-partitioned parallel sort, so the part files read in
    name order are in report order; an empty result still gets a header.
    Rows within a section have no order of their own, so a hash of the row
    breaks ties: the range partitioner can then split one large section
    (usually the matched rows) over many tasks instead of one.
    """
    renamed = df.select(*[F.col(c).alias(h) for c, h in zip(df.columns, header)], *order)
    spread = F.xxhash64(*[F.col(f"`{h}`") for h in header]).alias("_spread")
    out = renamed.select("*", spread).orderBy(*order, "_spread")
    out = out.drop("_spread", *[o for o in order if o not in header])
    out.write.mode("overwrite").option("header", True).csv(path)


# Snapshot tables: atomic merge commits without a table format.

_POINTER = "_CURRENT"


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The current snapshot of a table written with ``commit_snapshot``."""
    fs, p, jvm = _hadoop_fs(spark, path)
    pointer = jvm.org.apache.hadoop.fs.Path(p, _POINTER)
    if not fs.exists(pointer):
        raise FileNotFoundError(f"no committed snapshot under {path}")
    stream = fs.open(pointer)
    try:
        name = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
    finally:
        stream.close()
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path.rstrip('/')}/{name}")


def has_snapshot(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _hadoop_fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, _POINTER)))


def commit_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new snapshot under ``path`` and make it current in one rename.

    The snapshot is complete before the pointer moves; a stop at any point
    leaves the previous snapshot current.
    """
    spark = df.sparkSession
    name = f"snapshot-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{name}")
    fs, p, jvm = _hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(p, f".{_POINTER}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(name.encode("utf-8")))
    finally:
        out.close()
    target = jvm.org.apache.hadoop.fs.Path(p, _POINTER)
    # FileContext.rename with OVERWRITE replaces the pointer atomically on HDFS and local disks.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration())
    opts = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    arr = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = opts
    fc.rename(fs.makeQualified(tmp), fs.makeQualified(target), arr)
    return name
