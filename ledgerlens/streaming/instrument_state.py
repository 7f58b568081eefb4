"""Current state of every instrument, kept up to date from the change log read as a stream.

Cells may arrive in any order and any batch split, including cells older
than ones already seen.  Because an update builds on every earlier version
of its key, the state of a key can only be settled from all of its cells.
Each micro-batch therefore

1. appends its cells to a cell store partitioned by key bucket and batch id
   (rewriting the same partitions if the batch is replayed), then
2. replays the full cell history of the buckets the batch touched and
   replaces those buckets' partitions of the state table.  Each also gets a row
   without a key, so that a bucket whose last version was rejected by a late
   cell is replaced too.

The state table thus always equals the batch replay over every cell seen so
far.  Both writes are idempotent per batch id and the stream's progress is in
its checkpoint, so a restart after a stop resumes without loss or repeats.
More buckets make each batch re-read less history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import trim_ascii
from ledgerlens.operators.replay import INSERT, UPDATE, ReplaySpec, latest_versions, replay
from ledgerlens.schemas import CHANGE_LOG, INSTRUMENT_VERSION
from ledgerlens.sources import sinks
from ledgerlens.streaming.queue_totals import read_table_stream

DEFAULT_BUCKETS = 64


def bucket_of(key: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(trim_ascii(key)), F.lit(buckets)).cast("int")


def run_instrument_state(
    spark: SparkSession,
    root: str,
    state_path: str,
    cells_path: str,
    checkpoint: str,
    spec: ReplaySpec | None = None,
    buckets: int = DEFAULT_BUCKETS,
    max_files: int | None = None,
) -> DataFrame:
    """Process every change-log file available now; return the stored current versions (full rows)."""
    spec = spec or ReplaySpec("Instrument", INSTRUMENT_VERSION)
    stream = read_table_stream(spark, root, "change_log", CHANGE_LOG, max_files)
    wanted = stream.where((F.col("logtable") == spec.table) & F.col("logaction").isin(INSERT, UPDATE))

    def apply(batch: DataFrame, batch_id: int) -> None:
        cells = batch.withColumn("bucket", bucket_of(F.col(spec.key), buckets)).withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        if cells.isEmpty():
            return
        sinks.replace_partitions(cells, cells_path, ["bucket", "batch"])
        stored = T.StructType(CHANGE_LOG.fields + [T.StructField("bucket", T.IntegerType()), T.StructField("batch", T.LongType())])
        history = spark.read.schema(stored).parquet(cells_path)
        # The stored batch tells its buckets by its folders; the stream's files are not read again.
        touched = [r.bucket for r in history.where(F.col("batch") == batch_id).select("bucket").distinct().collect()]
        history = history.where(F.col("bucket").isin(touched))
        current = latest_versions(replay(history.drop("batch"), spec).versions)
        marks = spark.createDataFrame([(b,) for b in touched], "bucket int")
        current = current.withColumn("bucket", bucket_of(F.col("logkey"), buckets)).unionByName(marks, allowMissingColumns=True)
        sinks.replace_partitions(current, state_path, ["bucket"])

    q = (
        wanted.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    columns = [T.StructField("logkey", T.StringType()), T.StructField("logaction", T.StringType()), *spec.schema.fields]
    if not sinks.path_exists(spark, state_path):
        return spark.createDataFrame([], T.StructType(columns))
    stored = spark.read.schema(T.StructType([*columns, T.StructField("bucket", T.IntegerType())])).parquet(state_path)
    return stored.where("logkey IS NOT NULL").drop("bucket")
