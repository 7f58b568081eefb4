"""Running queued-order totals per sub-account, kept up to date from the order table read as a stream.

A Structured Streaming aggregation: eligible orders (status present and not
``Fail``, at or after the cut-off) are counted and their readable deltas
summed per sub-account.  The aggregation state lives in the checkpoint, so a
restart resumes where the last committed batch ended; each batch rewrites the
complete result, which makes a replayed batch harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import trim_ascii
from ledgerlens.functions.values import signed_decimal_text
from ledgerlens.plans.reasons import eligible_orders
from ledgerlens.schemas import DEC, QUEUED_ORDERS
from ledgerlens.sources.sinks import is_folder, path_exists

DEFAULT_CUTOFF = dt.datetime(2025, 12, 20)


def read_table_stream(spark: SparkSession, root: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` (``<name>.parquet`` or files inside that folder)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def queue_totals(orders: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per sub-account: eligible orders, and absolute cash and quantity deltas (0 when none readable)."""
    e = eligible_orders(orders, cutoff)
    cash = F.abs(signed_decimal_text(trim_ascii("cashledgerdelta")))
    qty = F.abs(signed_decimal_text(trim_ascii("instledgerdelta")))
    zero = F.lit(0).cast(DEC)
    return e.groupBy("subaccountid").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(cash), zero).cast(DEC).alias("cash_abs"),
        F.coalesce(F.sum(qty), zero).cast(DEC).alias("qty_abs"),
    )


def run_queue_totals(
    spark: SparkSession,
    root: str,
    out_path: str,
    checkpoint: str,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    max_files: int | None = None,
) -> DataFrame:
    """Process every order file available now, then return the stored running totals."""
    stream = read_table_stream(spark, root, "queued_orders", QUEUED_ORDERS, max_files)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    q = (
        queue_totals(stream, cutoff)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not path_exists(spark, out_path):
        return queue_totals(spark.createDataFrame([], QUEUED_ORDERS), cutoff)
    return spark.read.parquet(out_path)
