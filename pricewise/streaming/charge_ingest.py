"""Ingest charge lines as a stream, landing each distinct line once.

Each micro-batch writes two tables under its batch id:

- the arrivals: how often each (file_id, line_no) came in this batch, and when
  first;
- the landed lines: those whose key no earlier batch has among its arrivals,
  so a copy is caught however late it comes.

A replayed batch rewrites only its own output, and the stream resumes from its
checkpoint, so a stop at any point followed by a restart gives the same result
as one uninterrupted run. The keys seen so far lie in the arrivals, not in the
memory of the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.session import run_folder
from pricewise.sources.tables import CHARGE_LINES, stream_table

KEY = ["file_id", "line_no"]


ARRIVALS = "file_id bigint, line_no bigint, first_received_at timestamp, copies bigint, batch_id bigint"


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    (
        rows.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _land(landed_path: str, arrivals_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.groupBy(*KEY).agg(F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("copies"))
        _write_batch(arrived, batch_id, arrivals_path)
        new = batch.dropDuplicates(KEY)
        if batch_id > 0:
            earlier = batch.sparkSession.read.schema(ARRIVALS).parquet(arrivals_path).where(F.col("batch_id") < batch_id)
            new = new.join(earlier, KEY, "left_anti")
        _write_batch(new, batch_id, landed_path)

    return run


def run_charge_ingest(
    spark: SparkSession, source_dir: str, landed_path: str, arrivals_path: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Process every charge-line file available now, resuming from
    ``checkpoint`` if an earlier run stopped part way."""
    query = (
        stream_table(spark, source_dir, "charge_lines", files_per_batch)
        .writeStream.foreachBatch(_land(landed_path, arrivals_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_lines(spark: SparkSession, landed_path: str, arrivals_path: str) -> DataFrame:
    """One row per landed line with its first arrival and number of copies."""
    arrivals = spark.read.schema(ARRIVALS).parquet(arrivals_path)
    totals = arrivals.groupBy(*KEY).agg(F.min("first_received_at").alias("first_received_at"), F.sum("copies").alias("copies"))
    return spark.read.schema(CHARGE_LINES).parquet(landed_path).select(*KEY).join(totals, KEY)


def stream_charge_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_folder(spark, "charge_stream")
    run_charge_ingest(spark, base_dir, f"{root}/landed", f"{root}/arrivals", f"{root}/checkpoint")
    return landed_lines(spark, f"{root}/landed", f"{root}/arrivals")


STREAM_CHARGE_INGEST_SQL = """
SELECT file_id, line_no, MIN(received_at) AS first_received_at, COUNT(*) AS copies
FROM charge_lines GROUP BY file_id, line_no
"""
