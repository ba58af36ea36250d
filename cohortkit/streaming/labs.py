"""Running hourly means of lab results as they arrive.

Results stream in from files in any order.  The aggregation state (sum and
count per admission, item and clock hour) lives in Spark's state store, so a
late result simply updates its hour; no watermark discards it.  The query runs
in update mode: each micro-batch writes only the hours it changed, into its
own folder (rewritten whole if the batch is replayed), so a batch costs what
it touches rather than the whole history.  Readers take the latest row of
each hour.  The checkpoint folder lets a restarted query continue where it
stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import SCHEMAS


def lab_results_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None,
                       file_glob: str = "labevents*.parquet") -> DataFrame:
    """Lab results read as a stream from what ``file_glob`` finds in ``source_dir``: Parquet files, or folders that hold a table's files."""
    reader = spark.readStream.schema(SCHEMAS["labevents"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(os.path.join(source_dir, file_glob))


def hourly_lab_means(results: DataFrame) -> DataFrame:
    """Sum and count of values per (admission, item, clock hour)."""
    kept = results.where(F.col("hadm_id").isNotNull() & F.col("valuenum").isNotNull())
    hour = F.date_trunc("hour", F.col("charttime")).cast("timestamp_ntz")
    return kept.groupBy("hadm_id", "itemid", hour.alias("hour_start")).agg(
        F.sum("valuenum").alias("__sum"), F.count(F.lit(1)).alias("n"))


def latest_hourly_means(updates_dir: str, spark: SparkSession) -> DataFrame:
    """The current mean per (admission, item, hour): its row from the latest batch."""
    updates = spark.read.parquet(updates_dir)
    latest = updates.groupBy("hadm_id", "itemid", "hour_start").agg(
        F.max_by(F.struct("mean", "n"), "batch_id").alias("__last"))
    return latest.select("hadm_id", "itemid", "hour_start", "__last.mean", "__last.n")


def run_hourly_lab_means(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Process every result available now and return the hourly means table."""
    updates_dir = os.path.join(out_dir, "hourly_lab_means_updates")

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select("hadm_id", "itemid", "hour_start", (F.col("__sum") / F.col("n")).alias("mean"), "n")
         .write.mode("overwrite").parquet(os.path.join(updates_dir, f"batch_id={batch_id}")))

    query = (hourly_lab_means(lab_results_stream(spark, source_dir, files_per_trigger)).writeStream
             .outputMode("update").option("checkpointLocation", checkpoint_dir)
             .foreachBatch(publish).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_hourly_means(updates_dir, spark)
