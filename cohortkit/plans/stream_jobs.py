"""Streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.context import JobContext
from cohortkit.streaming.labs import run_hourly_lab_means


def lab_hourly_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean of each lab item per admission, kept up to date as results stream in."""
    ctx = JobContext(spark, tables_dir)
    base = ctx.output_dir("lab-stream")
    return run_hourly_lab_means(spark, tables_dir, base, os.path.join(base, "checkpoint"))
