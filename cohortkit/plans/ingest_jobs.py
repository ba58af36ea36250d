"""Ingest job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.context import JobContext
from cohortkit.sources.ingest import ingest_clinical_tables


def ingest_clinical_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed copies of the raw hospital and ICU tables with bad rows quarantined."""
    ctx = JobContext(spark, tables_dir)
    return ingest_clinical_tables(spark, tables_dir, ctx.output_dir("ingest"))
