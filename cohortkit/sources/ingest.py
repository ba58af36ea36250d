"""Ingest raw clinical tables: typed copies plus a quarantine of bad rows.

A row is bad when a column the jobs depend on is null (patient id, admission
id where the table links to one, stay id for ICU tables, the main time column,
and the item or code) or when a discharge or out time precedes the admit or in
time.  Bad rows are kept, with their reason, in a quarantine table; repeated
rows are counted, not removed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.tables import CLINICAL_TABLES, read_table

# Per table: columns that must not be null, in the order they are checked.
REQUIRED = {
    "patients": ["subject_id"],
    "admissions": ["subject_id", "hadm_id", "admittime"],
    "icustays": ["subject_id", "hadm_id", "stay_id", "intime"],
    "diagnoses_icd": ["subject_id", "hadm_id", "icd_code"],
    "procedures_icd": ["subject_id", "hadm_id", "chartdate", "icd_code"],
    "labevents": ["subject_id", "charttime", "itemid"],
    "chartevents": ["subject_id", "hadm_id", "stay_id", "charttime", "itemid"],
    "inputevents": ["subject_id", "hadm_id", "stay_id", "starttime", "itemid"],
    "prescriptions": ["subject_id", "hadm_id", "starttime"],
}

# Per table: (end, start) columns whose order is checked.
ORDERED = {"admissions": ("dischtime", "admittime"), "icustays": ("outtime", "intime")}


def bad_reason(table: str) -> Column:
    """The first failed check of a row, or null for a good row."""
    reason = None
    for col in REQUIRED[table]:
        cond = F.col(col).isNull()
        label = F.lit(f"null_{col}")
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    if table in ORDERED:
        end, start = ORDERED[table]
        cond = F.col(end) < F.col(start)
        label = F.lit(f"{end}_before_{start}")
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    return reason


def ingest_table(spark: SparkSession, tables_dir: str, table: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write ``table``'s good rows and its quarantine; return its counts row."""
    df = read_table(spark, tables_dir, table, fmt).withColumn("__reason", bad_reason(table))
    good = df.where(F.col("__reason").isNull()).drop("__reason")
    bad = df.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    good.write.mode("overwrite").parquet(os.path.join(out_dir, "typed", table))
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", table))
    n_out = spark.read.parquet(os.path.join(out_dir, "typed", table)).count()
    n_bad = spark.read.parquet(os.path.join(out_dir, "quarantine", table)).count()
    return spark.createDataFrame([(table, n_out + n_bad, n_bad, n_out)],
                                 "table_name string, rows_in long, rows_bad long, rows_out long")


def ingest_clinical_tables(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet",
                           tables=CLINICAL_TABLES) -> DataFrame:
    """Ingest every clinical table; one counts row per table."""
    out = None
    for table in tables:
        row = ingest_table(spark, tables_dir, table, out_dir, fmt)
        out = row if out is None else out.unionByName(row)
    return out
