"""Cohort jobs: raw tables to labelled cohorts, plus their reports.

Each ``*_job`` function takes the session and the folder holding the raw
tables and returns a DataFrame.  Jobs that produce a cohort write it as a
Parquet table (with the visits set aside next to it) and return the written
table, so downstream work starts from stored data rather than lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import codes, cohort
from cohortkit.plans.context import JobContext, write_table

READMISSION_COLUMNS = ["subject_id", "visit_id", "hadm_id", "admit_ts", "disch_ts", "los", "age",
                       "gender", "ethnicity", "insurance", "label"]


def run_cohort(spark: SparkSession, tables_dir: str, *, grain: str, task: str, gap_days: int = 30,
               long_stay_days: float = 3, disease: str | None = None, out_dir: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Build one cohort and write it with its set-aside visits.

    The table name encodes grain, task, threshold and disease, e.g.
    ``cohort_icu_readmission_30_HF``.  Unknown grain or task names raise
    ``ValueError`` before anything is read.
    """
    cohort.check_grain(grain)
    cohort.check_task(task)
    if task == "phenotype" and disease is None:
        disease = "HF"
    ctx = JobContext(spark, tables_dir, fmt)
    built, invalid = ctx.cohort_parts(grain, task, gap_days, long_stay_days, disease)
    threshold = {"readmission": gap_days, "phenotype": gap_days, "long_stay": long_stay_days}.get(task)
    name = "_".join(str(p) for p in ("cohort", grain, task, threshold, disease) if p is not None)
    base = out_dir or ctx.output_dir(name)
    write_table(invalid, os.path.join(base, f"{name}_set_aside"))
    return write_table(built, os.path.join(base, name))


def cohort_mortality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adult ICU stays labelled 1 when the patient died during the stay."""
    return run_cohort(spark, tables_dir, grain="icu", task="mortality")


def cohort_long_stay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adult ICU stays labelled 1 when they last longer than 3 days."""
    return run_cohort(spark, tables_dir, grain="icu", task="long_stay", long_stay_days=3)


def cohort_readmission_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving adult admissions labelled 1 when readmitted within 30 days."""
    return run_cohort(spark, tables_dir, grain="hosp", task="readmission", gap_days=30)


def cohort_phenotype_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heart-failure admissions labelled for a heart-failure readmission within 30 days."""
    return run_cohort(spark, tables_dir, grain="hosp", task="phenotype", gap_days=30, disease="HF")


def filter_by_disease_job(spark: SparkSession, tables_dir: str, disease: str = "HF") -> DataFrame:
    """Readmission cohort filtered after labelling to visits carrying a disease."""
    ctx = JobContext(spark, tables_dir)
    built = ctx.cohort("hosp", "readmission", 30)
    kept = codes.filter_by_disease(built, ctx.table("diagnoses_icd"), ctx.icd_map(), cohort.disease_root(disease))
    return kept.select("subject_id", "visit_id", "admit_ts", "disch_ts", "label")


def split_invalid_visits_job(spark: SparkSession, tables_dir: str, grain: str = "icu") -> DataFrame:
    """Visits a cohort job would set aside for a missing time (or ICU los)."""
    ctx = JobContext(spark, tables_dir)
    visits = cohort.select_visits(ctx.table("admissions"), ctx.table("icustays"), grain)
    _, invalid = cohort.split_invalid_visits(visits, require_los=(grain == "icu"))
    return invalid.select("visit_id", "subject_id", "reason")


def map_icd9_by_root_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every diagnosis with its ICD-10 conversion by 3-character ICD-9 root."""
    ctx = JobContext(spark, tables_dir)
    diag = ctx.table("diagnoses_icd").select("subject_id", "hadm_id", "icd_code", "icd_version")
    return codes.convert_icd9(diag, ctx.icd_map(), by_root=True).select(
        "subject_id", "hadm_id", "icd_code", "icd_version", "converted", "root")


def map_icd9_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every diagnosis with its ICD-10 conversion by whole ICD-9 code."""
    ctx = JobContext(spark, tables_dir)
    diag = ctx.table("diagnoses_icd").select("subject_id", "hadm_id", "icd_code", "icd_version")
    return codes.convert_icd9(diag, ctx.icd_map(), by_root=False).select(
        "subject_id", "hadm_id", "icd_code", "icd_version", "converted")


def cohort_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, patients, positives and negatives for each grain and task."""
    ctx = JobContext(spark, tables_dir)
    parts = []
    for grain in ("icu", "hosp"):
        for task in ("mortality", "long_stay", "readmission"):
            summary = cohort.cohort_summary(ctx.cohort(grain, task, 30, 3))
            parts.append(summary.select(F.lit(grain).alias("grain"), F.lit(task).alias("task"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_censored_visits_job(spark: SparkSession, tables_dir: str, gap_days: int = 30) -> DataFrame:
    """Readmission negatives whose follow-up runs past the patient's data."""
    ctx = JobContext(spark, tables_dir)
    built = ctx.cohort("hosp", "readmission", gap_days)
    return cohort.flag_censored_visits(built, ctx.table("patients"), ctx.table("admissions"), gap_days)


def prior_visit_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions of the same patient begun in the 180 days before each admission."""
    ctx = JobContext(spark, tables_dir)
    return cohort.prior_visit_count(ctx.table("admissions"), 180)


def anchor_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year of birth and first complete data year per patient."""
    return cohort.anchor_years(JobContext(spark, tables_dir).table("patients"))


def scan_code_maps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both code maps with file order and lower-cased names."""
    ctx = JobContext(spark, tables_dir)
    return codes.scan_code_maps(ctx.table("icd_map"), ctx.table("ndc_map"))
