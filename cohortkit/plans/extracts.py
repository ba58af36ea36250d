"""Extraction and cleaning jobs: events of the cohorts, code normalisation,
unit and outlier cleaning, and per-feature profiles.

Chart events, infusions and diagnoses use the ICU mortality cohort; labs,
prescriptions and coded procedures use the hospital mortality cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions import (coerce_number, drug_classes, elapsed_hours, ndc_product,
                                 normalize_drug_name)
from cohortkit.operators import cleaning, codes, events, profile
from cohortkit.plans.context import JobContext


def assign_events_to_visits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab results lacking an admission get the admission covering their date."""
    ctx = JobContext(spark, tables_dir)
    labs = ctx.table("labevents").select("labevent_id", "subject_id", "hadm_id", "charttime")
    return events.assign_events_to_visits(labs, ctx.table("admissions")).select(
        "labevent_id", "subject_id", "hadm_id", "assigned")


def elapsed_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole hours from admission to each linked lab result, floored."""
    ctx = JobContext(spark, tables_dir)
    labs = ctx.table("labevents").where(F.col("hadm_id").isNotNull()).select("labevent_id", "hadm_id", "charttime")
    adm = ctx.table("admissions").select("hadm_id", "admittime")
    return labs.join(adm, "hadm_id", "inner").select(
        "labevent_id", elapsed_hours("admittime", "charttime").alias("hour"))


def extract_chart_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart values of the ICU cohort with hour offsets, nulls and repeats removed."""
    return JobContext(spark, tables_dir).chart_events()


def extract_infusions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICU medication intervals of the ICU cohort with start and stop hours."""
    return JobContext(spark, tables_dir).infusions()


def extract_hosp_procedures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded procedures of the hospital cohort with day-based hour offsets."""
    return JobContext(spark, tables_dir).hosp_procedures("all")


def extract_diagnoses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted ICD categories of each ICU cohort stay's admission."""
    return JobContext(spark, tables_dir).diagnoses("icu")


def extract_icu_procedures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedure events of the ICU cohort with hour offsets."""
    ctx = JobContext(spark, tables_dir)
    return events.extract_icu_procedures(ctx.table("procedureevents"), ctx.cohort("icu"))


def extract_output_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the ICU cohort's fluid output was measured, with hour offsets."""
    ctx = JobContext(spark, tables_dir)
    return events.extract_output_events(ctx.table("outputevents"), ctx.cohort("icu"))


def attach_code_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded diagnoses with the title of their code in its version."""
    ctx = JobContext(spark, tables_dir)
    diagnoses = ctx.table("diagnoses_icd").select("subject_id", "hadm_id", "icd_code", "icd_version")
    return codes.attach_code_titles(diagnoses, ctx.table("d_icd_diagnoses"))


def select_diagnosis_coding_job(spark: SparkSession, tables_dir: str, coding: str | None = None) -> DataFrame:
    """Diagnosis features of ICU stays as recorded, converted to ICD-10 and by root, or in one of these codings."""
    ctx = JobContext(spark, tables_dir)
    return events.select_diagnosis_coding(ctx.table("diagnoses_icd"), ctx.cohort("icu"), ctx.icd_map(), coding)


def anchor_offset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lab result's days from its patient's anchor year and its offset in real-calendar years."""
    ctx = JobContext(spark, tables_dir)
    return events.anchor_offset(ctx.table("labevents"), ctx.table("patients"))


def extract_labs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab values of the hospital cohort, admissions filled in where missing."""
    return JobContext(spark, tables_dir).labs()


def extract_prescriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prescriptions of the hospital cohort named by generic drug, with dose."""
    return JobContext(spark, tables_dir).prescriptions("generic")


def normalize_ndc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct prescription package code as its 9-digit product code."""
    rx = JobContext(spark, tables_dir).table("prescriptions")
    return rx.where(F.col("ndc").isNotNull()).select("ndc").distinct().select("ndc", ndc_product("ndc").alias("product"))


def map_ndc_to_generic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prescriptions with the generic name and classes of their product code."""
    ctx = JobContext(spark, tables_dir)
    rx = ctx.table("prescriptions").select("prescription_id", "hadm_id", "ndc")
    return codes.map_ndc_to_generic(rx, ctx.ndc_map()).select(
        "prescription_id", "hadm_id", "product", "generic_name", "pharm_classes")


def normalize_drug_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct free-text drug name as a comparable token."""
    rx = JobContext(spark, tables_dir).table("prescriptions")
    return rx.select("drug").distinct().select("drug", normalize_drug_name("drug").alias("name"))


def coerce_dose_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct dose text read as a number, null when it is not one."""
    rx = JobContext(spark, tables_dir).table("prescriptions")
    return rx.select("dose_val_rx").distinct().select("dose_val_rx", coerce_number("dose_val_rx").alias("dose"))


def extract_drug_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The established pharmacologic classes listed on each drug map line."""
    ndc = JobContext(spark, tables_dir).ndc_map()
    return ndc.select("map_ord", drug_classes("pharm_classes").alias("classes"))


def map_hyphenated_ndc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package codes built from the map ('<product>-01') matched back by cutting
    at the second hyphen."""
    ndc = JobContext(spark, tables_dir).ndc_map()
    package_codes = ndc.select(F.concat("productndc", F.lit("-01")).alias("code")).distinct()
    return codes.map_hyphenated_ndc(package_codes, ndc).select("code", "generic")


def dominant_unit_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab rows kept after dropping minority units of items with a dominant unit."""
    labs = JobContext(spark, tables_dir).labs()
    return cleaning.dominant_unit_filter(labs, 0.95)


def outlier_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 0th and 98th percentile of each chart item's values."""
    return cleaning.outlier_bounds(JobContext(spark, tables_dir).chart_events(), 0.0, 98.0)


def outlier_bounds_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0th and 98th percentile of each chart item's values."""
    return cleaning.outlier_bounds_approx(JobContext(spark, tables_dir).chart_events(), 0.0, 98.0)


def outlier_clip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart values clamped into their item's percentile bounds."""
    chart = JobContext(spark, tables_dir).chart_events()
    return cleaning.apply_outlier_bounds(chart, cleaning.outlier_bounds(chart, 0.0, 98.0), "clip")


def outlier_remove_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart values outside their item's percentile bounds removed."""
    chart = JobContext(spark, tables_dir).chart_events()
    return cleaning.apply_outlier_bounds(chart, cleaning.outlier_bounds(chart, 0.0, 98.0), "remove")


def event_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, features and visits per extracted modality, and diagnosis code counts."""
    ctx = JobContext(spark, tables_dir)
    diag = ctx.table("diagnoses_icd").join(ctx.cohort("icu").select("hadm_id").distinct(), "hadm_id", "left_semi")
    return profile.event_profile({
        "CHART": ctx.chart_events(), "LAB": ctx.labs(), "MEDS_ICU": ctx.infusions(),
        "MEDS": ctx.prescriptions(), "PROC": ctx.hosp_procedures(), "DIAG": ctx.diagnoses("icu"),
    }, diag, ctx.icd_map())


def feature_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lab item: rows, visits having it and rows per such visit."""
    return profile.feature_frequency(JobContext(spark, tables_dir).labs())


def feature_missingness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lab item: rows whose value is zero and their share."""
    return profile.feature_missingness(JobContext(spark, tables_dir).labs())


def top_k_features_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 lab items and drugs seen in the most distinct patients."""
    ctx = JobContext(spark, tables_dir)
    return profile.top_k_features({"LAB": ctx.labs(), "MEDS": ctx.prescriptions()}, ctx.cohort("hosp"), k)


def filter_by_feature_list_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Lab rows of the 20 lab items seen in the most patients."""
    ctx = JobContext(spark, tables_dir)
    labs = ctx.labs()
    chosen = profile.top_k_features({"LAB": labs}, ctx.cohort("hosp"), k).select("modality", "feature")
    return profile.filter_by_feature_list(labs, "LAB", chosen).select("visit_id", "feature", "hour", "value")


def pivot_events_job(spark: SparkSession, tables_dir: str, ohe: bool = False) -> DataFrame:
    """Lab events wide by (patient, label, hour offset): mean value per item."""
    ctx = JobContext(spark, tables_dir)
    return profile.pivot_events(ctx.labs(), ctx.cohort("hosp"), "LAB", ohe)
