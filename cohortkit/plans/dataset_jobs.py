"""Whole dataset jobs: raw tables to a model-ready feature table per visit."""

from __future__ import annotations

import os
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import cleaning, codes, events, histories, sampling, series, windows
from cohortkit.operators.cohort import DISEASE_ROOTS, prior_visit_count
from cohortkit.operators.encoding import DYNAMIC, dense_rows, entries_of, feature_layout, items_of, static_parts, union_all
from cohortkit.plans.context import JobContext, write_table
from cohortkit.plans.feature_jobs import DEMOGRAPHICS, FeatureBuilder
from cohortkit.session import materialize


#: What happens during an ICU stay, in the order of a feature row.
EVENT_BLOCKS = ("MEDS", "CHART", "PROC", "OUT")


def event_features(ctx: JobContext, cohort: DataFrame, window: Callable, hours: int, outliers: str,
                   leave_out: Collection[str] = ()) -> tuple[DataFrame, list[DataFrame], list[DataFrame]]:
    """(visits, items, entries) of what happens in the ``hours`` hours that ``window`` cuts out of each ICU stay.

    Unit shares and the 0th to 98th percentile of chart values are judged over
    whole stays of any length; ``outliers`` says what becomes of values outside.
    ``leave_out`` names ``EVENT_BLOCKS`` to do without.
    """
    cells: dict[str, tuple[DataFrame, DataFrame]] = {}
    if "MEDS" not in leave_out:
        infusions = window(cohort, None, events.extract_infusions(ctx.table("inputevents"), cohort), hours)[2]
        meds = materialize(series.bucket_intervals(infusions.where(F.col("start_hour") < hours), 1, ["visit_id", "feature", "order_id"], ["rate", "amount"]))
        cells["MEDS"] = meds, series.medication_exposure(series.spread_series(meds, hours), hours)
    if "CHART" not in leave_out:
        # Unit shares and percentiles need all chart values; everything else is cut to the window on its way.
        chart = materialize(events.extract_chart_events(ctx.table("chartevents"), cohort).drop("event_ts"))
        chart = cleaning.dominant_unit_filter(chart, 0.95)
        chart = cleaning.apply_outlier_bounds(chart, cleaning.outlier_bounds(chart, 0, 98), outliers)
        chart = materialize(series.bucket_measurements(window(cohort, chart, None, hours)[1], hours, 1))
        cells["CHART"] = chart, series.impute_series(series.densify(series.spread_series(chart, hours), hours, ["value"]))
    for name, table, extract in (("PROC", "procedureevents", events.extract_icu_procedures), ("OUT", "outputevents", events.extract_output_events)):
        if name not in leave_out:
            found = materialize(series.bucket_presence(window(cohort, extract(ctx.table(table), cohort), None, hours)[1], hours, 1))
            cells[name] = found, found.withColumnRenamed("signal", "value")

    visits = cohort.join(window(cohort, None, None, hours)[0], "visit_id", "left_semi")
    items, entries = [], []
    for name, (buckets, values) in cells.items():
        kind = EVENT_BLOCKS.index(name)
        items.append(items_of(buckets, DYNAMIC, kind, f"{name}_", F.col("feature"), hours))
        entries.append(entries_of(values, DYNAMIC, kind, F.col("feature"), F.col("value"), F.col("t")))
    return visits, items, entries


def build_icu_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """ICU stays of the mortality cohort that last a day: the hourly matrix of
    infusions and chart values (first 24 h), diagnosis flags, age and one-hot
    demographics packed into one vector per stay, with the label.  The
    vocabulary and the per-stay label and demographic tables are written
    beside it."""
    b = FeatureBuilder(JobContext(spark, tables_dir))
    out = out_dir or b.ctx.output_dir("icu_dataset")
    cohort = b.ctx.cohort("icu")
    visits = cohort.join(b.icu_windowed_visits(), "visit_id", "left_semi")
    items, static = static_parts(cohort, b.ctx.diagnoses("icu"), DEMOGRAPHICS)
    layout = feature_layout(union_all([*b.icu_items(), *items]))
    entries = union_all([b.icu_entries(), *static])
    table = dense_rows(visits.select("visit_id", "label"), entries, layout)
    write_table(layout.select("position", "name"), os.path.join(out, "feature_names"))
    write_table(b.icu_vocab(), os.path.join(out, "vocabulary"))
    write_table(visits.select("visit_id", "label"), os.path.join(out, "labels"))
    write_table(visits.select("visit_id", "age", "gender", "ethnicity", "insurance"), os.path.join(out, "demographics"))
    return write_table(table, os.path.join(out, "features"))


def build_readmission_dataset(spark: SparkSession, tables_dir: str, disease: str | None = None, hours: int = 24,
                              out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """ICU stays labelled for a readmission within 30 days, with what happened in their last day.

    ``disease`` (HF, CKD, COPD or CAD) keeps the stays of admissions that carry
    it; labels are those of all stays.  Rows are laid out as in
    ``build_icu_dataset``, with procedures and outputs behind the chart values of
    each hour, and hours count from the start of the stay's last ``hours``.
    Chart values in a rare unit or outside the 0th to 98th percentile are left out,
    judged over whole stays of any length.

    Writes ``features``, ``feature_names`` (position, name) and ``balanced``: every
    row once (copy 0) and seeded repeats of the rarer label (copy 1, 2, ...).
    """
    ctx = JobContext(spark, tables_dir)
    out = out_dir or ctx.output_dir("readmission_dataset")
    cohort = ctx.cohort("icu", "readmission", disease=disease)
    diagnoses = ctx.stage(("diagnoses", disease), lambda: events.extract_diagnoses(ctx.table("diagnoses_icd"), cohort, ctx.icd_map()))
    visits, items, entries = event_features(ctx, cohort, windows.window_last_hours, hours, "remove")
    static_items, static = static_parts(cohort, diagnoses, DEMOGRAPHICS)
    layout, entries = feature_layout(union_all([*items, *static_items])), union_all([*entries, *static])
    table = write_table(dense_rows(visits.select("visit_id", "label"), entries, layout), os.path.join(out, "features"))
    write_table(layout.select("position", "name"), os.path.join(out, "feature_names"))
    copies = sampling.oversample_minority(table.select(F.col("visit_id").alias("row_id"), "label"), seed)
    write_table(table.join(copies.select(F.col("row_id").alias("visit_id"), "copy"), "visit_id"), os.path.join(out, "balanced"))
    return table


def build_first_day_dataset(spark: SparkSession, tables_dir: str, leave_out: Collection[str] = (), hours: int = 24,
                            out_dir: str | None = None) -> DataFrame:
    """What happened on the first day of ICU stays, to foresee a long stay or find chronic diseases.

    One row per adult stay of at least ``hours``: whether it lasts over three
    days, whether its admission carries heart failure, kidney disease, COPD or
    coronary disease, and the features of its first ``hours`` laid out as in
    ``build_readmission_dataset``.  Diagnoses are no features, as they are coded
    after the stay and would give the labels away.  Chart values outside the 0th to
    98th percentile are set to it.  ``leave_out`` names blocks to do without: those
    of ``EVENT_BLOCKS``, ``age`` and the demographic columns.

    Writes ``features`` and ``feature_names`` (position, name).
    """
    blocks = {*EVENT_BLOCKS, "age", *DEMOGRAPHICS}
    if not set(leave_out) < blocks:
        raise ValueError(f"leave out some of {sorted(blocks)}, not {sorted(leave_out)}")
    ctx = JobContext(spark, tables_dir)
    out = out_dir or ctx.output_dir("first_day_dataset")
    visits, items, entries = event_features(ctx, ctx.cohort("icu", "long_stay"), windows.window_first_hours, hours, "clip", leave_out)
    static_items, static = static_parts(visits, None, [c for c in DEMOGRAPHICS if c not in leave_out], "age" not in leave_out)
    layout, entries = feature_layout(union_all([*items, *static_items])), union_all([*entries, *static])
    diseases = {name.lower(): root for name, root in DISEASE_ROOTS.items()}
    labelled = codes.disease_flags(visits.select("visit_id", "hadm_id", F.col("label").alias("long_stay")), ctx.table("diagnoses_icd"), ctx.icd_map(), diseases)
    write_table(layout.select("position", "name"), os.path.join(out, "feature_names"))
    return write_table(dense_rows(labelled.drop("hadm_id"), entries, layout), os.path.join(out, "features"))


def build_history_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Surviving adult admissions labelled for a readmission within 30 days, with what was known at discharge.

    ``prior_visits`` counts the patient's admissions of the 180 days before,
    ``comorbidities`` lists the diagnosis categories of this admission and of all that
    had ended by its discharge, ``medications`` the generic drugs prescribed in it.
    Lists are sorted and may be empty.  Writes ``features``.
    """
    ctx = JobContext(spark, tables_dir)
    cohort, admissions = ctx.cohort("hosp", "readmission"), ctx.table("admissions")
    diagnoses = codes.convert_icd9(ctx.table("diagnoses_icd").select("hadm_id", "icd_code", "icd_version"), ctx.icd_map())
    drugs = codes.map_ndc_to_generic(ctx.table("prescriptions").select("hadm_id", "ndc"), ctx.ndc_map()).where("generic_name <> ''")
    table = histories.with_comorbidities(cohort, admissions, diagnoses.select("hadm_id", "root"))
    table = histories.with_own_values(table, drugs.select("hadm_id", "generic_name"), "medications")
    table = table.join(prior_visit_count(admissions, 180).select("hadm_id", "prior_visits"), "hadm_id", "left")
    unknown = [F.coalesce(c, F.lit("UNK")).alias(c) for c in ("ethnicity", "insurance")]
    table = table.select("visit_id", "age", "gender", *unknown, "prior_visits", "comorbidities", "medications", "label")
    return write_table(table, os.path.join(out_dir or ctx.output_dir("history_dataset"), "features"))


def build_hosp_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hospital admissions of the mortality cohort: daily lab, drug and
    procedure summaries over the first three days, diagnosis flags, age and
    one-hot demographics as one feature map per admission, with the label."""
    b = FeatureBuilder(JobContext(spark, tables_dir))
    out = out_dir or b.ctx.output_dir("hosp_dataset")
    table = b.hosp_feature_table()
    write_table(b.ctx.cohort("hosp").select("visit_id", "label"), os.path.join(out, "labels"))
    write_table(table, os.path.join(out, "features"))
    # Reading the maps back would hold thousands of full rows in memory at a time; they are made from their entries again.
    return table


def build_icu_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ICU tables to the per-stay feature vectors and side tables."""
    return build_icu_dataset(spark, tables_dir)


def build_hosp_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hospital tables to the per-admission feature maps."""
    return build_hosp_dataset(spark, tables_dir)


def build_readmission_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ICU tables to readmission features from each stay's last day."""
    return build_readmission_dataset(spark, tables_dir)


def build_first_day_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ICU tables to first-day features labelled for a long stay and four diseases."""
    return build_first_day_dataset(spark, tables_dir)


def build_history_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hospital tables to readmission features from each patient's history."""
    return build_history_dataset(spark, tables_dir)
