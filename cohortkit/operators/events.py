"""Event extraction: each raw modality joined to the cohort with hour offsets.

Outputs share the long shapes ``events(visit_id, feature, event_ts, hour,
value, unit)`` for point measurements and ``(visit_id, feature, order_id,
start_hour, stop_hour, rate, amount)`` for intervals.  The cohort is a
one-row-per-visit dimension; Spark's adaptive planner broadcasts it when its
measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import coerce_number, date_midnight, elapsed_hours, normalize_drug_name
from cohortkit.operators.codes import convert_icd9, map_ndc_to_generic

EVENT_COLUMNS = ["visit_id", "feature", "event_ts", "hour", "value", "unit"]
INTERVAL_COLUMNS = ["visit_id", "feature", "order_id", "start_hour", "stop_hour", "rate", "amount"]


def _visit_times(cohort: DataFrame, key: str) -> DataFrame:
    return cohort.select(F.col("visit_id"), F.col(key).alias("__join"), "admit_ts")


def extract_chart_events(chartevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Chart values of cohort ICU stays: non-null value and unit, hour from the
    stay's start, exact repeats removed."""
    chart = (chartevents.where(F.col("valuenum").isNotNull() & F.col("valueuom").isNotNull())
             .select(F.col("stay_id").alias("__join"), "itemid", "charttime", "valuenum", "valueuom"))
    joined = chart.join(_visit_times(cohort, "visit_id"), "__join", "inner")
    return (joined.select("visit_id", F.col("itemid").alias("feature"), F.col("charttime").alias("event_ts"),
                          elapsed_hours("admit_ts", "charttime").alias("hour"),
                          F.col("valuenum").alias("value"), F.col("valueuom").alias("unit"))
            .distinct())


def extract_infusions(inputevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """ICU medication intervals of cohort stays; any null drops the row, so
    boluses without a rate are lost.  Repeats kept."""
    needed = ["itemid", "starttime", "endtime", "rate", "amount", "orderid"]
    meds = (inputevents.na.drop(subset=needed + ["stay_id"])
            .select(F.col("stay_id").alias("__join"), *needed))
    joined = meds.join(_visit_times(cohort, "visit_id"), "__join", "inner")
    return joined.select(
        "visit_id", F.col("itemid").alias("feature"), F.col("orderid").alias("order_id"),
        elapsed_hours("admit_ts", "starttime").alias("start_hour"),
        elapsed_hours("admit_ts", "endtime").alias("stop_hour"), "rate", "amount")


def extract_icu_procedures(procedureevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Distinct (stay, start, item) procedure events of cohort stays with hours."""
    proc = procedureevents.select(F.col("stay_id").alias("__join"), "starttime", "itemid").distinct()
    joined = proc.na.drop().join(_visit_times(cohort, "visit_id"), "__join", "inner")
    return joined.select("visit_id", F.col("itemid").alias("feature"), F.col("starttime").alias("event_ts"),
                         elapsed_hours("admit_ts", "starttime").alias("hour"))


def extract_output_events(outputevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Presence of output events of cohort stays: distinct, null-free source rows
    (over all their columns), joined on the stay; the volume is not kept."""
    out = outputevents.distinct().na.drop()
    joined = out.withColumnRenamed("stay_id", "__join").join(
        _visit_times(cohort, "visit_id"), "__join", "inner")
    return joined.select("visit_id", F.col("itemid").alias("feature"), F.col("charttime").alias("event_ts"),
                         elapsed_hours("admit_ts", "charttime").alias("hour"))


def extract_hosp_procedures(procedures: DataFrame, cohort: DataFrame, version: str = "all") -> DataFrame:
    """Coded procedures of cohort admissions; the hour offset counts from the
    admission to midnight of the procedure date, so same-day ones are negative."""
    if version not in ("all", "10"):
        raise ValueError("version must be 'all' or '10'")
    proc = procedures.select(F.col("hadm_id").alias("__join"), "icd_code", "chartdate", "icd_version")
    if version == "10":
        proc = proc.where(F.col("icd_version") == 10)
    joined = proc.join(_visit_times(cohort, "hadm_id"), "__join", "inner")
    return (joined.select("visit_id", F.col("icd_code").alias("feature"), "chartdate",
                          elapsed_hours("admit_ts", date_midnight("chartdate")).alias("hour"))
            .dropDuplicates(["visit_id", "feature", "chartdate"]))


def extract_diagnoses(diagnoses: DataFrame, cohort: DataFrame, icd_map_ordered: DataFrame) -> DataFrame:
    """Distinct converted ICD categories of each visit's admission."""
    visits = cohort.select("visit_id", F.col("hadm_id").alias("__join"))
    diag = diagnoses.select(F.col("hadm_id").alias("__join"), "icd_code", "icd_version")
    converted = convert_icd9(diag.join(visits, "__join", "inner"), icd_map_ordered)
    return (converted.where(F.col("root").isNotNull())
            .select("visit_id", F.col("root").alias("feature")).distinct())


def select_diagnosis_coding(diagnoses: DataFrame, cohort: DataFrame, icd_map_ordered: DataFrame,
                            coding: str | None = None) -> DataFrame:
    """Distinct (visit_id, coding, feature) of each visit's admission.

    Codings: ``raw`` codes as stored, ``converted`` whole ICD-10 codes and their
    ``root``; all three unless one is named.  Codes without a match have no
    converted feature.
    """
    if coding not in (None, "raw", "converted", "root"):
        raise ValueError(f"unknown diagnosis coding {coding}")
    visits = cohort.select("visit_id", F.col("hadm_id").alias("__join"))
    diag = diagnoses.select(F.col("hadm_id").alias("__join"), "icd_code", "icd_version")
    converted = convert_icd9(diag.join(visits, "__join", "inner"), icd_map_ordered)
    forms = {"raw": "icd_code", "converted": "converted", "root": "root"}
    features = F.array(*(F.struct(F.lit(name).alias("coding"), F.col(c).alias("feature"))
                         for name, c in forms.items() if coding in (None, name)))
    return (converted.select("visit_id", F.inline(features)).where(F.col("feature").isNotNull()).distinct())


def anchor_offset(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Days from 1 January of the patient's anchor year, and years from 2008 in
    the real calendar where the anchor year group leaves no doubt about them."""
    years = F.regexp_extract_all(F.regexp_replace("anchor_year_group", " ", ""), F.lit("[0-9]{4}"), F.lit(0))
    known = patients.select("subject_id", "anchor_year", F.when(F.size(years) == 2, years).alias("__years"))
    shift = F.year("charttime") - F.col("anchor_year")
    first, last = (F.get("__years", F.lit(k)).cast("int") + shift for k in (0, 1))
    return events.join(known, "subject_id", "inner").select(
        "labevent_id",
        F.datediff(F.to_date("charttime"), F.make_date("anchor_year", F.lit(1), F.lit(1))).alias("day_offset"),
        F.when(first.between(2008, 2017) & last.between(2010, 2019), first - 2008).cast("int").alias("year_offset"))


def assign_events_to_visits(events: DataFrame, admissions: DataFrame, *, time_col: str = "charttime",
                            id_col: str = "hadm_id") -> DataFrame:
    """Fill a missing admission id from the patient's admission whose dates
    cover the event's date: the latest admit date wins, ties by smallest id.

    Each admission is expanded to the calendar days it covers, which turns the
    range condition into an equi-join on (patient, day).  Admissions are
    reduced to one winner per (patient, day) before the join, so neither side
    produces pairs within a patient.  Adds ``assigned`` (true when filled).
    """
    days = (admissions
            .where(F.col("admittime").isNotNull() & F.col("dischtime").isNotNull()
                   & (F.to_date("admittime") <= F.to_date("dischtime")))
            .select("subject_id", F.col("hadm_id").alias("__cand"), F.to_date("admittime").alias("__admit_day"),
                    F.explode(F.sequence(F.to_date("admittime"), F.to_date("dischtime"))).alias("__day")))
    winners = (days.groupBy("subject_id", "__day")
               .agg(F.max(F.struct("__admit_day", (-F.col("__cand")).alias("__neg")))
                    .getField("__neg").alias("__neg")))
    winners = winners.select("subject_id", "__day", (-F.col("__neg")).alias("__winner"))
    missing = events.where(F.col(id_col).isNull()).withColumn("__day", F.to_date(time_col))
    filled = (missing.join(winners, ["subject_id", "__day"], "left")
              .withColumn(id_col, F.col("__winner"))
              .withColumn("assigned", F.col("__winner").isNotNull())
              .drop("__day", "__winner"))
    present = events.where(F.col(id_col).isNotNull()).withColumn("assigned", F.lit(False))
    return present.unionByName(filled)


def extract_labs(labevents: DataFrame, admissions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Lab values of cohort admissions.  Null values drop; a missing unit
    becomes the unit '0'; results of cohort patients without an admission id
    are assigned one; hour counts from the admission.  Repeats kept."""
    labs = (labevents.where(F.col("valuenum").isNotNull())
            .select("labevent_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum",
                    F.coalesce("valueuom", F.lit("0")).alias("valueuom"))
            .join(cohort.select("subject_id").distinct(), "subject_id", "left_semi"))
    labs = assign_events_to_visits(labs, admissions)
    joined = labs.withColumnRenamed("hadm_id", "__join").join(_visit_times(cohort, "hadm_id"), "__join", "inner")
    return joined.select("visit_id", F.col("itemid").alias("feature"), F.col("charttime").alias("event_ts"),
                         elapsed_hours("admit_ts", "charttime").alias("hour"),
                         F.col("valuenum").alias("value"), F.col("valueuom").alias("unit"))


def extract_prescriptions(prescriptions: DataFrame, ndc_map_ordered: DataFrame, cohort: DataFrame,
                          naming: str = "generic") -> DataFrame:
    """Hospital medication intervals of cohort admissions named by generic drug
    (or the cleaned raw name), with hour offsets and a numeric dose."""
    if naming not in ("generic", "raw"):
        raise ValueError("naming must be 'generic' or 'raw'")
    rx = prescriptions.select(F.col("hadm_id").alias("__join"), "drug", "ndc", "starttime", "stoptime",
                              "dose_val_rx")
    rx = rx.join(_visit_times(cohort, "hadm_id"), "__join", "inner")
    mapped = map_ndc_to_generic(rx, ndc_map_ordered)
    feature = F.col("generic_name") if naming == "generic" else normalize_drug_name("drug")
    out = mapped.select(
        "visit_id", F.nullif(feature, F.lit("")).alias("feature"),
        elapsed_hours("admit_ts", "starttime").alias("start_hour"),
        elapsed_hours("admit_ts", "stoptime").alias("stop_hour"),
        coerce_number("dose_val_rx").alias("dose"))
    return out.na.drop(subset=["feature", "start_hour", "stop_hour", "dose"])
