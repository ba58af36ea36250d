"""Cohort construction: visits, demographics, filters and labels.

Both grains map to one visit table: an ICU stay (``stay_id``, ``intime``,
``outtime``, the stay's ``los``) or a hospital admission (``hadm_id``,
``admittime``, ``dischtime``, whole days floored).  Every later operator then
works on the same columns whichever grain was chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import anchor_min_valid_year, date_midnight, elapsed_days
from cohortkit.operators.ordering import running_sums

GRAINS = ("icu", "hosp")
TASKS = ("mortality", "long_stay", "readmission", "phenotype")

# Disease name -> ICD-10 category that marks it.
DISEASE_ROOTS = {"HF": "I50", "CKD": "N18", "COPD": "J44", "CAD": "I25"}

COHORT_COLUMNS = ["subject_id", "visit_id", "hadm_id", "admit_ts", "disch_ts", "los", "age",
                  "gender", "ethnicity", "insurance"]


def check_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose one of {GRAINS}")
    return grain


def check_task(task: str) -> str:
    if task not in TASKS:
        raise ValueError(f"unknown task {task!r}; choose one of {TASKS}")
    return task


def disease_root(disease: str) -> str:
    if disease in DISEASE_ROOTS:
        return DISEASE_ROOTS[disease]
    if disease in DISEASE_ROOTS.values():
        return disease
    raise ValueError(f"unknown disease {disease!r}; choose one of {sorted(DISEASE_ROOTS)}")


def select_visits(admissions: DataFrame, icustays: DataFrame, grain: str) -> DataFrame:
    """The visit table of a grain: ids, admit and discharge times, ``los`` in days."""
    check_grain(grain)
    if grain == "icu":
        return icustays.select(
            "subject_id", F.col("stay_id").alias("visit_id"), "hadm_id",
            F.col("intime").alias("admit_ts"), F.col("outtime").alias("disch_ts"),
            F.col("los").cast("double").alias("los"))
    return admissions.select(
        "subject_id", F.col("hadm_id").alias("visit_id"), "hadm_id",
        F.col("admittime").alias("admit_ts"), F.col("dischtime").alias("disch_ts"),
        elapsed_days("admittime", "dischtime").cast("double").alias("los"))


def join_demographics(visits: DataFrame, patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Inner joins to the patient (age, gender, death date) and the admission
    (insurance, race as ``ethnicity``, in-hospital death flag)."""
    pats = patients.select("subject_id", "gender", F.col("anchor_age").alias("age"), "dod",
                           "anchor_year", "anchor_year_group")
    adms = admissions.select("hadm_id", "insurance", F.col("race").alias("ethnicity"),
                             "hospital_expire_flag")
    return visits.join(pats, "subject_id", "inner").join(adms, "hadm_id", "inner")


def filter_adults(visits: DataFrame, min_age: int = 18) -> DataFrame:
    """Keep visits of patients whose anchor age is at least ``min_age``."""
    return visits.where(F.col("age") >= min_age)


def filter_survivors(visits: DataFrame, grain: str) -> DataFrame:
    """Drop visits that end in death: ICU stays whose patient died before leaving
    (death date at midnight before ``outtime``), admissions flagged as died."""
    if check_grain(grain) == "icu":
        return visits.where(F.col("dod").isNull() | (date_midnight("dod") >= F.col("disch_ts")))
    return visits.where(F.col("hospital_expire_flag") == 0)


def invalid_reason(require_los: bool = False) -> F.Column:
    reason = (F.when(F.col("admit_ts").isNull(), F.lit("null_admit"))
              .when(F.col("disch_ts").isNull(), F.lit("null_disch")))
    if require_los:
        reason = reason.when(F.col("los").isNull(), F.lit("null_los"))
    return reason


def split_invalid_visits(visits: DataFrame, require_los: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid, set aside): visits missing an admit or discharge time (or ``los``)."""
    tagged = visits.withColumn("__reason", invalid_reason(require_los))
    valid = tagged.where(F.col("__reason").isNull()).drop("__reason")
    invalid = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return valid, invalid


def label_mortality(visits: DataFrame) -> DataFrame:
    """1 when the death date, read as midnight, lies within [admit, discharge]."""
    dod = date_midnight("dod")
    died = (dod >= F.col("admit_ts")) & (dod <= F.col("disch_ts"))
    return visits.withColumn("label", F.when(died, 1).otherwise(0).cast("int"))


def label_long_stay(visits: DataFrame, days: float = 3) -> DataFrame:
    """1 when the stay lasts strictly longer than ``days``."""
    return visits.withColumn("label", F.when(F.col("los") > F.lit(days), 1).otherwise(0).cast("int"))


def count_points_in_ranges(points: DataFrame, ranges: DataFrame, key: str, *,
                           lo_closed: bool, hi_closed: bool) -> DataFrame:
    """For each range (key, range_id, lo, hi), how many points (key, t) lie in it.

    The count is F(hi) - F(lo), where F is the running number of points of
    the key in time order, evaluated at each endpoint.  Endpoints and points
    are interleaved in one distributed running sum (no self-join, so a key
    with very many rows never produces all its pairs).  At equal times an
    endpoint is placed after the points when they should count and before
    them when they should not.
    """
    pts = points.select(F.col(key).alias("__k"), F.col("t").alias("__t"), F.lit(0).alias("__tie"),
                        F.lit(1).alias("__is_point"), F.lit(None).cast("long").alias("__rid"),
                        F.lit(None).cast("string").alias("__end"))
    lo_tie = -1 if lo_closed else 1
    hi_tie = 1 if hi_closed else -1
    los = ranges.select(F.col(key).alias("__k"), F.col("lo").alias("__t"), F.lit(lo_tie).alias("__tie"),
                        F.lit(0).alias("__is_point"), F.col("range_id").alias("__rid"),
                        F.lit("lo").alias("__end"))
    his = ranges.select(F.col(key).alias("__k"), F.col("hi").alias("__t"), F.lit(hi_tie).alias("__tie"),
                        F.lit(0).alias("__is_point"), F.col("range_id").alias("__rid"),
                        F.lit("hi").alias("__end"))
    rows = pts.unionByName(los).unionByName(his).where(F.col("__t").isNotNull())
    summed = running_sums(rows, ["__k"], ["__t", "__tie", "__rid", "__end"],
                          {"__f": F.col("__is_point").cast("long")})
    ends = summed.where(F.col("__is_point") == 0)
    return (ends.groupBy(F.col("__rid").alias("range_id"))
            .agg((F.max(F.when(F.col("__end") == "hi", F.col("__f")))
                  - F.max(F.when(F.col("__end") == "lo", F.col("__f")))).alias("n")))


def label_readmission(visits: DataFrame, gap_days: int = 30) -> DataFrame:
    """1 when another visit of the same patient is admitted in
    (discharge, discharge + gap]; overlapping visits count.  The patient's last
    visit by admit time (ties: largest ``visit_id``) is always 0."""
    gap = F.make_dt_interval(F.lit(gap_days))
    ranges = visits.select("subject_id", F.col("visit_id").alias("range_id"),
                           F.col("disch_ts").alias("lo"), (F.col("disch_ts") + gap).alias("hi"))
    points = visits.select("subject_id", F.col("admit_ts").alias("t"))
    counts = count_points_in_ranges(points, ranges, "subject_id", lo_closed=False, hi_closed=True)
    last = (visits.groupBy("subject_id")
            .agg(F.max(F.struct("admit_ts", "visit_id")).getField("visit_id").alias("__last")))
    own = (F.col("admit_ts") > F.col("disch_ts")) & (F.col("admit_ts") <= F.col("disch_ts") + gap)
    labelled = (visits.join(counts.withColumnRenamed("range_id", "visit_id"), "visit_id", "left")
                .join(last, "subject_id", "left"))
    others = F.coalesce(F.col("n"), F.lit(0)) - F.when(own, 1).otherwise(0)
    label = F.when(F.col("visit_id") == F.col("__last"), 0).when(others > 0, 1).otherwise(0)
    return labelled.withColumn("label", label.cast("int")).drop("n", "__last")


def prior_visit_count(admissions: DataFrame, days: int = 180) -> DataFrame:
    """Per admission, the other admissions of its patient begun in
    [admit - days, admit); equal admit times do not count."""
    adm = admissions.where(F.col("admittime").isNotNull())
    ranges = adm.select("subject_id", F.col("hadm_id").alias("range_id"),
                        (F.col("admittime") - F.make_dt_interval(F.lit(days))).alias("lo"),
                        F.col("admittime").alias("hi"))
    points = adm.select("subject_id", F.col("admittime").alias("t"))
    counts = count_points_in_ranges(points, ranges, "subject_id", lo_closed=True, hi_closed=False)
    return (adm.select("hadm_id", "subject_id")
            .join(counts.withColumnRenamed("range_id", "hadm_id"), "hadm_id", "left")
            .select("hadm_id", "subject_id", F.coalesce("n", F.lit(0)).cast("long").alias("prior_visits")))


def anchor_years(patients: DataFrame) -> DataFrame:
    """Year of birth and first complete data year per patient."""
    return patients.select(
        "subject_id", (F.col("anchor_year") - F.col("anchor_age")).cast("int").alias("yob"),
        anchor_min_valid_year("anchor_year", "anchor_year_group").alias("min_valid_year"))


def flag_censored_visits(cohort: DataFrame, patients: DataFrame, admissions: DataFrame,
                         gap_days: int = 30) -> DataFrame:
    """Mark negatives whose follow-up year passes both the patient's last
    discharge year and the first complete data year: their 0 is unreliable."""
    last = admissions.groupBy("subject_id").agg(F.year(F.max("dischtime")).alias("__last_year"))
    years = anchor_years(patients).select("subject_id", "min_valid_year")
    follow = F.year(F.col("disch_ts") + F.make_dt_interval(F.lit(gap_days)))
    censored = ((F.col("label") == 0) & (follow > F.col("__last_year"))
                & (follow > F.col("min_valid_year")))
    return (cohort.join(years, "subject_id", "left").join(last, "subject_id", "left")
            .select("visit_id", "subject_id", "label", "min_valid_year",
                    F.coalesce(censored, F.lit(False)).alias("censored")))


def build_cohort(patients: DataFrame, admissions: DataFrame, icustays: DataFrame, *,
                 grain: str, task: str, gap_days: int = 30, long_stay_days: float = 3,
                 disease_admissions: DataFrame | None = None,
                 disease_before_label: bool = False,
                 materialize_visits=None) -> tuple[DataFrame, DataFrame]:
    """Raw tables -> (labelled cohort, set-aside visits) for one grain and task.

    ``disease_admissions`` (one ``hadm_id`` column) restricts the cohort to
    admissions carrying a disease: before labelling for the phenotype task (the
    readmission must carry it too), after labelling otherwise.
    ``materialize_visits``, when given, stores the labelled-to-be visits first,
    since the readmission label reads them several times.
    """
    check_grain(grain)
    check_task(task)
    visits = join_demographics(select_visits(admissions, icustays, grain), patients, admissions)
    visits = filter_adults(visits)
    if task in ("readmission", "phenotype"):
        visits = filter_survivors(visits, grain)
    if disease_admissions is not None and (disease_before_label or task == "phenotype"):
        visits = visits.join(disease_admissions, "hadm_id", "left_semi")
    valid, invalid = split_invalid_visits(visits, require_los=(task == "long_stay"))
    if task == "mortality":
        labelled = label_mortality(valid)
        columns = COHORT_COLUMNS + ["dod", "label"]
    elif task == "long_stay":
        labelled = label_long_stay(valid, long_stay_days)
        columns = COHORT_COLUMNS + ["label"]
    else:
        if materialize_visits is not None:
            valid = materialize_visits(valid)
        labelled = label_readmission(valid, gap_days)
        columns = COHORT_COLUMNS + ["label"]
    if disease_admissions is not None and not (disease_before_label or task == "phenotype"):
        labelled = labelled.join(disease_admissions, "hadm_id", "left_semi")
    return labelled.select(*columns), invalid.select("visit_id", "subject_id", "reason")


def cohort_summary(cohort: DataFrame) -> DataFrame:
    """Visits, distinct patients, positives and negatives of a cohort."""
    return cohort.agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("subject_id").alias("patients"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"))
