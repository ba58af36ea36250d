"""Profiles of extracted events: counts per modality and feature, top
features, feature lists and the long-to-wide event pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.codes import convert_icd9
from cohortkit.operators.ordering import bounded_broadcast


def event_profile(modalities: dict[str, DataFrame], cohort_diagnoses: DataFrame,
                  icd_map_ordered: DataFrame) -> DataFrame:
    """Rows, distinct features and distinct visits per modality, plus distinct
    diagnosis codes per ICD version and distinct converted categories."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("feature").alias("features"),
                    F.countDistinct("visit_id").alias("visits")).select(F.lit(name).alias("modality"), "*")
             for name, df in modalities.items()]
    diag = cohort_diagnoses.select("hadm_id", "icd_code", "icd_version")
    by_version = (diag.where(F.col("icd_version").isin(9, 10))
                  .groupBy(F.concat(F.lit("DIAG_V"), F.col("icd_version").cast("string")).alias("modality"))
                  .agg(F.countDistinct("icd_code").alias("features")))
    roots = (convert_icd9(diag, icd_map_ordered).where(F.col("root").isNotNull())
             .agg(F.countDistinct("root").alias("features")).select(F.lit("DIAG_ROOT").alias("modality"), "features"))
    codes = by_version.unionByName(roots).select(
        "modality", F.lit(None).cast("long").alias("rows"), "features", F.lit(None).cast("long").alias("visits"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(codes)


def feature_frequency(events: DataFrame) -> DataFrame:
    """Per feature: total rows, visits having it, and rows per such visit."""
    per_visit = events.groupBy("feature", "visit_id").agg(F.count(F.lit(1)).alias("__n"))
    agg = per_visit.groupBy("feature").agg(F.sum("__n").alias("total_count"), F.count(F.lit(1)).alias("visits"))
    return agg.select("feature", "total_count", "visits",
                      (F.col("total_count") / F.col("visits")).alias("mean_frequency"))


def feature_missingness(events: DataFrame) -> DataFrame:
    """Per feature: rows, rows whose value equals 0 (counted as missing), share in percent."""
    agg = events.groupBy("feature").agg(F.count(F.lit(1)).alias("total_count"),
                                        F.count_if(F.col("value") == 0).alias("missing_count"))
    return agg.withColumn("missing_pct", F.lit(100.0) * F.col("missing_count") / F.col("total_count"))


def top_k_features(modalities: dict[str, DataFrame], cohort: DataFrame, k: int = 20) -> DataFrame:
    """Per modality, the ``k`` features seen in the most distinct patients
    (ties by feature ascending, numerically for numeric features)."""
    patients = cohort.select("visit_id", "subject_id")
    parts = []
    for name, df in modalities.items():
        counts = (df.select("visit_id", "feature").join(patients, "visit_id", "inner")
                  .groupBy("feature").agg(F.countDistinct("subject_id").alias("patients")))
        # orderBy + limit runs as a per-partition top-k, so only k rows per
        # task meet in the final sort; ranks are then numbered on those k rows.
        top = counts.orderBy(F.desc("patients"), F.asc("feature")).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(
            Window.orderBy(F.desc("patients"), F.asc("feature"))).cast("int"))
        parts.append(ranked.select(F.lit(name).alias("modality"), "rank",
                                   F.col("feature").cast("string").alias("feature"), "patients"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filter_by_feature_list(events: DataFrame, modality: str, chosen: DataFrame) -> DataFrame:
    """Keep events whose feature is listed for ``modality`` in ``chosen``."""
    listed = chosen.where(F.col("modality") == modality).select(
        F.col("feature").cast(events.schema["feature"].dataType).alias("feature")).distinct()
    return events.join(bounded_broadcast(listed), "feature", "left_semi")


def pivot_events(events: DataFrame, cohort: DataFrame, prefix: str, ohe: bool = False) -> DataFrame:
    """Long form of the wide table per (patient, label, hour offset): one cell
    per observed feature, named '<prefix>_<feature>', 1 when ``ohe`` else the
    mean value.  Absent cells have no row."""
    joined = events.join(cohort.select("visit_id", "subject_id", "label"), "visit_id", "inner")
    cell = F.lit(1.0) if ohe else F.avg("value")
    return (joined.groupBy("subject_id", "label", F.col("hour").alias("offset"),
                           F.concat(F.lit(prefix + "_"), F.col("feature").cast("string")).alias("column"))
            .agg(cell.alias("value")))
