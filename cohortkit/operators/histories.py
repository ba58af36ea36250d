"""What is known of a patient at the end of an admission.

A patient's history is kept as one short list of diagnosis categories with the
time each was first known, so admissions are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_own_values(visits: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """``visits`` with the sorted distinct non-null values (hadm_id, value) of their admission; without any, an empty list."""
    value = values.columns[1]
    lists = values.groupBy("hadm_id").agg(F.array_sort(F.collect_set(value)).alias(name))
    return visits.join(lists, "hadm_id", "left").withColumn(name, F.coalesce(name, F.array().cast("array<string>")))


def with_comorbidities(visits: DataFrame, admissions: DataFrame, roots: DataFrame) -> DataFrame:
    """``visits`` with ``comorbidities``: the sorted diagnosis categories of their
    admission and of all admissions of the patient that began and ended by its end.

    ``roots`` holds (hadm_id, root).  Admissions without an end count for themselves only.
    """
    ended = (admissions.where(F.col("admittime").isNotNull() & F.col("dischtime").isNotNull())
             .select("hadm_id", "subject_id", F.greatest("admittime", "dischtime").alias("known")))
    first = (roots.where(F.col("root").isNotNull()).distinct().join(ended, "hadm_id")
             .groupBy("subject_id", "root").agg(F.min("known").alias("known")))
    history = first.groupBy("subject_id").agg(F.collect_list(F.struct("root", "known")).alias("__history"))
    found = with_own_values(visits, roots, "__own").join(history, "subject_id", "left")
    earlier = F.transform(F.filter("__history", lambda e: e["known"] <= F.col("disch_ts")), lambda e: e["root"])
    both = F.array_union("__own", F.coalesce(earlier, F.array().cast("array<string>")))
    return found.withColumn("comorbidities", F.array_sort(both)).drop("__own", "__history")
