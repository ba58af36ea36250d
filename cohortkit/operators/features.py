"""Vocabularies, dense rows from sparse entries, and nested visit records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import rank_within

# Vocabularies ordered by number rather than by text.
NUMERIC_VOCABS = ("CHART", "MEDS", "LAB", "AGE", "VISIT")


def build_vocabularies(values: dict[str, DataFrame], numeric: Sequence[str] = NUMERIC_VOCABS) -> DataFrame:
    """Index the distinct non-null values of each vocabulary from 0.

    ``values`` maps a vocabulary name to a DataFrame whose first column holds
    its values.  Numeric vocabularies sort by number, the others by binary
    string order.  Ranks are computed with the distributed ranking, so a
    vocabulary as large as the visit ids never lands on one task.
    """
    parts = []
    for name, df in values.items():
        col = F.col(df.columns[0])
        distinct = df.select(col.alias("__v")).where(F.col("__v").isNotNull()).distinct()
        is_num = name in numeric
        parts.append(distinct.select(
            F.lit(name).alias("vocab"), F.col("__v").cast("string").alias("value"),
            (F.col("__v").cast("double") if is_num else F.lit(None).cast("double")).alias("__num")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    ranked = rank_within(stacked, ["vocab"], [F.col("__num"), F.col("value")], name="idx")
    return ranked.select("vocab", "value", F.col("idx").cast("int").alias("idx"))


def dense_by_index(ordered: Column, size: int, fill: Column) -> Column:
    """array<struct<idx, v>> sorted by distinct idx in [0, size) -> the ``v``
    of every index in order, ``fill`` where absent.

    Map lookups and ``array_contains`` scan element by element, which makes a
    dense row quadratic in its width.  Here each gap before, between and after
    the k present entries becomes one run of ``fill``: O(size + k) per row.
    ``ordered`` should be a stored column (sort it where it is aggregated):
    expressions inside a lambda are evaluated again at every use.
    """
    if size == 0:
        return F.slice(F.transform(ordered, lambda e: e["v"]), 1, 0)
    k = F.size(ordered)

    def piece(j: Column) -> Column:
        start = F.when(j == 0, F.lit(0)).otherwise(F.get(ordered, j - 1)["idx"] + 1)
        end = F.when(j == k, F.lit(size)).otherwise(F.get(ordered, j)["idx"])
        run = F.array_repeat(fill, (end - start).cast("int"))
        return F.when(j == k, run).otherwise(F.concat(run, F.array(F.get(ordered, j)["v"])))

    return F.flatten(F.transform(F.sequence(F.lit(0), k), piece))


def visit_records(visits: DataFrame, codes: DataFrame, chart: DataFrame, meds: DataFrame, length: int) -> DataFrame:
    """One nested record per visit: demographics, label, sorted codes (or
    ['<PAD>']), and maps from item to its T values for chart values and
    medication signal and amount."""
    def series_map(df: DataFrame, value: str, alias: str) -> DataFrame:
        per_item = df.groupBy("visit_id", "feature").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("t", F.col(value).cast("double").alias("v")))),
                        lambda s: s.getField("v")).alias("__series"))
        return per_item.groupBy("visit_id").agg(
            F.map_from_entries(F.collect_list(F.struct(F.col("feature").cast("string"), "__series"))).alias(alias))

    code_lists = codes.groupBy("visit_id").agg(F.array_sort(F.collect_set("feature")).alias("codes"))
    out = (visits.join(code_lists, "visit_id", "left")
           .join(series_map(chart, "value", "chart"), "visit_id", "left")
           .join(series_map(meds, "signal", "meds_signal"), "visit_id", "left")
           .join(series_map(meds, "value", "meds_amount"), "visit_id", "left"))
    empty = F.create_map().cast("map<string,array<double>>")
    return out.select(
        "visit_id", "ethnicity", "age", "gender", "label",
        F.coalesce("codes", F.array(F.lit("<PAD>"))).alias("codes"),
        F.coalesce("chart", empty).alias("chart"), F.coalesce("meds_signal", empty).alias("meds_signal"),
        F.coalesce("meds_amount", empty).alias("meds_amount"))
