"""Measurement cleaning: dominant units and percentile outlier bounds.

All per-item statistics are computed before any time window, over every
event of the cohort.  They are one row per item, so they are broadcast back
to the events after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import bounded_broadcast, running_sums

OUTLIER_MODES = ("clip", "remove", "none")


def dominant_units(events: DataFrame, cut_off: float = 0.95) -> DataFrame:
    """Per feature: its commonest unit (ties: smallest unit), that unit's share
    of the feature's rows, and whether other units are dropped (share > cut_off)."""
    counts = events.groupBy("feature", "unit").agg(F.count(F.lit(1)).alias("__n"))
    per_feature = counts.groupBy("feature").agg(
        F.sum("__n").alias("__total"),
        F.min(F.struct((-F.col("__n")).alias("neg"), F.col("unit").alias("unit"))).alias("__best"))
    return per_feature.select(
        "feature", F.col("__best.unit").alias("dominant_unit"),
        (-F.col("__best.neg") / F.col("__total")).alias("share"),
        (-F.col("__best.neg") / F.col("__total") > F.lit(cut_off)).alias("enforce"))


def dominant_unit_filter(events: DataFrame, cut_off: float = 0.95) -> DataFrame:
    """Drop rows in a minority unit of features whose commonest unit covers more
    than ``cut_off`` of their rows.  Units compare exactly; values unchanged."""
    decisions = bounded_broadcast(dominant_units(events, cut_off).select("feature", "dominant_unit", "enforce"))
    joined = events.join(decisions, "feature", "left")
    keep = ~F.coalesce(F.col("enforce"), F.lit(False)) | F.col("unit").eqNullSafe(F.col("dominant_unit"))
    return joined.where(keep).select(*events.columns)


def outlier_bounds(events: DataFrame, low: float = 0.0, high: float = 98.0) -> DataFrame:
    """Exact low and high percentiles of each feature's values, with linear
    interpolation between order statistics (position p/100 x (n - 1)).

    Values are first counted per (feature, value), so the ordering step sees
    distinct values only and the heavy items shrink before any sort.  A
    distributed running count then tells which distinct value holds each
    needed rank; a feature with very many distinct values is still spread
    over many tasks.
    """
    vals = events.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = vals.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("__c"))
    totals = counts.groupBy("feature").agg(F.sum("__c").alias("n"))
    ranked = running_sums(counts, ["feature"], ["value"], {"__end": F.col("__c")})
    ranked = (ranked.join(bounded_broadcast(totals), "feature", "inner")
              .withColumn("__start", F.col("__end") - F.col("__c")))
    cols = []
    aggs = []
    for tag, pct in (("lo", low), ("hi", high)):
        pos = F.lit(pct / 100.0) * (F.col("n") - 1)
        k = F.floor(pos)
        k1 = F.least(k + 1, F.col("n") - 1)
        aggs += [F.max(F.when(_covers(k), F.col("value"))).alias(f"__{tag}_a"),
                 F.max(F.when(_covers(k1), F.col("value"))).alias(f"__{tag}_b"),
                 F.max(pos - k).alias(f"__{tag}_f")]
        cols.append((F.col(f"__{tag}_a") + F.col(f"__{tag}_f") * (F.col(f"__{tag}_b") - F.col(f"__{tag}_a")))
                    .alias(tag))
    return ranked.groupBy("feature", "n").agg(*aggs).select("feature", "n", *cols)


def _covers(rank: F.Column) -> F.Column:
    """The distinct-value row whose rank range [start, end) holds ``rank``."""
    return (F.col("__start") <= rank) & (rank < F.col("__end"))


def outlier_bounds_approx(events: DataFrame, low: float = 0.0, high: float = 98.0,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate percentile bounds (rank error about n / accuracy), exact n."""
    vals = events.where(F.col("value").isNotNull() & ~F.isnan("value"))
    pct = F.percentile_approx("value", [low / 100.0, high / 100.0], accuracy)
    return (vals.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), pct.alias("__p"))
            .select("feature", "n", F.col("__p")[0].alias("lo"), F.col("__p")[1].alias("hi")))


def apply_outlier_bounds(events: DataFrame, bounds: DataFrame, mode: str = "clip") -> DataFrame:
    """Clamp values into their feature's [lo, hi] ('clip'), drop values outside
    it ('remove'), or leave them ('none')."""
    if mode not in OUTLIER_MODES:
        raise ValueError(f"unknown outlier mode {mode!r}; choose one of {OUTLIER_MODES}")
    if mode == "none":
        return events
    joined = events.join(bounded_broadcast(bounds.select("feature", "lo", "hi")), "feature", "left")
    if mode == "clip":
        value = F.when(F.col("value").isNull() | F.col("lo").isNull(), F.col("value")).otherwise(
            F.least(F.greatest(F.col("value"), F.col("lo")), F.col("hi")))
        return joined.withColumn("value", value).select(*events.columns)
    inside = F.col("lo").isNull() | ((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
    return joined.where(inside).select(*events.columns)
