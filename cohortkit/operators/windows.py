"""Stay and observation-window filters on point events and intervals.

``los_hours`` is the whole number of hours from admit to discharge, floored.
Points carry ``hour``; intervals carry ``start_hour`` and ``stop_hour``.  Any
other columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import elapsed_hours


def visit_hours(cohort: DataFrame) -> DataFrame:
    """(visit_id, los_hours) of each cohort visit."""
    return cohort.select("visit_id", elapsed_hours("admit_ts", "disch_ts").alias("los_hours"))


def filter_events_in_stay(cohort: DataFrame, points: DataFrame) -> DataFrame:
    """Keep visits with a positive length and their points with 0 <= hour < los_hours."""
    visits = visit_hours(cohort).where(F.col("los_hours") > 0)
    joined = points.join(visits, "visit_id", "inner")
    return joined.where((F.col("hour") >= 0) & (F.col("hour") < F.col("los_hours"))).select(*points.columns)


def clip_intervals_to_stay(cohort: DataFrame, intervals: DataFrame) -> DataFrame:
    """Keep intervals with stop > start that begin before the stay ends, and cap
    their stop at the stay's length; an interval inside one hour slot is lost."""
    visits = visit_hours(cohort).where(F.col("los_hours") > 0)
    joined = intervals.join(visits, "visit_id", "inner")
    kept = joined.where((F.col("stop_hour") > F.col("start_hour")) & (F.col("start_hour") < F.col("los_hours")))
    return kept.withColumn("stop_hour", F.least("stop_hour", "los_hours")).select(*intervals.columns)


def window_first_hours(cohort: DataFrame, points: DataFrame | None, intervals: DataFrame | None,
                       hours: int = 24, gap_hours: int = 0):
    """First ``hours`` of each visit lasting at least ``hours + gap_hours``.

    Returns (visits, points, intervals): the kept visits with ``los_hours``,
    their points with hour <= hours (earlier negatives stay), and their
    intervals starting at or before ``hours`` with stops capped at ``hours``.
    """
    visits = visit_hours(cohort).where(F.col("los_hours") >= hours + gap_hours)
    ids = visits.select("visit_id")
    kept_points = None
    kept_intervals = None
    if points is not None:
        kept_points = points.join(ids, "visit_id", "left_semi").where(F.col("hour") <= hours)
    if intervals is not None:
        kept_intervals = (intervals.join(ids, "visit_id", "left_semi").where(F.col("start_hour") <= hours)
                          .withColumn("stop_hour", F.least("stop_hour", F.lit(hours).cast("long"))))
    return visits, kept_points, kept_intervals


def window_last_hours(cohort: DataFrame, points: DataFrame | None, intervals: DataFrame | None,
                      hours: int = 24):
    """Last ``hours`` of each visit lasting at least ``hours``, re-timed so the
    window starts at 0: points before it drop, intervals ending before it drop
    and earlier starts are raised to 0."""
    visits = visit_hours(cohort).where(F.col("los_hours") >= hours)
    shift = visits.select("visit_id", (F.col("los_hours") - hours).alias("__shift"))
    kept_points = None
    kept_intervals = None
    if points is not None:
        kept_points = (points.join(shift, "visit_id", "inner")
                       .withColumn("hour", F.col("hour") - F.col("__shift"))
                       .where(F.col("hour") >= 0).select(*points.columns))
    if intervals is not None:
        shifted = (intervals.join(shift, "visit_id", "inner")
                   .withColumn("start_hour", F.col("start_hour") - F.col("__shift"))
                   .withColumn("stop_hour", F.col("stop_hour") - F.col("__shift")))
        kept_intervals = (shifted.where(F.col("stop_hour") >= 0)
                          .withColumn("start_hour", F.greatest("start_hour", F.lit(0).cast("long")))
                          .select(*intervals.columns))
    return visits, kept_points, kept_intervals


def stack_window(points: DataFrame, intervals: DataFrame, interval_value: str = "amount") -> DataFrame:
    """Points and intervals in one table: (visit_id, kind, feature, hour, stop_hour, value)."""
    p = points.select("visit_id", F.lit("point").alias("kind"), "feature", "hour",
                      F.lit(None).cast("long").alias("stop_hour"), F.col("value").cast("double").alias("value"))
    i = intervals.select("visit_id", F.lit("interval").alias("kind"), "feature",
                         F.col("start_hour").alias("hour"), "stop_hour",
                         F.col(interval_value).cast("double").alias("value"))
    return p.unionByName(i)
