"""Regular time series per visit: buckets, dense grids, fills and summaries.

Buckets are ``t = floor(hour / b)`` counted from each visit's own start (not
the epoch), and the grid is ``t = 0 .. T-1``.  A (visit, feature) series has
at most T cells, so every per-series group here is bounded no matter how
large the tables grow; the dense grid is only built for observed series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import floor_div

SERIES_KEYS = ("visit_id", "feature")

#: Cells of dense grids that one task fills and sorts, about.
TASK_CELLS = 1_000_000


def grid_length(hours: int, bucket: int) -> int:
    """T = floor(W / b); at least one bucket is required."""
    t = hours // bucket
    if t < 1:
        raise ValueError(f"window of {hours} h with {bucket} h buckets has no full bucket")
    return t


def bucket_index(hour_col: str, bucket: int) -> F.Column:
    return floor_div(F.col(hour_col), bucket).cast("int")


def bucket_measurements(points: DataFrame, hours: int = 24, bucket: int = 1) -> DataFrame:
    """Mean value and row count per (visit, feature, t) for 0 <= t < ceil(W / b)."""
    limit = math.ceil(hours / bucket)
    t = bucket_index("hour", bucket)
    return (points.withColumn("t", t).where((F.col("t") >= 0) & (F.col("t") < limit))
            .groupBy("visit_id", "feature", "t")
            .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")))


def bucket_presence(points: DataFrame, hours: int, bucket: int) -> DataFrame:
    """signal = 1 for each distinct (visit, feature, t) with an event, t < floor(W / b)."""
    limit = hours // bucket
    return (points.withColumn("t", bucket_index("hour", bucket))
            .where((F.col("t") >= 0) & (F.col("t") < limit))
            .select("visit_id", "feature", "t").distinct()
            .withColumn("signal", F.lit(1)))


def bucket_intervals(intervals: DataFrame, bucket: int, keys: Sequence[str], means: Sequence[str]) -> DataFrame:
    """By start bucket: latest stop in bucket units (fractional) and means of
    ``means`` columns (nulls ignored).  Starts before the visit drop."""
    t = bucket_index("start_hour", bucket)
    return (intervals.withColumn("t", t).where(F.col("t") >= 0)
            .groupBy(*keys, "t")
            .agg((F.max("stop_hour") / F.lit(float(bucket))).alias("stop"),
                 *[F.avg(c).alias(c) for c in means]))


def spread_series(cells: DataFrame, length: int, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``cells``, each series in one part, in as many parts as their grids of ``length`` buckets need.

    Cells are few bytes beside their grids, so parts cut by the size of the cells would
    grow too large to sort in memory.  ``cells`` are read twice and should be stored.
    """
    n_series = cells.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
    return cells.repartition(1 + n_series * length // TASK_CELLS, *keys)


def densify(cells: DataFrame, length: int, values: Sequence[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every observed series gets all buckets 0..length-1; absent cells are null.

    One grouping by series gathers its (at most ``length``) cells into a map,
    then the grid is generated by ``sequence`` and looked up, so no join and no
    second shuffle are needed.
    """
    inside = (F.col("t") >= 0) & (F.col("t") < length)
    # Every observed series gets a grid, even one whose cells all fall past it.
    packed = cells.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.when(inside, F.struct(F.col("t"), F.struct(*values))))).alias("__cells"))
    grid = packed.select(*keys, "__cells", F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("t"))
    cell = F.col("__cells")[F.col("t")]
    return grid.select(*keys, "t", *[cell.getField(v).alias(v) for v in values])


def impute_series(dense: DataFrame, impute: bool | str = True, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Fill nulls forward, then backward, then with 0 (or only with 0 when
    ``impute`` is false).  'mean' and 'median' both mean the forward fill."""
    if isinstance(impute, str):
        impute = impute.lower() in ("mean", "median", "true", "yes")
    if not impute:
        return dense.withColumn("value", F.coalesce("value", F.lit(0.0)))
    before = Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys).orderBy("t").rowsBetween(0, Window.unboundedFollowing)
    filled = F.coalesce(F.col("value"), F.last("value", ignorenulls=True).over(before),
                        F.first("value", ignorenulls=True).over(after), F.lit(0.0))
    return dense.withColumn("value", filled)


def observation_mask(dense: DataFrame) -> DataFrame:
    """observed = 1 where the grid cell held a real measurement."""
    return dense.withColumn("observed", F.col("value").isNotNull().cast("int")).drop("value")


def medication_exposure(buckets: DataFrame, length: int, amount: str = "amount",
                        rate: str | None = "rate") -> DataFrame:
    """Whether a drug runs in each bucket and its dose, carried forward.

    Orders starting in one bucket are averaged again (stop, rate, amount);
    each is then forward-filled on its own.  signal = filled stop > t;
    value = signal x amount, or -1 while running with no known amount; the
    same for rate.  A later short order therefore ends an earlier long one.
    """
    means = [c for c in (amount, rate) if c]
    per_cell = buckets.groupBy("visit_id", "feature", "t").agg(
        F.avg("stop").alias("stop"), *[F.avg(c).alias(c) for c in means])
    dense = densify(per_cell, length, ["stop", *means])
    before = Window.partitionBy("visit_id", "feature").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    filled = dense.select("visit_id", "feature", "t", *[
        F.last(c, ignorenulls=True).over(before).alias(c) for c in ["stop", *means]])
    signal = F.when(F.col("stop") > F.col("t"), 1).otherwise(0)
    out = filled.withColumn("signal", signal)

    def dosed(col: str) -> F.Column:
        return F.when(F.col("signal") == 1, F.coalesce(F.col(col), F.lit(-1.0))).otherwise(F.lit(0.0))

    cols = ["visit_id", "feature", "t", "signal", dosed(amount).alias("value")]
    if rate:
        cols.append(dosed(rate).alias("rate"))
    return out.select(*cols)


def collapse_time(series: DataFrame, length: int, max_modalities: Sequence[str] = ("PROC", "OUT")) -> DataFrame:
    """One value per (visit, modality, feature): the mean over all ``length``
    buckets (absent ones as 0) or, for presence modalities, the maximum."""
    is_max = F.col("modality").isin(list(max_modalities))
    agg = series.groupBy("visit_id", "modality", "feature").agg(
        F.sum(F.coalesce("value", F.lit(0.0))).alias("__sum"), F.max("value").alias("__max"))
    value = F.when(is_max, F.col("__max")).otherwise(F.col("__sum") / F.lit(float(length)))
    return agg.select("visit_id", F.concat_ws("_", "modality", F.col("feature").cast("string")).alias("name"),
                      value.alias("value"))
