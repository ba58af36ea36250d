"""Seeded sampling, splits and site partitions of sample rows.

Randomness comes from ``unit_hash(seed, row_id)``, a function of the row's
key alone, so results never depend on partitioning or on task retries.
Exact split sizes use the distributed rank, never a window over all rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import unit_hash
from cohortkit.operators.ordering import rank_within


def _u(seed: int, salt: str, key: str = "row_id") -> F.Column:
    return unit_hash(f"{seed}:{salt}", key)


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``; repeatable."""
    return df.where(_u(seed, "sample") < F.lit(fraction))


def split_train_test(df: DataFrame, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction x n) rows are 'test'."""
    n = df.count()
    n_test = math.ceil(test_fraction * n)
    ranked = rank_within(df.withColumn("__u", _u(seed, "split")), [], [F.col("__u"), F.col("row_id")], "__r")
    return ranked.withColumn("split", F.when(F.col("__r") < n_test, "test").otherwise("train")).drop("__u", "__r")


def split_site_validation(df: DataFrame, site_col: str = "site_id", fraction: float = 0.2,
                          seed: int = 42) -> DataFrame:
    """Add ``role``: per site, ceil(fraction x m) rows are 'val', the rest 'fit'."""
    sizes = df.groupBy(site_col).agg(F.count(F.lit(1)).alias("__m"))
    ranked = rank_within(df.withColumn("__u", _u(seed, "val")), [site_col], [F.col("__u"), F.col("row_id")], "__r")
    joined = ranked.join(sizes, site_col, "inner")
    role = F.when(F.col("__r") < F.ceil(F.lit(fraction) * F.col("__m")), "val").otherwise("fit")
    return joined.withColumn("role", role).drop("__u", "__r", "__m")


def partition_iid(df: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """Add ``site_id`` in 0..k-1 so that shard sizes differ by at most one."""
    n = df.count()
    ranked = rank_within(df.withColumn("__u", _u(seed, "iid")), [], [F.col("__u"), F.col("row_id")], "__r")
    return ranked.withColumn("site_id", F.floor(F.col("__r") * k / F.lit(max(n, 1))).cast("int")).drop("__u", "__r")


def partition_natural(df: DataFrame, k: int, id_col: str = "hospital_id") -> DataFrame:
    """One site per distinct id in ascending order; the first ``k`` ids are kept.
    Asking for more sites than ids is an error."""
    # Only the first k ids reach the driver.
    ids = [r[0] for r in df.select(id_col).distinct().orderBy(id_col).limit(k).collect()]
    if k > len(ids):
        raise ValueError(f"asked for {k} sites but only {len(ids)} distinct {id_col} values exist")
    mapping = df.sparkSession.createDataFrame([(i, s) for s, i in enumerate(ids)], f"{id_col} long, site_id int")
    return df.join(F.broadcast(mapping), id_col, "inner")


def _dealt(draws: np.ndarray, counts: np.ndarray, share: float) -> np.ndarray:
    """Rows of each class (row) for each site (column) by its draw; a site with ``share`` rows gets none of later classes."""
    given = np.zeros(draws.shape, dtype=np.int64)
    for row, draw, count in zip(given, draws, counts):
        open_sites = given.sum(axis=0) < share
        draw = np.where(open_sites, draw, 0.0)
        total = draw.sum()
        ends = np.cumsum(draw / total if total > 0 else open_sites / open_sites.sum())
        # Sites without a share have the same end as the one before and so get no row.
        row[:] = np.diff(np.rint(ends / ends[-1] * count).astype(np.int64), prepend=0)
    return given


def dirichlet_counts(counts: Sequence[int], k: int, alpha: float, min_rows: int, rng: np.random.Generator, tries: int = 200,
                     sweeps: int = 40) -> np.ndarray:
    """Rows of each class for each of ``k`` sites, from Dirichlet(alpha) draws given that every site has ``min_rows`` rows.

    Draws are repeated until one fits.  If none of ``tries`` does, a chain goes on
    from an even deal: it splits what two sites hold of a class anew, as the
    Dirichlet distribution would given the others, and goes back where a site gets
    too few.  Its draws follow the same condition.
    """
    counts, n = np.asarray(counts, dtype=np.int64), int(np.sum(counts))
    if k * min_rows > n:
        raise ValueError(f"{k} sites of at least {min_rows} rows need more than the {n} rows there are")
    for _ in range(tries):
        given = _dealt(rng.dirichlet(np.repeat(alpha, k), len(counts)), counts, n / k)
        if given.sum(axis=0).min() >= min_rows:
            return given
    # Even deal: the classes one after the other, cut into k equal runs.
    cuts, ends = np.arange(k + 1) * n // k, np.cumsum(counts)
    held = np.diff(np.clip(cuts, (ends - counts)[:, None], ends[:, None]), axis=1)
    draws = held / np.maximum(counts, 1)[:, None]
    given = _dealt(draws, counts, n / k)
    for _ in range(sweeps * k * len(counts) if k > 1 else 0):
        label, (a, b) = rng.integers(len(counts)), rng.choice(k, 2, replace=False)
        changed = draws.copy()
        part = rng.beta(alpha, alpha)
        changed[label, [a, b]] = np.array([part, 1 - part]) * draws[label, [a, b]].sum()
        dealt = _dealt(changed, counts, n / k)
        if dealt.sum(axis=0).min() >= min_rows:
            draws, given = changed, dealt
    return given


def dirichlet_cuts(class_counts: dict, k: int, alpha: float, min_rows: int, seed: int) -> dict:
    """Per class, k + 1 cut points on its rows' ranks giving each site its share."""
    labels = sorted(class_counts)
    given = dirichlet_counts([class_counts[label] for label in labels], k, alpha, min_rows, np.random.default_rng(seed))
    return {label: np.append(0, np.cumsum(row)).tolist() for label, row in zip(labels, given)}


def partition_dirichlet(df: DataFrame, k: int = 10, alpha: float = 0.8, min_rows: int = 20,
                        seed: int = 42, label_col: str = "label") -> DataFrame:
    """Add ``site_id``: label-skewed shares per class from seeded Dirichlet draws."""
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    cuts = dirichlet_cuts(counts, k, alpha, min_rows, seed)
    ranked = rank_within(df.withColumn("__u", _u(seed, "dirichlet")), [label_col],
                         [F.col("__u"), F.col("row_id")], "__r")
    site = None
    for label, bounds in cuts.items():
        # Site = number of inner cut points at or below the row's rank in its class.
        per_label = F.lit(0)
        for b in bounds[1:-1]:
            per_label = per_label + F.when(F.col("__r") >= F.lit(b), 1).otherwise(0)
        is_label = F.col(label_col) == F.lit(label)
        site = F.when(is_label, per_label) if site is None else site.when(is_label, per_label)
    return ranked.withColumn("site_id", site.cast("int")).drop("__u", "__r")


def oversample_minority(df: DataFrame, seed: int = 42, label_col: str = "label") -> DataFrame:
    """All rows once (copy 0) plus minority rows drawn with replacement
    (copy 1, 2, ... per row) until both classes have the same count."""
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    base = df.withColumn("copy", F.lit(0))
    if len(counts) < 2:
        return base
    (minority, m), (_, big) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    deficit = big - m
    if deficit == 0:
        return base
    pool = rank_within(df.where(F.col(label_col) == F.lit(minority)).withColumn("__u", _u(seed, "pool")), [],
                       [F.col("__u"), F.col("row_id")], "__idx").drop("__u")
    spark = df.sparkSession
    draws = spark.range(deficit).select(
        F.col("id").alias("__draw"),
        F.floor(unit_hash(f"{seed}:draw", F.col("id")) * m).cast("long").alias("__idx"))
    copies = pool.join(draws, "__idx", "inner")
    numbered = rank_within(copies, ["row_id"], [F.col("__draw")], "__k")
    added = numbered.withColumn("copy", (F.col("__k") + 1).cast("int")).drop("__idx", "__draw", "__k")
    return base.unionByName(added)
