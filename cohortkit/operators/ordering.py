"""Order-dependent building blocks that stay distributed under skew.

A window partitioned only by a grouping key sends each group to one task, so a
group holding a third of the rows would run on one core.  The helpers here cut
the (group, order) key space into balanced ranges instead and store them once, so
even a single huge group spreads over many tasks.
Each slice computes its own running totals, and a small table of per-slice
totals supplies the offsets that make them exact across slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import materialize

# Largest table broadcast without a shuffle; bigger sides use a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else return it as is.

    The count runs on the (small, usually aggregated) table itself; the table
    is persisted so the count and the join read it once.
    """
    df = df.persist()
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def running_sums(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str],
                 sums: dict[str, Column], num_slices: int | None = None,
                 group_totals: dict[str, str] | None = None) -> DataFrame:
    """Add inclusive running sums within each ``partition_by`` group.

    ``order_by`` holds ascending expressions (negate a number to sort it
    descending) and should make rows unique within a group (add an id last), so
    that ties never decide a total and any group can be cut into slices.
    Each entry of ``sums`` maps an output column to the value summed.
    ``group_totals`` maps an output column to the name of one of ``sums``
    whose whole-group total it receives (a sum in the other direction is then
    total - running + own value, with no second pass).

    Rows are stored with the number of their range, so that local sums and
    totals read the same slices, also after a lost executor.
    """
    part = list(partition_by)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    values = {f"__v_{name}": col for name, col in sums.items()}
    staged = df.select("*", *[col.alias(alias) for alias, col in values.items()])
    ranges = staged.repartitionByRange(*([num_slices] if num_slices else []), *part, *order)
    sliced = materialize(ranges.withColumn("__slice", F.spark_partition_id()))
    local_w = (Window.partitionBy("__slice", *part).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.select("*", *[F.sum(alias).over(local_w).alias(f"__l_{alias}") for alias in values])
    totals = sliced.groupBy("__slice", *part).agg(*[F.sum(a).alias(f"__t_{a}") for a in values])
    before_w = (Window.partitionBy(*part).orderBy("__slice")
                .rowsBetween(Window.unboundedPreceding, -1))
    whole_w = Window.partitionBy(*part)
    totals_wanted = group_totals or {}
    offsets = totals.select("__slice", *part, *[
        F.coalesce(F.sum(f"__t_{a}").over(before_w), F.lit(0)).alias(f"__o_{a}") for a in values], *[
        F.sum(f"__t___v_{source}").over(whole_w).alias(f"__g_{name}") for name, source in totals_wanted.items()])
    # One row per (slice, group): AQE broadcasts it when its measured size allows.
    joined = local.join(offsets, on=["__slice", *part], how="inner")
    return joined.select(*df.columns, *[
        (F.col(f"__o_{alias}") + F.col(f"__l_{alias}")).alias(name)
        for name, alias in zip(sums, values)], *[F.col(f"__g_{name}").alias(name) for name in totals_wanted])


def rank_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str],
                name: str = "rank", num_slices: int | None = None) -> DataFrame:
    """0-based position of each row within its group in ``order_by`` order."""
    ranked = running_sums(df, partition_by, order_by, {name: F.lit(1).cast("long")}, num_slices)
    return ranked.withColumn(name, F.col(name) - 1)


def with_file_order(df: DataFrame, name: str = "map_ord") -> DataFrame:
    """Number the rows of a table read from files 0.. as they stand there, files by path.

    Spark may read a file in several pieces and in any order.  Each piece is known by
    its place in the file, and ``monotonically_increasing_id`` grows inside it.  Rows
    that come from no file are numbered as they are read.
    """
    place = {"__scan_pos": F.monotonically_increasing_id()}
    try:
        marked = df.withColumns({"__file": F.col("_metadata.file_path"), "__block": F.col("_metadata.file_block_start"), **place})
    except AnalysisException:  # not read from files
        marked = df.withColumns({"__file": F.lit(""), "__block": F.lit(0), **place})
    order = ["__file", "__block", "__scan_pos"]
    return rank_within(marked, [], order, name=name).drop(*order)
