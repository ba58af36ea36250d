"""Feature rows over vocabularies of any size.

The position of every feature is itself a Spark table: items are ranked once,
entries are joined to their positions, and each visit gathers only the entries it
has.  No vocabulary passes through the driver or into the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.features import dense_by_index
from cohortkit.operators.ordering import bounded_broadcast, rank_within
from cohortkit.session import materialize

ITEM_KEYS = ["section", "kind", "item"]

#: Values that one task fills in, about.
TASK_VALUES = 10_000_000

#: Sections of a feature row: what happens over time, diagnoses, age, demographic levels.
DYNAMIC, DIAGNOSES, AGE, LEVELS = range(4)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def items_of(df: DataFrame, section: int, kind: int, prefix: str, item: Column, steps: int = 0) -> DataFrame:
    """The distinct non-null values of ``item`` as features of one kind, one for each of ``steps`` times if there are any."""
    return (df.select(F.lit(section).alias("section"), F.lit(kind).alias("kind"), item.cast("string").alias("item"))
            .where(F.col("item").isNotNull()).distinct()
            .select(*ITEM_KEYS, F.lit(prefix).alias("prefix"), F.lit(steps).alias("steps")))


def feature_layout(items: DataFrame) -> DataFrame:
    """(position, name, feature, section, kind, item, t) from the rows of ``items_of``.

    Features are numbered from 0 by section, time, kind and item, numbers among
    the items by size and before texts.  A timed feature is called
    ``<prefix><item>_<t>``, any other ``<prefix><item>``; ``feature`` has no time.
    """
    times = F.when(F.col("steps") > 0, F.sequence(F.lit(0), F.col("steps") - 1)).otherwise(F.array(F.lit(0)))
    timed = items.withColumn("t", F.explode(times)).withColumn("number", F.expr("try_cast(item AS double)"))
    feature = F.concat("prefix", "item")
    name = F.concat(feature, F.when(F.col("steps") > 0, F.concat(F.lit("_"), F.col("t"))).otherwise(""))
    ranked = rank_within(timed.select(*ITEM_KEYS, "t", "number", name.alias("name"), feature.alias("feature")), [],
                         ["section", "t", "kind", F.col("number").isNull(), "number", "item"], "position")
    return materialize(ranked.select("position", "name", "feature", *ITEM_KEYS, "t"))


def entries_of(df: DataFrame, section: int, kind: int, item: Column, value: Column, t: Column | None = None,
               key: str = "visit_id") -> DataFrame:
    """(key, section, kind, item, t, value): the rows of ``df`` as entries of features of one kind."""
    return df.select(key, F.lit(section).alias("section"), F.lit(kind).alias("kind"), item.cast("string").alias("item"),
                     (F.lit(0) if t is None else t).cast("int").alias("t"), value.cast("double").alias("value"))


def level_parts(visits: DataFrame, columns: Sequence[str]) -> tuple[list[DataFrame], list[DataFrame]]:
    """Items and entries that flag the level a visit has in each text column; null is no level."""
    return ([items_of(visits, LEVELS, k, f"{c}_", F.col(c)) for k, c in enumerate(columns)],
            [entries_of(visits, LEVELS, k, F.col(c), F.lit(1)) for k, c in enumerate(columns)])


def static_parts(visits: DataFrame, diagnoses: DataFrame | None, columns: Sequence[str], age: bool = True) -> tuple[list[DataFrame], list[DataFrame]]:
    """Items and entries of diagnosis flags, age (both if wanted) and the levels of text columns."""
    items, entries = level_parts(visits, columns)
    if age:
        items.append(items_of(visits, AGE, 0, "age", F.lit("")))
        entries.append(entries_of(visits, AGE, 0, F.lit(""), F.col("age")))
    if diagnoses is not None:
        items.append(items_of(diagnoses, DIAGNOSES, 0, "DIAG_", F.col("feature")))
        entries.append(entries_of(diagnoses, DIAGNOSES, 0, F.col("feature"), F.lit(1)))
    return items, entries


def sparse_rows(entries: DataFrame, layout: DataFrame, key: str = "visit_id") -> DataFrame:
    """(key, entries array<struct<idx, v>>): each visit's entries (see ``entries_of``) by position.

    Entries outside the layout are left out, repeated ones count once, and a missing value is 0.
    """
    keys = [*ITEM_KEYS, "t"]
    placed = entries.join(bounded_broadcast(layout.select(*keys, F.col("position").alias("idx"))), keys)
    return placed.groupBy(key).agg(F.array_sort(F.collect_set(F.struct(
        F.col("idx").cast("int").alias("idx"), F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("v")))).alias("entries"))


def dense_rows(visits: DataFrame, entries: DataFrame, layout: DataFrame, key: str = "visit_id") -> DataFrame:
    """The columns of ``visits`` with ``features``: one value for each position of the layout, 0 where a visit has no entry."""
    return _filled(visits.join(sparse_rows(entries, layout, key), key, "left"), visits.count(), layout, key)


def _filled(rows: DataFrame, n_rows: int, layout: DataFrame, key: str) -> DataFrame:
    """``rows`` with full ``features`` in place of ``entries``.

    Entries are few bytes and lie in few parts, so about ``n_rows`` rows are spread by the size they will have.
    """
    width, none = layout.count(), F.array().cast("array<struct<idx:int,v:double>>")
    found = rows.repartition(1 + n_rows * width // TASK_VALUES, key).withColumn("entries", F.coalesce("entries", none))
    return found.withColumn("features", dense_by_index(F.col("entries"), width, F.lit(0.0))).drop("entries")


def dense_cells(visits: DataFrame, entries: DataFrame, layout: DataFrame, key: str = "visit_id") -> DataFrame:
    """One row for every visit and feature: the columns of the layout with ``key`` and ``value``."""
    rows = dense_rows(visits.select(key), entries, layout, key)
    return rows.select(key, F.posexplode("features").alias("position", "value")).join(bounded_broadcast(layout), "position")


def feature_maps(visits: DataFrame, entries: DataFrame, layout: DataFrame) -> DataFrame:
    """The columns of ``visits`` with ``features``: a map from every name of the layout to the visit's value.

    Each row holds all names, so their list, read once for all rows, is never larger than one row of the result.
    Only the entries are stored; full rows are made from them one at a time, whenever the result is read.
    """
    in_order = F.array_sort(F.collect_list(F.struct("position", "name")))
    names = layout.agg(F.transform(in_order, lambda e: e["name"]).alias("names")).scalar()
    stored = materialize(visits.join(sparse_rows(entries, layout), "visit_id", "left"))
    return _filled(stored, stored.count(), layout, "visit_id").withColumn("features", F.map_from_arrays(names, "features"))
