"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every vertex of ``links`` (a long, b long) to the smallest vertex it reaches.

    Each pass maps a vertex to the smallest among itself and its neighbours and
    rewrites the links with it, so the graph at least halves.  Only grouped
    minima and joins are used; a vertex with very many links stays spread over
    tasks.  Returns (vertex, component) for vertices that have a link; links to
    null or to itself are ignored.
    """
    links = materialize(links.filter("a <> b").select("a", "b").distinct())
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = materialize(both.groupBy(F.col("a").alias("vertex"))
                           .agg(F.least(F.min("b"), F.col("vertex")).alias("to")))
        if labels is None:
            labels = step.withColumnRenamed("to", "component")
        else:
            labels = materialize(labels.join(step.withColumnRenamed("vertex", "component"), "component", "left")
                                 .select("vertex", F.coalesce("to", "component").alias("component")))
        links = materialize(
            links.join(step.select(F.col("vertex").alias("a"), F.col("to").alias("new_a")), "a")
            .join(step.select(F.col("vertex").alias("b"), F.col("to").alias("new_b")), "b")
            .filter("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    if labels is None:
        return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return labels
