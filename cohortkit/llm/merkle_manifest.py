"""Merkle manifest of a dataset: one root, and for every row the proof that it belongs.

Each aligned block of leaves keeps a level of its tree as one string of hexadecimal
digests.  Fixed-width substrings of it are the runs that hash to the parents, and what
flanks a node inside its run are its siblings.  The roots of the blocks are the leaves
of the next pass, and the roots of the groups those of the last tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import running_sums
from cohortkit.session import materialize

DIGEST = 64
#: Consecutive nodes that share a parent, and leaves of a block: a block is two levels high.
RUN = 16
BLOCK = RUN * RUN


def row_digest(*fields: Column) -> Column:
    """SHA-256 in hexadecimal over the fields: `-` for null, else the UTF-8 byte count, `:` and the value."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one string, from the leaf's run up to the root's, left to right."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), "")


def _parents(level: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(level), F.lit(RUN * DIGEST))
    return F.array_join(F.transform(starts, lambda s: F.sha2(F.substring(level, s, F.lit(RUN * DIGEST)), 256)), "")


def _flanks(level: Column, place: Column) -> Column:
    """The digests before and after the node at ``place`` (from 0) in its run."""
    run = F.substring(level, (place - place % RUN) * DIGEST + 1, F.lit(RUN * DIGEST))
    own = (place % RUN) * DIGEST
    return F.struct(F.substring(run, F.lit(1), own).alias("before"), F.substring(run, own + DIGEST + 1, F.lit(RUN * DIGEST)).alias("after"))


def _trees(nodes: DataFrame) -> DataFrame:
    """Blocks of the trees over ``nodes`` (group, size, place, digest, row): with their levels, members, root and upper proof."""
    place = F.col("place")
    gathered = (nodes.groupBy("group", "size", F.floor(place / BLOCK).alias("block"))
                .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))
                .withColumn("leaves", F.array_join("members.digest", "")))
    # A group of one node is its own root; one run needs one level only.
    gathered = gathered.withColumn("runs", F.when(F.col("size") > 1, _parents(F.col("leaves"))).otherwise(F.col("leaves")))
    blocks = materialize(gathered.withColumn("top", F.when(F.col("size") > RUN, _parents(F.col("runs"))).otherwise(F.col("runs"))))
    large = blocks.filter(F.col("size") > BLOCK)
    if large.isEmpty():
        none = F.array().cast("array<struct<before:string,after:string>>")
        return blocks.withColumn("root", F.col("top")).withColumn("upper", none)
    above = _proofs(_trees(large.select("group", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"),
                                        F.col("top").alias("digest"), F.lit(0).alias("row"))))
    found = blocks.join(above.select("group", F.col("place").alias("block"), "root", F.col("proof").alias("upper")), ["group", "block"], "left")
    return found.withColumns({"root": F.coalesce("root", "top"), "upper": F.coalesce("upper", F.array())})


def _proofs(blocks: DataFrame) -> DataFrame:
    """One row per node: its group, place, digest, row, root and proof."""
    nodes = blocks.withColumn("member", F.explode("members")).withColumn("at", F.col("member.place") % BLOCK)
    proof = F.concat(F.when(F.col("size") > 1, F.array(_flanks(F.col("leaves"), F.col("at")))).otherwise(F.array()),
                     F.when(F.col("size") > RUN, F.array(_flanks(F.col("runs"), F.floor(F.col("at") / RUN)))).otherwise(F.array()), "upper")
    return nodes.select("group", "member.*", "root", proof.alias("proof"), *[c for c in ("subroot",) if c in blocks.columns])


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (group, digest, row) with their place in the group's order and the group's size."""
    return running_sums(rows, ["group"], order, {"place": F.lit(1)}, group_totals={"size": "place"}).withColumn("place", F.col("place") - 1)


def merkle_proofs(leaves: DataFrame, order_col: str = "doc_id", group_col: str = "source", digest_col: str = "leaf") -> DataFrame:
    """The columns of ``leaves`` with the ``subroot`` of the row's group, the ``root`` of all and the ``proof``.

    A group's leaves ascend by ``order_col`` (nulls first, then by digest).  As long
    as a level has several nodes, 16 consecutive ones each become their hash, the
    last run also if it is shorter.  What remains is the subroot; the subroots,
    ordered by group (null first, then by UTF-8 bytes), give the root in the same
    way.  ``proof`` lists for each level the digests before and after the row's node
    in its run: ``fold`` gives the root from it.  Repeated rows are leaves of their
    own; no rows give no rows.  All columns travel with the proof, so leave texts out;
    map columns cannot.
    """
    # A name that sorts like the group itself, and is never null.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = materialize(leaves.select(group.alias("group"), F.col(order_col).alias("rank"), F.col(digest_col).alias("digest"),
                                     F.struct(*leaves.columns).alias("row")))
    blocks = _trees(_placed(rows, ["rank", "digest"]))
    subroots = blocks.filter("block = 0").select(F.lit("").alias("group"), F.col("root").alias("digest"), F.col("group").alias("row"))
    groups = _proofs(_trees(_placed(subroots, ["row"]))).select(
        F.col("row").alias("group"), F.col("digest").alias("subroot"), F.col("root").alias("whole"), F.col("proof").alias("over"))
    joined = blocks.join(groups, "group").withColumns({"root": F.col("whole"), "upper": F.concat("upper", "over")})
    return _proofs(joined).select("row.*", "subroot", "root", "proof")
