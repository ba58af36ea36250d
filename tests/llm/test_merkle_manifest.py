"""The Merkle manifest against plain Python, over groups of one to several thousand rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cohortkit.llm.merkle_manifest import fold, merkle_proofs, row_digest, siblings


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """Root and, for each node, its siblings level by level."""
    proofs, holds = [""] * len(nodes), [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 16, len(nodes))) for s in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in holds[k]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != k)
        nodes, holds = [sha("".join(nodes[k] for k in run)) for run in runs], [[x for k in run for x in holds[k]] for run in runs]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 3, "a": 1, "b": 16, "c": 17, "é": 257, "z": 4500, "": 2}
    made = [(len(s or "") * 100_000 + k, s, f"Text {k}" if k % 7 else None) for s, n in sizes.items() for k in range(n)]
    return made + [(None, "a", "no id"), (7, "b", "same"), (7, "b", "same")]


def test_proofs_equal_plain_python(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    leaves = docs.select("doc_id", "source", row_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"), F.lit(1).alias("place"), F.lit("x").alias("group"))
    found = merkle_proofs(leaves).select("doc_id", "source", "leaf", "subroot", "root", siblings(F.col("proof")).alias("siblings"),
                                         fold(F.col("leaf"), F.col("proof")).alias("folded"), fold(F.lit(sha("other")), F.col("proof")).alias("wrong"),
                                         "place", "group").collect()
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha("".join(map(part, row)))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, over = tree([trees[s][0] for s in names])
    want = sorted((s or "-", leaf, trees[s][0], root, own + over[k]) for k, s in enumerate(names)
                  for (*_, leaf), own in zip(sorted(groups[s]), trees[s][1]))
    assert sorted((r["source"] or "-", r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found) == want
    assert all(r["folded"] == root != r["wrong"] and (r["place"], r["group"]) == (1, "x") for r in found)


def test_one_row_is_its_own_root_and_none_give_none(spark):
    one = spark.createDataFrame([(1, None, sha("leaf"))], "doc_id long, source string, leaf string")
    assert [tuple(r) for r in merkle_proofs(one).select("subroot", "root", "proof").collect()] == [(sha("leaf"), sha("leaf"), [])]
    assert merkle_proofs(one.filter("doc_id > 1")).collect() == []
