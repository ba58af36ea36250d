"""Properties of the distributed ordering, splits and sampling."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.operators import sampling
from cohortkit.operators.ordering import rank_within, running_sums, with_file_order


def test_running_sums_match_pandas_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    groups = np.where(rng.random(3000) < 0.4, 0, rng.integers(1, 50, 3000))
    pdf = pd.DataFrame({"g": groups, "t": rng.permutation(3000), "v": rng.integers(0, 5, 3000)})
    df = spark.createDataFrame(pdf)
    got = running_sums(df, ["g"], ["t"], {"c": F.col("v")}, num_slices=16).toPandas()
    want = pdf.sort_values(["g", "t"]).assign(c=lambda d: d.groupby("g")["v"].cumsum())
    merged = got.merge(want, on=["g", "t"], suffixes=("", "_want"))
    assert len(merged) == 3000 and (merged["c"] == merged["c_want"]).all()


def test_rank_is_a_permutation_under_repartitioning(spark):
    df = spark.range(1000).select(F.col("id").alias("row_id"), (F.col("id") % 3).alias("g"))
    for parts in (1, 7):
        ranked = rank_within(df.repartition(parts), ["g"], [F.col("row_id")], num_slices=5).toPandas()
        for _, grp in ranked.groupby("g"):
            assert sorted(grp["rank"]) == list(range(len(grp)))
            assert (grp.sort_values("row_id")["rank"].to_numpy() == np.arange(len(grp))).all()


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_file_order_holds_over_pieces_and_files(spark, tmp_path, fmt):
    # The second file is the larger one, so Spark reads its pieces first.
    for part, (start, end) in enumerate([(0, 500), (500, 6000)]):
        frame = pd.DataFrame({"line": range(start, end), "text": [f"{k:040d}" for k in range(start, end)]})
        path = tmp_path / f"part-{part}.{fmt}"
        frame.to_csv(path, index=False) if fmt == "csv" else frame.to_parquet(path, row_group_size=700)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        table = spark.read.format(fmt).option("header", "true").load(str(tmp_path)).select(F.col("line").cast("long").alias("line"))
        assert table.rdd.getNumPartitions() > 3
        numbered = with_file_order(table)
        assert numbered.columns == ["line", "map_ord"]
        assert numbered.agg(F.count("*"), F.count_if(F.col("line") == F.col("map_ord"))).first() == (6000, 6000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@settings(max_examples=5, deadline=None)
@given(n=st.integers(min_value=1, max_value=300), seed=st.integers(min_value=0, max_value=1000))
def test_split_sizes_are_exact(spark, n, seed):
    df = spark.range(n).select(F.col("id").alias("row_id"), (F.col("id") % 4).alias("site_id"),
                               (F.col("id") % 3 == 0).cast("long").alias("label"))
    split = sampling.split_train_test(df, 0.3, seed).toPandas()
    assert (split["split"] == "test").sum() == int(np.ceil(0.3 * n)) and len(split) == n
    iid = sampling.partition_iid(df, 10, seed).toPandas()
    sizes = iid.groupby("site_id").size()
    assert len(iid) == n and sizes.max() - sizes.min() <= 1
    val = sampling.split_site_validation(df, "site_id", 0.2, seed).toPandas()
    for site, grp in val.groupby("site_id"):
        assert (grp["role"] == "val").sum() == int(np.ceil(0.2 * len(grp)))


def test_oversampling_balances_and_repeats(spark):
    df = spark.range(100).select(F.col("id").alias("row_id"), (F.col("id") < 30).cast("long").alias("label"))
    out = sampling.oversample_minority(df, 7).toPandas()
    assert (out["label"] == 1).sum() == (out["label"] == 0).sum() == 70
    assert (out["copy"] == 0).sum() == 100
    again = sampling.oversample_minority(df, 7).toPandas()
    assert sorted(map(tuple, out.values)) == sorted(map(tuple, again.values))


def test_dirichlet_partition_is_complete_and_repeatable(spark):
    df = spark.range(2000).select(F.col("id").alias("row_id"), (F.col("id") % 3 == 0).cast("long").alias("label"))
    a = sampling.partition_dirichlet(df, 5, 0.5, 50, 11).toPandas()
    b = sampling.partition_dirichlet(df, 5, 0.5, 50, 11).toPandas()
    assert len(a) == 2000 and a["row_id"].is_unique
    assert a.groupby("site_id").size().min() >= 50
    assert a.sort_values("row_id")["site_id"].tolist() == b.sort_values("row_id")["site_id"].tolist()


def test_sample_is_repeatable(spark):
    df = spark.range(5000).select(F.col("id").alias("row_id"))
    a = sampling.sample_rows(df, 0.1, 3).count()
    assert a == sampling.sample_rows(df.repartition(3), 0.1, 3).count()
    assert abs(a - 500) <= 4 * (5000 * 0.1 * 0.9) ** 0.5
