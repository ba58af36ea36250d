"""Feature rows, exported samples and whole dataset jobs on small tables built here."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import encoding, series, windows
from cohortkit.operators.encoding import dense_rows, entries_of, feature_layout, items_of, sparse_rows
from cohortkit.operators.histories import with_comorbidities
from cohortkit.plans import feature_jobs
from cohortkit.plans.context import JobContext
from cohortkit.plans.dataset_jobs import build_first_day_dataset, build_readmission_dataset, event_features

FEATURES = "visit_id long, features map<string,double>, label int"


def test_layout_orders_numbers_before_texts_and_keeps_200_000_features(spark):
    many = spark.range(200_000).select(F.concat(F.lit("c"), F.format_string("%06d", "id")).alias("code"), (F.col("id") % 3).alias("visit_id"))
    timed = spark.createDataFrame([(9,), (10,), (9,), (None,)], "code long")
    layout = feature_layout(items_of(timed, 0, 0, "M_", F.col("code"), 2).unionByName(items_of(many, 1, 0, "D_", F.col("code"))))
    names = {r["position"]: r["name"] for r in layout.where("position < 5 or position = 200003").collect()}
    assert names == {0: "M_9_0", 1: "M_10_0", 2: "M_9_1", 3: "M_10_1", 4: "D_c000000", 200_003: "D_c199999"}

    entries = many.select("visit_id", F.lit(1).alias("section"), F.lit(0).alias("kind"), F.col("code").alias("item"), F.lit(0).alias("t"), F.lit(1.0).alias("value"))
    rows = {r["visit_id"]: r["n"] for r in sparse_rows(entries, layout).select("visit_id", F.size("entries").alias("n")).collect()}
    assert rows == {0: 66_667, 1: 66_667, 2: 66_666}
    few = entries.where("item in ('c000001', 'c199999')")
    dense = dense_rows(spark.createDataFrame([(1,), (7,)], "visit_id long"), few, layout)
    found = dense.select("visit_id", F.size("features"), F.array_position("features", F.lit(1.0)), F.aggregate("features", F.lit(0.0), lambda a, x: a + x)).collect()
    assert {tuple(r) for r in found} == {(1, 200_004, 6, 2.0), (7, 200_004, 0, 0.0)}


@pytest.fixture
def hospital(spark, tmp_path):
    """Made-up stays: 1 lasts 30 hours and is followed by another admission, 2 lasts 40 hours, 3 only 20."""
    start = datetime(2150, 1, 1)
    at = lambda day, hour: start + timedelta(days=day, hours=hour)
    tables = {
        "patients": ("subject_id long, gender string, anchor_age int, anchor_year int, anchor_year_group string, dod date",
                     [(s, "F", 60, 2150, "2008 - 2010", None) for s in (1, 2, 3)]),
        "admissions": ("hadm_id long, subject_id long, admittime timestamp_ntz, dischtime timestamp_ntz, deathtime timestamp_ntz, "
                       "admission_type string, insurance string, race string, hospital_expire_flag int",
                       [(10 * s, s, at(0, 0), at(3, 0), None, "URGENT", "Other", "WHITE", 0) for s in (1, 2, 3)]),
        "icustays": ("stay_id long, subject_id long, hadm_id long, first_careunit string, intime timestamp_ntz, outtime timestamp_ntz, los double",
                     [(100, 1, 10, "A", at(0, 0), at(0, 30), 1.25), (200, 2, 20, "A", at(0, 0), at(0, 40), 1.7), (300, 3, 30, "A", at(0, 0), at(0, 20), 0.8),
                      (101, 1, 10, "A", at(9, 0), at(9, 25), 1.04)]),
        "diagnoses_icd": ("subject_id long, hadm_id long, seq_num int, icd_code string, icd_version int", [(1, 10, 1, "I501", 10), (2, 20, 1, "J449", 10), (3, 30, 1, "I509", 10)]),
        "icd_map": ("diagnosis_code string, diagnosis_description string, icd10cm string", [("428", "heart failure", "I509")]),
        "chartevents": ("subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz, storetime timestamp_ntz, itemid long, value string, "
                        "valuenum double, valueuom string, warning int",
                        [(1, 10, 100, at(0, h), at(0, h), 7, None, v, "bpm", 0) for h, v in ((1, 50.0), (8, 60.0), (9, 62.0), (29, 70.0), (30, 65.0), (2, 999.0))]
                        + [(2, 20, 200, at(0, 20), at(0, 20), 7, None, 55.0, "bpm", 0), (3, 30, 300, at(0, 5), at(0, 5), 8, None, 1.0, "%", 0)]),
        "inputevents": ("subject_id long, hadm_id long, stay_id long, starttime timestamp_ntz, endtime timestamp_ntz, itemid long, amount double, amountuom string, "
                        "rate double, rateuom string, orderid long, statusdescription string",
                        [(1, 10, 100, at(0, 4), at(0, 8), 5, 3.0, "ml", 1.0, "ml/h", 1, "x"), (1, 10, 100, at(0, 30), at(0, 31), 6, 3.0, "ml", 1.0, "ml/h", 2, "x")]),
        "procedureevents": ("subject_id long, hadm_id long, stay_id long, starttime timestamp_ntz, endtime timestamp_ntz, itemid long, value double, valueuom string, "
                            "statusdescription string", [(1, 10, 100, at(0, 6), at(0, 7), 3, 1.0, "hour", "x"), (1, 10, 100, at(0, 5), at(0, 7), 4, 1.0, "hour", "x")]),
        "outputevents": ("subject_id long, hadm_id long, stay_id long, charttime timestamp_ntz, storetime timestamp_ntz, itemid long, value double, valueuom string",
                         [(2, 20, 200, at(0, 39), at(0, 39), 2, 9.0, "mL"), (2, 20, 200, at(0, 40), at(0, 40), 1, 9.0, "mL")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_readmission_dataset_counts_hours_from_the_last_day(spark, hospital, tmp_path):
    out = str(tmp_path / "out")
    table = build_readmission_dataset(spark, hospital, out_dir=out)
    names = {r["position"]: r["name"] for r in spark.read.parquet(os.path.join(out, "feature_names")).collect()}
    rows = {r["visit_id"]: (r["label"], {names[k]: v for k, v in enumerate(r["features"]) if v}) for r in table.collect()}
    assert {v: label for v, (label, _) in rows.items()} == {100: 1, 101: 0, 200: 0}
    always = {"age": 60.0, "gender_F": 1.0, "ethnicity_WHITE": 1.0, "insurance_Other": 1.0}
    own = {k: v for k, v in rows[100][1].items() if not k.startswith(("CHART", *always))}
    # The stay's last day starts at hour 6: the infusion runs on until hour 8, item 4 came too early and item 6 too late.
    assert own == {"MEDS_5_0": 3.0, "MEDS_5_1": 3.0, "PROC_3_0": 1.0, "DIAG_I50": 1.0}
    chart = [rows[100][1][f"CHART_7_{t}"] for t in range(24)]
    assert chart == [60.0, 60.0, 60.0, *[62.0] * 20, 70.0]  # 999 lies above the 98th percentile, hour 30 after the stay
    assert {k: v for k, v in rows[200][1].items() if k.startswith("OUT")} == {"OUT_2_23": 1.0} and "OUT_1_23" not in names.values()

    balanced = spark.read.parquet(os.path.join(out, "balanced")).groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("copy") == 0).alias("first"))
    assert {tuple(r) for r in balanced.collect()} == {(0, 2, 2), (1, 2, 1)}


def test_readmission_dataset_for_one_disease(spark, hospital):
    assert {(r["visit_id"], r["label"]) for r in build_readmission_dataset(spark, hospital, "HF").collect()} == {(100, 1), (101, 0)}
    with pytest.raises(ValueError):
        build_readmission_dataset(spark, hospital, "flu")


def test_first_day_dataset_sees_only_the_first_day(spark, hospital, tmp_path):
    out = str(tmp_path / "out")
    rows = {r["visit_id"]: r for r in build_first_day_dataset(spark, hospital, out_dir=out).collect()}
    names = {r["position"]: r["name"] for r in spark.read.parquet(os.path.join(out, "feature_names")).collect()}
    assert {v: tuple(r)[:-1] for v, r in rows.items()} == {100: (100, 0, 1, 0, 0, 0), 101: (101, 0, 1, 0, 0, 0), 200: (200, 0, 0, 0, 1, 0)}
    own = {names[k]: v for k, v in enumerate(rows[100]["features"]) if v}
    other = {k: v for k, v in own.items() if not k.startswith("CHART")}
    assert other == {**{f"MEDS_5_{t}": 3.0 for t in range(4, 8)}, "PROC_3_6": 1.0, "PROC_4_5": 1.0, "age": 60.0, "gender_F": 1.0,
                     "ethnicity_WHITE": 1.0, "insurance_Other": 1.0}
    assert [own[f"CHART_7_{t}"] for t in (0, 1, 8, 23)] == [50.0, 50.0, 60.0, 62.0]
    # Item 6 starts later, outputs of stay 200 come later, and item 8 belongs to a stay of 20 hours.
    assert not [n for n in names.values() if n.startswith(("MEDS_6", "OUT", "CHART_8", "DIAG"))]


def test_hourly_matrix_fills_its_series_in_many_tasks(spark, hospital, monkeypatch):
    monkeypatch.setattr(series, "TASK_CELLS", 2)
    b = feature_jobs.FeatureBuilder(JobContext(spark, hospital))
    rows = b.icu_chart_filled().withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 2 * 24 and len({r["task"] for r in rows}) == 2


def test_first_day_events_fill_their_series_in_many_tasks(spark, hospital, monkeypatch):
    monkeypatch.setattr(series, "TASK_CELLS", 2)
    ctx = JobContext(spark, hospital)
    _, _, entries = event_features(ctx, ctx.cohort("icu", "long_stay"), windows.window_first_hours, 24, "clip", ("MEDS", "PROC", "OUT"))
    rows = entries[0].withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 2 * 24 and len({r["task"] for r in rows}) == 2


def test_first_day_dataset_without_some_blocks(spark, hospital, tmp_path):
    out = str(tmp_path / "out")
    build_first_day_dataset(spark, hospital, ("CHART", "PROC", "OUT", "age", "ethnicity"), out_dir=out)
    names = {r["name"] for r in spark.read.parquet(os.path.join(out, "feature_names")).collect()}
    assert names == {*(f"MEDS_5_{t}" for t in range(24)), "gender_F", "insurance_Other"}
    with pytest.raises(ValueError):
        build_first_day_dataset(spark, hospital, ("DIAG",))


def test_comorbidities_are_those_known_at_discharge(spark):
    day = lambda n: datetime(2150, 1, 1) + timedelta(days=n)
    admissions = [(1, 1, day(0), day(5)), (2, 1, day(2), day(4)), (3, 1, day(3), day(9)), (4, 1, day(1), None), (5, 2, day(0), day(1)), (6, 1, day(9), day(9))]
    schema = "hadm_id long, subject_id long, admittime timestamp_ntz, dischtime timestamp_ntz"
    visits = spark.createDataFrame([a for a in admissions if a[3]], schema).withColumnRenamed("dischtime", "disch_ts")
    roots = spark.createDataFrame([(1, "B"), (2, "A"), (2, "B"), (2, None), (3, "C"), (4, "D"), (6, "é"), (6, "Z")], "hadm_id long, root string")
    found = {r["hadm_id"]: r["comorbidities"] for r in with_comorbidities(visits, spark.createDataFrame(admissions, schema), roots).collect()}
    assert found == {1: ["A", "B"], 2: ["A", "B"], 3: ["A", "B", "C", "Z", "é"], 5: [], 6: ["A", "B", "C", "Z", "é"]}


def test_feature_maps_are_filled_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(encoding, "TASK_VALUES", 30)
    visits = spark.range(40).select(F.col("id").alias("visit_id"), F.lit(0).alias("label")).coalesce(1)
    layout = encoding.feature_layout(encoding.items_of(visits, encoding.DYNAMIC, 0, "", F.col("visit_id") % 6))
    entries = encoding.entries_of(visits, encoding.DYNAMIC, 0, F.col("visit_id") % 6, F.lit(1))
    rows = encoding.feature_maps(visits, entries, layout).withColumn("task", F.spark_partition_id()).collect()
    assert all(r["features"] == {str(k): float(k == r["visit_id"] % 6) for k in range(6)} for r in rows)
    assert len(rows) == 40 and len({r["task"] for r in rows}) > 4
