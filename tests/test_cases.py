"""Hand-worked boundary cases for labels, offsets, code maps, cleaning,
windows, series and metrics, on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.functions import elapsed_hours, ndc_map_key, ndc_product
from cohortkit.operators import cleaning, codes, cohort, encoding, events, series, windows
from cohortkit.operators.ordering import with_file_order

D = dt.datetime


def visits_df(spark, rows):
    return spark.createDataFrame(rows, "subject_id long, visit_id long, admit_ts timestamp_ntz, disch_ts timestamp_ntz")


def test_readmission_boundaries(spark):
    rows = [(1, 1, D(2150, 1, 1), D(2150, 1, 10)), (1, 2, D(2150, 1, 5), D(2150, 1, 6)),
            (1, 3, D(2150, 2, 9), D(2150, 2, 11)), (1, 4, D(2150, 2, 11), D(2150, 2, 12)),
            (2, 5, D(2150, 3, 1), D(2150, 3, 2))]
    got = {r.visit_id: r.label for r in cohort.label_readmission(visits_df(spark, rows), 30).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0}


def test_readmission_hot_patient_matches_pairwise_rule(spark):
    # One patient with many visits, enough to be cut into several slices.
    rows = []
    for i in range(400):
        start = D(2150, 1, 1) + dt.timedelta(days=(i * 7) % 900, hours=i % 5)
        rows.append((7, i, start, start + dt.timedelta(days=(i % 4) + 1)))
    got = {r.visit_id: r.label for r in cohort.label_readmission(visits_df(spark, rows), 30).collect()}
    last = max(rows, key=lambda r: (r[2], r[1]))[1]
    for sid, vid, a, d in rows:
        want = int(vid != last and any(o[1] != vid and d < o[2] <= d + dt.timedelta(days=30) for o in rows))
        assert got[vid] == want


def test_prior_visit_count_window(spark):
    rows = [(1, 1, D(2150, 1, 1)), (2, 1, D(2150, 1, 1)), (3, 1, D(2150, 6, 29)), (4, 1, D(2150, 7, 1)),
            (5, 2, None)]
    adm = spark.createDataFrame(rows, "hadm_id long, subject_id long, admittime timestamp_ntz")
    got = {r.hadm_id: r.prior_visits for r in cohort.prior_visit_count(adm, 180).collect()}
    assert got == {1: 0, 2: 0, 3: 2, 4: 1}


def test_mortality_and_long_stay_boundaries(spark):
    rows = [(1, dt.date(2150, 3, 1), D(2150, 3, 1, 8), D(2150, 3, 1, 20), 0.5),
            (2, dt.date(2150, 3, 3), D(2150, 3, 1, 8), D(2150, 3, 3, 10), 3.5),
            (3, None, D(2150, 3, 1, 8), D(2150, 3, 3, 10), 3.0)]
    df = spark.createDataFrame(rows, "visit_id long, dod date, admit_ts timestamp_ntz, disch_ts timestamp_ntz, los double")
    got = {r.visit_id: r.label for r in cohort.label_mortality(df).collect()}
    assert got == {1: 0, 2: 1, 3: 0}
    long_icu = {r.visit_id: r.label for r in cohort.label_long_stay(df, 3).collect()}
    assert long_icu == {1: 0, 2: 1, 3: 0}
    adm = spark.createDataFrame([(1, 1, D(2150, 1, 1), D(2150, 1, 4, 12))],
                                "hadm_id long, subject_id long, admittime timestamp_ntz, dischtime timestamp_ntz")
    hosp = cohort.select_visits(adm, None, "hosp").first()
    assert hosp.los == 3.0  # 3.5 days floor to 3, which is not more than 3


def test_unknown_grain_and_task_are_rejected():
    with pytest.raises(ValueError):
        cohort.check_grain("ward")
    with pytest.raises(ValueError):
        cohort.check_task("Length of stay")


def test_elapsed_hours_floor(spark):
    base = D(2150, 1, 1, 12)
    df = spark.createDataFrame([(base, base - dt.timedelta(minutes=30)), (base, base + dt.timedelta(minutes=59)),
                                (base, base + dt.timedelta(hours=25, minutes=10))], "a timestamp_ntz, b timestamp_ntz")
    assert [r.h for r in df.select(elapsed_hours("a", "b").alias("h")).collect()] == [-1, 0, 25]


def test_icd_conversion_by_root(spark):
    # Made-up map lines and codes for the test.
    icd_map = spark.createDataFrame([("428", "heart failure", "I509"), ("428", "other", "I110")],
                                    "diagnosis_code string, diagnosis_description string, icd10cm string")
    diag = spark.createDataFrame([(1, "4280", 9), (2, "9999", 9), (3, "N183", 10)],
                                 "hadm_id long, icd_code string, icd_version int")
    got = {r.hadm_id: r.root for r in codes.convert_icd9(diag, with_file_order(icd_map)).collect()}
    assert got == {1: "I50", 2: None, 3: "N18"}


def test_ndc_codes(spark):
    df = spark.createDataFrame([(2143380, "0002-1433"), (-5, "123-45"), (123456789012, "1-2")],
                               "ndc long, code string")
    got = df.select(ndc_product("ndc").alias("p"), ndc_map_key("code").alias("k")).collect()
    assert (got[0].p, got[0].k) == ("000021433", "000021433")
    assert (got[1].p, got[1].k) == (None, "001230045")
    assert got[2].p is None


def test_lab_assigned_to_latest_covering_admission(spark):
    adm = spark.createDataFrame([(10, 1, D(2150, 1, 1, 10), D(2150, 1, 5, 9)), (11, 1, D(2150, 1, 5, 22), D(2150, 1, 8))],
                                "hadm_id long, subject_id long, admittime timestamp_ntz, dischtime timestamp_ntz")
    labs = spark.createDataFrame([(1, 1, None, D(2150, 1, 5, 6)), (2, 1, None, D(2150, 1, 9)), (3, 1, 10, D(2150, 1, 9))],
                                 "labevent_id long, subject_id long, hadm_id long, charttime timestamp_ntz")
    got = {r.labevent_id: (r.hadm_id, r.assigned) for r in events.assign_events_to_visits(labs, adm).collect()}
    assert got == {1: (11, True), 2: (None, False), 3: (10, False)}


def _events(spark, values, units):
    rows = [(1, 100, D(2150, 1, 1), 0, float(v), u) for v, u in zip(values, units)]
    return spark.createDataFrame(rows, "visit_id long, feature long, event_ts timestamp_ntz, hour long, value double, unit string")


def test_dominant_unit_cut_off(spark):
    kept = cleaning.dominant_unit_filter(_events(spark, range(20), ["mg"] * 19 + ["g"]), 0.95)
    assert kept.count() == 20
    kept = cleaning.dominant_unit_filter(_events(spark, range(21), ["mg"] * 20 + ["g"]), 0.95)
    assert kept.count() == 20 and kept.where("unit = 'g'").count() == 0


def test_outlier_clip_and_remove(spark):
    ev = _events(spark, [1, 2, 3, 4, 100], ["mg"] * 5)
    bounds = cleaning.outlier_bounds(ev, 0, 98)
    clipped = sorted(r.value for r in cleaning.apply_outlier_bounds(ev, bounds, "clip").collect())
    assert clipped[:4] == [1, 2, 3, 4] and clipped[4] == pytest.approx(92.32)
    removed = sorted(r.value for r in cleaning.apply_outlier_bounds(ev, bounds, "remove").collect())
    assert removed == [1, 2, 3, 4]
    with pytest.raises(ValueError):
        cleaning.apply_outlier_bounds(ev, bounds, "impute")


def test_stay_filter_then_last_hours(spark):
    cohort_df = spark.createDataFrame([(1, D(2150, 1, 1), D(2150, 1, 2, 6))],
                                      "visit_id long, admit_ts timestamp_ntz, disch_ts timestamp_ntz")
    pts = spark.createDataFrame([(1, 7, h, 1.0) for h in (5, 6, 29, 30)], "visit_id long, feature long, hour long, value double")
    ivs = spark.createDataFrame([(1, 8, 2, 10)], "visit_id long, feature long, start_hour long, stop_hour long")
    inside = windows.filter_events_in_stay(cohort_df, pts)
    _, p, i = windows.window_last_hours(cohort_df, inside, ivs, 24)
    assert sorted(r.hour for r in p.collect()) == [0, 23]
    assert [(r.start_hour, r.stop_hour) for r in i.collect()] == [(0, 4)]


def test_fill_mask_and_collapse(spark):
    cells = spark.createDataFrame([(1, 5, 1, 10.0), (1, 5, 3, 30.0)], "visit_id long, feature long, t int, value double")
    dense = series.densify(cells, 5, ["value"])
    filled = [r.value for r in series.impute_series(dense, True).orderBy("t").collect()]
    assert filled == [10, 10, 10, 30, 30]
    zeros = series.impute_series(dense, False)
    assert [r.value for r in zeros.orderBy("t").collect()] == [0, 10, 0, 30, 0]
    assert [r.observed for r in series.observation_mask(dense).orderBy("t").collect()] == [0, 1, 0, 1, 0]
    long = series.impute_series(dense, True).withColumn("modality", F.lit("LAB"))
    assert series.collapse_time(long, 5).first().value == pytest.approx(18)
    long = zeros.withColumn("modality", F.lit("LAB"))
    assert series.collapse_time(long, 5).first().value == pytest.approx(8)


def test_series_are_spread_by_the_size_of_their_grid(spark, monkeypatch):
    monkeypatch.setattr(series, "TASK_CELLS", 48)
    rows = [(v, f, t, float(t)) for v in (*range(20), None) for f in (5, None) for t in (3, 7, 30)]
    cells = spark.createDataFrame(rows, "visit_id long, feature long, t int, value double").coalesce(1)
    found = series.densify(series.spread_series(cells, 24), 24, ["value"]).withColumn("task", F.spark_partition_id()).collect()
    tasks = {}
    for r in found:
        tasks.setdefault((r.visit_id, r.feature), set()).add(r.task)
    assert len(tasks) == 42 and all(len(own) == 1 for own in tasks.values())
    assert len(set.union(*tasks.values())) > 8
    expected = {(v, f, t, float(t) if t in (3, 7) else None) for v, f in tasks for t in range(24)}
    assert len(found) == len(expected) and {tuple(r)[:4] for r in found} == expected
    assert series.spread_series(cells.limit(0), 24).count() == 0


def _exposure(spark, orders, length, keys, means):
    df = spark.createDataFrame(orders, "visit_id long, feature long, order_id long, start_hour long, stop_hour long, amount double")
    buckets = series.bucket_intervals(df, 1, keys, means)
    out = series.medication_exposure(buckets, length, "amount", None)
    return [r.value for r in out.orderBy("t").collect()]


def test_medication_exposure_cases(spark):
    assert _exposure(spark, [(1, 1, 1, 0, 5, 10.0), (1, 1, 2, 2, 3, 4.0)], 6,
                     ["visit_id", "feature", "order_id"], ["amount"]) == [10, 10, 4, 0, 0, 0]
    assert _exposure(spark, [(1, 1, 1, 0, 2, 10.0), (1, 1, 2, 0, 5, 20.0)], 6,
                     ["visit_id", "feature", "order_id"], ["amount"]) == [15, 15, 15, 15, 0, 0]
    assert _exposure(spark, [(1, 1, 1, 0, 2, None), (1, 1, 2, 3, 5, 8.0)], 6,
                     ["visit_id", "feature"], ["amount"]) == [-1, -1, 0, 8, 8, 0]


def test_dense_matrix_and_wide_rows(spark):
    visits = spark.createDataFrame([(1,), (2,), (3,)], "visit_id long")
    # Visit 1 has two items, visit 2 one cell outside the grid and one unknown name, visit 3 nothing.
    cells = spark.createDataFrame(
        [(1, "b", 0, 2.5), (1, "a", 2, -1.0), (1, "b", 1, 4.0), (2, "a", 3, 9.0), (2, "zz", 0, 7.0)],
        "visit_id long, name string, t int, value double")
    names, length = ["a", "b"], 3
    layout = encoding.feature_layout(encoding.items_of(cells.where("name <> 'zz'"), 0, 0, "", F.col("name"), length))
    entries = encoding.entries_of(cells, 0, 0, F.col("name"), F.col("value"), F.col("t"))
    long_form = {(r.visit_id, r.t, r.feature): r.value for r in encoding.dense_cells(visits, entries, layout).collect()}
    assert len(long_form) == 3 * length * len(names)
    assert long_form[(1, 0, "b")] == 2.5 and long_form[(1, 1, "b")] == 4.0 and long_form[(1, 2, "a")] == -1.0
    assert sum(v != 0 for v in long_form.values()) == 3
    wide = {r.visit_id: r.features for r in encoding.dense_rows(visits, entries, layout).collect()}
    # Time-major: position t * V + index of name.
    assert wide[1] == [0.0, 2.5, 0.0, 4.0, -1.0, 0.0]
    assert wide[2] == [0.0] * 6 and wide[3] == [0.0] * 6


def test_multi_hot_flags_every_vocabulary_entry(spark):
    from cohortkit.plans.feature_jobs import diagnosis_multi_hot
    visits = spark.createDataFrame([(1,), (2,)], "visit_id long")
    codes = spark.createDataFrame([(1, "428"), (1, "428"), (3, "401"), (1, "250")], "visit_id long, feature string")
    got = {(r.visit_id, r.feature): r.flag for r in diagnosis_multi_hot(visits, codes).collect()}
    assert got == {(1, "250"): 1, (1, "401"): 0, (1, "428"): 1, (2, "250"): 0, (2, "401"): 0, (2, "428"): 0}


def test_multi_hot_over_200_000_codes(spark):
    from cohortkit.plans.feature_jobs import diagnosis_multi_hot
    codes = spark.range(200_001).select((F.col("id") % 2).alias("visit_id"), F.concat(F.lit("c"), "id").alias("feature"))
    flags = diagnosis_multi_hot(spark.range(3).withColumnRenamed("id", "visit_id"), codes).groupBy("visit_id").agg(F.count("*"), F.sum("flag"))
    assert {tuple(r) for r in flags.collect()} == {(0, 200_001, 100_001), (1, 200_001, 100_000), (2, 200_001, 0)}


def test_drug_classes_as_flags(spark):
    from cohortkit.plans.feature_jobs import pivot_multilabel
    lines = spark.createDataFrame([("1-1", "A [EPC], B"), ("1-1", "B,  C"), ("2-2", None), ("3-3", "")], "productndc string, pharm_classes string")
    got = {(r["productndc"], r["class"]): r["flag"] for r in pivot_multilabel(lines).collect()}
    assert got == {(p, c): int(p == "1-1") for p in ("1-1", "2-2", "3-3") for c in ("A [EPC]", "B", "C")}


def test_feature_row_fills_absent_names_with_zero(spark):
    visits = spark.createDataFrame([(1, 0, "F", 60.0), (2, 1, None, None)],
                                   "visit_id long, label int, gender string, age double")
    summaries = spark.createDataFrame([(1, "LAB_x", 3.0), (2, "LAB_y", 1.5)], "visit_id long, name string, value double")
    codes = spark.createDataFrame([(1, "I50"), (1, "I50"), (3, "I10")], "visit_id long, feature string")
    items, entries = encoding.static_parts(visits, codes, ["gender"])
    items += [encoding.items_of(summaries, 0, 0, "", F.col("name")),
              encoding.items_of(spark.createDataFrame([("M",)], "gender string"), encoding.LEVELS, 0, "gender_", F.col("gender"))]
    entries.append(encoding.entries_of(summaries, 0, 0, F.col("name"), F.col("value")))
    table = encoding.feature_maps(visits, encoding.union_all(entries), encoding.feature_layout(encoding.union_all(items)))
    got = {r.visit_id: dict(r.features) for r in table.collect()}
    assert got[1] == {"LAB_x": 3.0, "LAB_y": 0.0, "DIAG_I10": 0.0, "DIAG_I50": 1.0, "gender_F": 1.0,
                      "gender_M": 0.0, "age": 60.0}
    assert got[2] == {"LAB_x": 0.0, "LAB_y": 1.5, "DIAG_I10": 0.0, "DIAG_I50": 0.0, "gender_F": 0.0,
                      "gender_M": 0.0, "age": 0.0}


def test_export_xy_columns_in_sorted_name_order(spark, tmp_path):
    import os

    from cohortkit.plans.feature_jobs import export_xy
    table = spark.createDataFrame(
        [(20, {"b": 2.0, "B": 5.0, "a": 1.0}, 1), (10, {"a": 3.0, "b": 0.0, "B": 7.0}, 0)],
        "visit_id long, features map<string,double>, label int")
    ids = export_xy(table, str(tmp_path / "xy"))
    assert {(r.row_id, r.visit_id, r.label) for r in ids.collect()} == {(0, 10, 0), (1, 20, 1)}
    names = [r.name for r in spark.read.parquet(os.path.join(tmp_path, "xy", "feature_names")).orderBy("position")
             .collect()]
    assert names == ["B", "a", "b"]
    x = {r.row_id: (r.f0, r.f1, r.f2) for r in spark.read.parquet(os.path.join(tmp_path, "xy", "X")).collect()}
    assert x == {0: (7.0, 3.0, 0.0), 1: (5.0, 1.0, 2.0)}


def test_export_xy_refuses_rows_with_missing_names(spark, tmp_path):
    from cohortkit.plans.feature_jobs import export_xy
    table = spark.createDataFrame([(1, {"a": 1.0, "b": 2.0}, 1), (2, {"a": 1.0}, 0)],
                                  "visit_id long, features map<string,double>, label int")
    with pytest.raises(Exception, match=r"same \d+ names"):
        export_xy(table, str(tmp_path / "xy"))
