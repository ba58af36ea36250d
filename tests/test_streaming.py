"""The hourly lab stream: results arriving over several micro-batches, late
ones included, end in the same hourly means as one pass over all rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from cohortkit.sources.tables import SCHEMAS
from cohortkit.streaming.labs import run_hourly_lab_means

D = dt.datetime


def test_stream_matches_one_pass_with_late_and_repeated_rows(spark):
    root = tempfile.mkdtemp(prefix="lab-stream-")
    source = os.path.join(root, "source")
    os.makedirs(source)
    # Files arrive in this order; the third holds a late result for an hour
    # already published, a repeated row, a null admission and a null value.
    files = [
        [(1, 10, 100, 7, D(2150, 1, 1, 8, 5), "1.0", 1.0, "u", None),
         (2, 10, 100, 7, D(2150, 1, 1, 8, 55), "3.0", 3.0, "u", None)],
        [(3, 10, 100, 7, D(2150, 1, 1, 9, 0), "10.0", 10.0, "u", None),
         (4, 11, 200, 8, D(2150, 2, 1, 0, 30), "5.0", 5.0, "u", None)],
        [(5, 10, 100, 7, D(2150, 1, 1, 8, 30), "8.0", 8.0, "u", None),
         (5, 10, 100, 7, D(2150, 1, 1, 8, 30), "8.0", 8.0, "u", None),
         (6, 12, None, 7, D(2150, 1, 1, 8, 0), "4.0", 4.0, "u", None),
         (7, 10, 100, 7, D(2150, 1, 1, 8, 40), "x", None, "u", None)],
    ]
    names = [f.name for f in SCHEMAS["labevents"].fields]
    arrow_schema = pa.schema([("labevent_id", pa.int64()), ("subject_id", pa.int64()), ("hadm_id", pa.int64()),
                              ("itemid", pa.int64()), ("charttime", pa.timestamp("us")), ("value", pa.string()),
                              ("valuenum", pa.float64()), ("valueuom", pa.string()), ("flag", pa.string())])
    assert arrow_schema.names == names
    for i, rows in enumerate(files):
        columns = {n: [r[j] for r in rows] for j, n in enumerate(names)}
        pq.write_table(pa.Table.from_pydict(columns, schema=arrow_schema),
                       os.path.join(source, f"labevents_{i}.parquet"))
    out = run_hourly_lab_means(spark, source, os.path.join(root, "out"), os.path.join(root, "checkpoint"),
                               files_per_trigger=1)
    got = {(r.hadm_id, r.itemid, r.hour_start): (r.mean, r.n) for r in out.collect()}
    assert got == {
        (100, 7, D(2150, 1, 1, 8)): (sum([1.0, 3.0, 8.0, 8.0]) / 4, 4),
        (100, 7, D(2150, 1, 1, 9)): (10.0, 1),
        (200, 8, D(2150, 2, 1, 0)): (5.0, 1),
    }
    assert len(os.listdir(os.path.join(root, "out", "hourly_lab_means_updates"))) >= 3


def test_stream_reads_a_table_stored_as_a_folder_of_files(spark, tmp_path):
    # Made-up results: two of one hour in different files.
    rows = [(k, 10, 100, 7, D(2150, 1, 1, 8, k), "v", float(k), "u", None) for k in (1, 3)]
    results = spark.createDataFrame(rows, SCHEMAS["labevents"])
    results.repartition(2, "labevent_id").write.parquet(str(tmp_path / "labevents.parquet"))
    out = run_hourly_lab_means(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert [tuple(r) for r in out.collect()] == [(100, 7, D(2150, 1, 1, 8), 2.0, 2)]
