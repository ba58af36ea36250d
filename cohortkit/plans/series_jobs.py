"""Window and time-series jobs.

ICU grid: the mortality cohort's stays, first W = 24 hours in b = 1 hour
buckets (T = 24), chart values and infusions.  Hospital grid: the mortality
cohort's admissions, first W = 72 hours in b = 24 hour buckets (T = 3), labs,
prescriptions and coded procedures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import series, windows
from cohortkit.operators.events import INTERVAL_COLUMNS
from cohortkit.plans.context import JobContext

ICU_HOURS, ICU_BUCKET = 24, 1
HOSP_HOURS, HOSP_BUCKET = 72, 24


class SeriesBuilder:
    """The windowed, bucketed and filled series of both grids, built once."""

    def __init__(self, ctx: JobContext, icu_hours: int = ICU_HOURS, icu_bucket: int = ICU_BUCKET,
                 hosp_hours: int = HOSP_HOURS, hosp_bucket: int = HOSP_BUCKET, impute: bool = True):
        self.ctx = ctx
        self.icu_hours, self.icu_bucket = icu_hours, icu_bucket
        self.hosp_hours, self.hosp_bucket = hosp_hours, hosp_bucket
        self.icu_T = series.grid_length(icu_hours, icu_bucket)
        self.hosp_T = series.grid_length(hosp_hours, hosp_bucket)
        self.impute = impute

    # ICU grid
    def icu_window(self):
        return self.ctx.memo(("icu_window", self.icu_hours), lambda: windows.window_first_hours(
            self.ctx.cohort("icu"), self.ctx.chart_events(), self.ctx.infusions(), self.icu_hours))

    # Bucket tables feed both the vocabularies and the filled series, so they
    # are stored once per run.
    def icu_chart_buckets(self) -> DataFrame:
        return self.ctx.stage(("icu_chart_buckets", self.icu_hours, self.icu_bucket), lambda: series.bucket_measurements(
            self.icu_window()[1], self.icu_hours, self.icu_bucket))

    def icu_med_buckets(self) -> DataFrame:
        return self.ctx.stage(("icu_med_buckets", self.icu_hours, self.icu_bucket), lambda: series.bucket_intervals(
            self.icu_window()[2], self.icu_bucket, ["visit_id", "feature", "order_id"], ["rate", "amount"]))

    def icu_chart_dense(self) -> DataFrame:
        return series.densify(series.spread_series(self.icu_chart_buckets(), self.icu_T), self.icu_T, ["value"])

    def icu_chart_filled(self) -> DataFrame:
        return series.impute_series(self.icu_chart_dense(), self.impute)

    def icu_meds(self) -> DataFrame:
        return series.medication_exposure(series.spread_series(self.icu_med_buckets(), self.icu_T), self.icu_T, "amount", "rate")

    # Hospital grid
    def hosp_window(self):
        def build():
            intervals = self.ctx.prescriptions()
            visits, labs, rx = windows.window_first_hours(self.ctx.cohort("hosp"), self.ctx.labs(), intervals,
                                                          self.hosp_hours)
            _, procs, _ = windows.window_first_hours(self.ctx.cohort("hosp"), self.ctx.hosp_procedures(), None,
                                                     self.hosp_hours)
            return visits, labs, rx, procs
        return self.ctx.memo(("hosp_window", self.hosp_hours), build)

    def hosp_lab_filled(self) -> DataFrame:
        buckets = series.bucket_measurements(self.hosp_window()[1], self.hosp_hours, self.hosp_bucket)
        return series.impute_series(series.densify(buckets, self.hosp_T, ["value"]), self.impute)

    def hosp_meds(self) -> DataFrame:
        buckets = series.bucket_intervals(self.hosp_window()[2], self.hosp_bucket, ["visit_id", "feature"], ["dose"])
        return series.medication_exposure(buckets, self.hosp_T, "dose", None)

    def hosp_presence(self) -> DataFrame:
        return series.bucket_presence(self.hosp_window()[3], self.hosp_hours, self.hosp_bucket)

    def hosp_series(self) -> DataFrame:
        """LAB, MEDS and PROC series of the hospital grid in one long table."""
        lab = self.hosp_lab_filled().select("visit_id", F.lit("LAB").alias("modality"),
                                            F.col("feature").cast("string").alias("feature"), "t", "value")
        meds = self.hosp_meds().select("visit_id", F.lit("MEDS").alias("modality"), "feature", "t", "value")
        proc_dense = series.densify(self.hosp_presence(), self.hosp_T, ["signal"])
        proc = proc_dense.select("visit_id", F.lit("PROC").alias("modality"), "feature", "t",
                                 F.coalesce(F.col("signal").cast("double"), F.lit(0.0)).alias("value"))
        return lab.unionByName(meds).unionByName(proc)

    def hosp_collapsed(self) -> DataFrame:
        return self.ctx.stage(("hosp_collapsed",), lambda: series.collapse_time(self.hosp_series(), self.hosp_T))


def _builder(spark: SparkSession, tables_dir: str) -> SeriesBuilder:
    return SeriesBuilder(JobContext(spark, tables_dir))


def filter_events_in_stay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart values inside their ICU stay, of stays with a positive length."""
    ctx = JobContext(spark, tables_dir)
    return windows.filter_events_in_stay(ctx.cohort("icu"), ctx.chart_events()).select(
        "visit_id", "feature", "hour", "value")


def clip_intervals_to_stay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infusion intervals cut to their ICU stay."""
    ctx = JobContext(spark, tables_dir)
    return windows.clip_intervals_to_stay(ctx.cohort("icu"), ctx.infusions()).select(*INTERVAL_COLUMNS)


def window_first_hours_job(spark: SparkSession, tables_dir: str, hours: int = 24, gap_hours: int = 0) -> DataFrame:
    """Chart values and infusions of the first 24 hours of each ICU stay."""
    ctx = JobContext(spark, tables_dir)
    _, points, intervals = windows.window_first_hours(ctx.cohort("icu"), ctx.chart_events(), ctx.infusions(),
                                                      hours, gap_hours)
    return windows.stack_window(points, intervals)


def window_first_hours_with_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 24 hours of ICU stays that last at least 24 + 2 hours."""
    return window_first_hours_job(spark, tables_dir, 24, 2)


def window_last_hours_job(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Chart values and infusions of the last 24 hours of each ICU stay, re-timed."""
    ctx = JobContext(spark, tables_dir)
    _, points, intervals = windows.window_last_hours(ctx.cohort("icu"), ctx.chart_events(), ctx.infusions(), hours)
    return windows.stack_window(points, intervals)


def bucket_measurements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean chart value per ICU stay, item and hour of the first day."""
    return _builder(spark, tables_dir).icu_chart_buckets().select("visit_id", "feature", "t", "value", "n")


def bucket_medications_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stop and mean rate and amount per stay, item, order and start hour."""
    return _builder(spark, tables_dir).icu_med_buckets().select(
        "visit_id", "feature", "order_id", "t", "stop", "rate", "amount")


def bucket_presence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the first three in which each coded procedure of an admission falls."""
    return _builder(spark, tables_dir).hosp_presence().select("visit_id", "feature", "t", "signal")


def densify_time_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of the first day for each measured (stay, chart item)."""
    return _builder(spark, tables_dir).icu_chart_dense().select("visit_id", "feature", "t", "value")


def impute_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly chart series filled forward, backward, then with zero."""
    return _builder(spark, tables_dir).icu_chart_filled().select("visit_id", "feature", "t", "value")


def observation_mask_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for hourly cells that held a real chart measurement."""
    return series.observation_mask(_builder(spark, tables_dir).icu_chart_dense()).select(
        "visit_id", "feature", "t", "observed")


def medication_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stay, infused item and hour: running flag, amount and rate."""
    return _builder(spark, tables_dir).icu_meds().select("visit_id", "feature", "t", "signal", "value", "rate")


def collapse_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per admission and feature, the summary over the three daily buckets."""
    return _builder(spark, tables_dir).hosp_collapsed()


def sequence_size_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest per-stay count of diagnosis codes, chart buckets and medication buckets."""
    b = _builder(spark, tables_dir)
    parts = {"DIAG": b.ctx.diagnoses("icu"), "CHART": b.icu_chart_buckets(), "MEDS": b.icu_med_buckets()}
    out = None
    for name, df in parts.items():
        stat = (df.groupBy("visit_id").agg(F.count(F.lit(1)).alias("__n"))
                .agg(F.max("__n").alias("max_rows"))
                .select(F.lit(name).alias("modality"), "max_rows", F.lit(b.icu_T).alias("T")))
        out = stat if out is None else out.unionByName(stat)
    return out
