"""Feature-table jobs: vocabularies, the ICU dynamic matrix and its flat
form, diagnosis flags, visit records, one-hot demographics, the hospital
feature table, and its export as X and Y."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import features
from cohortkit.operators.encoding import (DIAGNOSES, DYNAMIC, ITEM_KEYS, dense_cells, dense_rows, entries_of, feature_layout, feature_maps,
                                          items_of, level_parts, sparse_rows, static_parts, union_all)
from cohortkit.operators.features import dense_by_index
from cohortkit.operators.ordering import rank_within
from cohortkit.plans.context import JobContext, write_table
from cohortkit.plans.series_jobs import SeriesBuilder
from cohortkit.session import materialize
from cohortkit.sources.xy import read_xy

DEMOGRAPHICS = ("gender", "ethnicity", "insurance")
EXPORT_FORMATS = ("csv", "parquet")
#: Values in a file of X, about.
FILE_VALUES = 10_000_000


class FeatureBuilder(SeriesBuilder):
    """Adds vocabularies and feature tables on top of the series."""

    def icu_vocab(self) -> DataFrame:
        def build():
            cohort = self.ctx.cohort("icu")
            return features.build_vocabularies({
                "DIAG": self.ctx.diagnoses("icu").select("feature"),
                "CHART": self.icu_chart_buckets().select("feature"),
                "MEDS": self.icu_med_buckets().select("feature"),
                "ETHNICITY": cohort.select("ethnicity"), "INSURANCE": cohort.select("insurance"),
                "GENDER": cohort.select("gender"), "AGE": cohort.select("age"),
                "VISIT": cohort.select("visit_id"),
            })
        return self.ctx.stage(("icu_vocab",), build)

    def icu_items(self) -> list[DataFrame]:
        return [items_of(self.icu_med_buckets(), DYNAMIC, 0, "MEDS_", F.col("feature"), self.icu_T),
                items_of(self.icu_chart_buckets(), DYNAMIC, 1, "CHART_", F.col("feature"), self.icu_T)]

    def icu_layout(self) -> DataFrame:
        """Hour by hour, infusions before chart values."""
        return self.ctx.memo(("icu_layout",), lambda: feature_layout(union_all(self.icu_items())))

    def icu_entries(self) -> DataFrame:
        return union_all([entries_of(df, DYNAMIC, kind, F.col("feature"), F.col("value"), F.col("t"))
                          for kind, df in enumerate((self.icu_meds(), self.icu_chart_filled()))])

    def icu_windowed_visits(self) -> DataFrame:
        return self.icu_window()[0].select("visit_id")

    def icu_matrix(self) -> DataFrame:
        """Every cell of the layout for every windowed stay."""
        return dense_cells(self.icu_windowed_visits(), self.icu_entries(), self.icu_layout())

    def hosp_parts(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """(visits, entries, layout) of the hospital feature table."""
        def build():
            cohort, collapsed = self.ctx.cohort("hosp"), self.hosp_collapsed()
            items, entries = static_parts(cohort, self.ctx.diagnoses("hosp"), DEMOGRAPHICS)
            layout = feature_layout(union_all([items_of(collapsed, DYNAMIC, 0, "", F.col("name")), *items]))
            entries = union_all([entries_of(collapsed, DYNAMIC, 0, F.col("name"), F.col("value")), *entries])
            return cohort.select("visit_id", "label"), entries, layout
        return self.ctx.memo(("hosp_parts",), build)

    def hosp_feature_table(self) -> DataFrame:
        return self.ctx.memo(("hosp_table",), lambda: feature_maps(*self.hosp_parts()).select("visit_id", "features", "label"))


def _builder(spark: SparkSession, tables_dir: str) -> FeatureBuilder:
    return FeatureBuilder(JobContext(spark, tables_dir))


def build_vocabularies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed vocabularies of the ICU cohort's features and demographics."""
    return _builder(spark, tables_dir).icu_vocab()


def diagnosis_multi_hot(visits: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """(visit_id, feature, flag) for every visit and every diagnosis (visit_id, feature) that any visit has."""
    layout = feature_layout(items_of(diagnoses, DIAGNOSES, 0, "", F.col("feature")))
    cells = dense_cells(visits, entries_of(diagnoses, DIAGNOSES, 0, F.col("feature"), F.lit(1)), layout)
    return cells.select("visit_id", "feature", F.col("value").cast("int").alias("flag"))


def pivot_multilabel(ndc_map: DataFrame) -> DataFrame:
    """(productndc, class, flag) over every class seen anywhere: 1 when any map
    line of the product lists the class (parts split on ', ' and trimmed)."""
    parts = ndc_map.select("productndc", F.explode(F.split("pharm_classes", ", ")).alias("class"))
    listed = parts.select("productndc", F.trim("class").alias("class")).where(F.col("class") != "")
    layout = feature_layout(items_of(listed, 0, 0, "", F.col("class")))
    entries = entries_of(listed, 0, 0, F.col("class"), F.lit(1), key="productndc")
    cells = dense_cells(ndc_map.select("productndc").distinct(), entries, layout, "productndc")
    return cells.select("productndc", F.col("feature").alias("class"), F.col("value").cast("int").alias("flag"))


def dynamic_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every windowed ICU stay x hour x medication and chart item, 0 where absent."""
    return _builder(spark, tables_dir).icu_matrix().select("visit_id", "t", F.col("feature").alias("name"), "value")


def flatten_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dynamic matrix as named cells '<item>_<hour>' per stay."""
    return _builder(spark, tables_dir).icu_matrix().select("visit_id", F.col("name").alias("column"), "value")


def diagnosis_multi_hot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 flag per ICU stay and diagnosis category of the vocabulary."""
    ctx = JobContext(spark, tables_dir)
    return diagnosis_multi_hot(ctx.cohort("icu"), ctx.diagnoses("icu"))


def visit_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested record per windowed ICU stay."""
    b = _builder(spark, tables_dir)
    visits = b.ctx.cohort("icu").join(b.icu_windowed_visits(), "visit_id", "left_semi")
    return features.visit_records(visits, b.ctx.diagnoses("icu"), b.icu_chart_filled(), b.icu_meds(), b.icu_T)


def one_hot_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 flag per hospital cohort admission and demographic level."""
    cohort = JobContext(spark, tables_dir).cohort("hosp")
    items, entries = level_parts(cohort, DEMOGRAPHICS)
    cells = dense_cells(cohort, union_all(entries), feature_layout(union_all(items)))
    return cells.select("visit_id", F.col("name").alias("column"), F.col("value").cast("int").alias("flag"))


def assemble_feature_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature map and label per hospital cohort admission."""
    return _builder(spark, tables_dir).hosp_feature_table()


def pivot_multilabel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 flag per drug product and pharmacologic class."""
    return pivot_multilabel(JobContext(spark, tables_dir).table("ndc_map"))


def export_xy(table: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write a feature table as X (row_id + one column per feature) and Y
    (row_id + label); row_id numbers visits 0.. by visit_id.  Returns
    (row_id, visit_id, label).  X and Y must have equal row counts.

    Feature names may differ only in case, which file formats do not allow as
    column names, so X's columns are ``f0, f1, ...`` in sorted name order and
    a ``feature_names`` table maps each position to its name."""
    _check_format(fmt)
    first = table.select("features").limit(1).collect()
    names = sorted(first[0][0].keys()) if first else []
    width = len(names)
    named = table.sparkSession.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, name string")
    # Each row's entries sorted by name once give the values in column order;
    # one lookup per column would scan the map again for every column.
    entries = F.when(F.size("features") == width, F.array_sort(F.map_entries("features"))).otherwise(
        F.raise_error(F.lit(f"every feature row must hold the same {width} names")))
    placed = F.filter(F.transform(entries, lambda e, i: F.struct(i.alias("idx"), e["value"].alias("v"))), lambda e: e["v"].isNull() | (e["v"] != 0))
    return _write_xy(table.select("visit_id", "label", placed.alias("entries")), named, width, out_dir, fmt)


def export_entries(visits: DataFrame, entries: DataFrame, layout: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the same X and Y as ``export_xy`` does of ``feature_maps(visits, entries, layout)``.

    Visits are numbered and stored with the entries they have; full rows exist only while X is written."""
    _check_format(fmt)
    named = materialize(rank_within(layout.drop("position"), [], ["name", *ITEM_KEYS, "t"], "position"))
    rows = visits.join(sparse_rows(entries, named), "visit_id", "left").select("visit_id", "label", "entries")
    return _write_xy(rows, named.select(F.col("position").cast("int").alias("position"), "name"), named.count(), out_dir, fmt)


def _check_format(fmt: str) -> None:
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; choose one of {EXPORT_FORMATS}")


def _write_xy(rows: DataFrame, names: DataFrame, width: int, out_dir: str, fmt: str) -> DataFrame:
    """Write X, Y, ids and ``feature_names`` from (visit_id, label, entries), the entries as in ``sparse_rows``."""
    names.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "feature_names"))
    numbered = materialize(rank_within(materialize(rows), [], [F.col("visit_id")], name="row_id"))
    none = F.array().cast(numbered.schema["entries"].dataType)
    # Stored entries are few bytes and lie in few parts; full rows are many, so they are spread by their number.
    files = 1 + numbered.count() * width // FILE_VALUES
    full = numbered.repartition(files, "row_id").select("row_id", dense_by_index(F.coalesce("entries", none), width, F.lit(0.0)).alias("__v"))
    x = full.select("row_id", *[F.col("__v")[i].alias(f"f{i}") for i in range(width)])
    x_written = write_table(x, os.path.join(out_dir, "X"), fmt)
    y_written = write_table(numbered.select("row_id", "label"), os.path.join(out_dir, "Y"), fmt)
    nx, ny = x_written.count(), y_written.count()
    if nx != ny:
        raise RuntimeError(f"X has {nx} rows but Y has {ny}")
    return write_table(numbered.select("row_id", "visit_id", "label"), os.path.join(out_dir, "ids"), "parquet")


def export_xy_job(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The hospital feature table written as X and Y."""
    b = _builder(spark, tables_dir)
    return export_entries(*b.hosp_parts(), b.ctx.output_dir("xy"), fmt)


def scan_xy_job(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The exported hospital features and labels, read back as training samples."""
    b = _builder(spark, tables_dir)
    path = b.ctx.output_dir("xy")
    export_entries(*b.hosp_parts(), path, fmt)
    return read_xy(spark, path, fmt)


def sink_visit_tables(labels: DataFrame, demographics: DataFrame, static: DataFrame, dynamic: DataFrame,
                      out_dir: str) -> DataFrame:
    """Write the four per-visit outputs, replacing earlier runs, and report
    rows per (output, visit)."""
    written = {}
    for name, df in (("labels", labels), ("demographics", demographics), ("static", static), ("dynamic", dynamic)):
        written[name] = write_table(df, os.path.join(out_dir, name), "parquet", mode="overwrite")
    out = None
    for name, df in written.items():
        part = df.groupBy("visit_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), "visit_id", "rows")
        out = part if out is None else out.unionByName(part)
    return out


def sink_visit_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels, demographics, diagnosis flags and hourly matrix of windowed ICU stays."""
    b = _builder(spark, tables_dir)
    visits = b.ctx.cohort("icu").join(b.icu_windowed_visits(), "visit_id", "left_semi")
    labels = visits.select("visit_id", "label")
    demographics = visits.select("visit_id", "age", "gender", "ethnicity", "insurance")
    static = b.ctx.diagnoses("icu").join(visits.select("visit_id"), "visit_id", "left_semi")
    wide = dense_rows(b.icu_windowed_visits(), b.icu_entries(), b.icu_layout())
    width = F.floor(F.size("features") / F.lit(b.icu_T)).cast("int")
    hours = wide.select("visit_id", "features", F.explode(F.sequence(F.lit(0), F.lit(b.icu_T - 1))).alias("t"))
    dynamic = hours.select("visit_id", "t", F.slice("features", F.col("t") * width + 1, width).alias("values"))
    return sink_visit_tables(labels, demographics, static, dynamic, b.ctx.output_dir("visit_tables"))
