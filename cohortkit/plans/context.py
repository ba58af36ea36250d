"""Shared pieces of the jobs: the raw tables of a folder and the cohorts
built from them, each built once per job run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import codes, cohort, events
from cohortkit.operators.ordering import with_file_order
from cohortkit.session import apply_job_settings, materialize, output_dir
from cohortkit.sources.tables import Tables


class JobContext:
    """The raw tables of one folder plus memoised derived tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        apply_job_settings(spark)
        self.spark = spark
        self.tables = Tables(spark, tables_dir, fmt)
        self._memo: dict[tuple, DataFrame] = {}

    def memo(self, key: tuple, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def stage(self, key: tuple, build):
        """Like ``memo`` but the table is materialized once it is built."""
        return self.memo(key, lambda: materialize(build()))

    def table(self, name: str) -> DataFrame:
        return self.tables.get(name)

    def icd_map(self) -> DataFrame:
        return self.memo(("icd_map",), lambda: with_file_order(self.table("icd_map")))

    def ndc_map(self) -> DataFrame:
        return self.memo(("ndc_map",), lambda: with_file_order(self.table("ndc_map")))

    def cohort(self, grain: str, task: str = "mortality", gap_days: int = 30, long_stay_days: float = 3,
               disease: str | None = None, disease_before_label: bool = False) -> DataFrame:
        return self.cohort_parts(grain, task, gap_days, long_stay_days, disease, disease_before_label)[0]

    def cohort_parts(self, grain: str, task: str = "mortality", gap_days: int = 30,
                     long_stay_days: float = 3, disease: str | None = None,
                     disease_before_label: bool = False) -> tuple[DataFrame, DataFrame]:
        key = ("cohort", grain, task, gap_days, long_stay_days, disease, disease_before_label)

        def build():
            diseased = None
            if disease is not None:
                diseased = codes.disease_admissions(self.table("diagnoses_icd"), self.icd_map(),
                                                    cohort.disease_root(disease))
            built, invalid = cohort.build_cohort(
                self.table("patients"), self.table("admissions"), self.table("icustays"), grain=grain,
                task=task, gap_days=gap_days, long_stay_days=long_stay_days, disease_admissions=diseased,
                disease_before_label=disease_before_label, materialize_visits=materialize)
            return materialize(built), invalid
        return self.memo(key, build)

    # Extracted modalities, each over the mortality cohort of its grain.
    def chart_events(self) -> DataFrame:
        return self.stage(("chart",), lambda: events.extract_chart_events(
            self.table("chartevents"), self.cohort("icu")))

    def infusions(self) -> DataFrame:
        return self.stage(("infusions",), lambda: events.extract_infusions(
            self.table("inputevents"), self.cohort("icu")))

    def labs(self) -> DataFrame:
        return self.stage(("labs",), lambda: events.extract_labs(
            self.table("labevents"), self.table("admissions"), self.cohort("hosp")))

    def prescriptions(self, naming: str = "generic") -> DataFrame:
        return self.stage(("rx", naming), lambda: events.extract_prescriptions(
            self.table("prescriptions"), self.ndc_map(), self.cohort("hosp"), naming))

    def hosp_procedures(self, version: str = "all") -> DataFrame:
        return self.stage(("proc", version), lambda: events.extract_hosp_procedures(
            self.table("procedures_icd"), self.cohort("hosp"), version))

    def diagnoses(self, grain: str = "icu") -> DataFrame:
        return self.stage(("diag", grain), lambda: events.extract_diagnoses(
            self.table("diagnoses_icd"), self.cohort(grain), self.icd_map()))

    def output_dir(self, job: str) -> str:
        return output_dir(self.spark, job)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> DataFrame:
    """Write ``df`` and return the written table read back (this cuts lineage)."""
    spark = df.sparkSession
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
        return spark.read.parquet(path)
    if fmt == "csv":
        writer.option("header", "true").option("compression", "gzip").csv(path)
        return spark.read.option("header", "true").schema(df.schema).csv(path)
    raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")


def stage_path(base: str, name: str) -> str:
    return os.path.join(base, name)
