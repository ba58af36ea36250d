"""Declared schemas of the raw tables and readers that bind columns by name.

A table may arrive as Parquet or as CSV with a header.  Either way the reader
selects the declared columns by name and casts them to the declared types, so
a file whose column order differs, or that carries extra columns, still reads
correctly.  Column pruning and filters above a Parquet read reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()
L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("subject_id", L), ("gender", S), ("anchor_age", I), ("anchor_year", I),
                        ("anchor_year_group", S), ("dod", T.DateType())),
    "admissions": _schema(("hadm_id", L), ("subject_id", L), ("admittime", TS), ("dischtime", TS),
                          ("deathtime", TS), ("admission_type", S), ("insurance", S), ("race", S),
                          ("hospital_expire_flag", I)),
    "icustays": _schema(("stay_id", L), ("subject_id", L), ("hadm_id", L), ("first_careunit", S),
                        ("intime", TS), ("outtime", TS), ("los", D)),
    "diagnoses_icd": _schema(("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd_code", S),
                             ("icd_version", I)),
    "procedures_icd": _schema(("subject_id", L), ("hadm_id", L), ("seq_num", I),
                              ("chartdate", T.DateType()), ("icd_code", S), ("icd_version", I)),
    "labevents": _schema(("labevent_id", L), ("subject_id", L), ("hadm_id", L), ("itemid", L),
                         ("charttime", TS), ("value", S), ("valuenum", D), ("valueuom", S), ("flag", S)),
    "chartevents": _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("charttime", TS),
                           ("storetime", TS), ("itemid", L), ("value", S), ("valuenum", D),
                           ("valueuom", S), ("warning", I)),
    "inputevents": _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("starttime", TS),
                           ("endtime", TS), ("itemid", L), ("amount", D), ("amountuom", S),
                           ("rate", D), ("rateuom", S), ("orderid", L), ("statusdescription", S)),
    "prescriptions": _schema(("prescription_id", L), ("subject_id", L), ("hadm_id", L),
                             ("starttime", TS), ("stoptime", TS), ("drug_type", S), ("drug", S),
                             ("ndc", L), ("dose_val_rx", S), ("dose_unit_rx", S), ("route", S)),
    "icd_map": _schema(("diagnosis_code", S), ("diagnosis_description", S), ("icd10cm", S)),
    "ndc_map": _schema(("productndc", S), ("nonproprietaryname", S), ("pharm_classes", S)),
    "procedureevents": _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("starttime", TS), ("endtime", TS),
                               ("itemid", L), ("value", T.DoubleType()), ("valueuom", S), ("statusdescription", S)),
    "outputevents": _schema(("subject_id", L), ("hadm_id", L), ("stay_id", L), ("charttime", TS), ("storetime", TS),
                            ("itemid", L), ("value", T.DoubleType()), ("valueuom", S)),
    "d_icd_diagnoses": _schema(("icd_code", S), ("icd_version", I), ("long_title", S)),
    "learning_samples": _schema(("row_id", L), ("hospital_id", L), ("split", S),
                                ("features", T.ArrayType(T.FloatType())), ("label", L)),
    "site_samples": _schema(("row_id", L), ("hospital_id", L), ("hospital_code", S), ("split", S),
                            ("features", T.ArrayType(T.FloatType())), ("label", L)),
}

CLINICAL_TABLES = ("patients", "admissions", "icustays", "diagnoses_icd", "procedures_icd",
                   "labevents", "chartevents", "inputevents", "prescriptions")


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv"}.get(fmt, "")
    return os.path.join(tables_dir, f"{name}{suffix}")


def bind_by_name(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, cast to their types.

    Text input is cast with ``try_cast`` so a malformed value becomes null
    instead of failing the job; typed input is cast exactly.  A declared
    column missing from the input is an error when ``strict``, else null.
    """
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            if strict:
                raise ValueError(f"column {field.name!r} is missing; found {sorted(df.columns)}")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src_type = df.schema[source].dataType
        col = F.col(f"`{source}`")
        if src_type == field.dataType:
            cols.append(col.alias(field.name))
        elif isinstance(src_type, T.StringType) and not isinstance(field.dataType, T.StringType):
            cols.append(F.trim(col).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet",
               **csv_options: str) -> DataFrame:
    """Read one raw table with its declared schema, whatever its column order."""
    schema = SCHEMAS[name]
    path = table_path(tables_dir, name, fmt)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        options = {"header": "true", "inferSchema": "false", "multiLine": "false"}
        options.update(csv_options)
        if path.endswith(".csv") and not os.path.exists(path) and os.path.exists(path + ".gz"):
            path = path + ".gz"
        raw = spark.read.options(**options).csv(path)
    else:
        raise ValueError(f"unknown table format {fmt!r}; use 'parquet' or 'csv'")
    return bind_by_name(raw, schema)


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, d).admissions``."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)
