"""Code maps and code conversion: ICD-9 to ICD-10, drug product codes.

The two maps are fixed reference tables (they do not grow with the records),
so after reducing them to one row per lookup key they are broadcast.  "First
line wins" rules use the line's position in its file, ``map_ord``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import icd_root, ndc_map_key, ndc_product
from cohortkit.operators.ordering import bounded_broadcast, with_file_order


def scan_code_maps(icd_map: DataFrame, ndc_map: DataFrame) -> DataFrame:
    """Both maps in one table: (map, map_ord, code, name, target).

    ``map_ord`` is the 0-based line position in the file, ``name`` the
    lower-cased description (null as ''), ``target`` the ICD-10 code or the
    drug classes, verbatim.
    """
    icd = with_file_order(icd_map).select(
        F.lit("icd").alias("map"), "map_ord", F.col("diagnosis_code").alias("code"),
        F.coalesce(F.lower("diagnosis_description"), F.lit("")).alias("name"),
        F.col("icd10cm").alias("target"))
    ndc = with_file_order(ndc_map).select(
        F.lit("ndc").alias("map"), "map_ord", F.col("productndc").alias("code"),
        F.coalesce(F.lower("nonproprietaryname"), F.lit("")).alias("name"),
        F.col("pharm_classes").alias("target"))
    return icd.unionByName(ndc)


def icd_lookup(icd_map_ordered: DataFrame) -> DataFrame:
    """One row per ICD-9 map code: the ICD-10 code of its first line (may be null)."""
    return (icd_map_ordered.groupBy(F.col("diagnosis_code").alias("__key"))
            .agg(F.min_by("icd10cm", "map_ord").alias("__icd10")))


def convert_icd9(diagnoses: DataFrame, icd_map_ordered: DataFrame, by_root: bool = True) -> DataFrame:
    """Add ``converted``: version-9 codes looked up (by 3-character root or by
    whole code, exact and case-sensitive; no match gives null), other
    versions passed through.  Adds ``root`` as the converted code's category."""
    lookup = bounded_broadcast(icd_lookup(icd_map_ordered))
    key = icd_root("icd_code") if by_root else F.col("icd_code")
    keyed = diagnoses.withColumn("__key", F.when(F.col("icd_version") == 9, key))
    joined = keyed.join(lookup, "__key", "left")
    converted = F.when(F.col("icd_version") == 9, F.col("__icd10")).otherwise(F.col("icd_code"))
    return (joined.withColumn("converted", converted).withColumn("root", icd_root("converted"))
            .drop("__key", "__icd10"))


def disease_admissions(diagnoses: DataFrame, icd_map_ordered: DataFrame, root: str) -> DataFrame:
    """Admissions with any diagnosis whose converted category equals ``root``."""
    converted = convert_icd9(diagnoses.select("hadm_id", "icd_code", "icd_version"), icd_map_ordered)
    return converted.where(F.col("root") == root).select("hadm_id").distinct()


def disease_flags(visits: DataFrame, diagnoses: DataFrame, icd_map_ordered: DataFrame, roots: dict[str, str]) -> DataFrame:
    """``visits`` with one 0/1 column per disease: whether the visit's admission has a diagnosis of that category."""
    converted = convert_icd9(diagnoses.select("hadm_id", "icd_code", "icd_version"), icd_map_ordered)
    carried = (converted.where(F.col("root").isin(*roots.values())).groupBy("hadm_id")
               .agg(*[F.max((F.col("root") == root).cast("int")).alias(name) for name, root in roots.items()]))
    return visits.join(carried, "hadm_id", "left").na.fill(0, list(roots))


def filter_by_disease(cohort: DataFrame, diagnoses: DataFrame, icd_map_ordered: DataFrame,
                      root: str) -> DataFrame:
    """Keep cohort visits whose admission carries the disease; labels unchanged."""
    return cohort.join(disease_admissions(diagnoses, icd_map_ordered, root), "hadm_id", "left_semi")


def ndc_pairs(ndc_map_ordered: DataFrame) -> DataFrame:
    """The drug map as distinct (product key, generic name) pairs, each with the
    classes of its first line.  A product with two names gives two pairs."""
    keyed = ndc_map_ordered.select(
        ndc_map_key("productndc").alias("product"),
        F.coalesce(F.lower("nonproprietaryname"), F.lit("")).alias("generic_name"),
        "pharm_classes", "map_ord")
    return (keyed.groupBy("product", "generic_name")
            .agg(F.min_by("pharm_classes", "map_ord").alias("pharm_classes")))


def map_ndc_to_generic(prescriptions: DataFrame, ndc_map_ordered: DataFrame) -> DataFrame:
    """Inner join of prescriptions to the drug map on the 9-digit product code."""
    pairs = bounded_broadcast(ndc_pairs(ndc_map_ordered))
    return prescriptions.withColumn("product", ndc_product("ndc")).join(pairs, "product", "inner")


def map_hyphenated_ndc(codes: DataFrame, ndc_map_ordered: DataFrame) -> DataFrame:
    """Hyphenated package codes -> generic name of the first map line whose
    product code equals the code cut at its second hyphen (else null)."""
    first = (ndc_map_ordered.groupBy(F.col("productndc").alias("__key"))
             .agg(F.min_by(F.lower("nonproprietaryname"), "map_ord").alias("generic")))
    keyed = codes.withColumn("__key", F.substring_index("code", "-", 2))
    return keyed.join(bounded_broadcast(first), "__key", "left").drop("__key")


def attach_code_titles(codes: DataFrame, titles: DataFrame) -> DataFrame:
    """Inner join of coded rows to a title dictionary on (icd_code, icd_version)."""
    return codes.join(titles, ["icd_code", "icd_version"], "inner")
