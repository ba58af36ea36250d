"""Column expressions: time offsets, code normalisation, hashing."""

from cohortkit.functions.columns import (
    anchor_min_valid_year,
    coerce_number,
    date_midnight,
    drug_classes,
    elapsed_days,
    elapsed_hours,
    floor_div,
    icd_root,
    micros_between,
    ndc_map_key,
    ndc_product,
    normalize_drug_name,
    unit_hash,
    zfill,
)

__all__ = [
    "anchor_min_valid_year",
    "coerce_number",
    "date_midnight",
    "drug_classes",
    "elapsed_days",
    "elapsed_hours",
    "floor_div",
    "icd_root",
    "micros_between",
    "ndc_map_key",
    "ndc_product",
    "normalize_drug_name",
    "unit_hash",
    "zfill",
]
