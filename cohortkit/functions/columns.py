"""Scalar column expressions, all built from native Spark functions.

Each one is applied by Catalyst inside whole-stage code generation; none calls
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def floor_div(numer: Column, denom: int) -> Column:
    """Integer division rounding toward minus infinity, exact for longs."""
    numer = numer.cast("long")
    return ((numer - F.pmod(numer, F.lit(denom))) / F.lit(denom)).cast("long")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, floored: 30 minutes early is -1."""
    return floor_div(micros_between(start, end), MICROS_PER_HOUR)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored."""
    return floor_div(micros_between(start, end), MICROS_PER_DAY)


def date_midnight(date: Column | str) -> Column:
    """A calendar date as the naive timestamp of its midnight."""
    return _c(date).cast("timestamp_ntz")


def icd_root(code: Column | str) -> Column:
    """The 3-character category of an ICD code; null stays null."""
    return F.substring(_c(code), 1, 3)


def normalize_drug_name(drug: Column | str) -> Column:
    """Null as '', lower case, outer white space removed, each space as '_'."""
    text = F.lower(F.coalesce(_c(drug), F.lit("")))
    text = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.regexp_replace(text, " ", "_")


def zfill(text: Column, width: int) -> Column:
    """Left-pad with zeros to ``width`` without ever cutting longer text."""
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def ndc_product(ndc: Column | str) -> Column:
    """An 11-digit package code held as a number -> its 9-digit product code.

    The number is written in decimal, padded with zeros to 11 digits and cut
    to its first 9.  Negative numbers and numbers of more than 11 digits give
    null; 0 (unknown) gives '000000000'.
    """
    n = _c(ndc)
    text = n.cast("string")
    return (F.when(n.isNull() | (n < 0) | (F.length(text) > 11), F.lit(None).cast("string"))
            .otherwise(F.substring(F.lpad(text, 11, "0"), 1, 9)))


def ndc_map_key(productndc: Column | str) -> Column:
    """A map code 'labeler-product' -> 5 + 4 zero-padded digits ('123-45' -> '001230045')."""
    code = _c(productndc)
    return F.concat(zfill(F.split_part(code, F.lit("-"), F.lit(1)), 5),
                    zfill(F.split_part(code, F.lit("-"), F.lit(2)), 4))


def drug_classes(pharm_classes: Column | str) -> Column:
    """The comma-separated parts that name an established class ('[EPC]'), untrimmed."""
    return F.filter(F.split(_c(pharm_classes), ","), lambda part: part.contains("[EPC]"))


# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def coerce_number(text: Column | str) -> Column:
    """Text that is a plain decimal number -> double; anything else -> null."""
    t = F.trim(_c(text))
    return F.when(t.rlike(PLAIN_NUMBER), t.cast("double"))


def anchor_min_valid_year(anchor_year: Column | str, anchor_year_group: Column | str) -> Column:
    """First year with complete data: anchor_year + 2019 - the group's last year."""
    last = F.regexp_extract(F.regexp_replace(_c(anchor_year_group), r"\s", ""), r"-([0-9]+)", 1)
    return (_c(anchor_year) + F.lit(2019) - F.nullif(last, F.lit("")).try_cast("int")).cast("int")


def unit_hash(seed: int | str, key: Column | str) -> Column:
    """A portable pseudo-random number in [0, 1) from a seed and a key.

    The first 8 hex digits of md5('<seed>:<key>') over 2**32.  It depends only
    on the values, never on partitioning, so every split is repeatable.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _c(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
