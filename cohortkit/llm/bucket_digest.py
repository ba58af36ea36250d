"""Fingerprints of texts that stay close when a text is edited.

The byte triplets of a text are counted in hashed buckets.  A bucket is then kept as
the quartile that its count falls in, next to the text's length on a logarithmic
scale, so that the fingerprint has one size for texts of any length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

BITS = 9
BUCKETS = 1 << BITS
#: One step of the length is a tenth more text; further apart than so many steps counts as unrelated.
STEPS = 12
#: Share of the length in the difference of two fingerprints.
LENGTH_SHARE = 0.125


def digest(text: bytes) -> str:
    """Two hexadecimal digits of length, then two bits for each bucket."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    triplets = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:] if len(data) > 2 else data[:0]
    counts = np.bincount((triplets * np.uint32(2654435761)) >> np.uint32(32 - BITS), minlength=BUCKETS)
    edges = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarter = (counts[:, None] > edges).sum(1).astype(np.uint8).reshape(-1, 4)
    length = min(255, round(math.log(len(text), 1.1))) if text else 0
    return bytes([length]).hex() + (quarter << np.array([6, 4, 2, 0], np.uint8)).sum(1, dtype=np.uint8).tobytes().hex()


def _parts(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(bytes.fromhex("".join(fingerprints.to_pylist())), np.uint8).reshape(len(fingerprints), -1)
    return data[:, 0].astype(int), (data[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of a text; null reads as empty.  Equal texts have equal fingerprints."""
    return pa.array([digest((t or "").encode()) for t in text.to_pylist()], pa.string())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """1 for equal fingerprints, down to 0; null if one is null.

    A bucket that moved from the lowest quartile to the highest counts as much as six that moved by one.
    """
    known = np.array(a.is_valid()) & np.array(b.is_valid())
    score = np.zeros(len(known))
    if known.any():
        (length_a, buckets_a), (length_b, buckets_b) = _parts(a.filter(pa.array(known))), _parts(b.filter(pa.array(known)))
        apart = np.array([0, 1, 2, 6])[np.abs(buckets_a.astype(np.int8) - buckets_b.astype(np.int8))].sum((1, 2)) / (6 * BUCKETS)
        longer = np.minimum(np.abs(length_a - length_b), STEPS) / STEPS
        score[known] = 1 - (1 - LENGTH_SHARE) * apart - LENGTH_SHARE * longer
    return pa.array(score, pa.float64(), mask=~known)
