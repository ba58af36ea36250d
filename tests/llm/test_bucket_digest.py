"""Fingerprints against plain counting, and their likeness on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from cohortkit.llm.bucket_digest import BUCKETS, digest, fingerprint, likeness


def plain(text: str) -> str:
    data = text.encode()
    counts = Counter(int.from_bytes(data[k:k + 3], "big") * 2654435761 % 2**32 * BUCKETS >> 32 for k in range(len(data) - 2))
    ranked = sorted(counts[b] for b in range(BUCKETS))
    edges = [ranked[BUCKETS * q // 4 - 1] for q in (1, 2, 3)]
    bits = "".join(f"{sum(counts[b] > e for e in edges):02b}" for b in range(BUCKETS))
    return f"{int(bits, 2):0{BUCKETS // 2}x}"


def test_fingerprints(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdeilmnorstué日") for _ in range(rng.randint(2, 8))) for _ in range(4000)]
    text = " ".join(words[:1000])
    other = " ".join(words[3000:]).translate(str.maketrans("abcdeilmn", "fghjkpqvw"))
    edited = " ".join(words[:900] + words[1000:1100])
    texts = [None, "", "a", "ab", "abc", text, text, edited, other, "x" * 300_000, other * 40]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "id long, text string, fingerprint string").repartition(3)
    found = {r["id"]: r["f"] for r in docs.select("id", fingerprint("text").alias("f")).collect()}
    assert all(found[k][2:] == plain(t or "") for k, t in enumerate(texts))
    assert found[0] == found[1] and found[5] == found[6] and len({len(f) for f in found.values()}) == 1

    pairs = [(5, 6), (5, 7), (5, 8), (8, 10), (0, 9)]
    near = spark.createDataFrame([(found[a], found[b]) for a, b in pairs] + [(None, found[1])], "a string, b string")
    same, close, apart, longer, odd, none = [r[0] for r in near.coalesce(1).select(likeness("a", "b")).collect()]
    assert same == 1 and close > 0.9 and apart < 0.8 and apart < close and 0 <= odd <= 1 and longer < 1 and none is None
    assert near.filter("a is null and b is null").select(likeness("a", "b")).collect() == []


def test_digest_has_length_on_a_logarithmic_scale():
    assert int(digest(b"a" * 1100)[:2], 16) - int(digest(b"a" * 1000)[:2], 16) == 1
