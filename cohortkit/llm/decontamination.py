"""Find and remove benchmark passages in training documents.

The word windows of the benchmark go to every task as a hash set.  Documents
are scanned in place; each hash hit is compared word by word before it counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.text_arrays import WordHasher, slices, text_bytes, windows
from cohortkit.session import materialize

#: Digits, letters and everything beyond ASCII form words.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Windows sent to the tasks at once; a larger benchmark is scanned for in several passes.
BLOCK_WINDOWS = 2_000_000

_HITS = "n_words long, hits array<struct<first:long,last:long,start:long,end:long>>, items array<string>"


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, width: int) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(starts[first:first + width].tolist(), ends[first:first + width].tolist())).lower()


def _benchmark_windows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_BYTES)
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            items = batch.column(0).to_pylist()
            for r, item in enumerate(items):
                words = hasher.words(data, bounds[r:r + 2])
                if not (n := len(words.hashes)):
                    continue
                size = min(width, n)
                hashes, first = windows(words, size)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes.view(np.int64)), pa.array(np.full(len(hashes), size)),
                    pa.array([_texts(data, words.starts, words.ends, f, size) for f in first.tolist()], pa.binary()),
                    pa.array([item] * len(hashes), pa.string())], ["hash", "size", "words", "item"])
    return run


def _scan(shared):
    """Adds the hits of one block of windows to what earlier blocks found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_BYTES)
        by_size: dict[int, dict[int, dict[bytes, list[str]]]] = shared.value
        sorted_hashes = {size: np.sort(np.array(list(found), np.int64).view(np.uint64)) for size, found in by_size.items()}
        for batch in batches:
            data, bounds = text_bytes(batch.column(batch.schema.get_field_index("text")))
            before = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("hits", "items")]
            n_words, hits, items = [], [], []
            for a, b in slices(bounds):
                words = hasher.words(data, bounds[a:b + 1])
                found = defaultdict(list)
                for size, known in sorted_hashes.items():
                    hashes, first = windows(words, size)
                    place = np.searchsorted(known, hashes)
                    place[place == len(known)] = 0
                    same = known[place] == hashes
                    for h, f in zip(hashes[same].view(np.int64).tolist(), first[same].tolist()):
                        if (own := by_size[size][h].get(_texts(data, words.starts, words.ends, f, size))) is not None:
                            found[int(np.searchsorted(words.rows, f, "right")) - 1].append((f, f + size, own))
                n_words += np.diff(words.rows).tolist()
                for r in range(b - a):
                    base = int(words.rows[r])
                    spans = [(h["first"], h["last"], h["start"], h["end"]) for h in before[0][a + r] or ()]
                    names = set(before[1][a + r] or ())
                    if r in found:
                        text = data[bounds[a + r]:bounds[a + r + 1]]
                        characters = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
                        for first, last, own in found[r]:
                            start, end = words.starts[first] - bounds[a + r], words.ends[last - 1] - bounds[a + r]
                            spans.append((first - base, last - base, int(characters[start]), int(characters[end])))
                            names.update(own)
                    hits.append(_merge(spans))
                    items.append(sorted(names))
            columns = {"n_words": pa.array(n_words, pa.int64()), "items": pa.array(items, pa.list_(pa.string())),
                       "hits": pa.array(hits, pa.list_(pa.struct([(c, pa.int64()) for c in ("first", "last", "start", "end")])))}
            yield pa.RecordBatch.from_arrays([columns.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)],
                                             batch.schema.names)
    return run


def _merge(spans: list[tuple]) -> list[dict]:
    """Union of word ranges; those that overlap or touch become one."""
    merged: list[list[int]] = []
    for first, last, start, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            if last > merged[-1][1]:
                merged[-1][1], merged[-1][3] = last, end
        else:
            merged.append([first, last, start, end])
    return [dict(zip(("first", "last", "start", "end"), m)) for m in merged]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", width: int = 13) -> DataFrame:
    """One row per document: (id, text, n_words, hits, items).

    Words are runs of digits, letters and characters beyond ASCII, A-Z read as
    a-z.  A window is ``width`` consecutive words of a benchmark item; a shorter
    item is one window as a whole and an item without words has none.  ``hits``
    lists the ranges of document words covered by occurring windows: word range
    [first, last) and characters [start, end).  ``items`` holds the ids, as
    text, of the items with occurring windows; an item without an id marks words
    but is not listed.  Null and empty texts have no words.  Repeated rows are
    judged one by one; other columns are ignored.
    """
    found = materialize(benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
                        .mapInArrow(_benchmark_windows(width), "hash long, size long, words binary, item string").distinct())
    blocks = max(1, -(-found.count() // BLOCK_WINDOWS))
    scanned = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast("long").alias("n_words"),
                          F.lit(None).cast("array<struct<first:long,last:long,start:long,end:long>>").alias("hits"),
                          F.lit(None).cast("array<string>").alias("items"))
    schema = f"id {scanned.schema['id'].dataType.simpleString()}, text string, {_HITS}"
    for block in range(blocks):
        windows_of = defaultdict(lambda: defaultdict(dict))
        for row in found.filter(F.pmod("hash", F.lit(blocks)) == block).toLocalIterator():
            names = windows_of[row["size"]][row["hash"]].setdefault(bytes(row["words"]), [])
            if row["item"] is not None:
                names.append(row["item"])
        shared = docs.sparkSession.sparkContext.broadcast({size: dict(known) for size, known in windows_of.items()})
        scanned = scanned.mapInArrow(_scan(shared), schema)
        if block < blocks - 1:
            scanned = materialize(scanned)
    return scanned


def contamination(hits: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Adds ``n_hit``, the covered words, and ``contaminated``: any hit, and at least this share of the words."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["last"] - h["first"])
    return (hits.withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(least_share).cast("decimal(9,6)"))))


def without_hits(hits: DataFrame) -> DataFrame:
    """(id, text) with every covered span cut out of the text."""
    edges = F.concat(F.array(F.lit(0).cast("long")), F.transform("hits", lambda h: h["end"]))
    pieces = F.transform(edges, lambda start, k: F.substring(
        F.col("text"), (start + 1).cast("int"),
        (F.coalesce(F.get(F.col("hits"), k)["start"], F.length("text").cast("long")) - start).cast("int")))
    return hits.select("id", F.when(F.size("hits") > 0, F.array_join(pieces, "")).otherwise(F.col("text")).alias("text"))
