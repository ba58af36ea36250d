"""Language identification by cross-parsing with suffix automata.

For every language a suffix automaton of labelled text accepts exactly the
strings that occur in it.  A document is read from left to right in the longest
phrases that the automaton accepts.  The language that needs the fewest phrases,
each weighed by the bits of a pointer into its text, describes the document best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.shared_arrays import joined, open_arrays, share_arrays
from cohortkit.llm.text_arrays import slices, text_bytes

UNKNOWN = "und"
#: Code 0 is anything but a letter, the last code a letter outside the alphabet of the labelled text.
CODES = 64
#: Parsing starts anew after so many characters, which lets the parts of a text be read side by side.
PART = 512


def letter_codes(texts: list[str]) -> np.ndarray:
    """Code of every code point: the commonest letters of ``texts`` have one each, in lower case."""
    common = [c for c, _ in sorted(Counter(c for t in texts for c in t.lower() if c.isalpha()).items(), key=lambda x: (-x[1], x[0]))]
    code_of = {c: k + 1 for k, c in enumerate(common[:CODES - 2])}
    return np.array([code_of.get(c.lower(), CODES - 1) if (c := chr(o)).isalpha() else 0 for o in range(0x110000)], np.uint8)


def coded(points: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of joined texts with one break between words, and where each text now starts."""
    values = codes[points]
    keep = values > 0
    keep[1:] |= values[:-1] > 0
    keep[starts[starts < len(keep)]] = True
    return values[keep], np.concatenate(([0], np.cumsum(keep)))[starts]


def suffix_automaton(values: list[int]) -> np.ndarray:
    """Table [state, code] of the automaton that accepts every substring of ``values``; 0 means none, 1 is the start."""
    arcs: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for value in values:
        new = len(arcs)
        arcs.append({})
        link.append(1)
        length.append(length[last] + 1)
        at = last
        while at and value not in arcs[at]:
            arcs[at][value] = new
            at = link[at]
        if at:
            to = arcs[at][value]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(arcs)
                arcs.append(dict(arcs[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = link[new] = copy
                while at and arcs[at].get(value) == to:
                    arcs[at][value] = copy
                    at = link[at]
        last = new
    table = np.zeros((len(arcs), CODES), np.int32)
    for state, own in enumerate(arcs):
        table[state, list(own)] = list(own.values())
    return table


def phrases(values: np.ndarray, starts: np.ndarray, tables: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Phrases [language, text] needed for each text; ``tables`` holds all automata with rows as offsets."""
    sizes = np.diff(starts)
    parts = -(-sizes // PART)
    text = np.repeat(np.arange(len(sizes)), parts)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = starts[text] + rank * PART
    left = np.minimum(PART, starts[text + 1] - begin)
    order = np.argsort(-left, kind="stable")
    begin, left, text = begin[order], left[order], text[order]
    state, count = np.repeat(roots[:, None], len(text), axis=1), np.ones((len(roots), len(text)), np.int64)
    for step in range(int(left[0]) if len(left) else 0):
        n = int(np.searchsorted(-left, -step))
        value = values[begin[:n] + step]
        now = tables[state[:, :n] + value]
        ended = now == 0
        count[:, :n] += ended
        again = tables[roots[:, None] + value]
        state[:, :n] = np.where(ended, np.where(again == 0, roots[:, None], again), now)
    return np.stack([np.bincount(text, weights=c, minlength=len(sizes)) for c in count])


def labelled_sample(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, docs_per_language: int,
                    chars_per_doc: int) -> dict[str, list[str]]:
    """Beginnings of the documents with the smallest id hashes in each language."""
    ids = labelled.filter(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.col("id").cast("string")), "id")
    chosen = ids.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= docs_per_language).select("id").distinct()
    rows = (labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.substring(text_col, 1, chars_per_doc).alias("text"))
            .join(F.broadcast(chosen), "id").filter("lang is not null and text is not null").collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], str(r["id"]), r["text"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    return texts


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", docs_per_language: int = 12, chars_per_doc: int = 1500) -> DataFrame:
    """One row per document: (id, lang, score).

    The automata are built from at most ``docs_per_language`` documents of
    ``labelled`` per language and ``chars_per_doc`` characters of each; labels
    and texts that are null teach nothing.  Whole texts are judged by their
    letters alone.  ``lang`` is ``und`` with score 0 for null, for texts without
    a letter and when nothing was learned; of equal languages the first in order
    wins.  ``score`` is the share of phrase bits saved against the runner-up, 1
    if only one language is known.  Repeated rows give equal results; other
    columns of ``docs`` are ignored.
    """
    texts = labelled_sample(labelled, id_col, text_col, lang_col, docs_per_language, chars_per_doc)
    languages = sorted(texts)
    codes = letter_codes([t for own in texts.values() for t in own])
    tables, size, roots, bits = [np.zeros(CODES, np.int32)], CODES, [], []
    for language in languages:
        points = np.array([ord(c) for c in "\n".join(texts[language])], np.int64)
        table = suffix_automaton(coded(points, np.zeros(1, np.int64), codes)[0].tolist())
        table[table > 0] = table[table > 0] * CODES + size
        tables.append(table.ravel())
        roots.append(size + CODES)
        bits.append(np.log2(len(table)))
        size += len(tables[-1])
    name = share_arrays(docs.sparkSession, [np.array(roots), codes, *tables])
    weights = np.array(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots, codes, *tables = open_arrays(name)
        codes, roots, tables = codes.astype(np.uint8), roots.astype(np.int64), joined(tables)
        for batch in batches:
            _, bounds = text_bytes(batch.column(1))
            for a, b in slices(bounds):
                own = [t or "" for t in batch.column(1).slice(a, b - a).to_pylist()]
                points = np.frombuffer("".join(own).encode("utf-32-le"), np.uint32)
                values, starts = coded(points, np.cumsum([0, *map(len, own)]), codes)
                lettered = np.add.reduceat(np.append(values > 0, False).astype(np.int64), starts[:-1]) * (np.diff(starts) > 0) > 0
                found, score = np.full(b - a, -1), np.zeros(b - a)
                if languages:
                    cost = phrases(values, starts, tables, roots) * weights[:, None]
                    best = cost.argmin(axis=0)
                    found[lettered] = best[lettered]
                    ranked = np.sort(cost, axis=0)
                    score[lettered] = 1 - ranked[0][lettered] / ranked[1][lettered] if len(languages) > 1 else 1.0
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array([languages[k] if k >= 0 else UNKNOWN for k in found.tolist()], pa.string()),
                    pa.array(score)], ["id", "lang", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, lang string, score double")
