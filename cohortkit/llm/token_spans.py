"""Count tokens per section of a document without encoding the sections apart.

The whole text is encoded once.  Every token keeps its place in the text and is
matched with the sections' intervals; one that crosses a boundary goes to the
section that holds most of it, and to the earlier one if they hold the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.byte_pairs import BytePairs
from cohortkit.llm.text_arrays import slices, text_bytes


def tokens_per_section(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens in each section, given the byte ends of all tokens and the byte starts of all sections."""
    begins = np.concatenate(([0], tokens[:-1]))
    first = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(starts, tokens, "left") - 1
    for k in np.flatnonzero(first != last).tolist():
        cuts = np.clip(np.append(starts[first[k]:last[k] + 1], tokens[k]), begins[k], tokens[k])
        first[k] += int(np.argmax(np.diff(cuts)))
    return np.bincount(first[first >= 0], minlength=len(starts))


def section_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   sections_col: str | None = None) -> DataFrame:
    """One row per section: (id, section, start, n_tokens).

    ``sections_col`` (array<int>) holds the sections' starts in code points, in
    ascending order; each reaches to the next or to the end of the text.  Tokens
    before the first section belong to none.  Without that column the sections
    are the lines, each with the line break that ends it.  Documents without text or sections give no
    rows; repeated rows give repeated results; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairs(shared.value)
        sizes = np.zeros(max(encoder.token_bytes) + 1, np.int64)
        sizes[list(encoder.token_bytes)] = [len(b) for b in encoder.token_bytes.values()]
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            for a, b in slices(bounds):
                texts = [t or "" for t in batch.column(1).slice(a, b - a).to_pylist()]
                own, rows = batch.column(2).slice(a, b - a).to_pylist(), [[], [], [], []]
                for k, (ids, starts) in enumerate(zip(encoder.encode(texts), own)):
                    text = data[bounds[a + k]:bounds[a + k + 1]]
                    characters = np.flatnonzero((text & 0xC0) != 0x80)
                    if sections_col is None:
                        starts = [0, *np.searchsorted(characters, np.flatnonzero(text == 10), "right").tolist()]
                    if not starts or not ids:
                        continue
                    places = np.append(characters, len(text))[np.minimum(starts, len(characters))]
                    counts = tokens_per_section(np.cumsum(sizes[np.frombuffer(ids, "<u4")]), places)
                    for column, values in zip(rows, ([a + k] * len(starts), range(len(starts)), starts, counts.tolist())):
                        column.extend(values)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[0], pa.int64())), *(pa.array(r, pa.int64()) for r in rows[1:])],
                                                 ["id", "section", "start", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    sections = F.lit(None).cast("array<int>") if sections_col is None else F.col(sections_col)
    return docs.select(id_col, text_col, sections.alias("sections")).mapInArrow(run, f"id {kind}, section long, start long, n_tokens long")
