"""Score documents by the cross-entropy difference of two word-pair models.

A model of chosen target documents and one of all documents count every pair of
neighbouring words.  The mean difference of their losses per word tells how much
a document resembles the target rather than the corpus at large.

The loss of word w after word v is ``log2(n(v, any) + S) - log2(n(v, w) + S p(w))``.
Frequent words have numbers, and tasks know their counts.  Everything else is sent
to where its counts come together: a pair of numbered words by its two numbers, a
rarer word by its hash with the words around it.  What returns is added up by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.shared_arrays import open_arrays, share_arrays
from cohortkit.llm.text_arrays import WordHasher, mix, slices, text_bytes
from cohortkit.session import materialize

SPACES = np.ones(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = False
#: Pseudo-counts that a word pair gets from the single words' frequencies.
SMOOTHING = 20.0
#: Number of all words without one of their own; 0 stands for the start or end of a text.
RARE = 0xFFFF
#: Words that a task works on at once, and words of the corpus for each group that counts come together in.
WORDS_AT_ONCE, WORDS_PER_GROUP = 1 << 21, 500_000
#: Losses are multiples of this, so that their sums do not depend on the order.
GRAIN = 2.0 ** -24

MODELS = ("background", "target")
SENT = "first long, n_words long, background double, target double, pairs binary, pair_docs binary, words binary, before binary, after binary, word_docs binary"


def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Of rows (id, text, chosen): ids, the chosen flags, hashes of all words, and the number of words in each row."""
    hasher, held, size = WordHasher(SPACES, fold_case=False), [], 0
    joined = lambda: (pa.concat_arrays([h[0] for h in held]), *(np.concatenate([h[k] for h in held]) for k in (1, 2, 3)))
    for batch in batches:
        data, bounds = text_bytes(batch.column(1))
        chosen = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        for a, b in slices(bounds):
            words = hasher.words(data, bounds[a:b + 1])
            held.append((batch.column(0).slice(a, b - a), chosen[a:b], words.hashes.astype(np.uint64), np.diff(words.rows)))
            size += len(words.hashes) + b - a
            if size >= WORDS_AT_ONCE:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs and how often another one follows, in all and in chosen texts."""
    for _, chosen, hashes, sizes in texts(batches):
        words, place = np.unique(hashes, return_inverse=True)
        inside, followed = np.repeat(chosen, sizes), np.ones(len(hashes), bool)
        followed[np.cumsum(sizes)[sizes > 0] - 1] = False
        counts = (np.bincount(place[rows], minlength=len(words)) for rows in (slice(None), inside, followed, inside & followed))
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, counts)], ["word", "n0", "n1", "followed0", "followed1"])


class Numbers:
    """Numbers of the frequent words, from 1 for the most frequent one."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def around(self, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the words, of those before them and of those after them."""
        own = np.full(len(hashes), RARE, np.int64)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            own = np.where(self.hashes[place] == hashes, self.order[place] + 1, RARE)
        ends = np.cumsum(sizes)[sizes > 0]
        before, after = np.roll(own, 1), np.roll(own, -1)
        before[ends - sizes[sizes > 0]] = after[ends - 1] = 0
        return own, before, after


def grouped(groups: np.ndarray, n_groups: int, columns: list[np.ndarray]) -> list[pa.Array]:
    """One binary value per group and column with the group's values in their order."""
    order = np.argsort(groups, kind="stable")
    cuts = np.concatenate(([0], np.cumsum(np.bincount(groups, minlength=n_groups))))
    return [pa.Array.from_buffers(pa.binary(), n_groups, [None, pa.py_buffer((cuts * c.itemsize).astype(np.int32)), pa.py_buffer(c[order])])
            for c in columns]


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one ``group`` after the other, from batches that are sorted by it and may cut it anywhere."""
    held = []
    for batch in batches:
        groups = batch.column("group").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)] if len(groups) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and held[-1].column("group")[0].as_py() != groups[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def repeats(keys: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """For each key, how often it occurs in all and in chosen rows."""
    _, place = np.unique(keys, return_inverse=True)
    return np.stack([np.bincount(place)[place], np.bincount(place, weights=chosen)[place]]) if len(keys) else np.zeros((2, 0))


def cross_entropy_difference(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             numbered_words: int = 60_000, paired_words: int = 1000) -> DataFrame:
    """One row per document: (id, n_words, target_loss, background_loss, difference), losses in bits per word.

    ``target`` lists the ids of the target documents; the background is all of
    ``docs``.  Both models count every pair of words of their whole texts.  A
    lower ``difference`` means closer to the target.  Null and blank texts have
    no words and null losses.  Repeated rows count each time; a null id is never
    a target; other columns are ignored.

    Tasks know the counts of at most ``numbered_words`` (below 65,535) frequent
    words and of the pairs among the first ``paired_words``; this spares moving
    them and never changes a result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    # Both sides grow with the corpus, so they are merged by id at every size.
    chosen = target.select(F.col(target.columns[0]).alias("id")).filter("id is not null").distinct().withColumn("chosen", F.lit(True))
    marked = materialize(docs.join(chosen.hint("merge"), "id", "left").select("id", "text", F.coalesce("chosen", F.lit(False)).alias("chosen")))

    sums = ("n0", "n1", "followed0", "followed1")
    counted = materialize(marked.mapInArrow(count_words, "word long, n0 long, n1 long, followed0 long, followed1 long")
                          .groupBy("word").agg(*(F.sum(c).alias(c) for c in sums))
                          .withColumn("level", F.floor(F.log2("n0") * 16).cast("int")))
    levels = counted.groupBy("level").agg(F.count("*").alias("words"), *(F.sum(c).alias(c) for c in sums)).orderBy(F.desc("level")).collect()
    n_distinct, *totals = (sum(r[c] for r in levels) for c in ("words", *sums))
    within = np.cumsum([r["words"] for r in levels]) <= min(numbered_words, RARE - 1)
    least = min((r["level"] for r, fits in zip(levels, within) if fits), default=1 << 30)
    found = counted.filter(F.col("level") >= least).orderBy(F.desc("n0"), "word").toArrow()
    hashes = found["word"].to_numpy().view(np.uint64)
    # By model and number: what the word's frequency adds to a pair's count, and the first part of the loss of any word after it.
    shares, firsts = np.zeros((2, RARE + 1)), np.zeros((2, RARE + 1))
    for m in range(2):
        shares[m, 1:len(hashes) + 1] = SMOOTHING * (found[f"n{m}"].to_numpy() + 1) / (totals[m] + n_distinct)
        firsts[m, 1:len(hashes) + 1] = np.log2(found[f"followed{m}"].to_numpy() + SMOOTHING)
        firsts[m, 0] = np.log2(totals[m] - totals[m + 2] + SMOOTHING)
    side = min(paired_words, len(hashes)) + 1

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, counts = Numbers(hashes), np.zeros((2, side * side), np.int64)
        for _, chosen, words, sizes in texts(batches):
            own, before, _ = numbers.around(words, sizes)
            known = (own < side) & (before < side)
            cells = (before * side + own)[known]
            counts[0] += np.bincount(cells, minlength=side * side)
            counts[1] += np.bincount(cells[np.repeat(chosen, sizes)[known]], minlength=side * side)
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c[seen]) for c in counts)], ["cell", *MODELS])

    pairs = marked.mapInArrow(count_pairs, "cell long, background long, target long").groupBy("cell").agg(*(F.sum(m).alias(m) for m in MODELS)).toArrow()
    seconds = np.zeros((2, side * side))
    for m, model in enumerate(MODELS):
        cells = pairs["cell"].to_numpy()
        seconds[m, cells] = np.log2(pairs[model].to_numpy() + shares[m, cells % side])
    name = share_arrays(spark, [t.ravel().view(np.int32) for t in (hashes, shares, firsts, seconds)])
    n_groups = 1 + totals[0] // WORDS_PER_GROUP

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with what is known of its losses, and a row per group with all that is to be counted there."""
        hashes, _, firsts, seconds = (np.array(t).view(np.uint64 if k == 0 else np.float64) for k, t in enumerate(open_arrays(name)))
        numbers, firsts, seconds = Numbers(hashes), firsts.reshape(2, -1), seconds.reshape(2, -1)
        first = TaskContext.get().partitionId() << 40
        for ids, chosen, words, sizes in texts(batches):
            own, before, after = numbers.around(words, sizes)
            docs = np.repeat(np.arange(len(ids)), sizes)
            known, rare = (own < side) & (before < side), own == RARE
            losses = firsts[:, before]
            losses[:, known] -= seconds[:, (before * side + own)[known]]
            losses = [np.bincount(docs, np.rint(v / GRAIN) * GRAIN, len(ids)).astype(float) for v in losses]
            nothing = pa.nulls(len(ids), pa.binary())
            columns = ["group", "id", *(c.split()[0] for c in SENT.split(", "))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(ids)) % n_groups), ids, pa.array(first + np.arange(len(ids))), pa.array(sizes),
                                              *map(pa.array, losses), *[nothing] * 6], columns)
            marks = (docs * 2 + chosen[docs]).astype(np.uint32)
            moved = ~known & ~rare & (before != RARE)
            cells = (before[moved] << 16 | own[moved]).astype(np.uint32)
            left = np.where(before == RARE, np.roll(words, 1), before.astype(np.uint64))[rare]
            sent = pa.RecordBatch.from_arrays([
                pa.array(np.arange(n_groups)), pa.nulls(n_groups, ids.type), pa.array(np.full(n_groups, first)), *[pa.nulls(n_groups, t) for t in (pa.int64(), pa.float64(), pa.float64())],
                *grouped((mix(cells.astype(np.uint64)) % np.uint64(n_groups)).astype(np.int64), n_groups, [cells, marks[moved]]),
                *grouped((words[rare] % np.uint64(n_groups)).astype(np.int64), n_groups, [words[rare], left, after[rare].astype(np.uint16), marks[rare]])], columns)
            yield sent.filter(pc.greater(pc.add(pc.binary_length(sent["pairs"]), pc.binary_length(sent["words"])), 0))
            first += len(ids)

    def count(rows: pa.Table) -> pa.Table:
        """The loss of every word or pair that one group has been sent, beside the documents' own rows."""
        shares = np.array(open_arrays(name)[1]).view(np.float64).reshape(2, -1)
        own = rows.filter(pc.is_valid(rows["n_words"])).select(["first", "id", "n_words", *MODELS])
        sent = rows.filter(pc.is_null(rows["n_words"]))
        read = lambda column, kind: np.frombuffer(b"".join(sent[column].to_pylist()), kind)
        firsts = sent["first"].to_numpy()

        def marks(column: str) -> tuple[np.ndarray, np.ndarray]:
            values = read(column, np.uint32)
            lengths = pc.binary_length(sent[column]).to_numpy() // 4
            return np.repeat(firsts, lengths) + (values >> 1), values & 1 == 1

        cells, (pair_docs, chosen) = read("pairs", np.uint32), marks("pair_docs")
        of_pairs = -np.log2(repeats(cells, chosen) + shares[:, cells & RARE])
        words, before, after, (word_docs, chosen) = read("words", np.uint64), read("before", np.uint64), read("after", np.uint16), marks("word_docs")
        share = SMOOTHING * (repeats(words, chosen) + 1) / (np.array(totals[:2])[:, None] + n_distinct)
        of_words = -np.log2(repeats(mix(words) + before, chosen) + share)
        followed = after > 0
        of_words[:, followed] += np.log2(repeats(words[followed], chosen[followed]) + SMOOTHING)
        numbered = followed & (after < RARE)
        of_words[:, numbered] -= np.log2(repeats(mix(words[numbered]) + after[numbered], chosen[numbered]) + shares[:, after[numbered]])
        docs = np.concatenate([pair_docs, word_docs])
        losses = np.rint(np.concatenate([of_pairs, of_words], axis=1) / GRAIN) * GRAIN
        found = pa.table([pa.array(docs), pa.nulls(len(docs), rows["id"].type), pa.nulls(len(docs), pa.int64()),
                          *map(pa.array, losses)], own.column_names)
        return pa.concat_tables([own, found])

    def count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            yield from count(rows).to_batches()

    # One stream of rows for each task: with a stream for each group (applyInArrow), tasks were seen to wait for ever.
    counts = (marked.mapInArrow(send, f"group long, id {kind}, {SENT}").repartition("group").sortWithinPartitions("group")
              .mapInArrow(count_groups, f"first long, id {kind}, n_words long, background double, target double"))
    added = counts.groupBy("first").agg(F.first("id", ignorenulls=True).alias("id"), F.sum("n_words").alias("n_words"), *(F.sum(m).alias(m) for m in MODELS))
    loss = {m: F.when(F.col("n_words") > 0, F.col(m) / F.col("n_words")) for m in MODELS}
    return added.select("id", "n_words", loss["target"].alias("target_loss"), loss["background"].alias("background_loss"),
                        (loss["target"] - loss["background"]).alias("difference"))
