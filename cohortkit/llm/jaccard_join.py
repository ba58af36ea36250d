"""Groups of documents that share most of their word shingles, found exactly.

Every document becomes the set of its distinct word shingles, each held as a
64-bit hash.  Shingles are dealt into hash groups, and the counts per group
make the document a point.  The overlap of two sets is at most the sum of the
smaller counts, so an R-tree over the points discards whole boxes at once and
only the surviving pairs are compared shingle by shingle.

Points that can be linked are brought together first: linked sets differ in so
few shingles that, dealt into enough narrow groups, at least one group is equal
in both.  The hashes of these narrow groups are the keys under which sets meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import connected_components
from cohortkit.llm.text_arrays import WordHasher, mix, slices, text_bytes, window_hashes, windows
from cohortkit.session import materialize

WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False

#: Coordinates of the boxes, and the fewest of a point.
COORDINATES = 32
#: The most coordinates of a point, as a power of two.
MOST_BITS = 12
#: Sets whose sizes lie within this factor use the same number of narrow groups.
SIZE_STEP = 1.6
#: A task compares at most about so many shingles of one candidate group at a time.
PIECE_SHINGLES = 1 << 18
#: Larger candidate groups go to the exact comparison without a look at their points first.
POINTS_AT_ONCE = 8_000


def shingle_sets(data: np.ndarray, bounds: np.ndarray, hasher: WordHasher, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of consecutive rows, and the n + 1 bounds of the rows in them."""
    words = hasher.words(data, bounds)
    shingles, first = windows(words, width)
    at = np.searchsorted(first, words.rows)
    counts = np.diff(words.rows)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = [window_hashes(words.hashes[words.rows[r]:words.rows[r + 1]], int(counts[r]))[0] for r in short]
        shingles = np.insert(shingles, at[short], whole)
        at = at + np.concatenate(([0], np.cumsum((counts > 0) & (counts < width))))
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[at[:-1][at[:-1] < at[1:]]] = True
    return shingles[new], np.concatenate(([0], np.cumsum(new)))[at]


class MeetingKeys:
    """Keys of shingle sets such that any two linked sets have one in common.

    Sets of up to ``most`` shingles that are linked differ in at most
    2 * most * (100 - percent) / (100 + percent) of them.  With more hash groups
    than that, one group at least is equal in both sets.  A set in which many
    groups are empty also gives its first shingles in hash order, as many as it
    may lack in a linked set and one more; two such sets share one of those.
    """

    def __init__(self, percent: int):
        self.percent = percent
        least, self.least = 1, []
        while least < 1 << 40:
            self.least.append(least)
            least = max(least + 1, int(least * SIZE_STEP))
        self.least = np.array(self.least)
        differ = 2 * (self.least[1:] - 1) * (100 - percent) // (100 + percent)
        self.spare = 1 + differ // 12
        self.groups = differ + 1 + self.spare

    def of(self, shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All keys and the row each belongs to."""
        sizes = np.diff(bounds)
        step = np.searchsorted(self.least, sizes, "right") - 1
        upper = (sizes > 0) & (sizes * 100 // self.percent >= self.least[step + 1])
        found = [self._keys(shingles, bounds, np.flatnonzero(some), step[some] + more)
                 for some, more in ((sizes > 0, 0), (upper, 1))]
        return np.concatenate([k for k, _ in found]), np.concatenate([r for _, r in found])

    def _keys(self, shingles, bounds, rows, step):
        if not len(rows):
            return np.zeros(0, np.uint64), rows
        sizes = bounds[rows + 1] - bounds[rows]
        at = np.concatenate(([0], np.cumsum(sizes)))
        own = np.repeat(np.arange(len(rows)), sizes)
        rank = np.arange(at[-1]) - at[own]
        values = shingles[bounds[rows][own] + rank]
        group = ((values >> np.uint64(32)) * self.groups[step][own].astype(np.uint64)) >> np.uint64(32)
        new = np.ones(len(values), bool)
        new[1:] = (group[1:] != group[:-1]) | (own[1:] != own[:-1])
        heads = np.flatnonzero(new)
        step_of = step.astype(np.uint64)
        keys = mix(np.add.reduceat(mix(values), heads) + mix(group[heads] * np.uint64(64) + step_of[own[heads]]))
        filled = np.bincount(own[heads], minlength=len(rows))
        sparse = self.groups[step] - filled > self.spare[step]
        prefix = sizes - -(-sizes * self.percent // 100) + 1
        extra = sparse[own] & (rank < prefix[own])
        return np.concatenate([keys, mix(values[extra] + mix(step_of[own[extra]]))]), rows[np.concatenate([own[heads], own[extra]])]


class PointTree:
    """R-tree over group counts: boxes of 16 points, boxes of 16 boxes and so on up to one root level.

    Boxes add up neighbouring groups to ``COORDINATES`` sums; points found in them are compared in all their groups.
    """

    FAN = 16

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.counts, self.sizes = counts, sizes
        coarse = fold(counts, COORDINATES)
        self.order = np.array(self._pack(coarse, np.arange(len(coarse))))
        self.levels = [(coarse[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > self.FAN:
            high, least = self.levels[-1]
            cuts = np.arange(0, len(high), self.FAN)
            self.levels.append((np.maximum.reduceat(high, cuts), np.minimum.reduceat(least, cuts)))

    def _pack(self, counts: np.ndarray, members: np.ndarray) -> list[int]:
        """Order that keeps near points together: halve along the widest coordinate."""
        if len(members) <= self.FAN:
            return members.tolist()
        own = counts[members]
        members = members[np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")]
        half = -(-len(members) // (2 * self.FAN)) * self.FAN
        return self._pack(counts, members[:half]) + self._pack(counts, members[half:])

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points whose overlap with this one may reach ``percent`` of the union, best bound first."""
        at, coarse = np.arange(len(self.levels[-1][0])), fold(point, COORDINATES)
        for depth in range(len(self.levels) - 1, -1, -1):
            high, least = self.levels[depth]
            at = at[np.minimum(high[at], coarse).sum(axis=1) * (100 + percent) >= percent * (least[at] + size)]
            if depth:
                at = (at[:, None] * self.FAN + np.arange(self.FAN)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        found = self.order[at]
        bound = np.minimum(self.counts[found], point).sum(axis=1)
        fits = bound * (100 + percent) >= percent * (self.sizes[found] + size)
        return found[fits][np.argsort(-bound[fits], kind="stable")]


def link_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first of those connected with it by links; every set must be sorted."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    counts = alike([group_counts(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    tree = PointTree(counts, sizes)
    for i in range(1, len(sets)):
        for j in tree.search(counts[i], sizes[i], percent).tolist():
            if j < i and (a := find(i)) != (b := find(j)):
                place = np.searchsorted(sets[j], sets[i])
                place[place == sizes[j]] = 0
                shared = int((sets[j][place] == sets[i]).sum())
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(sets))]


def _signatures(width: int):
    """(id, n, digest, point) of every document; the digest names its shingle set, the point holds its group counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_BYTES)
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            for a, b in slices(bounds):
                shingles, at = shingle_sets(data, bounds[a:b + 1], hasher, width)
                points = [group_counts(shingles[x:y]).tobytes() for x, y in zip(at[:-1].tolist(), at[1:].tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(np.diff(at)), pa.array(_digests(shingles, at)),
                    pa.array(points, pa.binary())], ["id", "n", "digest", "point"])
    return run


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many of the shingles each hash group holds.

    Unrelated sets differ clearly only while groups hold few shingles, so larger sets have more groups.
    """
    bits = min(MOST_BITS, max(COORDINATES.bit_length() - 1, (len(shingles) // 2).bit_length()))
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint16)


def fold(counts: np.ndarray, groups: int) -> np.ndarray:
    """Counts in fewer groups: neighbours are added up along the last axis."""
    return counts.reshape(*counts.shape[:-1], groups, -1).sum(axis=-1, dtype=np.int32)


def alike(points: list[np.ndarray]) -> np.ndarray:
    """Points as rows of one array, each with as many groups as the one that has fewest."""
    groups = min(map(len, points))
    return np.stack([fold(p, groups) for p in points])


def _digests(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5)))))
    return mix(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def _meetings(width: int, percent: int):
    """(key, digest) for every meeting key of every document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, meeting = WordHasher(WORD_BYTES), MeetingKeys(percent)
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            for a, b in slices(bounds):
                shingles, at = shingle_sets(data, bounds[a:b + 1], hasher, width)
                keys, rows = meeting.of(shingles, at)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(_digests(shingles, at)[rows])],
                                                 ["key", "digest"])
    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (key, digest): (key, pivot, digest) for keys that several sets have, the pivot being the first.

    The first and the last key of a partition may go on in another one; their pivot is left null.
    """
    def rows(keys, digests, closed: bool) -> pa.RecordBatch:
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (digests[1:] != digests[:-1])
        keys, digests = keys[new], digests[new]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        pivots = np.repeat(digests[starts], sizes)
        several = np.repeat(sizes > 1, sizes) | (not closed)
        return pa.RecordBatch.from_arrays([
            pa.array(keys[several]), pa.array(pivots[several], mask=None if closed else np.ones(int(several.sum()), bool)),
            pa.array(digests[several])], ["key", "pivot", "digest"])

    first, held = None, (np.zeros(0, np.int64), np.zeros(0, np.int64))
    for batch in batches:
        keys, digests = (np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns))
        if not len(keys):
            continue
        first = keys[0] if first is None else first
        opened, last = np.searchsorted(keys, first, "right"), np.searchsorted(keys, keys[-1])
        if keys[-1] == first:
            yield rows(keys, digests, False)
            held = keys[:0], digests[:0]
            continue
        if keys[0] == first:
            yield rows(keys[:opened], digests[:opened], False)
            keys, digests, last = keys[opened:], digests[opened:], last - opened
        if last:
            yield rows(keys[:last], digests[:last], True)
        held = keys[last:], digests[last:]
    if len(held[0]):
        yield rows(*held, False)


def _near_points(percent: int):
    """Rows sorted by pivot: those whose points lie near enough to one of another component for a link, under the first of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def near(rows: pa.Table) -> pa.Table:
            pivots, sizes, digests = rows["pivot"].to_numpy().copy(), rows["n"].to_numpy(), rows["digest"].to_numpy()
            component = rows["component"].to_numpy()
            points = [np.frombuffer(p, np.uint16) for p in rows["point"].to_pylist()]
            cuts = np.flatnonzero(np.concatenate(([True], pivots[1:] != pivots[:-1], [True])))
            keep = np.zeros(len(pivots), bool)
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                counts = alike(points[a:b])
                tree = PointTree(counts, sizes[a:b])
                for k in range(a, b):
                    keep[k] = (component[a + tree.search(counts[k - a], sizes[k], percent)] != component[k]).any()
                if keep[a:b].any():
                    pivots[a:b] = digests[a:b][keep[a:b]].min()
            return pa.table({"pivot": pivots[keep], "digest": digests[keep]})

        for batch in batches:
            if not len(batch):
                continue
            pivots = batch.column(0).to_numpy()
            last = int(np.searchsorted(pivots, pivots[-1]))
            if last or (held and held[-1].column(0)[-1].as_py() != pivots[0]):
                yield from near(pa.Table.from_batches([*held, batch.slice(0, last)])).to_batches()
                held = []
            held.append(batch.slice(last))
        if held:
            yield from near(pa.Table.from_batches(held)).to_batches()
    return run


def _link_cells(width: int, percent: int):
    """Rows sorted by (pivot, cell, digest): for each set the first one connected with it in its cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WORD_BYTES)
        cell, digests, sets = None, [], []
        done: list[tuple[int, int, int]] = []

        def close() -> None:
            if len(digests) > 1:
                done.extend((cell[0], d, digests[r]) for d, r in zip(digests, link_sets(sets, percent)))

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], pa.int64()) for k in range(3)],
                                             ["pivot", "digest", "root"])
            done.clear()
            return out

        for batch in batches:
            data, bounds = text_bytes(batch.column(3))
            pivots, cells, own = (batch.column(k).to_pylist() for k in range(3))
            for a, b in slices(bounds):
                shingles, at = shingle_sets(data, bounds[a:b + 1], hasher, width)
                for r in range(a, b):
                    if (pivots[r], cells[r]) != cell:
                        close()
                        cell, digests, sets = (pivots[r], cells[r]), [], []
                    if not digests or digests[-1] != own[r]:
                        digests.append(own[r])
                        sets.append(shingles[at[r - a]:at[r - a + 1]].copy())
            if len(done) > 5000:
                yield flush()
        close()
        yield flush()
    return run


def _linked(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within each cell of ``members`` (id, pivot, cell, digest), whose texts come from ``docs``."""
    return materialize(
        docs.join(members, "id").select("pivot", "cell", "digest", "text")
        .repartition("pivot", "cell").sortWithinPartitions("pivot", "cell", "digest")
        .mapInArrow(_link_cells(width, percent), "pivot long, digest long, root long"))


def _links(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect whatever is linked within the groups of ``members`` (pivot, digest, id, n)."""
    # A group too large for one task is dealt into pieces, each with the pivot in it.
    pieces = materialize(members.groupBy("pivot").agg(F.ceil(F.sum("n") / PIECE_SHINGLES).cast("int").alias("pieces"))
                         .filter("pieces > 1"))
    dealt = members.join(pieces, "pivot", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
    dealt = dealt.withColumn("piece", F.explode(
        F.when(F.col("digest") == F.col("pivot"), F.sequence(F.lit(0), F.col("pieces") - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("digest"), "pieces").cast("int")))))
    found = _linked(dealt.select("id", "pivot", F.col("piece").cast("long").alias("cell"), "digest"), docs, width, percent)
    links = found.select(F.col("digest").alias("a"), F.col("root").alias("b"))

    # Members connected with the pivot are settled.  In a dealt group the others still have to meet every piece.
    apart = materialize(found.filter("root <> pivot").select("pivot", "digest").distinct()
                        .join(dealt.filter("pieces > 1"), ["pivot", "digest"]))
    if apart.isEmpty():
        return links
    blocks = apart.groupBy("pivot").agg(F.ceil(F.sum("n") / PIECE_SHINGLES).cast("int").alias("blocks"))
    cell = (F.col("piece").cast("long") * F.col("blocks") + F.col("block")).alias("cell")
    again = (dealt.join(blocks, "pivot").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "pivot", cell, "digest")
             .unionByName(apart.join(blocks, "pivot")
                          .withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))
                          .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
                          .select("id", "pivot", cell, "digest")))
    return links.unionByName(_linked(again, docs, width, percent).select(F.col("digest").alias("a"), F.col("root").alias("b")))


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                   percent: int = 80) -> DataFrame:
    """One row per document: (id, n_shingles, component_id).

    Words are runs of characters other than white space, A-Z read as a-z.  Two
    documents are linked when their shared shingles are at least ``percent``
    hundredths of their union; ``component_id`` is the smallest id reachable by
    links.  A document with fewer than ``width`` words has its whole text as its
    one shingle; null, empty and blank texts have none and are linked with
    nothing.  Ids are integers that name one text each; a repeated row gives a
    repeated result, and a null id a null component.  Other columns of ``docs``
    are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(docs.mapInArrow(_signatures(width), "id long, n long, digest long, point binary"))
    # Equal sets are one vertex from here on; the text of the smallest id stands for all.
    classes = materialize(signed.filter("n > 0 and id is not null").groupBy("digest")
                          .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("point").alias("point")))

    # Ranges of (key, digest) spread a key that very many sets share over several tasks.
    met = materialize(docs.filter("id is not null").select("text").mapInArrow(_meetings(width, percent), "key long, digest long")
                      .repartitionByRange("key", "digest").sortWithinPartitions("key", "digest")
                      .mapInArrow(_meet, "key long, pivot long, digest long"))
    cut = met.filter("pivot is null").select("key", "digest")
    pivots = materialize(cut.groupBy("key").agg(F.min("digest").alias("pivot"), F.max("digest").alias("last")).filter("pivot < last"))
    members = materialize(met.filter("pivot is not null").select("pivot", "digest")
                          .unionByName(cut.join(pivots, "key").select("pivot", "digest")).distinct().join(classes, "digest"))
    # Most sets that meet share only a passage; their points tell before any text is moved.
    large = materialize(members.groupBy("pivot").count().filter(F.col("count") > POINTS_AT_ONCE).select("pivot"))

    def near(rows: DataFrame) -> DataFrame:
        found = (rows.join(large, "pivot", "left_anti").select("pivot", "digest", "n", "point", "component")
                 .repartition("pivot").sortWithinPartitions("pivot").mapInArrow(_near_points(percent), "pivot long, digest long"))
        return materialize(found.unionByName(rows.join(large, "pivot").select("pivot", "digest")).distinct()
                           .join(classes.select("digest", "id", "n"), "digest"))

    # One group for each set links most copies; only what may link two components after that is compared in all its groups.
    close = near(members.withColumn("component", F.col("digest")))
    texts = materialize(docs.join(close.select("id").distinct(), "id", "left_semi"))
    first = close.groupBy("digest", "id", "n").agg(F.min("pivot").alias("pivot"))
    heads = first.select("pivot").distinct().join(classes.select(F.col("digest").alias("pivot"), "id", "n"), "pivot")
    first = materialize(first.unionByName(heads.withColumn("digest", F.col("pivot"))).distinct())
    links = materialize(_links(first, texts, width, percent))
    joined = connected_components(links).select(F.col("vertex").alias("digest"), "component")
    rest = near(members.join(joined, "digest", "left").withColumn("component", F.coalesce("component", "digest")))
    links = links.unionByName(_links(rest, texts, width, percent))

    rooted = (classes.join(connected_components(links), classes["digest"] == F.col("vertex"), "left")
              .select("digest", "id", F.coalesce("component", "digest").alias("root")))
    least = materialize(rooted.groupBy("root").agg(F.min("id").alias("component_id")))
    labelled = materialize(rooted.join(least, "root").select("digest", "component_id"))
    return (signed.drop("point").join(labelled, "digest", "left")
            .select("id", F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))
