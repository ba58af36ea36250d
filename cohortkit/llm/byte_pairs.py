"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

The corpus' frequent words are encoded once and compiled into a minimal acyclic
transducer: words that end alike share their last states, and the outputs along
a word's path add up to its place in the table of token ids.  Tasks memory-map
it.  All other words are merged pair by pair, so the lexicon never changes a result.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from cohortkit.llm.shared_arrays import open_arrays, share_arrays
from cohortkit.llm.text_arrays import slices, text_bytes
from cohortkit.session import materialize

#: The tokenizer's words for texts made of the usual characters; others go through its own splitter.
WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
UNUSUAL = re.compile("[^\0-\x1B\x20-\xB1\xB4-\xB8\xBA\xBB\xBF-ӿ‐-⁞₠-₿ぁ-ゖァ-ヺ一-龥가-힣]")
#: Bytes of words and their tokens that a task remembers before it starts afresh; each also costs WORD_BYTES.
MEMORY_BYTES = 48 << 20
WORD_BYTES = 200


class Transducer:
    """Minimal acyclic automaton from words to runs of token ids, held in five flat arrays."""

    def __init__(self, arrays: list[np.ndarray]):
        self.arcs, self.targets, self.outputs, self.finals, self.cuts, self.ids = arrays[:6]
        self.longest = int(arrays[6][0])

    @staticmethod
    def compile(entries: dict[bytes, list[int]]) -> list[np.ndarray]:
        words = sorted(entries)
        states: list[tuple[bool, dict[int, int]]] = [(False, {})]
        known: dict[tuple, int] = {}
        path, before = [0], b""

        def settle(depth: int) -> None:
            """Replace the states below ``depth`` by equal ones that exist already."""
            while len(path) > depth + 1:
                state = path.pop()
                final, arcs = states[state]
                same = known.setdefault((final, tuple(arcs.items())), state)
                states[path[-1]][1][before[len(path) - 1]] = same

        for word in words:
            shared = next((k for k, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            settle(shared)
            for byte in word[shared:]:
                states.append((False, {}))
                states[path[-1]][1][byte] = len(states) - 1
                path.append(len(states) - 1)
            states[path[-1]] = (True, states[path[-1]][1])
            before = word
        settle(0)

        # A state's count of words gives every arc the number of words that sort before it.
        counts: dict[int, int] = {}
        for state in sorted({0, *known.values()}, key=lambda s: -s):
            stack = [state]
            while stack:
                top = stack[-1]
                missing = [t for t in states[top][1].values() if t not in counts]
                if missing:
                    stack += missing
                else:
                    counts[top] = states[top][0] + sum(counts[t] for t in states[top][1].values())
                    stack.pop()
        number = {state: k for k, state in enumerate(sorted(counts))}
        arcs, finals = [], np.zeros(len(number), np.int32)
        for state, k in number.items():
            finals[k], passed = states[state][0], int(states[state][0])
            for byte, target in states[state][1].items():
                arcs.append((k * 256 + byte, number[target], passed))
                passed += counts[target]
        table = np.array(sorted(arcs), np.int32).reshape(-1, 3)
        cuts = np.cumsum([0, *(len(entries[w]) for w in words)])
        return [table[:, 0], table[:, 1], table[:, 2], finals, cuts, np.array([i for w in words for i in entries[w]], np.int32),
                np.array([max(map(len, words), default=0)])]

    def look_up(self, words: list[bytes]) -> list[bytes | None]:
        """Token ids, packed as 32-bit integers, of each word in the lexicon."""
        found: list[bytes | None] = [None] * len(words)
        sizes = np.array([len(w) for w in words])
        order = np.flatnonzero((sizes > 0) & (sizes <= self.longest))
        if not len(order) or not len(self.arcs):
            return found
        order = order[np.argsort(-sizes[order], kind="stable")]
        data = np.frombuffer(b"".join([words[k] for k in order.tolist()]), np.uint8)
        sizes = sizes[order]
        starts, alive = np.cumsum(sizes) - sizes, np.arange(len(order))
        state, place = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for step in range(int(sizes[0])):
            going = alive[:np.searchsorted(-sizes[alive], -step)]
            arc = state[going] * 256 + data[starts[going] + step]
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            fits = self.arcs[at] == arc
            state[going] = np.where(fits, self.targets[at], -1)
            place[going] += np.where(fits, self.outputs[at], 0)
            alive = alive[(state[alive] >= 0)]
        alive = alive[self.finals[state[alive]] == 1]
        for k, a, b in zip(order[alive].tolist(), self.cuts[place[alive]].tolist(), self.cuts[place[alive] + 1].tolist()):
            found[k] = self.ids[a:b].tobytes()
        return found


class BytePairs:
    """Byte-level BPE of a tokenizer file's text, special tokens included."""

    def __init__(self, tokenizer_json: str, lexicon: Transducer | None = None):
        spec = json.loads(tokenizer_json)
        # Bytes that print stand for themselves in the file, the others for the characters from 256 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        vocabulary = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.first = [vocabulary[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        # Each pair's value orders by rank and holds the joined token in its lower 32 bits.
        self.merges = {(vocabulary[a], vocabulary[b]): rank << 32 | vocabulary[a + b] for rank, (a, b) in enumerate(pairs)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in special.items()}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.fixed = {token: np.int32(i).tobytes() for token, i in special.items()}
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.lexicon, self.memory, self.held = lexicon, dict(self.fixed), 0

    def words(self, text: str) -> list[str]:
        parts = self.special.split(text) if self.special else [text]
        found: list[str] = []
        for k, part in enumerate(parts):
            if k % 2:
                found.append(part)
            elif UNUSUAL.search(part):
                found += [part[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(part)]
            else:
                found += WORDS.findall(part)
        return found

    def merge(self, word: bytes) -> list[int]:
        """Join the pair that the tokenizer learned first, the leftmost of equals, until none is left."""
        ids = [self.first[b] for b in word]
        if len(ids) > 100:
            return self._merge_long(ids)
        none, get = 1 << 62, self.merges.get
        ranks = [get(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != none:
            k = ranks.index(best)
            ids[k] = best & 0xFFFFFFFF
            del ids[k + 1], ranks[k]
            if k < len(ranks):
                ranks[k] = get((ids[k], ids[k + 1]), none)
            if k:
                ranks[k - 1] = get((ids[k - 1], ids[k]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap, for words without a bound on their length."""
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        heap = [(self.merges[pair], k, *pair) for k, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(heap)
        while heap:
            best, k, a, b = heapq.heappop(heap)
            n = after[k]
            if ids[k] != a or n < 0 or ids[n] != b:
                continue
            ids[k], ids[n], after[k] = best & 0xFFFFFFFF, -1, after[n]
            if after[n] >= 0:
                before[after[n]] = k
            for left, right in ((before[k], k), (k, after[k])):
                if left >= 0 and right >= 0 and (pair := (ids[left], ids[right])) in self.merges:
                    heapq.heappush(heap, (self.merges[pair], left, *pair))
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed little-endian 32-bit integers."""
        split = [self.words(t) for t in texts]
        if self.held > MEMORY_BYTES:
            self.memory, self.held = dict(self.fixed), 0
        new = list(set().union(*split) - self.memory.keys())
        raw = [w.encode() for w in new]
        known = self.lexicon.look_up(raw) if self.lexicon else [None] * len(raw)
        for word, data, ids in zip(new, raw, known):
            self.memory[word] = ids = ids if ids is not None else np.array(self.merge(data), "<i4").tobytes()
            self.held += WORD_BYTES + len(data) + len(ids)
        return [b"".join(map(self.memory.__getitem__, words)) for words in split]

    def decode(self, tokens: bytes) -> str:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(tokens, "<u4").tolist())).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = 50_000) -> list[str]:
    """The most frequent words of all texts, at most ``size``; words of about the same count are in or out together."""
    level = F.floor(F.log2("n") * 16).cast("int")
    words = docs.select(F.explode(F.split(text_col, r"[ \t-\r]+")).alias("word")).filter("word <> ''")
    counted = materialize(words.groupBy("word").agg(F.count("*").alias("n")).withColumn("level", level))
    least, total = None, 0
    for row in counted.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > size:
            break
        least = row["level"]
    return [] if least is None else [r["word"] for r in counted.filter(F.col("level") >= least).select("word").collect()]


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 lexicon_size: int = 50_000, decoded: bool = False) -> DataFrame:
    """One row per document: (id, tokens), the token ids packed as little-endian 32-bit integers.

    With ``decoded`` there is also the text that the tokens decode to, as from
    ``decode_tokens`` but by the same worker, which holds the vocabulary once.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the
    tokenizers library, read where this is called.  Ids equal that library's,
    without truncation, padding or added tokens; special tokens written out in a
    text become their own ids.  Null reads as empty and has no tokens.  Repeated
    rows and null ids give a row each; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    pairs = BytePairs(spec)
    entries = {piece.encode() for word in frequent_words(docs, text_col, lexicon_size) for form in (word, f" {word}") for piece in pairs.words(form)}
    name = share_arrays(spark, Transducer.compile({w: pairs.merge(w) for w in entries}))
    shared = spark.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairs(shared.value, Transducer(open_arrays(name)))
        for batch in batches:
            _, bounds = text_bytes(batch.column(1))
            for a, b in slices(bounds):
                tokens = encoder.encode([t or "" for t in batch.column(1).slice(a, b - a).to_pylist()])
                columns = {"id": batch.column(0).slice(a, b - a), "tokens": pa.array(tokens, pa.binary())}
                if decoded:
                    columns["text"] = pa.array(map(encoder.decode, tokens), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, tokens binary" + ", text string" * decoded)


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """(id, tokens, text) for the rows of ``encode_texts``; special tokens are written out, null tokens give no text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = BytePairs(shared.value)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                texts = [t if t is None else decoder.decode(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "tokens", "text"])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "tokens").mapInArrow(run, f"id {kind}, tokens binary, text string")
