"""Find the faults of conversations and mend the order of their turns at least cost.

A conversation should be nothing, or an optional system turn and then pairs of a user's
and an assistant's turn.  Every turn is reduced to one letter for its role and fault; the
cheapest edits follow from these letters alone, so texts stay with their rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.merkle_manifest import row_digest
from cohortkit.llm.turn_edits import CUT, GONE, ROLES, SOUND, cheapest_edits
from cohortkit.session import materialize

#: So many neighbouring turns are gathered before they are sent on.
PIECE_BITS = 12
SPACES = " \t\n\v\f\r"
EDITS = "start long, edits array<string>, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations with their pieces to one row per piece with its edits; the first has what holds for the conversation."""
    for batch in batches:
        rows, names = [], batch.schema.names
        for k, conversation in enumerate(batch.select(names[1:]).to_pylist()):
            pieces = conversation["pieces"]
            turns = np.frombuffer("".join(p["letters"] for p in pieces).encode(), np.uint8) - ord("A")
            roles = turns // 3
            follows = roles[:-1] * 4 + roles[1:]
            cost, edits, tail = cheapest_edits(turns)
            edits[-1] += tail
            audit = "".join(edits).translate(str.maketrans("uaUA", "RRII"))
            shared = sum(a["last"] is not None and a["last"] == b["first"] for a, b in pairwise(pieces))
            known = [p for p in pieces if p["last"] is not None]
            gaps = known[-1]["last"] - known[0]["first"] + 1 - sum(p["turns"] for p in known) + shared if known else 0
            totals = (gaps, *(conversation[f] for f in ("blank", "duplicate", "truncated")), int((~np.isin(follows, (1, 6, 9))).sum()), cost, audit)
            at = 0
            for piece in pieces:
                size = len(piece["letters"])
                rows.append((k, piece["start"], edits[at:at + size], *(totals if at == 0 else [None] * len(totals))))
                at += size
        if rows:
            owners, *values = zip(*rows)
            types = [pa.int64(), pa.list_(pa.string()), *[pa.int64()] * 6, pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), *map(pa.array, values, types)],
                                             [names[0], *(c.split()[0] for c in EDITS.split(", "))])


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Faults and edits of each conversation, and the repaired turns.

    Turns are taken by number (nulls first); equal numbers by role and then in an
    order that keeps equal texts together.  The first fault that fits a turn counts:
    blank, duplicate (role and text occur earlier in the conversation), truncated
    (the text does not end with `.`, `!` or `?`).  Keeping a turn costs 0, renaming
    its role 1, deleting it 2, adding an empty turn 5, and a truncated turn that
    stays 5; blank and duplicate turns must go.

    The first table has (id, gaps, blank, duplicate, truncated, illegal, cost, audit)
    for each id: missing turn numbers, faults, neighbours whose roles may not
    follow each other, and the edits as letters K, R, D and I; of equally cheap edits
    those that sort first.  The second has (id, place, part, role, text), in order
    of place and part.  Null roles and texts read as empty, a null id is an id, other
    columns are ignored, and no turns give two empty tables.
    """
    order = ["id", "turn", "role", F.xxhash64("text")]
    named = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), *[
        F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    placed = materialize(named.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))

    end = F.rtrim(F.col("text"), F.lit(SPACES))
    keyed = placed.select("id", "turn", "place", (end == "").alias("blank"), F.substring(end, -1, 1).isin(".", "!", "?").alias("whole"),
                          (F.instr(F.lit(ROLES), F.rpad("role", 1, " ")) - 1).alias("role"), row_digest(F.col("id"), F.col("role"), F.col("text")).alias("same"))
    repeated = keyed.groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    fault = (F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("whole"), "truncated"))
    state = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", CUT).otherwise(SOUND)
    role = F.when(F.col("role") < 0, len(ROLES)).otherwise(F.col("role"))
    letters = (keyed.join(repeated, "same", "left").withColumn("fault", fault)
               .select("id", "turn", "place", "fault", F.char(role * 3 + state + ord("A")).alias("letter")))

    count = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    faults = ("blank", "duplicate", "truncated")
    pieces = letters.groupBy("id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(
        F.min("place").alias("start"), F.array_sort(F.collect_list(F.struct("place", "letter"))).alias("letters"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("turns"), *map(count, faults))
    conversations = pieces.groupBy("id").agg(*[F.sum(f).alias(f) for f in faults], F.array_sort(F.collect_list(F.struct(
        "start", F.array_join("letters.letter", "").alias("letters"), "first", "last", "turns"))).alias("pieces"))
    edited = materialize(conversations.mapInArrow(_edits, f"id {placed.schema['id'].dataType.simpleString()}, {EDITS}"))

    # The turns of a piece have consecutive places.
    moves = edited.select("start", F.posexplode("edits").alias("at", "moves")).select((F.col("start") + F.col("at")).alias("place"), "moves")
    turn_of = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    made = lambda m: (F.when(m == "K", turn_of(F.col("role"), F.col("text")))
                      .when(m == "u", turn_of(F.lit("user"), F.col("text"))).when(m == "a", turn_of(F.lit("assistant"), F.col("text")))
                      .when(m == "U", turn_of(F.lit("user"), F.lit(""))).when(m == "A", turn_of(F.lit("assistant"), F.lit(""))))
    kept = F.filter(F.transform(F.split("moves", ""), made), lambda t: t.isNotNull())
    repaired = (placed.join(moves, "place").select("id", "place", F.posexplode(kept).alias("part", "turn"))
                .select("id", "place", "part", "turn.role", "turn.text"))
    return edited.filter("audit is not null").drop("start", "edits"), repaired


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    owner = running = None
    for batch in batches:
        done = []
        for key, line in zip(batch.column(0), batch.column(1)):
            if running is None or key != owner:
                done += [(owner, running.hexdigest())] if running else []
                owner, running = key, hashlib.sha256()
            else:
                running.update(b"\n")
            running.update(line.as_py().encode())
        yield _digest_rows(done, batch.column(0).type)
    if running:
        yield _digest_rows([(owner, running.hexdigest())], owner.type)


def _digest_rows(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k.as_py() for k, _ in rows], key_type), pa.array([d for _, d in rows], pa.string())], ["id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(id, sha256) over each conversation's `role:text` lines; a conversation passes a task line by line, never as a whole."""
    lines = repaired.select("id", F.concat("role", F.lit(":"), "text").alias("line"), "place", "part")
    ordered = lines.repartition("id").sortWithinPartitions("id", "place", "part")
    return ordered.select("id", "line").mapInArrow(_running_digests, f"id {repaired.schema['id'].dataType.simpleString()}, sha256 string")
