"""Exact duplicates by comparing recipes of content-defined chunks.

A text is cut where its own content says so, at sentence ends past a least
length, so equal passages give equal chunks wherever they stand.  Every distinct
chunk is moved and verified once; after that a document is only the ordered list
of its chunks' identifiers, and equal lists mean equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import materialize

#: A chunk ends at the first sentence end after 1,000 characters, or after 8,000 characters without one.
CHUNKS = r"(?s).{1000,8000}?(?<=[.!?。！？]\x20)|.{1,8000}"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", identifier_bits: int = 64) -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when they agree after runs of white space become one space;
    null counts as empty.  Of equal texts the row with the smallest id stays.
    Rows that repeat an id and its text stay or go together.  A row without an
    id never stays if its text has a row with one; ``keep_id`` is null if none
    has.  Other columns are ignored.  Identifiers are hashes of
    ``identifier_bits`` bits; chunks that share one though they differ are told
    apart by their SHA-256.
    """
    text = normalised(F.col(text_col))
    identify = lambda chunk: F.shiftrightunsigned(F.xxhash64(chunk), 64 - identifier_bits)
    cut = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("chunks", F.regexp_extract_all("text", F.lit(CHUNKS), F.lit(0)))

    # Moves each distinct chunk of a task once; an identifier with two texts fails verification.
    distinct = cut.select(F.explode("chunks").alias("chunk")).groupBy("chunk").agg(F.lit(1).alias("one"))
    shared = materialize(distinct.groupBy(identify(F.col("chunk")).alias("identifier")).count().filter("count > 1").select("identifier"))
    recipe = F.transform("chunks", lambda c: F.struct(identify(c).alias("identifier"), F.lit("").alias("digest")))
    recipes = cut.select("id", F.sha2("text", 256).alias("text_sha256"), recipe.alias("recipe"), "chunks")
    if shared.isEmpty():
        recipes = recipes.drop("chunks")
    else:
        pieces = recipes.withColumn("row", F.monotonically_increasing_id()).select("id", "row", "text_sha256", F.posexplode_outer("chunks").alias("place", "chunk"))
        told = (pieces.withColumn("identifier", identify(F.col("chunk")))
                .join(shared.withColumn("doubtful", F.lit(True)), "identifier", "left")
                .select("id", "row", "text_sha256", "place", F.struct(
                    "identifier", F.when(F.col("doubtful"), F.sha2("chunk", 256)).otherwise("").alias("digest")).alias("part")))
        recipes = (told.groupBy("row").agg(F.first("id").alias("id"), F.first("text_sha256").alias("text_sha256"),
                                           F.array_sort(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "part")))).alias("parts"))
                   .select("id", "text_sha256", F.transform("parts", lambda p: p["part"]).alias("recipe")))
    recipes = materialize(recipes)
    # Stored, so that the join may split a recipe which very many documents share.
    groups = materialize(recipes.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")))
    return (recipes.join(groups, "recipe")
            .select("id", "keep_id", "group_size", F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
                    "text_sha256"))
