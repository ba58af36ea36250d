"""Whole jobs over the tables of a folder, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import byte_pairs, decontamination, exact_dedup, jaccard_join, language_id, lm_difference, page_text, token_spans, warc
from cohortkit.session import materialize, shared_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every document, comparing whole texts apart from white space."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 hundredths of their four-word shingles."""
    return (jaccard_join.jaccard_groups(_table(spark, tables_dir, "documents"), width=4, percent=85)
            .withColumnRenamed("id", "doc_id"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    hits = decontamination.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return decontamination.contamination(hits).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digest of each document's tokens, and of the text they decode to.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return byte_pairs.encode_texts(_table(spark, tables_dir, "documents"), file, decoded=True).select(
        F.col("id").alias("doc_id"), (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language_id.identify_languages(docs, docs.filter(~held_out))
    return found.select(F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 3 == 1).alias("held_out"),
                        F.col("lang").alias("lang_pred"), "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload and record type of every page, read back from WARC archives written for it."""
    path = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_warc(_table(spark, tables_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    number = lambda c: F.nullif(F.regexp_extract(c, r"page:(-?\d*)", 1), F.lit("")).cast("long")
    read = materialize(warc.read_warc(spark, path).select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("bytes"),
        F.regexp_replace("digest", "^sha1:", "").alias("payload_digest"), F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", number("refers_to")).alias("refers_to")))
    # Pages that revisit a response have its payload's digest; a response may be there more than once.
    responses = read.filter("record_type = 'response'").groupBy("payload_digest").agg(F.max("bytes").alias("own_bytes"))
    return read.join(responses, "payload_digest", "left").select(
        "page_id", F.coalesce("bytes", "own_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return page_text.main_text(_table(spark, tables_dir, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much better a model of documents labelled good predicts each document than one of all documents."""
    good = _table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id")
    return lm_difference.cross_entropy_difference(_table(spark, tables_dir, "documents"), good).withColumnRenamed("id", "doc_id")


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, each document being encoded as a whole."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_spans.section_tokens(_table(spark, tables_dir, "documents"), file).withColumnRenamed("id", "doc_id")
