"""The operators applied to the tables of a data folder.

Each function takes (spark, folder), works on whole tables and whole texts, and
reduces large outputs (ids, decoded texts) to digests.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import byte_bpe, chat, contamination, fill_in_middle, line_dedup, lm_scoring, near_duplicates, packing, quality, secret_scan, sharding, token_files
from postflow.llm.common import documents
from postflow.runtime import table_path


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and report what they hold, per document."""
    path = token_files.write_token_files(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_level_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text to byte-level tokens and decode them again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, folder), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents and mark the one to keep."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place the corpus into eight shards by doc_id."""
    placed = sharding.assign_shards(documents(spark, folder), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark's items: item_id, question, answer."""
    question, answer = contamination.split_item(F.col("text"))
    return spark.read.parquet(table_path(folder, "benchmark")).select("item_id", question.alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return contamination.find_leaks(documents(spark, folder), benchmark_items(spark, folder))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations as training texts, without logged snapshots."""
    return chat.render_conversations(spark.read.parquet(table_path(folder, "conversations")))


def _of_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text, with their positions."""
    found = secret_scan.find_secrets(documents(spark, folder))
    known = F.filter("spans", lambda s: s["kind"] < len(secret_scan.FORMS))
    counts = [F.size(F.filter("spans", _of_kind(k))).cast("long").alias(f"n_{name}") for k, name in enumerate(secret_scan.FORMS)]
    text = secret_scan.spans_text
    return found.select("doc_id", *counts, F.sha2(text(known).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it stays."""
    return quality.judge(documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of the lines that repeat an earlier one, per document."""
    return line_dedup.line_report(documents(spark, folder))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like the ones labelled good than like all."""
    good = spark.read.parquet(table_path(folder, "labels")).where("quality = 1")
    return lm_scoring.score_documents(documents(spark, folder), good)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Cut the corpus into training sequences and report each piece of a document."""
    path = packing.pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=1)
    rows = packing.read_sequences(spark, path)
    whole = F.lit(0).cast("long").alias("offset")
    return rows.select("doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", whole)


def gaps_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Move the middle of half the texts to their end, and restore them."""
    rows = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(documents(spark, folder)))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
