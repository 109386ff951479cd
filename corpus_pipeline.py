"""Prepare a text corpus for training, stage by stage.

Rows can have nulls in any column. Empty tables give empty results, and columns beyond
doc_id, text and lang pass through the filtering stages unchanged.

Each stage works on the documents that the one before it kept. Its result is
written as Parquet under ``spark.checkpoint.dir`` and read back, so a stage that
fails can be run again from the files of its predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import byte_bpe, contamination, line_dedup, near_duplicates, quality
from postflow.llm.common import documents, fresh, small_side, staged
from postflow.llm.queries import benchmark_items, tokenizer_file


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules; null, empty and short texts do.

    Verdicts depend on the text and its language, so rows equal in doc_id, text and
    language share one.
    """
    key = fresh(docs, "row")
    named = docs.withColumn(key, F.xxhash64("doc_id", "text", "lang"))
    failed = quality.judge(named.select(F.col(key).alias("doc_id"), "text", "lang")).where("not kept").select(F.col("doc_id").alias(key)).distinct()
    return named.join(small_side(staged(failed, "quality")), key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one occurrence of each line that repeats across documents.

    Documents of which nothing is left go, and so do repeated rows.
    """
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id.

    Rows without a doc_id stay; of rows that share one, one does.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the benchmark; null and empty texts hold none."""
    return contamination.drop_leaks(docs, benchmark_items(spark, folder))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, ids, and whether they decode to its text.

    A null or empty text has no tokens. Repeated rows stay.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    #: Staged, so that no task needs a Python worker for each of the two steps at once.
    encoded = staged(byte_bpe.encode_documents(docs, ranks, digest=True), "byte_bpe")
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", "ids", (F.crc32("decoded") == F.col("text_crc32")).alias("restored")
    )


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "corpus_pipeline")
    return docs
