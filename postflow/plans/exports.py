"""Export jobs: lossless CSV round trips and SQL-driven exports of staged
scored rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.corpus import quarantine_corpus
from postflow.plans.streams import SCORED_FEED_SQL, scored_feed
from postflow.runtime import run_folder
from postflow.sources import csv as csv_io
from postflow.sources import tables

LABELS = (0, 2, 4)


def csv_round_trip_lossless(spark: SparkSession, folder: str) -> DataFrame:
    """Write post ids and texts as headed CSV and read the folder back."""
    path = f"{run_folder(spark, 'csv_round_trip_lossless')}/posts"
    csv_io.write_csv(tables.training_posts(spark, folder).select("post_id", "text"), path)
    return csv_io.read_headed(spark, path, "post_id bigint, text string")


CSV_ROUND_TRIP_LOSSLESS_SQL = "select post_id, text from training_posts"


def export_scored_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage scored feed rows as Parquet, select text and prediction through
    SQL on a named view, export them as headed CSV (overwrite) and read back."""
    base = run_folder(spark, "export_scored_to_csv")
    staged = scored_feed(spark, folder, stream=False).select(
        "arrived_at", F.col("line").alias("tweet_text"), "words", "filtered", "prediction"
    )
    staged.write.parquet(f"{base}/staged")
    view = f"scored_rows_{uuid.uuid4().hex[:12]}"
    spark.read.schema(staged.schema).parquet(f"{base}/staged").createOrReplaceTempView(view)
    selected = spark.sql(f"SELECT tweet_text, prediction FROM {view}")
    csv_io.write_csv(selected, f"{base}/export", mode="overwrite")
    return csv_io.read_headed(spark, f"{base}/export", "tweet_text string, prediction double")


EXPORT_SCORED_TO_CSV_SQL = f"""
{SCORED_FEED_SQL}
select line as tweet_text, prediction from scored"""


def load_labelled_csv(spark: SparkSession, path: str, quarantine_path: str, label_col: int = 0, text_col: int = 5) -> DataFrame:
    """Read a headerless labelled CSV with inferred types.

    Keeps the label (as double) and the text under the names ``label`` and
    ``tweet_text``; rows whose label is not 0, 2 or 4 or whose text is null
    are written to ``quarantine_path`` with the reason, and left out.
    """
    raw = csv_io.read_headerless(spark, path)
    named = raw.select(
        F.col(f"_c{label_col}").alias("polarity_raw"),
        F.col(f"_c{label_col}").cast("string").try_cast("double").alias("polarity"),
        F.col(f"_c{text_col}").cast("string").alias("text"),
        *[F.col(c) for c in raw.columns if c not in (f"_c{label_col}", f"_c{text_col}")],
    )
    quarantine_corpus(named, "polarity", "text", LABELS).drop("polarity").withColumnRenamed(
        "polarity_raw", "label"
    ).write.parquet(quarantine_path)
    valid = named.where(F.coalesce(F.col("polarity").isin(*[float(x) for x in LABELS]), F.lit(False)) & F.col("text").isNotNull())
    return valid.select(F.col("polarity").alias("label"), F.col("text").alias("tweet_text"))


def compact_result_files(spark: SparkSession, source: str, target: str, files: int = 1) -> DataFrame:
    """Merge headed result files under ``source`` into ``files`` files under
    ``target`` (append mode) and return the merged rows."""
    csv_io.compact(spark, source, target, "tweet_text string, prediction string", files=files, mode="append")
    return csv_io.read_headed(spark, target, "tweet_text string, prediction string")
