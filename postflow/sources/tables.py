"""Parquet tables of the post-analytics domain.

Every table lives as ``<folder>/<name>.parquet``. Reads go through
``spark.read.parquet`` so filters and column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.runtime import table_path

STATUS_EVENTS = "status_events"
FEED_LINES = "feed_lines"
TRAINING_POSTS = "training_posts"
RESULT_ROWS = "result_rows"
TERM_WEIGHTS = "term_weights"
TRACKED_TERMS = "tracked_terms"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(folder, name))


def status_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the post stream: status_id, received_at, payload."""
    return read_table(spark, folder, STATUS_EVENTS)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The line feed sent to the labelling job: arrived_at, line."""
    return read_table(spark, folder, FEED_LINES)


def training_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled corpus in the column order of its headerless CSV."""
    return read_table(spark, folder, TRAINING_POSTS)


def result_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of earlier labelled-output CSV files, as read back."""
    return read_table(spark, folder, RESULT_ROWS)


def term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """A fitted bag-of-words model as (term, label, weight) rows."""
    return read_table(spark, folder, TERM_WEIGHTS)


def tracked_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords the collector follows."""
    return read_table(spark, folder, TRACKED_TERMS)
