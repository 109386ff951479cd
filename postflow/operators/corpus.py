"""The labelled corpus: validation, quarantine, splitting and profiling.

A corpus row is valid when its label is one of the known classes (0, 2, 4 by
default) and its text is not null. Invalid rows are not dropped silently:
``quarantine_corpus`` keeps them for inspection.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.split import split_of

LABELS = (0, 2, 4)


def _valid_label(polarity: F.Column, labels: Sequence[int]) -> F.Column:
    return F.coalesce(polarity.isin(*labels), F.lit(False))


def valid_corpus(posts: DataFrame, label: str = "polarity", text: str = "text", labels: Sequence[int] = LABELS) -> DataFrame:
    """Rows with a known label and non-null text; adds ``label`` as double.

    The predicate is a plain ``IN`` and ``IS NOT NULL`` so it reaches the
    Parquet scan as pushed filters.
    """
    return posts.where(F.col(label).isin(*labels) & F.col(text).isNotNull()).withColumn(
        "label", F.col(label).cast("double")
    )


def quarantine_corpus(posts: DataFrame, label: str = "polarity", text: str = "text", labels: Sequence[int] = LABELS) -> DataFrame:
    """Rows that ``valid_corpus`` rejects, with the reason."""
    bad_label = ~_valid_label(F.col(label), labels)
    no_text = F.col(text).isNull()
    reason = F.when(bad_label & no_text, F.lit("bad_label_and_no_text")).when(bad_label, F.lit("bad_label")).otherwise(
        F.lit("no_text")
    )
    return posts.where(bad_label | no_text).withColumn("reason", reason)


def with_split(corpus: DataFrame, key: str = "post_id", seed: int = 1234, train_percent: int = 80) -> DataFrame:
    """Adds ``split`` ('train' or 'test') by the stable md5 rule on ``key``."""
    return corpus.withColumn("split", split_of(F.col(key), seed, train_percent))


def split_sizes(corpus: DataFrame, key: str = "post_id") -> DataFrame:
    """Rows of the whole corpus and of each split, in one pass."""
    counts = with_split(corpus, key).agg(
        F.count("*").alias("all"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(p).alias("part"), F.col(p).cast("bigint").alias("rows")) for p in ("all", "train", "test")]
            )
        ).alias("s")
    ).select("s.part", "s.rows")


def label_profile(posts: DataFrame, label: str = "polarity") -> DataFrame:
    """Rows per label value (null is a group) and the table's row count.

    The per-label counts are combined map-side, so only one row per label
    and partition is shuffled; the total comes from the same small result.
    """
    counts = posts.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("rows"))
    return counts.withColumn("total", F.sum("rows").over(Window.partitionBy())).orderBy(
        F.col("rows").desc(), F.col("label").asc_nulls_first()
    )


def label_index(corpus: DataFrame, label: str = "label") -> DataFrame:
    """Labels mapped to 0..k-1, most frequent first, ties by the label's text.

    Same order as ``StringIndexer(stringOrderType='frequencyDesc')``. Only the
    per-label counts (a handful of rows) are ranked.
    """
    counts = corpus.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("rows"))
    order = Window.orderBy(F.col("rows").desc(), F.col("label").cast("string").asc())
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))


def duplicate_texts(posts: DataFrame, text: str = "text", label: str = "polarity") -> DataFrame:
    """Texts held by two or more rows, with the distinct labels among them."""
    grouped = posts.groupBy(F.col(text).alias("text")).agg(
        F.count("*").alias("rows"), F.array_sort(F.collect_set(F.col(label))).alias("labels")
    )
    return grouped.where(F.col("rows") >= 2).orderBy(F.col("rows").desc(), F.col("text").asc_nulls_first())
