"""Analytics over the line feed: words, hashtags, arrival windows and
distinct-text estimates.

Arrival windows are epoch-aligned: ``[s, s + size)`` for every ``s`` that is
a multiple of the slide since 1970-01-01 UTC, whatever the session time zone.
All functions accept batch or streaming DataFrames unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import hashtags, space_words


def words(lines: DataFrame, text: str = "line") -> DataFrame:
    """One row per space-separated, lower-cased word (empty words included)."""
    return lines.select(F.explode(space_words(F.col(text))).alias("word"))


def word_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of every word. Partial aggregation combines each word map-side,
    so a very frequent word costs one shuffled row per partition."""
    return words(lines, text).groupBy("word").agg(F.count("*").alias("occurrences"))


def top_k(counts: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The k rows with the largest ``value``, ties by ``key``, with a 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-k and a merge of k rows
    per partition; the ranking window then sees at most k rows.
    """
    top = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), key, value)


def hashtag_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of each hashtag (a space-separated word starting with '#')."""
    tags = lines.select(F.explode(hashtags(space_words(F.col(text)))).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count("*").alias("occurrences"))


def interval_start(ts: str, size: str) -> F.Column:
    """Start of the epoch-aligned tumbling interval holding ``ts``."""
    return F.window(F.col(ts), size).start


def sliding_windows(lines: DataFrame, ts: str = "arrived_at", size: str = "20 seconds", slide: str = "10 seconds") -> DataFrame:
    """Each row once per covering window, with window_start and window_end.

    Stateless, so it runs unchanged on a stream.
    """
    w = F.window(F.col(ts), size, slide)
    return lines.select(w.start.alias("window_start"), w.end.alias("window_end"), "*")


def rows_per_window(lines: DataFrame, ts: str = "arrived_at", size: str = "20 seconds", slide: str = "10 seconds") -> DataFrame:
    """Rows in each window that holds at least one row."""
    w = F.window(F.col(ts), size, slide)
    return lines.groupBy(w.alias("w")).agg(F.count("*").alias("rows")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows"
    )


def lines_per_interval(lines: DataFrame, ts: str = "arrived_at", size: str = "10 seconds") -> DataFrame:
    """Rows per tumbling interval that holds at least one row."""
    w = F.window(F.col(ts), size)
    return lines.groupBy(w.alias("w")).agg(F.count("*").alias("lines")).select(
        F.col("w.start").alias("interval_start"), F.col("w.end").alias("interval_end"), "lines"
    )


def running_total(per_interval: DataFrame) -> DataFrame:
    """Adds the running total of ``lines`` over intervals in time order.

    Each day's intervals are summed on their own, on top of the total of the days
    before it, so only one row per day passes through a single task.
    """
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("day").orderBy("interval_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = per_interval.withColumn("day", F.floor(F.unix_seconds("interval_start") / 86_400))
    days = dated.groupBy("day").agg(F.sum("lines").alias("n")).select("day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return dated.withColumn("sum", F.sum("lines").over(within)).join(days, "day").select("interval_start", "lines", (F.col("base") + F.col("sum")).alias("running_total"))


def text_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of each exact text."""
    return lines.groupBy(F.col(text).alias("line")).agg(F.count("*").alias("occurrences"))


def first_n(lines: DataFrame, n: int = 100, ts: str = "arrived_at") -> DataFrame:
    """The n earliest rows (a top-k, not a sort of the whole feed)."""
    return lines.orderBy(F.col(ts).asc()).limit(n)


def approx_top_words(words: DataFrame, k: int, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent words with estimates, from mergeable sketches of
    at most ``tracked`` words each. More tracked words make smaller errors."""
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).toDF("word", "estimate")


def word_counts_per_batch(lines: DataFrame, text: str = "line", ts: str = "arrived_at", size: str = "10 seconds") -> DataFrame:
    """Per arrival batch: occurrences of each word and the batch's line count.

    One aggregation serves both numbers: each line contributes its words and
    one marker row (null word), so lines per batch is the marker count.
    """
    w = F.window(F.col(ts), size)
    marked = lines.select(
        w.start.alias("batch_start"),
        F.explode(F.concat(F.array(F.lit(None).cast("string")), space_words(F.col(text)))).alias("word"),
    )
    counts = marked.groupBy("batch_start", "word").agg(F.count("*").alias("n"))
    return counts


def finish_word_counts_per_batch(counts: DataFrame) -> DataFrame:
    """Turns ``word_counts_per_batch`` output into batch_start, word, occurrences, lines."""
    lines = F.max(F.when(F.col("word").isNull(), F.col("n"))).over(Window.partitionBy("batch_start"))
    return counts.withColumn("lines", lines).where(F.col("word").isNotNull()).select("batch_start", "word", F.col("n").alias("occurrences"), "lines")


def top_hashtags_per_batch(lines: DataFrame, k: int = 20, text: str = "line", ts: str = "arrived_at", size: str = "10 seconds") -> DataFrame:
    """The k most frequent hashtags of each arrival batch, ties by hashtag.

    Counts are aggregated first, so the per-batch ranking sees one row per
    distinct hashtag of the batch, never the batch's lines.
    """
    tags = lines.select(F.window(F.col(ts), size).start.alias("batch_start"), F.explode(hashtags(space_words(F.col(text)))).alias("hashtag"))
    counts = tags.groupBy("batch_start", "hashtag").agg(F.count("*").alias("occurrences"))
    order = Window.partitionBy("batch_start").orderBy(F.col("occurrences").desc(), F.col("hashtag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("batch_start", "rank", "hashtag", "occurrences")


def distinct_lines_per_hour(lines: DataFrame, text: str = "line", ts: str = "arrived_at", lg_k: int = 14) -> DataFrame:
    """Per hour of arrival, and overall (null hour): exact lines and an HLL
    estimate of distinct texts.

    Each hour is summarised by a Datasketches HLL sketch (relative error about
    1.04 / sqrt(2^lg_k)); the overall estimate is the union of the hourly
    sketches, so the lines are read once. Texts are hashed first, because the
    sketch leaves out empty strings.
    """
    hourly = lines.groupBy(F.window(F.col(ts), "1 hour").start.alias("hour")).agg(
        F.count("*").alias("lines"), F.hll_sketch_agg(F.when(F.col(text).isNotNull(), F.xxhash64(text)), lg_k).alias("sketch")
    )
    per_hour = hourly.select("hour", "lines", F.hll_sketch_estimate("sketch").alias("distinct_estimate"))
    overall = hourly.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("bigint").alias("distinct_estimate"),
    ).select(F.lit(None).cast("timestamp").alias("hour"), "lines", "distinct_estimate")
    return per_hour.unionByName(overall)


def class_share_per_window(scored: DataFrame, ts: str = "arrived_at", size: str = "20 seconds", slide: str = "10 seconds") -> DataFrame:
    """Per sliding window: rows per predicted class and their share of the window."""
    w = F.window(F.col(ts), size, slide)
    counts = scored.groupBy(w.start.alias("window_start"), "prediction").agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("window_start"))
    return counts.withColumn("share", F.col("rows") / total)


def label_share_per_hour(scored: DataFrame, ts: str = "arrived_at") -> DataFrame:
    """Per hour of arrival: rows per predicted label and their share of the hour."""
    hour = F.window(F.col(ts), "1 hour").start
    counts = scored.groupBy(hour.alias("hour"), "prediction").agg(F.count("*").alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("hour")))
