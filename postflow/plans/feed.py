"""Batch jobs over the line feed (feed_lines) and the keyword list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import text as T
from postflow.operators import feed as feed_ops
from postflow.sources import tables

# Space-separated words with Unicode default lower-casing (DuckDB lowers
# 'İ' to a plain 'i'; Spark, like Unicode, adds a combining dot).
SPACE_WORDS_SQL = "string_split(lower(replace(line, 'İ', 'i' || chr(775))), ' ')"


def _epoch_bucket_sql(col: str, seconds: int, offset: int = 0) -> str:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``col``, shifted by ``offset`` buckets."""
    us = seconds * 1_000_000
    return f"make_timestamp((floor(epoch_us({col}) / {us}) + ({offset}))::bigint * {us})"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.feed_lines(spark, folder)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every lower-cased, space-separated word of the feed."""
    return feed_ops.word_counts(_feed(spark, folder))


WORD_COUNT_SQL = f"""
select word, count(*)::bigint as occurrences from (select unnest({SPACE_WORDS_SQL}) as word from feed_lines)
group by word"""


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent words of the feed, ties by word."""
    return feed_ops.top_k(feed_ops.word_counts(_feed(spark, folder)), "word", "occurrences", k)


TOP_WORDS_SQL = f"""
select (row_number() over (order by occurrences desc, word))::int as rank, word, occurrences
from ({WORD_COUNT_SQL}) qualify rank <= 20"""


def approx_top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most frequent words with count estimates within 0.001 x total words.

    Each task sends one sketch of bounded size, not its distinct words.
    """
    return feed_ops.approx_top_words(feed_ops.words(_feed(spark, folder)), k)


def approx_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct-line estimates per hour of arrival and overall (null hour)."""
    return feed_ops.distinct_lines_per_hour(_feed(spark, folder))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each hashtag across the feed."""
    return feed_ops.hashtag_counts(_feed(spark, folder))


HASHTAG_COUNTS_SQL = f"""
select word as hashtag, count(*)::bigint as occurrences
from (select unnest({SPACE_WORDS_SQL}) as word from feed_lines) where starts_with(word, '#') group by word"""


def sliding_window_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed line once per covering 20 s window sliding by 10 s."""
    return feed_ops.sliding_windows(_feed(spark, folder)).select("window_start", "window_end", "arrived_at", "line")


SLIDING_WINDOW_ROWS_SQL = f"""
select ws as window_start, ws + interval 20 second as window_end, arrived_at, line
from (select {_epoch_bucket_sql('arrived_at', 10, 0)} as ws, arrived_at, line from feed_lines
      union all
      select {_epoch_bucket_sql('arrived_at', 10, -1)}, arrived_at, line from feed_lines)"""


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per 10 s interval and the running total so far."""
    return feed_ops.running_total(feed_ops.lines_per_interval(_feed(spark, folder)))


RUNNING_TOTAL_SQL = f"""
with c as (select {_epoch_bucket_sql('arrived_at', 10)} as interval_start, count(*)::bigint as lines
           from feed_lines group by 1)
select interval_start, lines,
       sum(lines) over (order by interval_start rows between unbounded preceding and current row)::bigint as running_total
from c"""


def first_n_posts(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n earliest feed rows."""
    return feed_ops.first_n(_feed(spark, folder), n).select("arrived_at", "line")


def top_hashtags_per_batch(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent hashtags of each 10 s arrival batch."""
    return feed_ops.top_hashtags_per_batch(_feed(spark, folder), k)


TOP_HASHTAGS_PER_BATCH_SQL = f"""
with t as (select {_epoch_bucket_sql('arrived_at', 10)} as batch_start, unnest({SPACE_WORDS_SQL}) as word from feed_lines),
c as (select batch_start, word as hashtag, count(*)::bigint as occurrences from t
      where starts_with(word, '#') group by all)
select batch_start, (row_number() over (partition by batch_start order by occurrences desc, hashtag))::int as rank,
       hashtag, occurrences
from c qualify rank <= 20"""


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines with links deleted by the collector's pattern."""
    return _feed(spark, folder).select("arrived_at", "line", T.strip_urls("line").alias("stripped"))


STRIP_URLS_SQL = """
select arrived_at, line, regexp_replace(line, 'https?://[!$-_a-z]+', '', 'g') as stripped from feed_lines"""


def collapse_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines with runs of repeated units cut to two copies."""
    return _feed(spark, folder).select("arrived_at", "line", T.collapse_repeats("line").alias("collapsed"))
