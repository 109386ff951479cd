"""Ingestion of the raw status stream: parsing, quarantine, de-duplication
and per-author / per-language profiles.

The stream is at-least-once: the same post can land several times (same id
and payload, later ``received_at``) and some records are not posts at all.
Every function here works on batch and streaming DataFrames unless noted.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions import status as S
from postflow.functions.text import clean_whitespace, unicode_word_tokens
from postflow.operators.common import compute_once


def parse_records(events: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds the parsed record ``_status``, the parsed ``_user`` and ``reason``
    (null for posts, else why the record is quarantined)."""
    parsed = compute_once(events, "_status", S.parse_status(F.col(payload)))
    parsed = compute_once(parsed, "_user", S.parse_user(F.col("_status.user")))
    return parsed.withColumn("reason", S.parse_reason(F.col(payload), F.col("_status")))


def post_columns(parsed: DataFrame) -> list[F.Column]:
    """Typed fields of a post, null for records that are not posts."""
    s, u = F.col("_status"), F.col("_user")
    ok = F.col("reason").isNull()
    return [
        F.when(ok, S.post_id(s)).alias("id"),
        F.when(ok, S.created_at(s)).alias("created_at"),
        F.when(ok, u["id"]).alias("user_id"),
        F.when(ok, u["screen_name"]).alias("screen_name"),
        F.when(ok, s["lang"]).alias("lang"),
        F.when(ok, S.post_text(s)).alias("post_text"),
        F.when(ok, s["user"]).alias("_user_json"),
    ]


def extract_fields(events: DataFrame) -> DataFrame:
    """One row per record: status_id, received_at and the typed post fields."""
    parsed = parse_records(events)
    return parsed.select("status_id", "received_at", *post_columns(parsed)).drop("id", "_user_json")


def classify(events: DataFrame) -> DataFrame:
    """Every record with ``kind`` ('post' or 'quarantine'), ``reason`` and the
    typed post fields, parsed once; suitable for one partitioned write that
    sends posts onward and quarantined records to their own folder."""
    parsed = parse_records(events)
    kind = F.when(F.col("reason").isNull(), F.lit("post")).otherwise(F.lit("quarantine"))
    return parsed.select("status_id", "received_at", "payload", "reason", *post_columns(parsed), kind.alias("kind"))


def posts(events: DataFrame) -> DataFrame:
    """Records that are posts, with their typed fields (``id`` is the JSON id)."""
    parsed = parse_records(events)
    return parsed.where(F.col("reason").isNull()).select("status_id", "received_at", "payload", *post_columns(parsed))


def quarantine(events: DataFrame) -> DataFrame:
    """Records that are not posts, with the reason."""
    parsed = parse_records(events)
    return parsed.where(F.col("reason").isNotNull()).select("status_id", "received_at", "payload", "reason")


def dedupe(post_rows: DataFrame) -> DataFrame:
    """One row per post id: first and last landing and number of copies.

    The aggregation is algebraic, so copies are combined map-side before
    the shuffle.
    """
    return post_rows.groupBy(F.col("id").alias("status_id")).agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count("*").alias("copies"),
    )


def posts_per_user(post_rows: DataFrame) -> DataFrame:
    """Distinct posts per author with their first and last creation time.

    Two aggregation steps: (author, post) pairs first, which removes copies
    and spreads a very active author over many keys, then per author, whose
    partial aggregation collapses each partition to one row per author before
    the shuffle, so a hot author costs no more than any other.
    """
    numeric = F.col("user_id").rlike(r"^-?[0-9]+$") & S.has_numeric_id(F.col("_user_json"))
    with_user = post_rows.where(numeric)
    per_post = with_user.groupBy("user_id", "id").agg(
        F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at")
    )
    return per_post.groupBy("user_id").agg(
        F.count("*").alias("posts"),
        F.min("first_created_at").alias("first_created_at"),
        F.max("last_created_at").alias("last_created_at"),
    )


def language_mix(post_rows: DataFrame) -> DataFrame:
    """Distinct posts per language tag and their share of all distinct posts.

    The distinct (lang, id) pairs are checkpointed once, so the records are
    parsed a single time for both the total and the per-language counts.
    """
    pairs = post_rows.select("lang", "id").distinct().checkpoint(eager=True)
    total = pairs.agg(F.count_distinct("id").alias("n")).first()["n"]
    per_lang = pairs.groupBy("lang").agg(F.count("*").alias("posts"))
    share = F.col("posts") / F.lit(total) if total else F.lit(None).cast("double")
    return per_lang.withColumn("share", share).orderBy(F.col("posts").desc(), F.col("lang").asc_nulls_first())


def filter_language(post_rows: DataFrame, langs: Sequence[str] = ("en",)) -> DataFrame:
    """Posts whose language tag is one of ``langs`` (exact, case-sensitive)."""
    return post_rows.where(F.col("lang").isin(*langs))


def active_keywords(tracked: DataFrame) -> DataFrame:
    """Distinct active keywords, trimmed and lower-cased."""
    return tracked.where(F.col("active")).select(F.lower(F.trim(F.col("term"))).alias("keyword")).where(
        F.col("keyword") != ""
    ).distinct()


def keyword_array(tracked: DataFrame) -> F.Column:
    """The active keywords as a literal array. People keep the list by hand, so
    it doesn't grow with the posts."""
    words = sorted(r["keyword"] for r in active_keywords(tracked).collect())
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def match_keywords(df: DataFrame, text: str, tracked: DataFrame) -> DataFrame:
    """Rows whose text holds an active keyword as a whole word, with ``matched``.

    ``matched`` lists the distinct matched keywords in ascending order.
    """
    matched = F.array_sort(F.array_intersect(unicode_word_tokens(F.col(text)), keyword_array(tracked)))
    return df.withColumn("matched", matched).where(F.size("matched") > 0)


def earliest_clean_copy(post_rows: DataFrame, tracked: DataFrame, langs: Sequence[str] = ("en",)) -> DataFrame:
    """Per post id, its earliest received copy: ``first`` holds received_at,
    whether that copy passes the collector's filters (text present, language,
    tracked keyword) and, only when it passes, user_id, screen_name and the
    cleaned line.

    Copies that fail carry just their time and flag, so the shuffle (or the
    stream's state) holds full texts only for posts that are sent on.
    """
    text = F.col("post_text")
    passes = text.isNotNull() & F.col("lang").isin(*langs) & (F.size(F.array_intersect(unicode_word_tokens(text), keyword_array(tracked))) > 0)
    flagged = compute_once(post_rows, "_passes", F.coalesce(passes, F.lit(False)))
    copy = F.struct(
        F.col("received_at").alias("received_at"),
        F.col("_passes").alias("passes"),
        F.when(F.col("_passes"), F.col("user_id")).alias("user_id"),
        F.when(F.col("_passes"), F.col("screen_name")).alias("screen_name"),
        F.when(F.col("_passes"), clean_whitespace(text)).alias("line"),
    )
    return flagged.groupBy("id").agg(F.min(copy).alias("first"))


def collect_clean_posts(post_rows: DataFrame, tracked: DataFrame, langs: Sequence[str] = ("en",)) -> DataFrame:
    """Clean lines of tracked posts in the given languages, one per post id,
    decided on each post's earliest received copy."""
    first = earliest_clean_copy(post_rows, tracked, langs)
    return first.where(F.col("first.passes")).select(
        F.col("id").alias("status_id"),
        "first.user_id",
        "first.screen_name",
        "first.line",
        "first.received_at",
    )


def landing_delay_profile(post_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hour of creation: posts and the landing delay's quantiles and maximum.

    The delay of a post is its earliest landing minus its creation time, in
    seconds (redelivered copies do not count as late). Quantiles come from
    ``percentile_approx`` (rank error about 1/accuracy), whose mergeable
    sketches keep every hour's state bounded however many posts it holds.
    """
    first = post_rows.where(F.col("created_at").isNotNull()).groupBy("id").agg(
        F.min("received_at").alias("received_at"), F.min("created_at").alias("created_at")
    )
    delay = first.select(
        F.window("created_at", "1 hour").start.alias("hour"),
        (F.unix_micros("received_at") - F.unix_micros("created_at")).cast("double") / 1e6,
    ).toDF("hour", "delay_s")
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    return delay.groupBy("hour").agg(F.count("*").alias("posts"), q.alias("q"), F.max("delay_s").alias("max_delay_s")).select(
        "hour",
        "posts",
        F.col("q")[0].alias("p50_delay_s"),
        F.col("q")[1].alias("p90_delay_s"),
        F.col("q")[2].alias("p99_delay_s"),
        "max_delay_s",
    )


def keyword_hits(post_rows: DataFrame, tracked: DataFrame, langs: Sequence[str] = ("en",)) -> DataFrame:
    """Per active keyword: distinct posts in the given languages that mention it."""
    kept = filter_language(post_rows.where(F.col("post_text").isNotNull()), langs)
    hits = match_keywords(kept, "post_text", tracked).select("id", F.explode("matched").alias("keyword"))
    return hits.distinct().groupBy("keyword").agg(F.count("*").alias("posts"))


def keyword_sentiment(scored: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per keyword and UTC day of creation (null if unreadable): posts that mention it, and
    how many of them were labelled negative, neutral and positive.

    ``scored`` has one row per post, with created_at, post_text and prediction.
    """
    hits = match_keywords(scored, "post_text", tracked).select(F.explode("matched").alias("keyword"), F.floor(F.unix_seconds("created_at") / 86_400).cast("int").alias("day"), "prediction")
    labels = {"negative": 0.0, "neutral": 2.0, "positive": 4.0}
    counts = hits.groupBy("keyword", "day").agg(F.count("*").alias("posts"), *[F.count_if(F.col("prediction") == v).alias(name) for name, v in labels.items()])
    return counts.withColumn("day", F.date_from_unix_date("day"))
