"""Jobs over the raw status stream (status_events) and the keyword list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import status as status_ops
from postflow.operators.scoring import score_posts
from postflow.plans.common import CLASSIFIER_TOKENS_SQL, MARGINS_SQL, PREDICTION_SQL, with_classifier_tokens
from postflow.runtime import run_folder
from postflow.sources import tables

# Records classified as in the jobs: reason is null for posts.
PARSED_SQL = """
parsed as (
  select status_id, received_at, payload,
    case when payload is null then 'null'
         when not json_valid(payload) then 'unparsable'
         when json_type(payload) <> 'OBJECT' then 'unparsable'
         when coalesce(json_type(payload, '$.id') not in ('BIGINT', 'UBIGINT'), true) then 'not_a_post'
         when try_cast(json_extract_string(payload, '$.id') as bigint) is null then 'not_a_post'
         when coalesce(json_type(payload, '$.user') <> 'OBJECT', true) then 'not_a_post'
    end as reason
  from status_events),
fields as (
  select status_id, received_at, payload, reason,
    case when reason is null then json_extract_string(payload, '$.id')::bigint end as id,
    case when reason is null then
      try_strptime(json_extract_string(payload, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') end as created_at,
    case when reason is null then json_extract_string(payload, '$.user.id') end as user_id,
    case when reason is null then json_type(payload, '$.user.id') end as user_id_type,
    case when reason is null then json_extract_string(payload, '$.user.screen_name') end as screen_name,
    case when reason is null then json_extract_string(payload, '$.lang') end as lang,
    case when reason is null then coalesce(json_extract_string(payload, '$.extended_tweet.full_text'),
                                           json_extract_string(payload, '$.text')) end as post_text
  from parsed),
posts as (select * from fields where reason is null)"""

KEYWORDS_SQL = """
keywords as (select distinct lower(trim(term)) as keyword from tracked_terms where active and trim(term) <> '')"""


def classified_records(spark: SparkSession, folder: str, job: str, base: str | None = None) -> DataFrame:
    """Parse the status table once and store posts and quarantined records
    side by side (partitioned by ``kind``); returns the stored records."""
    path = f"{base or run_folder(spark, job)}/records"
    records = status_ops.classify(tables.status_events(spark, folder))
    records.write.partitionBy("kind").parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return status_ops.posts(tables.status_events(spark, folder))


def extract_status_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw record with its typed post fields (null for non-posts)."""
    return status_ops.extract_fields(tables.status_events(spark, folder))


EXTRACT_STATUS_FIELDS_SQL = f"""
with {PARSED_SQL}
select status_id, received_at, created_at, user_id, screen_name, lang, post_text from fields"""


def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Records that are not posts, with the reason.

    One pass parses the table and writes posts onward and quarantined
    records to a folder of their own (both under the session's checkpoint
    folder); the quarantined records are returned.
    """
    records = classified_records(spark, folder, "quarantine_bad_payloads")
    return records.where(F.col("kind") == "quarantine").select("status_id", "received_at", "payload", "reason")


QUARANTINE_BAD_PAYLOADS_SQL = f"""
with {PARSED_SQL}
select status_id, received_at, payload, reason from parsed where reason is not null"""


def dedupe_status_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id with first and last landing and copies."""
    return status_ops.dedupe(_posts(spark, folder))


DEDUPE_STATUS_EVENTS_SQL = f"""
with {PARSED_SQL}
select id as status_id, min(received_at) as first_received_at, max(received_at) as last_received_at,
       count(*)::bigint as copies
from posts group by id"""


def filter_language(spark: SparkSession, folder: str, langs: tuple[str, ...] = ("en",)) -> DataFrame:
    """Posts whose language tag is listed (default English)."""
    return status_ops.filter_language(_posts(spark, folder), langs).select(
        F.col("id").alias("status_id"), "lang", "post_text"
    )


FILTER_LANGUAGE_SQL = f"""
with {PARSED_SQL}
select id as status_id, lang, post_text from posts where lang = 'en'"""


def posts_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts per author with first and last creation time."""
    return status_ops.posts_per_user(_posts(spark, folder))


POSTS_PER_USER_SQL = f"""
with {PARSED_SQL},
pp as (select distinct user_id, id, created_at from posts where user_id_type in ('BIGINT', 'UBIGINT'))
select user_id, count(distinct id)::bigint as posts, min(created_at) as first_created_at,
       max(created_at) as last_created_at
from pp group by user_id"""


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts per language tag and their share."""
    return status_ops.language_mix(_posts(spark, folder))


LANGUAGE_MIX_SQL = f"""
with {PARSED_SQL},
l as (select lang, count(distinct id)::bigint as posts from posts group by lang)
select lang, posts, posts / (select count(distinct id) from posts) as share from l
order by posts desc, lang nulls first"""


def collect_clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean English lines of tracked posts, one per post id, as sent onward.

    Records are parsed once and stored as posts and quarantined records;
    the lines are written to an outbound folder that a labelling stream can
    read, and returned.
    """
    base = run_folder(spark, "collect_clean_posts")
    records = classified_records(spark, folder, "collect_clean_posts", base)
    posts = records.where(F.col("kind") == "post").drop("kind", "reason")
    lines = status_ops.collect_clean_posts(posts, tables.tracked_terms(spark, folder))
    lines.write.parquet(f"{base}/lines")
    return spark.read.schema(lines.schema).parquet(f"{base}/lines")


COLLECT_CLEAN_POSTS_SQL = f"""
with {PARSED_SQL}, {KEYWORDS_SQL.strip()},
flagged as (
  select *, coalesce(post_text is not null and lang = 'en'
    and len(list_intersect(regexp_extract_all(lower(post_text), '[\\p{{L}}\\p{{Nd}}_]+'),
                           (select list(keyword) from keywords))) > 0, false) as passes
  from posts),
first as (
  select id, min(struct_pack(received_at := received_at, passes := passes,
                             user_id := case when passes then user_id end,
                             screen_name := case when passes then screen_name end,
                             line := case when passes then regexp_replace(post_text, '[\\n\\t]', ' ', 'g') end)) as f
  from flagged group by id)
select id as status_id, f.user_id, f.screen_name, f.line, f.received_at from first where f.passes"""


def filter_tracked_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that mention an active tracked keyword as a whole word."""
    feed = tables.feed_lines(spark, folder)
    matched = status_ops.match_keywords(feed, "line", tables.tracked_terms(spark, folder))
    return matched.select("arrived_at", "line", "matched")


FILTER_TRACKED_KEYWORDS_SQL = f"""
with {KEYWORDS_SQL.strip()},
m as (select arrived_at, line,
        list_sort(list_distinct(list_intersect(regexp_extract_all(lower(line), '[\\p{{L}}\\p{{Nd}}_]+'),
                                               (select list(keyword) from keywords)))) as matched
      from feed_lines)
select * from m where len(matched) > 0"""


def landing_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of creation: posts and landing-delay quantiles, to size the
    lateness allowance of event-time stream jobs."""
    return status_ops.landing_delay_profile(_posts(spark, folder))


def keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct English posts per active tracked keyword."""
    return status_ops.keyword_hits(_posts(spark, folder), tables.tracked_terms(spark, folder))


KEYWORD_HITS_SQL = f"""
with {PARSED_SQL}, {KEYWORDS_SQL.strip()},
t as (select distinct id, unnest(list_intersect(regexp_extract_all(lower(post_text), '[\\p{{L}}\\p{{Nd}}_]+'),
                                                (select list(keyword) from keywords))) as keyword
      from posts where post_text is not null and lang = 'en')
select keyword, count(*)::bigint as posts from t group by keyword"""


def keyword_sentiment_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """What people think of each tracked keyword: its English posts per day by label."""
    #: Only texts that can count are shuffled.
    copy = F.struct("received_at", "lang", "created_at", F.when(F.col("lang") == "en", F.col("post_text")).alias("post_text"))
    posts = _posts(spark, folder).groupBy("id").agg(F.min(copy).alias("first")).select("first.*")
    posts = with_classifier_tokens(status_ops.filter_language(posts), "post_text")
    return status_ops.keyword_sentiment(score_posts(posts, "tokens", tables.term_weights(spark, folder)), tables.tracked_terms(spark, folder))


KEYWORD_SENTIMENT_PER_DAY_SQL = f"""
with {PARSED_SQL}, {KEYWORDS_SQL.strip()},
first as (select id, min(struct_pack(received_at := received_at, lang := lang, created_at := created_at, post_text := post_text)) as f
          from posts group by id),
src as (select id as rid, f.created_at as created_at, f.post_text as post_text,
               {CLASSIFIER_TOKENS_SQL.replace("lower(text)", "lower(f.post_text)")} as tokens
        from first where f.lang = 'en'),
{MARGINS_SQL},
hits as (select rid, created_at, unnest(list_distinct(list_intersect(regexp_extract_all(lower(post_text), '[\\p{{L}}\\p{{Nd}}_]+'),
                                                                     (select list(keyword) from keywords)))) as keyword
         from src)
select keyword, (created_at at time zone 'UTC')::date as day, count(*)::bigint as posts,
       count(*) filter (where {PREDICTION_SQL} = 0)::bigint as negative,
       count(*) filter (where {PREDICTION_SQL} = 2)::bigint as neutral,
       count(*) filter (where {PREDICTION_SQL} = 4)::bigint as positive
from hits join margins using (rid) group by 1, 2"""
