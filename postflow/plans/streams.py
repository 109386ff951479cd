"""Stream jobs over the line feed and the status stream.

Each job reads its table as a file stream, runs until the available input
is processed (``availableNow``), with its checkpoint and its output in
separate folders, and returns the sink's contents as a batch DataFrame. They lie
in ``job_folder``, if given: a later run with the same folder goes on where the
last one ended. Otherwise each run has a fresh folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.functions import text as T
from postflow.operators import feed as feed_ops
from postflow.operators import status as status_ops
from postflow.operators.scoring import LinearTextModel, round_scores
from postflow.plans.feed import RUNNING_TOTAL_SQL, SPACE_WORDS_SQL, _epoch_bucket_sql
from postflow.plans.common import CLASSIFIER_TOKENS_SQL, MARGINS_SQL, PREDICTION_SQL, probability_sql
from postflow.plans.status import COLLECT_CLEAN_POSTS_SQL, PARSED_SQL
from postflow.runtime import run_folder, use_rocksdb_state
from postflow.sources import tables
from postflow.sources.csv import LOSSLESS_READ
from postflow.streaming import io
from postflow.streaming.jobs import WindowQuotaWriter, earliest_windows, first_rows, score_lines
from postflow.streaming.merge_log import MergeLog, sums

#: Files in one micro-batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000

# --- helpers -------------------------------------------------------------------


def feed_stream(spark: SparkSession, folder: str, files: int | None = FILES_PER_BATCH) -> DataFrame:
    return io.table_stream(spark, folder, tables.FEED_LINES, files)


def feed_model(spark: SparkSession, folder: str) -> LinearTextModel:
    return LinearTextModel.from_table(tables.term_weights(spark, folder))


def scored_feed(spark: SparkSession, folder: str, stream: bool = True) -> DataFrame:
    """Feed lines (as a stream or a table) scored with the term_weights model."""
    lines = feed_stream(spark, folder) if stream else tables.feed_lines(spark, folder)
    return score_lines(lines, feed_model(spark, folder))


def read_csv_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all CSV files under ``path`` (empty when nothing was written)."""
    return io.read_or_empty(spark, path, StructType.fromDDL(schema), "csv", **LOSSLESS_READ, header="true")


# Reference SQL: feed lines scored with term_weights (`scored`: arrived_at, line, m*, prediction, probability_*).
SCORED_FEED_SQL = f"""
with src as (
  select row_number() over () as rid, arrived_at, line,
         list_filter(coalesce(regexp_extract_all(lower(line), '[a-z0-9_]+'), []),
                     lambda t: t not in ('http', 'https', 'amp', 'rt', 't', 'c', 'the')) as tokens
  from feed_lines),
{MARGINS_SQL},
scored as (
  select src.*, {PREDICTION_SQL} as prediction, {probability_sql(0)} as probability_0,
         {probability_sql(2)} as probability_2, {probability_sql(4)} as probability_4
  from src join margins using (rid))"""

# --- labelled output ---------------------------------------------------------------------


def label_stream_windowed_quota(spark: SparkSession, folder: str, quota: int = 300, job_folder: str | None = None) -> DataFrame:
    """Label the feed over 20 s windows sliding by 10 s, one CSV file per
    window, in window order, until ``quota`` rows are written; then stop.

    The first windows can lie in any file, so arrival times are counted first, by a scan
    of that column. The stream then reads the files in steps, passes only lines of the
    windows to write, and stops when it has them all.
    """
    base = job_folder or run_folder(spark, "label_stream_windowed_quota")
    model = feed_model(spark, folder)
    writer = WindowQuotaWriter(f"{base}/out", f"{base}/state", quota, label=lambda rows: score_lines(rows, model, "tweet_text"))
    counts = feed_ops.rows_per_window(tables.feed_lines(spark, folder))
    last, writer.expected = earliest_windows(counts, writer.written(spark), quota)
    if last is not None:
        lines = feed_stream(spark, folder).where(F.col("arrived_at") < F.lit(last) + F.expr("interval 20 seconds"))
        windowed = feed_ops.sliding_windows(lines).where(F.col("window_start") <= F.lit(last)).withColumnRenamed("line", "tweet_text")
        query = io.start(windowed, f"{base}/checkpoint", sink=writer, name=f"quota_{uuid.uuid4().hex[:8]}")
        writer.stop.wait_or_finish(query)
        writer.finish(spark)
    schema = "window_start timestamp, window_end timestamp, tweet_text string, prediction double"
    return read_csv_folder(spark, f"{base}/out", schema).select("window_start", "window_end", "tweet_text", "prediction")


LABEL_STREAM_WINDOWED_QUOTA_SQL = f"""
{SCORED_FEED_SQL},
win as (select {_epoch_bucket_sql('arrived_at', 10, 0)} as window_start, line, prediction from scored
      union all select {_epoch_bucket_sql('arrived_at', 10, -1)}, line, prediction from scored),
c as (select window_start, count(*) as n from win group by window_start),
k as (select window_start, coalesce(sum(n) over (order by window_start rows between unbounded preceding and 1 preceding), 0) as before
      from c)
select win.window_start, win.window_start + interval 20 second as window_end, line as tweet_text, prediction
from win join k using (window_start) where k.before < 300"""


def stream_label_to_csv(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Label every windowed feed line, one CSV file per non-empty window."""
    base = job_folder or run_folder(spark, "stream_label_to_csv")
    windowed = feed_ops.sliding_windows(scored_feed(spark, folder)).select(
        "window_start", "window_end", "arrived_at", F.col("line").alias("tweet_text"), "prediction"
    )
    writer = WindowQuotaWriter(f"{base}/out", f"{base}/state", quota=None, columns=["window_start", "window_end", "tweet_text", "prediction"])
    io.run_available(io.start(windowed, f"{base}/checkpoint", sink=writer))
    writer.finish(spark)
    schema = "window_start timestamp, window_end timestamp, tweet_text string, prediction double"
    return read_csv_folder(spark, f"{base}/out", schema).select("window_start", "tweet_text", "prediction")


STREAM_LABEL_TO_CSV_SQL = f"""
{SCORED_FEED_SQL}
select {_epoch_bucket_sql('arrived_at', 10, 0)} as window_start, line as tweet_text, prediction from scored
union all select {_epoch_bucket_sql('arrived_at', 10, -1)}, line, prediction from scored"""


def score_stream_to_parquet(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Score every arriving feed line and append whole scored rows to Parquet."""
    base = job_folder or run_folder(spark, "score_stream_to_parquet")
    scored = round_scores(scored_feed(spark, folder)).select(
        "arrived_at",
        F.col("line").alias("tweet_text"),
        "words",
        "filtered",
        "probability_0",
        "probability_2",
        "probability_4",
        "prediction",
    )
    io.run_available(io.start(scored, f"{base}/checkpoint", path=f"{base}/out", fmt="parquet"))
    return io.read_sink(spark, f"{base}/out", scored.schema)


SCORE_STREAM_TO_PARQUET_SQL = f"""
{SCORED_FEED_SQL}
select arrived_at, line as tweet_text, coalesce(regexp_extract_all(lower(line), '[a-z0-9_]+'), []) as words, tokens as filtered,
       round(probability_0, 9) as probability_0, round(probability_2, 9) as probability_2,
       round(probability_4, 9) as probability_4, prediction
from scored"""


def label_text_lines(spark: SparkSession, lines: str, folder: str, job_folder: str | None = None) -> DataFrame:
    """Label the posts of the text files that land in ``lines``, one post per line.

    This is how the collector hands posts on. The model is that of the tables in ``folder``.
    """
    base = job_folder or run_folder(spark, "label_text_lines")
    posts = io.line_stream(spark, lines, FILES_PER_BATCH)
    labelled = score_lines(posts, feed_model(spark, folder), "tweet_text").select("tweet_text", "prediction")
    io.run_available(io.start(labelled, f"{base}/checkpoint", path=f"{base}/out"))
    return io.read_sink(spark, f"{base}/out", labelled.schema)


LABEL_TEXT_LINES_SQL = f"""
{SCORED_FEED_SQL}
select regexp_replace(line, '[\\n\\t]', ' ', 'g') as tweet_text, prediction from scored"""


def stream_predictions_as_text(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Append the predicted label of each scored line to a text sink."""
    base = job_folder or run_folder(spark, "stream_predictions_as_text")
    values = scored_feed(spark, folder).select(F.col("prediction").cast("string").alias("value"))
    io.run_available(io.start(values, f"{base}/checkpoint", path=f"{base}/out", fmt="text"))
    return io.read_sink(spark, f"{base}/out", values.schema, fmt="text")


STREAM_PREDICTIONS_AS_TEXT_SQL = f"""
{SCORED_FEED_SQL}
select printf('%.1f', prediction) as value from scored"""


def stream_scored_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the scored feed as a named table and count predictions in SQL."""
    base = run_folder(spark, "stream_scored_table_query")
    name = f"scored_feed_{uuid.uuid4().hex[:12]}"
    scored = scored_feed(spark, folder).select("arrived_at", F.col("line").alias("tweet_text"), "prediction")
    query = (
        scored.writeStream.option("checkpointLocation", f"{base}/checkpoint")
        .option("path", f"{base}/table")
        .trigger(availableNow=True)
        .toTable(name)
    )
    io.run_available(query)
    return spark.sql(f"SELECT prediction, count(*) AS rows FROM {name} GROUP BY prediction")


STREAM_SCORED_TABLE_QUERY_SQL = f"""
{SCORED_FEED_SQL}
select prediction, count(*)::bigint as rows from scored group by prediction"""


def class_share_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per predicted class and their share, per 20 s window sliding by 10 s."""
    return feed_ops.class_share_per_window(scored_feed(spark, folder, stream=False)).select(
        "window_start", "prediction", "rows", F.round("share", 9).alias("share")
    )


CLASS_SHARE_PER_WINDOW_SQL = f"""
{SCORED_FEED_SQL},
win as (select {_epoch_bucket_sql('arrived_at', 10, 0)} as window_start, prediction from scored
      union all select {_epoch_bucket_sql('arrived_at', 10, -1)}, prediction from scored),
c as (select window_start, prediction, count(*)::bigint as rows from win group by all)
select window_start, prediction, rows, round(rows / sum(rows) over (partition by window_start), 9) as share from c"""


def label_drift_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each predicted label per hour of the labelled feed, to spot
    drift between the model and the live posts."""
    shares = feed_ops.label_share_per_hour(scored_feed(spark, folder, stream=False))
    return shares.select("hour", "prediction", "rows", F.round("share", 9).alias("share"))


LABEL_DRIFT_PER_HOUR_SQL = f"""
{SCORED_FEED_SQL},
c as (select {_epoch_bucket_sql('arrived_at', 3600)} as hour, prediction, count(*)::bigint as rows from scored group by all)
select hour, prediction, rows, round(rows / sum(rows) over (partition by hour), 9) as share from c"""


# --- stateful counts ---------------------------------------------------------------


def _counted(spark: SparkSession, folder: str, job: str, count, value: str, job_folder: str | None) -> DataFrame:
    """``count`` of the streamed feed: each micro-batch on its own, summed per key."""
    base = job_folder or run_folder(spark, job)
    lines = feed_stream(spark, folder)
    schema = count(lines).schema
    log = MergeLog(f"{base}/log", schema, count, sums([c for c in schema.names if c != value], value))
    io.run_available(io.start(lines, f"{base}/checkpoint", sink=log))
    return log.read(spark)


def rows_per_window(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Feed lines per 20 s window sliding by 10 s, as a stream."""
    return _counted(spark, folder, "rows_per_window", feed_ops.rows_per_window, "rows", job_folder)


ROWS_PER_WINDOW_SQL = f"""
select window_start, window_start + interval 20 second as window_end, count(*)::bigint as rows
from (select {_epoch_bucket_sql('arrived_at', 10, 0)} as window_start from feed_lines
      union all select {_epoch_bucket_sql('arrived_at', 10, -1)} from feed_lines)
group by window_start"""


def posts_per_interval(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Feed lines per 10 s interval, as a stream; late lines count too."""
    return _counted(spark, folder, "posts_per_interval", feed_ops.lines_per_interval, "lines", job_folder)


POSTS_PER_INTERVAL_SQL = f"""
select {_epoch_bucket_sql('arrived_at', 10)} as interval_start,
       {_epoch_bucket_sql('arrived_at', 10)} + interval 10 second as interval_end, count(*)::bigint as lines
from feed_lines group by 1, 2"""


def running_total(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Lines per 10 s interval of the streamed feed and the running total so far."""
    return feed_ops.running_total(_counted(spark, folder, "running_total", feed_ops.lines_per_interval, "lines", job_folder))


def repeat_text_counts(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Cumulative count per exact line text over the streamed feed."""
    return _counted(spark, folder, "repeat_text_counts", feed_ops.text_counts, "occurrences", job_folder)


REPEAT_TEXT_COUNTS_SQL = "select line, count(*)::bigint as occurrences from feed_lines group by line"


def stream_batch_word_counts(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Per 10 s arrival batch: each word's occurrences and the batch's lines."""
    return feed_ops.finish_word_counts_per_batch(_counted(spark, folder, "stream_batch_word_counts", feed_ops.word_counts_per_batch, "n", job_folder))


STREAM_BATCH_WORD_COUNTS_SQL = f"""
with b as (select {_epoch_bucket_sql('arrived_at', 10)} as batch_start, line from feed_lines),
n as (select batch_start, count(*)::bigint as lines from b group by batch_start),
w as (select batch_start, unnest({SPACE_WORDS_SQL}) as word from b)
select batch_start, word, count(*)::bigint as occurrences, any_value(n.lines) as lines
from w join n using (batch_start) group by batch_start, word"""


def stream_text_lengths(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Per micro-batch, SQL on a view of the batch: each line and its length,
    appended as one headed CSV file per 10 s batch of arrivals."""
    base = job_folder or run_folder(spark, "stream_text_lengths")
    view = f"feed_batch_{uuid.uuid4().hex[:12]}"

    def lengths(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.createOrReplaceTempView(view)
        return batch.sparkSession.sql(
            f"SELECT window(arrived_at, '10 seconds').start AS batch_start, line AS tweet_text, "
            f"length(line) AS text_length FROM {view}"
        ).withColumn("batch_key", F.unix_seconds("batch_start"))

    writer = io.BatchFolderWriter(f"{base}/out", fmt="csv", transform=lengths, partition_by=["batch_key"])
    io.run_available(io.start(feed_stream(spark, folder), f"{base}/checkpoint", sink=writer))
    schema = "batch_start timestamp, tweet_text string, text_length int"
    return read_csv_folder(spark, f"{base}/out", schema).select("batch_start", "tweet_text", "text_length")


STREAM_TEXT_LENGTHS_SQL = f"""
select {_epoch_bucket_sql('arrived_at', 10)} as batch_start, line as tweet_text, length(line)::int as text_length
from feed_lines"""


def stream_first_n_posts(spark: SparkSession, folder: str, n: int | None = None, job_folder: str | None = None) -> DataFrame:
    """Pass the feed's posts on; with ``n``, only the first n to arrive, and then stop."""
    base = job_folder or run_folder(spark, "stream_first_n_posts")
    posts = feed_stream(spark, folder).select("arrived_at", "line")
    if n is None:
        io.run_available(io.start(posts, f"{base}/checkpoint", path=f"{base}/out"))
        return io.read_sink(spark, f"{base}/out", posts.schema)
    stop, write = io.StopSignal(), io.BatchFolderWriter(f"{base}/out")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if io.read_or_empty(batch.sparkSession, f"{base}/out", posts.schema).count() >= n:
            stop.set()

    stop.wait_or_finish(io.start(first_rows(posts, n), f"{base}/checkpoint", sink=sink))
    return io.read_or_empty(spark, f"{base}/out", posts.schema).select("arrived_at", "line")


STREAM_FIRST_N_POSTS_SQL = "select arrived_at, line from feed_lines"


# --- status stream -------------------------------------------------------------------


FIRST_COPY = "received_at timestamp, passes boolean, user_id string, screen_name string, line string"


def _collected(spark: SparkSession, folder: str, base: str, label=lambda posts: posts, columns: str = "") -> DataFrame:
    """Run the collector over the status records that came since the last run.

    Each micro-batch is parsed once. Records that aren't posts go to ``quarantine``. Of
    each post the earliest received copy counts, in whatever batch it comes; ``label`` adds
    ``columns`` to the copies that are the earliest of their batch. Returns all collected
    posts so far: id, the fields of the copy and those columns.
    """
    tracked = tables.tracked_terms(spark, folder)
    fields = StructType.fromDDL(f"{FIRST_COPY}{columns}").names

    def reduce(posts: DataFrame) -> DataFrame:
        first = status_ops.earliest_clean_copy(posts, tracked).select("id", "first.*")
        return label(first).select("id", F.struct(*fields).alias("first"))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.min("first").alias("first"))

    log = MergeLog(f"{base}/posts", StructType.fromDDL(f"id bigint, first struct<{FIRST_COPY}{columns}>"), reduce, merge)

    def sink(batch: DataFrame, batch_id: int) -> None:
        records = status_ops.classify(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = records.where("kind = 'quarantine'").select("status_id", "received_at", "payload", "reason")
            bad.write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}")
            log(records.where("kind = 'post'"), batch_id)
        finally:
            records.unpersist()

    events = io.table_stream(spark, folder, tables.STATUS_EVENTS, FILES_PER_BATCH)
    io.run_available(io.start(events, f"{base}/checkpoint", sink=sink))
    return log.read(spark).where("first.passes").select("id", "first.*")


def stream_collect_clean_posts(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """The collector over the status stream: parse, quarantine, keep tracked
    English posts, keep each post's earliest copy across batches, clean."""
    posts = _collected(spark, folder, job_folder or run_folder(spark, "stream_collect_clean_posts"))
    return posts.select(F.col("id").alias("status_id"), "user_id", "line", "received_at")


STREAM_COLLECT_CLEAN_POSTS_SQL = (
    "select status_id, user_id, line, received_at from (" + COLLECT_CLEAN_POSTS_SQL + ")"
)


def label_collected_posts(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """The whole live chain: raw status records in, tracked English posts with their label out.

    A later run with the same ``job_folder`` handles only the records that came since. If
    one of them is an earlier copy of a known post, it takes the post's place.
    """
    model = feed_model(spark, folder)
    label = lambda posts: score_lines(posts, model).withColumn("prediction", F.when(F.col("passes"), F.col("prediction")))
    posts = _collected(spark, folder, job_folder or run_folder(spark, "label_collected_posts"), label, ", prediction double")
    return posts.select(F.col("id").alias("status_id"), "received_at", F.col("line").alias("tweet_text"), "prediction")


LABEL_COLLECTED_POSTS_SQL = f"""
with src as (
  select row_number() over () as rid, status_id, received_at, line as tweet_text,
         {CLASSIFIER_TOKENS_SQL.replace("lower(text)", "lower(line)")} as tokens
  from ({COLLECT_CLEAN_POSTS_SQL})),
{MARGINS_SQL}
select status_id, received_at, tweet_text, {PREDICTION_SQL} as prediction from src join margins using (rid)"""


def event_time_counts_with_watermark(spark: SparkSession, folder: str, lateness: str = "10 minutes") -> DataFrame:
    """Distinct posts per minute of creation time from the status stream.

    Copies of a post within the lateness allowance count once; records later
    than the allowance are dropped, and a minute is emitted once the
    watermark has passed its end (append mode).
    """
    use_rocksdb_state(spark)
    base = run_folder(spark, "event_time_counts_with_watermark")
    posts = status_ops.posts(io.table_stream(spark, folder, tables.STATUS_EVENTS)).where(F.col("created_at").isNotNull())
    once = posts.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["id"])
    w = F.window("created_at", "1 minute")
    counts = once.groupBy(w.alias("w")).agg(F.count("*").alias("posts")).select(
        F.col("w.start").alias("minute_start"), F.col("w.end").alias("minute_end"), "posts"
    )
    io.run_available(io.start(counts, f"{base}/checkpoint", path=f"{base}/out", fmt="parquet", mode="append"))
    return io.read_sink(spark, f"{base}/out", counts.schema)


# Minutes closed by the watermark after one pass over the table: those ending
# at most ten minutes before the latest creation time seen.
EVENT_TIME_COUNTS_WITH_WATERMARK_SQL = f"""
with {PARSED_SQL},
p as (select id, created_at::timestamp as created_at from posts where created_at is not null),
m as (select date_trunc('minute', created_at) as minute_start, count(distinct id)::bigint as posts from p group by 1)
select minute_start, minute_start + interval 1 minute as minute_end, posts from m
where minute_start + interval 1 minute <= (select max(created_at) from p) - interval 10 minute"""
