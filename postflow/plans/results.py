"""Jobs over earlier labelled-output files (result_rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import results as result_ops
from postflow.operators.scoring import score_posts
from postflow.plans.common import CLASSIFIER_TOKENS_SQL, MARGINS_SQL, PREDICTION_SQL, with_classifier_tokens
from postflow.runtime import run_folder
from postflow.sources import tables

VALID_PREDICTION_SQL = "coalesce(prediction in ('0.0', '2.0', '4.0'), false)"


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return tables.result_rows(spark, folder)


def prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Output rows per predicted label as written, with their share."""
    return result_ops.prediction_counts(_rows(spark, folder))


PREDICTION_COUNTS_SQL = """
select prediction, count(*)::bigint as rows, count(*) / sum(count(*)) over () as share
from result_rows group by prediction order by rows desc, prediction nulls first"""


def rows_per_result_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, write time and rows without a valid prediction, per file."""
    return result_ops.rows_per_file(_rows(spark, folder))


ROWS_PER_RESULT_FILE_SQL = f"""
select source_file, max(written_at) as written_at, count(*)::bigint as rows,
       count(*) filter (where not {VALID_PREDICTION_SQL})::bigint as bad_rows
from result_rows group by source_file"""


def dedupe_result_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct labelled texts with copies and files."""
    return result_ops.dedupe_labelled_texts(_rows(spark, folder))


DEDUPE_RESULT_ROWS_SQL = f"""
select tweet_text, prediction::double as prediction, count(*)::bigint as copies,
       count(distinct source_file)::bigint as files
from result_rows where tweet_text is not null and {VALID_PREDICTION_SQL} group by tweet_text, prediction"""


def distinct_result_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct texts, null texts and files of the result files."""
    return result_ops.output_volume(_rows(spark, folder))


DISTINCT_RESULT_TEXTS_SQL = """
select count(*)::bigint as rows, count(distinct tweet_text)::bigint as distinct_texts,
       count(*) filter (where tweet_text is null)::bigint as null_texts,
       count(distinct source_file)::bigint as files
from result_rows"""


def broken_result_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a valid prediction, written apart; the others pass on.

    Both parts are written under the session's checkpoint folder; the
    quarantined part is returned.
    """
    rows = _rows(spark, folder)
    base = run_folder(spark, "broken_result_rows")
    result_ops.good_rows(rows).write.parquet(f"{base}/good")
    broken = result_ops.broken_rows(rows).select("source_file", "line_no", "tweet_text", "prediction")
    broken.write.parquet(f"{base}/quarantine")
    return spark.read.schema(broken.schema).parquet(f"{base}/quarantine")


BROKEN_RESULT_ROWS_SQL = f"""
select source_file, line_no, tweet_text, prediction from result_rows where not {VALID_PREDICTION_SQL}"""


def recover_arrivals_from_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per result file: run, batch number and the posts new in its batch."""
    return result_ops.recover_arrivals(_rows(spark, folder))


RECOVER_ARRIVALS_FROM_WINDOWS_SQL = f"""
with files as (
  select source_file, max(written_at) as written_at, count(*)::bigint as rows,
         count(*) filter (where {VALID_PREDICTION_SQL})::bigint as posts
  from result_rows group by source_file),
gaps as (
  select *, epoch_us(written_at) - lag(epoch_us(written_at)) over (order by written_at, source_file) as gap_us from files),
runs as (
  select *, sum(case when gap_us is null or gap_us > 15000000 then 1 else 0 end)
              over (order by written_at, source_file rows between unbounded preceding and current row) as run
  from gaps),
numbered as (
  select *, row_number() over (partition by run order by written_at, source_file) as batch from runs),
alt as (
  select *, sum(case when batch % 2 = 0 then posts else -posts end)
              over (partition by run order by written_at, source_file rows between unbounded preceding and current row) as s
  from numbered)
select min(written_at) over (partition by run) as run_start, batch::int as batch, source_file, written_at, rows, posts,
       (case when batch % 2 = 0 then s else -s end)::bigint as arrivals,
       (posts - case when batch % 2 = 0 then s else -s end)::bigint as repeated
from alt"""


def relabel_result_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Mend the archived output, label it again, and keep each post's old label beside the new one.

    Pieces that belong to no post, and posts without a valid old label, are written to
    ``quarantine``, the others to ``labelled``.
    """
    base = run_folder(spark, "relabel_result_archive")
    result_ops.mend_split_posts(_rows(spark, folder)).write.parquet(f"{base}/mended")
    posts = spark.read.parquet(f"{base}/mended")
    result_ops.broken_rows(posts).write.parquet(f"{base}/quarantine")
    labelled = score_posts(with_classifier_tokens(result_ops.good_rows(posts), "tweet_text").withColumnRenamed("prediction", "old"), "tokens", tables.term_weights(spark, folder))
    labelled = labelled.select("source_file", "line_no", "tweet_text", F.col("old").cast("double").alias("old_prediction"), "prediction")
    labelled.write.parquet(f"{base}/labelled")
    return spark.read.schema(labelled.schema).parquet(f"{base}/labelled")


RELABEL_RESULT_ARCHIVE_SQL = f"""
with ended as (
  select *, min(case when prediction is not null then line_no end)
              over (partition by source_file order by line_no rows between current row and unbounded following) as post_line
  from result_rows),
src as (
  select row_number() over () as rid, source_file, post_line as line_no, tweet_text, old_prediction,
         {CLASSIFIER_TOKENS_SQL.replace("lower(text)", "lower(tweet_text)")} as tokens
  from (select source_file, post_line, string_agg(coalesce(tweet_text, ''), chr(13) order by line_no) as tweet_text,
               max(prediction) as old_prediction
        from ended where post_line is not null group by source_file, post_line)
  where old_prediction in ('0.0', '2.0', '4.0')),
{MARGINS_SQL}
select source_file, line_no, tweet_text, old_prediction::double as old_prediction, {PREDICTION_SQL} as prediction
from src join margins using (rid)"""
