"""Shape of the physical plans: pruning, pushdown, single evaluation of
expensive expressions, and no Python where none is needed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from postflow.functions import text as T
from postflow.operators import status as status_ops
from postflow.plans import corpus, feed
from postflow.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    df = tables.training_posts(spark, sf001).select("post_id", T.word_tokens("text").alias("w"))
    assert "ReadSchema: struct<post_id:bigint,text:string>" in plan_of(df)


def test_filter_reaches_the_scan(spark, sf001):
    df = tables.training_posts(spark, sf001).where(F.col("polarity") == 4).select("text")
    assert "PushedFilters: [IsNotNull(polarity), EqualTo(polarity,4)]" in plan_of(df)


def test_text_jobs_run_in_the_jvm(spark, sf001):
    for job in (corpus.tokenize_words, corpus.bigrams, corpus.clean_text_all_steps, feed.word_count, feed.hashtag_counts):
        plan = plan_of(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tokenizer_runs_once_per_row(spark, sf001):
    plan = plan_of(corpus.top_bigrams(spark, sf001))
    assert plan.count("regexp_extract_all") == 1


def test_status_payload_is_parsed_once(spark, sf001):
    posts = status_ops.posts(tables.status_events(spark, sf001))
    plan = plan_of(posts)
    assert plan.count("from_json(ArrayType(StructType(StructField(created_at") == 1


def test_word_count_combines_map_side(spark, sf001):
    plan = plan_of(feed.word_count(spark, sf001))
    assert "partial_count" in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = plan_of(feed.top_words(spark, sf001))
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


def test_data_folder_is_an_argument(sf001):
    assert os.path.isdir(sf001)
