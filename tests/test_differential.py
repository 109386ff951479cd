"""Native expressions against the MLlib transformers they stand in for, and
the split rule against a direct md5 computation, over the sf0.01 corpus."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.ml.feature import NGram, RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from postflow.functions import text as T
from postflow.functions.split import hash_bucket
from postflow.sources import tables


@pytest.fixture(scope="module")
def texts(spark, sf001):
    # Texts without U+0130: for that one character the word tokenizer
    # deliberately differs from Java's full lower-casing.
    posts = tables.training_posts(spark, sf001).where(F.col("text").isNotNull())
    return posts.where(~F.col("text").contains("İ")).select("post_id", "text").cache()


def test_word_tokens_equal_regex_tokenizer(texts):
    mllib = RegexTokenizer(inputCol="text", outputCol="mllib", pattern="\\W").transform(texts)
    diff = mllib.where(F.col("mllib") != T.word_tokens("text"))
    assert diff.count() == 0


def test_whitespace_tokens_equal_tokenizer(texts):
    mllib = Tokenizer(inputCol="text", outputCol="mllib").transform(texts)
    diff = mllib.where(F.col("mllib") != T.whitespace_tokens("text"))
    assert diff.count() == 0


def test_stop_words_equal_remover(texts):
    words = texts.select("post_id", T.word_tokens("text").alias("words"))
    mllib = StopWordsRemover(inputCol="words", outputCol="mllib", stopWords=T.STOP_WORDS).transform(words)
    assert mllib.where(F.col("mllib") != T.remove_stop_words("words")).count() == 0


def test_ngrams_equal_ngram(texts):
    words = texts.select("post_id", T.word_tokens("text").alias("words"))
    mllib = NGram(n=2, inputCol="words", outputCol="mllib").transform(words)
    assert mllib.where(F.col("mllib") != T.ngrams("words", 2)).count() == 0


def test_split_bucket_equals_md5_rule(spark):
    ids = [0, 1, 42, -7, 2**62, 1246342285939965952, -(2**63)]
    df = spark.createDataFrame([(i,) for i in ids], "post_id long")
    got = [r[0] for r in df.select(hash_bucket(F.col("post_id"))).collect()]
    want = [int(hashlib.md5(f"1234:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want
