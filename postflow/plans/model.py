"""Jobs that fit, evaluate, save and reuse the MLlib classifier."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.split import hash_bucket
from postflow.operators import classifier as clf
from postflow.operators import evaluation
from postflow.operators import vocabulary as vocab_ops
from postflow.plans.common import heldout_posts, train_posts, with_classifier_tokens
from postflow.plans.corpus import MIN_DF, VOCAB_SIZE
from postflow.runtime import run_folder
from postflow.sources import tables
from postflow.streaming import io

log = logging.getLogger(__name__)


def _labelled(df: DataFrame) -> DataFrame:
    return df.select("post_id", "label", F.col("text").alias("tweet_text"))


def _tokenized(spark: SparkSession, folder: str) -> DataFrame:
    """The training split, tokenized once and stored: post_id, label, tokens."""
    return with_classifier_tokens(train_posts(spark, folder)).select("post_id", "label", "tokens").checkpoint()


def _fit(docs: DataFrame, **params) -> PipelineModel:
    vocab = vocab_ops.fit_vocabulary(docs, "tokens", VOCAB_SIZE, MIN_DF)
    return clf.fit_classifier(docs, vocab_ops.vocabulary_terms(vocab), **params)


def fit_on_training_split(spark: SparkSession, folder: str) -> PipelineModel:
    """Fit the pipeline on the training split with the vocabulary learned there."""
    return _fit(_tokenized(spark, folder))


def classifier_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the classifier fitted on the training split."""
    return clf.coefficients(fit_on_training_split(spark, folder), spark)


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline; an existing path is refused and left unchanged."""
    model.write().save(path)
    return path


def _save_and_test(spark: SparkSession, folder: str, model: PipelineModel, job: str) -> DataFrame:
    """Save ``model`` and return its confusion counts on the held-out posts; their weighted
    F1 and accuracy are logged and stored as JSON beside the model."""
    base = run_folder(spark, job)
    save_model(model, f"{base}/model")
    scored = clf.score(model, _labelled(heldout_posts(spark, folder)))
    confusion = evaluation.confusion_counts(scored).checkpoint(eager=True)
    metrics = evaluation.weighted_f1(confusion).first().asDict()
    log.info("held-out metrics of the model in %s: %s", base, metrics)
    spark.createDataFrame([(json.dumps(metrics),)], "value string").write.text(f"{base}/metrics")
    return confusion


def train_evaluate_save_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training split, save the model, and count how it classifies held-out posts."""
    return _save_and_test(spark, folder, fit_on_training_split(spark, folder), "train_evaluate_save_classifier")


def tune_classifier(spark: SparkSession, folder: str, penalties: Sequence[float] = (0.03, 0.3, 3.0), folds: int = 5) -> DataFrame:
    """Choose the L2 penalty by cross-validation on the training split.

    The penalty with the highest mean F1 over the folds (the larger of equals) is fitted
    again on the whole split, tested on the held-out posts and saved. Returns a row for each
    penalty and fold with its rows and F1, and whether the penalty was chosen.
    """
    docs = _tokenized(spark, folder).withColumn("fold", (hash_bucket(F.col("post_id")) % folds).cast("int"))
    confusion = clf.cross_validate(docs, penalties, VOCAB_SIZE, MIN_DF)
    tests = evaluation.weighted_f1(confusion, by=["reg_param", "fold"]).orderBy("reg_param", "fold").collect()
    mean = {reg: fmean(t.f1 for t in tests if t.reg_param == reg) for reg in {t.reg_param for t in tests}}
    best = max(mean, key=lambda reg: (mean[reg], reg))
    _save_and_test(spark, folder, _fit(docs, reg=best), "tune_classifier")
    rows = [(t.reg_param, t.fold, t.rows, round(t.f1, 9), t.reg_param == best) for t in tests]
    return spark.createDataFrame(rows, "reg_param double, fold int, rows bigint, f1 double, chosen boolean")


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Score held-out rows with a fitted model and with its saved-and-loaded copy."""
    model = fit_on_training_split(spark, folder)
    path = save_model(model, f"{run_folder(spark, 'model_round_trip')}/model")
    loaded = PipelineModel.load(path)
    rows = _labelled(heldout_posts(spark, folder))
    before = clf.score(model, rows).select(
        "post_id",
        "tweet_text",
        F.col("prediction").alias("prediction_before"),
        clf.probability_of(4).alias("probability_4_before"),
    )
    after = clf.score(loaded, before)
    return after.select(
        "post_id",
        "prediction_before",
        F.col("prediction").alias("prediction_after"),
        "probability_4_before",
        clf.probability_of(4).alias("probability_4_after"),
    )


def score_feed_with_fitted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the classifier, then label the feed stream with the loaded model."""
    base = run_folder(spark, "score_feed_with_fitted_model")
    path = save_model(fit_on_training_split(spark, folder), f"{base}/model")
    loaded = PipelineModel.load(path)
    feed = io.table_stream(spark, folder, tables.FEED_LINES).select("arrived_at", F.col("line").alias("tweet_text"))
    labelled = clf.score(loaded, feed).select("arrived_at", "tweet_text", "prediction")
    io.run_available(io.start(labelled, f"{base}/checkpoint", path=f"{base}/out", fmt="parquet"))
    return io.read_sink(spark, f"{base}/out", labelled.schema)
