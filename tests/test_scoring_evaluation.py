"""Scoring with a weights table (both paths) and the evaluation metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from postflow.operators import evaluation as E
from postflow.operators import scoring as S

WEIGHTS = [
    (None, 0.0, -0.15),
    (None, 2.0, 0.2),
    (None, 4.0, -0.05),
    ("bad", 0.0, 0.66),
    ("bad", 2.0, -0.11),
    ("bad", 4.0, -0.68),
    ("good", 0.0, -0.5),
    ("good", 2.0, 0.0),
    ("good", 4.0, 0.7),
    ("tie", 0.0, 0.35),
    ("tie", 2.0, 0.0),
    ("tie", 4.0, 0.4),
]
DOCS = [
    (1, []),
    (2, ["good"]),
    (3, ["good", "good", "unknown"]),
    (4, ["bad", "good"]),
    (5, ["tie"]),
    (6, ["unknown"]),
    (6, ["unknown"]),
]


def expected(tokens):
    w = {(t, l): v for t, l, v in WEIGHTS}
    margins = {l: w[(None, l)] + sum(w.get((t, l), 0.0) for t in tokens) for l in (0.0, 2.0, 4.0)}
    best = max(margins.values())
    pred = min(l for l, m in margins.items() if m == best)
    z = sum(math.exp(m - best) for m in margins.values())
    return pred, {l: math.exp(m - best) / z for l, m in margins.items()}


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(WEIGHTS, "term string, label double, weight double")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "id long, tokens array<string>")


@pytest.mark.parametrize("path", ["lookup", "join"])
def test_scores_match_definition(spark, weights, docs, path):
    if path == "lookup":
        scored = S.score_with_model(docs, "tokens", S.LinearTextModel.from_table(weights))
    else:
        scored = S.score_with_join(docs, "tokens", weights)
    rows = scored.collect()
    assert len(rows) == len(DOCS)
    for r in rows:
        pred, probs = expected(r.tokens)
        assert r.prediction == pred
        assert r.probability_0 + r.probability_2 + r.probability_4 == pytest.approx(1.0)
        assert r.probability_4 == pytest.approx(probs[4.0])
        assert r.probability_0 == pytest.approx(probs[0.0])


def test_tie_goes_to_smaller_label(spark, weights):
    # Labels 0 and 4 get equal margins; the smaller label wins.
    tied = spark.createDataFrame([(None, 0.0, 1.0), (None, 2.0, 0.0), (None, 4.0, 1.0)], "term string, label double, weight double")
    docs = spark.createDataFrame([(1, [])], "id long, tokens array<string>")
    assert S.score_posts(docs, "tokens", tied).first().prediction == 0.0


def test_model_size_bound_switches_path(spark, weights):
    with pytest.raises(S.ModelTooLarge):
        S.LinearTextModel.from_table(weights, max_terms=2)


def test_scoring_plan_has_no_row_at_a_time_python(spark, weights, docs):
    plan = S.score_posts(docs, "tokens", weights)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in plan
    assert "Exchange" not in plan


def confusion_of(spark, pairs):
    df = spark.createDataFrame(pairs, "label double, prediction double")
    return E.confusion_counts(df)


def test_weighted_f1_example(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0), (4.0, 2.0)]
    row = E.weighted_f1(confusion_of(spark, pairs)).first()
    assert row.rows == 6
    assert row.f1 == pytest.approx(7 / 15)
    assert row.accuracy == pytest.approx(3 / 6)


def test_weighted_f1_matches_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    pairs = [(0.0, 0.0), (0.0, 4.0), (2.0, 2.0), (2.0, 2.0), (4.0, 0.0), (4.0, 4.0), (4.0, 4.0), (0.0, 2.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    mllib = MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    assert E.weighted_f1(E.confusion_counts(df)).first().f1 == pytest.approx(mllib)


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_brute_force_with_ties(spark):
    scores = [0.9, 0.8, 0.8, 0.7, 0.6, 0.6, 0.6, 0.2, 0.1, 0.95]
    labels = [1, 0, 1, 1, 0, 1, 0, 0, 1, 0]
    df = spark.createDataFrame(list(zip(scores, labels)), "score double, y int")
    row = E.binary_auc(df, "score", F.col("y") == 1).first()
    assert (row.positives, row.negatives) == (5, 5)
    assert row.auc == pytest.approx(brute_auc(scores, labels))


def test_auc_undefined_without_both_classes(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "score double, y int")
    assert E.binary_auc(df, "score", F.col("y") == 1).first().auc is None
