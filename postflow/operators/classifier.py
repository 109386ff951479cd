"""The bag-of-words classifier as a stock MLlib pipeline.

Stages: tokenize (lower-case, split at non-``[a-z0-9_]``), remove stop words,
count terms over a fixed vocabulary, multinomial logistic regression. The
first two stages are ``SQLTransformer`` statements built from the same
expressions as ``postflow.functions.text``, so the fitted model scores
exactly the tokens the vocabulary was learned on, treats null text as empty,
and loads with plain ``PipelineModel.load`` - no postflow code is needed to
use a saved model.

Labels are used as given (0, 2, 4 give a five-class model whose classes 1
and 3 never win): the prediction is then the label itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import DOTTED_CAPITAL_I, STOP_WORDS
from postflow.operators.vocabulary import rank_vocabulary, term_statistics, vocabulary_terms


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tokenizer_stage(text: str = "tweet_text", out: str = "words") -> SQLTransformer:
    """Lower-cased ``[a-z0-9_]+`` tokens of ``text`` (empty array for null text)."""
    stmt = (
        f"SELECT *, coalesce(regexp_extract_all(lower(translate(`{text}`, {_sql_string(DOTTED_CAPITAL_I)}, 'i')), "
        f"'[a-z0-9_]+', 0), array()) AS `{out}` FROM __THIS__"
    )
    return SQLTransformer(statement=stmt)


def stop_words_stage(inp: str = "words", out: str = "filtered", words=STOP_WORDS) -> SQLTransformer:
    """Tokens of ``inp`` without ``words`` (ignoring case), order kept."""
    listed = ", ".join(_sql_string(w) for w in words)
    stmt = f"SELECT *, filter(`{inp}`, t -> NOT array_contains(array({listed}), lower(t))) AS `{out}` FROM __THIS__"
    return SQLTransformer(statement=stmt)


def logistic_regression(max_iter: int = 10, reg: float = 0.3, l1_ratio: float = 0.0) -> LogisticRegression:
    """The unfitted classifier over term counts."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=l1_ratio,
        family="auto",
        standardization=True,
        fitIntercept=True,
    )


def fit_classifier(docs: DataFrame, vocabulary: list[str], tokens: str = "tokens", text: str = "tweet_text", **params) -> PipelineModel:
    """Fit the classifier on labelled rows (``label`` double, ``tokens``).

    The tokens are those the vocabulary was learned from, so texts are tokenized once. The
    model itself starts from a column ``text``.
    """
    if not vocabulary:
        raise ValueError("the vocabulary is empty")
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, inputCol=tokens, outputCol="features")
    fitted = logistic_regression(**params).fit(vectorizer.transform(docs).select("label", "features"))
    return PipelineModel([tokenizer_stage(text), stop_words_stage(), vectorizer.setInputCol("filtered"), fitted])


def cross_validate(docs: DataFrame, penalties: Sequence[float], size: int, min_df: float, tokens: str = "tokens") -> DataFrame:
    """Confusion counts of each penalty on each fold: reg_param, fold, label, prediction, rows.

    ``docs`` has label, tokens and fold. What validates a fold was learned from the others,
    the vocabulary included. Terms are counted once, for each fold; the counts of the other
    folds then add up to a vocabulary.
    """
    stats = term_statistics(docs, tokens, by=["fold"]).checkpoint()
    cells = []
    for fold in sorted(r.fold for r in docs.select("fold").distinct().collect()):
        others = stats.where(F.col("fold") != fold).groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"), F.sum("term_freq").alias("term_freq"))
        vectorizer = CountVectorizerModel.from_vocabulary(vocabulary_terms(rank_vocabulary(others, size, min_df)), inputCol=tokens, outputCol="features")
        rows = vectorizer.transform(docs).select("fold", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
        scored, found = rows.where(F.col("fold") == fold), []
        for k, reg in enumerate(penalties):
            fitted = logistic_regression(reg=reg).fit(rows.where(F.col("fold") != fold))
            scored = fitted.setPredictionCol(f"prediction_{k}").setRawPredictionCol("").setProbabilityCol("").transform(scored)
            found.append(F.struct(F.lit(float(reg)).alias("reg_param"), F.col(f"prediction_{k}").alias("prediction")))
        #: A few cells for each fold.
        counts = scored.select("fold", "label", F.inline(F.array(*found))).groupBy("reg_param", "fold", "label", "prediction").agg(F.count("*").alias("rows"))
        cells += counts.collect()
        rows.unpersist()
    return docs.sparkSession.createDataFrame(cells, "reg_param double, fold int, label double, prediction double, rows bigint")


def linear_stage(model: PipelineModel) -> LogisticRegressionModel:
    return model.stages[-1]


def vocabulary_of(model: PipelineModel) -> list[str]:
    return list(model.stages[-2].vocabulary)


def coefficient_rows(model: PipelineModel) -> list[tuple]:
    """(term, label, weight) rows of a fitted model; a null term is the intercept.

    The model itself lives on the driver (MLlib keeps coefficients there), so
    this is bounded by vocabulary size x classes.
    """
    lr = linear_stage(model)
    terms = vocabulary_of(model)
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = []
    for k in range(matrix.shape[0]):
        label = float(k)
        rows.append((None, label, float(intercepts[k])))
        for j, term in enumerate(terms):
            rows.append((term, label, float(matrix[k, j])))
    return rows


def coefficients(model: PipelineModel, spark) -> DataFrame:
    """The fitted weights as a table of (term, label, weight)."""
    return spark.createDataFrame(coefficient_rows(model), "term string, label double, weight double")


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Scored rows: words, filtered, features, rawPrediction, probability, prediction."""
    return model.transform(df)


def probability_of(label: int, col: str = "probability") -> F.Column:
    """The probability of one class from the probability vector."""
    return vector_to_array(F.col(col))[label]
