"""Scoring posts with a linear bag-of-words model given as a table.

A model table holds ``(term, label, weight)`` rows; a null term is the
label's intercept. For each label ``l`` the margin is the intercept plus the
weight of every token (repeats counted, unknown tokens add 0). Probabilities
are the softmax of the margins and the prediction is the label with the
largest margin, ties going to the smaller label.

Two execution paths give the same numbers:

* ``lookup`` (default for models up to ``BROADCAST_TERMS`` terms): the model
  is broadcast once per executor and an Arrow-batched pandas UDF sums the
  token weights of each row with vectorised hash lookups. Scoring is then a
  map-only step: no shuffle, no state, usable on streams as is.
* ``join`` (for larger models): tokens are exploded, joined with the model
  and summed back per row. It shuffles every scored row, so it is the
  fallback when the model is too large to ship to executors.

Spark SQL has no hash lookup into a literal map (``element_at`` on a map scans
its keys), which is why the lookup path needs the UDF.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.common import compute_once

# Largest model (distinct terms) scored through the broadcast lookup.
BROADCAST_TERMS = 2_000_000


def label_name(label: float) -> str:
    """Column suffix for a label: ``4.0`` -> ``4``."""
    return str(int(label)) if float(label).is_integer() else str(label).replace(".", "_")


@dataclass
class LinearTextModel:
    """A bounded linear model: vocabulary, weight matrix and intercepts."""

    labels: list[float]
    terms: list[str]
    weights: np.ndarray  # len(terms) x len(labels)
    intercepts: np.ndarray  # len(labels)

    @classmethod
    def from_table(cls, table: DataFrame, max_terms: int = BROADCAST_TERMS) -> "LinearTextModel":
        """Read a (term, label, weight) table; raise if it has more than ``max_terms`` terms."""
        wide = table.groupBy("term").pivot("label").agg(F.first("weight"))
        rows = wide.limit(max_terms + 2).collect()
        if len(rows) > max_terms + 1:
            raise ModelTooLarge(f"model has more than {max_terms} terms")
        labels = sorted(float(c) for c in wide.columns if c != "term")
        terms, weights, intercepts = [], [], np.zeros(len(labels))
        for r in rows:
            vals = [float(r[_pivot_name(wide, lab)] or 0.0) for lab in labels]
            if r["term"] is None:
                intercepts = np.array(vals)
            else:
                terms.append(r["term"])
                weights.append(vals)
        w = np.array(weights, dtype="float64").reshape(len(terms), len(labels))
        return cls(labels, terms, w, intercepts)


def _pivot_name(wide: DataFrame, label: float) -> str:
    for c in wide.columns:
        if c != "term" and float(c) == label:
            return c
    raise KeyError(label)


class ModelTooLarge(ValueError):
    """The model table is larger than the broadcast bound."""


# Per Python worker: lookup structures of the models scored most recently.
_LOOKUP_CACHE: dict[str, tuple[pd.Index, np.ndarray, np.ndarray]] = {}
_LOOKUP_CACHE_SIZE = 4


def _margins_udf(spark: SparkSession, model: LinearTextModel):
    bc = spark.sparkContext.broadcast((model.terms, model.weights, model.intercepts))
    key = uuid.uuid4().hex
    n_labels = len(model.labels)
    schema = ", ".join(f"m{i} double" for i in range(n_labels))

    @F.pandas_udf(schema)
    def margins(tokens: pd.Series) -> pd.DataFrame:
        cached = _LOOKUP_CACHE.get(key)
        if cached is None:
            terms, weights, intercepts = bc.value
            padded = np.vstack([weights, np.zeros((1, weights.shape[1]))])
            cached = (pd.Index(terms), padded, intercepts)
            while len(_LOOKUP_CACHE) >= _LOOKUP_CACHE_SIZE:
                _LOOKUP_CACHE.pop(next(iter(_LOOKUP_CACHE)))
            _LOOKUP_CACHE[key] = cached
        index, padded, intercepts = cached
        n = len(tokens)
        lengths = np.fromiter((0 if t is None else len(t) for t in tokens), dtype="int64", count=n)
        out = np.tile(intercepts, (n, 1))
        if lengths.sum() > 0:
            flat = np.concatenate([t for t in tokens if t is not None and len(t)])
            codes = index.get_indexer(flat)
            contrib = padded[codes]
            rows = np.repeat(np.arange(n), lengths)
            for j in range(n_labels):
                out[:, j] += np.bincount(rows, weights=contrib[:, j], minlength=n)
        return pd.DataFrame({f"m{i}": out[:, i] for i in range(n_labels)})

    return margins


def _prediction_columns(margins: list[Column], labels: list[float]) -> list[Column]:
    """Margins, softmax probabilities and the arg-max label (ties to the smaller)."""
    top = F.greatest(*margins) if len(margins) > 1 else margins[0]
    exps = [F.exp(m - top) for m in margins]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    best_label, best_margin = F.lit(labels[0]), margins[0]
    for lab, m in zip(labels[1:], margins[1:]):
        best_label = F.when(m > best_margin, F.lit(lab)).otherwise(best_label)
        best_margin = F.greatest(m, best_margin)
    cols = [m.alias(f"margin_{label_name(lab)}") for m, lab in zip(margins, labels)]
    cols += [(e / total).alias(f"probability_{label_name(lab)}") for e, lab in zip(exps, labels)]
    cols.append(best_label.cast("double").alias("prediction"))
    return cols


def score_with_model(df: DataFrame, tokens: str, model: LinearTextModel) -> DataFrame:
    """Adds margin_<l>, probability_<l> and prediction through the broadcast lookup."""
    spark = df.sparkSession
    udf = _margins_udf(spark, model)
    # Produced once per row even when later filters reference the prediction.
    scored = compute_once(df, "__m", udf(F.col(tokens)))
    margins = [F.col(f"__m.m{i}") for i in range(len(model.labels))]
    return scored.select("*", *_prediction_columns(margins, model.labels)).drop("__m")


def score_with_join(df: DataFrame, tokens: str, table: DataFrame) -> DataFrame:
    """Same columns as ``score_with_model``, computed with a join and a regroup.

    Used for models too large to broadcast. Every scored row is shuffled once
    (partial aggregation collapses its tokens first).
    """
    labels = sorted(float(r["label"]) for r in table.select("label").distinct().collect())
    keyed = df.withColumn("__row", F.monotonically_increasing_id())
    wide = table.groupBy("term").pivot("label", labels).agg(F.first("weight"))
    names = [c for c in wide.columns if c != "term"]
    weights = wide.where(F.col("term").isNotNull()).select(
        "term", *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(f"w{i}") for i, c in enumerate(names)]
    )
    # One intercept per label: a handful of numbers.
    found = wide.where(F.col("term").isNull()).limit(1).collect()
    intercepts = [float(found[0][c] or 0.0) if found else 0.0 for c in names]
    sums = (
        keyed.select("__row", F.explode(F.col(tokens)).alias("term"))
        .join(weights, "term")
        .groupBy("__row")
        .agg(*[F.sum(f"w{i}").alias(f"s{i}") for i in range(len(labels))])
    )
    joined = keyed.join(sums, "__row", "left")
    margins = [F.lit(intercepts[i]) + F.coalesce(F.col(f"s{i}"), F.lit(0.0)) for i in range(len(labels))]
    out = joined.select(*[F.col(c) for c in df.columns], *_prediction_columns(margins, labels))
    return out


def score_posts(df: DataFrame, tokens: str, table: DataFrame) -> DataFrame:
    """Score ``df`` with a model table, choosing the path by the model's size."""
    try:
        model = LinearTextModel.from_table(table)
    except ModelTooLarge:
        return score_with_join(df, tokens, table)
    return score_with_model(df, tokens, model)


def round_scores(df: DataFrame, digits: int = 9) -> DataFrame:
    """Round margin and probability columns for stable comparison and export."""
    cols = [
        F.round(F.col(c), digits).alias(c) if c.startswith(("margin_", "probability_")) else F.col(c) for c in df.columns
    ]
    return df.select(*cols)
