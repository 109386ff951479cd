"""Building blocks shared by the jobs over a folder of tables.

The SQL fragments here restate, in DuckDB's dialect, the rules the Spark
jobs implement; the reference SQL of each job is composed from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import classifier_tokens
from postflow.operators import corpus as corpus_ops
from postflow.sources import tables

# --- reference SQL fragments (DuckDB) -------------------------------------

VALID_POSTS_SQL = (
    "select *, polarity::double as label from training_posts "
    "where polarity in (0, 2, 4) and text is not null"
)
SPLIT_SQL = (
    "case when ('0x' || substr(md5('1234:' || post_id), 1, 8))::bigint % 100 >= 80 "
    "then 'test' else 'train' end"
)
WORD_TOKENS_SQL = "coalesce(regexp_extract_all(lower(text), '[a-z0-9_]+'), [])"
CLASSIFIER_TOKENS_SQL = (
    "list_filter(" + WORD_TOKENS_SQL + ", lambda t: t not in ('http', 'https', 'amp', 'rt', 't', 'c', 'the'))"
)
# Per-row margins of the term_weights model over the tokens of a CTE named
# `src` with a unique `rid`; yields rid, m0, m2, m4.
MARGINS_SQL = """
  tok as (select rid, unnest(tokens) as term from src),
  w as (select term, max(case when label = 0 then weight end) w0,
               max(case when label = 2 then weight end) w2,
               max(case when label = 4 then weight end) w4
        from term_weights where term is not null group by term),
  b as (select max(case when label = 0 then weight end) b0,
               max(case when label = 2 then weight end) b2,
               max(case when label = 4 then weight end) b4
        from term_weights where term is null),
  sums as (select rid, sum(w0) s0, sum(w2) s2, sum(w4) s4 from tok join w using (term) group by rid),
  margins as (select src.rid, b0 + coalesce(s0, 0) m0, b2 + coalesce(s2, 0) m2, b4 + coalesce(s4, 0) m4
              from src left join sums using (rid) cross join b)"""
PREDICTION_SQL = "case when m0 >= m2 and m0 >= m4 then 0.0 when m2 >= m4 then 2.0 else 4.0 end"
PROBABILITY_SQL = (
    "exp(m{l} - greatest(m0, m2, m4)) / "
    "(exp(m0 - greatest(m0, m2, m4)) + exp(m2 - greatest(m0, m2, m4)) + exp(m4 - greatest(m0, m2, m4)))"
)


def probability_sql(label: int) -> str:
    return PROBABILITY_SQL.format(l=label)


# --- Spark building blocks --------------------------------------------------


def valid_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid labelled rows of training_posts (label 0, 2, 4 and text present)."""
    return corpus_ops.valid_corpus(tables.training_posts(spark, folder))


def split_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows with their ``split``."""
    return corpus_ops.with_split(valid_posts(spark, folder))


def train_posts(spark: SparkSession, folder: str) -> DataFrame:
    return split_posts(spark, folder).where(F.col("split") == "train").drop("split")


def heldout_posts(spark: SparkSession, folder: str) -> DataFrame:
    return split_posts(spark, folder).where(F.col("split") == "test").drop("split")


def with_classifier_tokens(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, classifier_tokens(F.col(text)))
