"""Jobs over the labelled corpus (training_posts): splitting, vocabulary,
feature selection, profiling and text features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions import text as T
from postflow.operators import corpus as corpus_ops
from postflow.operators import vocabulary as vocab_ops
from postflow.operators.selection import chi_square_top, presence_counts
from postflow.plans.common import (
    CLASSIFIER_TOKENS_SQL,
    SPLIT_SQL,
    VALID_POSTS_SQL,
    WORD_TOKENS_SQL,
    heldout_posts,
    split_posts,
    train_posts,
    valid_posts,
    with_classifier_tokens,
)
from postflow.sources import tables

VOCAB_SIZE = 40000
MIN_DF = 5


# --- split -------------------------------------------------------------------


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid labelled row with its stable split ('train' or 'test')."""
    return split_posts(spark, folder).select("post_id", "label", "split")


TRAIN_TEST_SPLIT_SQL = f"select post_id, label, {SPLIT_SQL} as split from ({VALID_POSTS_SQL})"


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the whole valid corpus and of each split."""
    return corpus_ops.split_sizes(valid_posts(spark, folder))


SPLIT_SIZES_SQL = f"""
with s as ({TRAIN_TEST_SPLIT_SQL})
select 'all' as part, count(*)::bigint as rows from s
union all select 'train', count(*)::bigint from s where split = 'train'
union all select 'test', count(*)::bigint from s where split = 'test'"""


# --- vocabulary and term counts ----------------------------------------------


def training_vocabulary(spark: SparkSession, folder: str, size: int = VOCAB_SIZE, min_df: float = MIN_DF) -> DataFrame:
    docs = with_classifier_tokens(train_posts(spark, folder))
    return vocab_ops.fit_vocabulary(docs, "tokens", size=size, min_df=min_df)


def vocabulary_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked vocabulary learned from the training split."""
    return training_vocabulary(spark, folder)


VOCABULARY_FIT_SQL = f"""
with train as (
  select row_number() over () as rid, {CLASSIFIER_TOKENS_SQL} as tokens
  from ({VALID_POSTS_SQL}) where {SPLIT_SQL} = 'train'),
tok as (select rid, unnest(tokens) as term from train),
per_row as (select rid, term, count(*) as n from tok group by rid, term),
stats as (select term, count(*)::bigint as doc_freq, sum(n)::bigint as term_freq
          from per_row group by term having count(*) >= {MIN_DF})
select (row_number() over (order by term_freq desc, term) - 1)::int as term_index, term, doc_freq, term_freq
from stats qualify term_index < {VOCAB_SIZE}"""


def term_count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse term counts of each held-out row over the learned vocabulary."""
    vocab = training_vocabulary(spark, folder)
    docs = with_classifier_tokens(heldout_posts(spark, folder))
    return vocab_ops.term_count_rows(docs, "tokens", vocab, keep=["post_id"])


TERM_COUNT_VECTORS_SQL = f"""
with vocab as ({VOCABULARY_FIT_SQL}),
test as (
  select row_number() over () as rid, post_id, {CLASSIFIER_TOKENS_SQL} as tokens
  from ({VALID_POSTS_SQL}) where {SPLIT_SQL} = 'test'),
tok as (select rid, post_id, unnest(tokens) as term from test)
select post_id, term_index, term, count(*)::int as occurrences
from tok join vocab using (term) group by rid, post_id, term_index, term"""


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus labels mapped to 0..k-1, most frequent first."""
    return corpus_ops.label_index(valid_posts(spark, folder)).select("label", "rows", "label_index")


LABEL_INDEX_SQL = f"""
with c as (select label, count(*)::bigint as rows from ({VALID_POSTS_SQL}) group by label)
select label, rows, (row_number() over (order by rows desc, label::varchar) - 1)::double as label_index from c"""


def chi_square_select(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """The k vocabulary terms whose presence depends most on the label.

    One aggregation over the posts counts, for each term and label, its occurrences and the
    posts that hold it; the vocabulary and the tests both come from these counts. A null
    term in every post counts the posts of each label.
    """
    docs = with_classifier_tokens(train_posts(spark, folder))
    marked = docs.select("label", F.concat(F.array(F.lit(None).cast("string")), "tokens").alias("tokens"))
    stats = vocab_ops.term_statistics(marked, "tokens", by=["label"]).checkpoint()
    labels = {r.label: r.doc_freq for r in stats.where("term is null").collect()}
    terms = stats.where("term is not null")
    vocab = vocab_ops.rank_vocabulary(terms.groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"), F.sum("term_freq").alias("term_freq")), VOCAB_SIZE, MIN_DF)
    named = vocab.select(F.col("term_index").alias("feature_index"), "term")
    rows_with = terms.join(named, "term").select("feature_index", "label", F.col("doc_freq").alias("n"))
    return chi_square_top(presence_counts(rows_with, labels), k).join(named, "feature_index").select(
        "rank",
        F.col("feature_index").alias("term_index"),
        "term",
        F.round("statistic", 8).alias("statistic"),
        F.round("p_value", 9).alias("p_value"),
        "dof",
    )


CHI_SQUARE_SELECT_SQL = f"""
with vocab as ({VOCABULARY_FIT_SQL}),
train as (
  select row_number() over () as rid, label, {CLASSIFIER_TOKENS_SQL} as tokens
  from ({VALID_POSTS_SQL}) where {SPLIT_SQL} = 'train'),
n as (select count(*)::double as n from train),
nl as (select label, count(*)::double as n_l from train group by label),
labels as (select count(*) as k from nl),
present as (select distinct rid, label, unnest(tokens) as term from train),
a as (select term, label, count(*)::double as a from present join vocab using (term) group by term, label),
grid as (select v.term, v.term_index, v.doc_freq::double as d, nl.label, nl.n_l, coalesce(a.a, 0) as a
         from vocab v cross join nl left join a on a.term = v.term and a.label = nl.label),
stat as (
  select term, term_index, any_value(d) as d,
         sum(case when any_d_between then
               power(a - d * n_l / n, 2) / (d * n_l / n)
             + power(n_l - a - (n - d) * n_l / n, 2) / ((n - d) * n_l / n) else 0 end) as statistic
  from (select g.*, n.n, (g.d > 0 and g.d < n.n) as any_d_between from grid g cross join n)
  group by term, term_index),
scored as (
  select term_index, term, statistic,
         case when d < (select n from n) then ((select k from labels) - 1) else 0 end as dof
  from stat),
p as (select *, case when dof = 0 then 1.0 when dof = 2 then 1.0 - (1.0 - exp(-statistic / 2)) end as p_value from scored)
select (row_number() over (order by p_value, statistic desc, term_index))::int as rank, term_index, term,
       round(statistic, 8) as statistic, round(p_value, 9) as p_value, dof::int as dof
from p qualify rank <= 2"""


# --- profiles ------------------------------------------------------------------


def corpus_label_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per polarity value (null is a group) and the table's row count."""
    return corpus_ops.label_profile(tables.training_posts(spark, folder), "polarity")


CORPUS_LABEL_PROFILE_SQL = """
select polarity as label, count(*)::bigint as rows, sum(count(*)) over ()::bigint as total
from training_posts group by polarity order by rows desc, label asc nulls first"""


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts held by two or more rows of the corpus, with their labels."""
    return corpus_ops.duplicate_texts(tables.training_posts(spark, folder))


DUPLICATE_TEXTS_SQL = """
select text, count(*)::bigint as rows, list_sort(list_distinct(list(polarity))) as labels
from training_posts group by text having count(*) >= 2 order by rows desc, text asc nulls first"""


# --- text features ---------------------------------------------------------------


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased whitespace tokens of each post with text."""
    posts = tables.training_posts(spark, folder).where(F.col("text").isNotNull())
    return posts.select("post_id", "text", T.whitespace_tokens("text").alias("tokens"))


TOKENIZE_WHITESPACE_SQL = r"""
select post_id, text,
  case when text = '' then ['']
       when regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[ \t\n\x0B\f\r]+$', '') = '' then []::varchar[]
       else string_split_regex(regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') end as tokens
from training_posts where text is not null"""


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's word tokens of each post."""
    posts = tables.training_posts(spark, folder)
    return posts.select("post_id", "text", T.word_tokens("text").alias("words"))


TOKENIZE_WORDS_SQL = f"select post_id, text, {WORD_TOKENS_SQL} as words from training_posts"


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens with and without the classifier's stop words."""
    posts = tables.training_posts(spark, folder).select("post_id", T.word_tokens("text").alias("words"))
    return posts.select("post_id", "words", T.remove_stop_words("words").alias("filtered"))


REMOVE_STOP_WORDS_SQL = f"select post_id, {WORD_TOKENS_SQL} as words, {CLASSIFIER_TOKENS_SQL} as filtered from training_posts"


def bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent word pairs of each post."""
    posts = tables.training_posts(spark, folder).select("post_id", T.word_tokens("text").alias("words"))
    return posts.select("post_id", T.ngrams("words", 2).alias("bigrams"))


BIGRAMS_SQL = f"""
select post_id,
  case when len(w) < 2 then []::varchar[]
       else list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]) end as bigrams
from (select post_id, {WORD_TOKENS_SQL} as w from training_posts)"""


def top_bigrams(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent bigrams of the corpus and the rows holding each."""
    words = tables.training_posts(spark, folder).select(T.word_tokens("text").alias("words"))
    posts = words.select(T.ngrams("words", 2).alias("bigrams"))
    stats = vocab_ops.term_statistics(posts, "bigrams")
    counts = stats.select(F.col("term").alias("bigram"), F.col("term_freq").alias("occurrences"), F.col("doc_freq").alias("posts"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("bigram").asc()).limit(k)
    order = Window.orderBy(F.col("occurrences").desc(), F.col("bigram").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "bigram", "occurrences", "posts")


TOP_BIGRAMS_SQL = f"""
with b as ({BIGRAMS_SQL.replace('select post_id,', 'select row_number() over () as rid, post_id,', 1)}),
g as (select rid, unnest(bigrams) as bigram from b),
c as (select bigram, count(*)::bigint as occurrences, count(distinct rid)::bigint as posts from g group by bigram)
select (row_number() over (order by occurrences desc, bigram))::int as rank, bigram, occurrences, posts
from c qualify rank <= 20"""


def text_and_token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Characters and word tokens of each post."""
    posts = tables.training_posts(spark, folder)
    return posts.select(
        "post_id", T.text_length("text").cast("int").alias("text_length"), F.size(T.word_tokens("text")).cast("int").alias("token_count")
    )


TEXT_AND_TOKEN_LENGTHS_SQL = f"""
select post_id, length(text)::int as text_length, len({WORD_TOKENS_SQL})::int as token_count from training_posts"""


def tokens_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace tokens rendered as ``[a,b]`` text for CSV export."""
    posts = tables.training_posts(spark, folder).where(F.col("text").isNotNull())
    return posts.select("post_id", T.render_tokens(T.whitespace_tokens("text")).alias("rendered"))


TOKENS_AS_TEXT_SQL = f"""
select post_id, '[' || array_to_string(tokens, ',') || ']' as rendered
from ({TOKENIZE_WHITESPACE_SQL})"""


def clean_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Each post with newlines and tabs turned into spaces."""
    posts = tables.training_posts(spark, folder).where(F.col("text").isNotNull())
    return posts.select("post_id", "text", T.clean_whitespace("text").alias("cleaned"))


CLEAN_WHITESPACE_SQL = r"""
select post_id, text, regexp_replace(text, '[\n\t]', ' ', 'g') as cleaned from training_posts where text is not null"""


def clean_text_all_steps(spark: SparkSession, folder: str) -> DataFrame:
    """The collector's full cleaning: links, whitespace, then repeated units."""
    posts = tables.training_posts(spark, folder).where(F.col("text").isNotNull())
    return posts.select("post_id", "text", T.clean_text("text").alias("cleaned"))
