"""Corpus handling: validation, stable splits, vocabulary, label index, chi-square."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postflow.operators import corpus as C


def test_valid_and_quarantine_partition_the_rows(spark):
    rows = [(0, 1, "a"), (2, 2, ""), (4, 3, None), (5, 4, "x"), (None, 5, "y"), (-1, 6, None), (4, 7, "z")]
    df = spark.createDataFrame(rows, "polarity int, post_id long, text string")
    valid = C.valid_corpus(df)
    bad = C.quarantine_corpus(df)
    assert sorted(r.post_id for r in valid.collect()) == [1, 2, 7]
    assert {r.post_id: r.reason for r in bad.collect()} == {
        3: "no_text",
        4: "bad_label",
        5: "bad_label",
        6: "bad_label_and_no_text",
    }
    assert valid.schema["label"].dataType.simpleString() == "double"


def test_split_is_disjoint_exhaustive_and_stable(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("post_id"), F.lit(0.0).alias("label"))
    a = C.with_split(df).collect()
    b = C.with_split(df.repartition(7).union(df.limit(0))).collect()
    assert {r.post_id: r.split for r in a} == {r.post_id: r.split for r in b}
    assert {r.split for r in a} == {"train", "test"}
    share = sum(r.split == "test" for r in a) / len(a)
    assert 0.15 < share < 0.25
    sizes = {r.part: r.rows for r in C.split_sizes(df).collect()}
    assert sizes["train"] + sizes["test"] == sizes["all"] == 2000


def test_repeated_keys_share_a_split(spark):
    df = spark.createDataFrame([(7, 0.0), (7, 2.0), (8, 4.0), (8, 4.0)], "post_id long, label double")
    by_key = {}
    for r in C.with_split(df).collect():
        by_key.setdefault(r.post_id, set()).add(r.split)
    assert all(len(s) == 1 for s in by_key.values())


def demo_docs(spark):
    return spark.createDataFrame([(0, "a b c".split(" ")), (1, "a b b b c d a".split(" "))], "id long, words array<string>")


def test_label_index_order_and_ties(spark):
    df = spark.createDataFrame([(x,) for x in [4.0, 4.0, 0.0, 2.0, 2.0, 4.0]], "label double")
    got = {r.label: (r.rows, r.label_index) for r in C.label_index(df).collect()}
    assert got == {4.0: (3, 0.0), 2.0: (2, 1.0), 0.0: (1, 2.0)}
    tie = spark.createDataFrame([(x,) for x in [2.0, 0.0]], "label double")
    assert {r.label: r.label_index for r in C.label_index(tie).collect()} == {0.0: 0.0, 2.0: 1.0}


def test_label_profile_counts_nulls(spark):
    df = spark.createDataFrame([(0,), (0,), (None,), (5,)], "polarity int")
    rows = C.label_profile(df).collect()
    assert [(r.label, r.rows, r.total) for r in rows] == [(0, 2, 4), (None, 1, 4), (5, 1, 4)]


def test_duplicate_texts(spark):
    df = spark.createDataFrame(
        [("a", 0), ("a", 4), ("a", 0), ("b", 2), (None, 1), (None, None), ("A", 0)], "text string, polarity int"
    )
    got = [(r.text, r.rows, r.labels) for r in C.duplicate_texts(df).collect()]
    assert got == [("a", 3, [0, 4]), (None, 2, [1])]
