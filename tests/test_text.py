"""Text expressions: goldens, edge cases and brute-force comparisons."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.functions import text as T


def one(spark, expr, values, schema="t string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_whitespace_tokens_recorded_demo(spark):
    got = one(
        spark,
        T.whitespace_tokens("t"),
        ["Hi I heard about Spark", "I wish Java could use case classes", "Logistic,regression,models,are,not neat"],
    )
    assert got == [
        ["hi", "i", "heard", "about", "spark"],
        ["i", "wish", "java", "could", "use", "case", "classes"],
        ["logistic,regression,models,are,not", "neat"],
    ]
    assert one(spark, F.size(T.whitespace_tokens("t")), ["Logistic,regression,models,are,not neat"]) == [2]


def test_whitespace_tokens_edges(spark):
    got = one(spark, T.whitespace_tokens("t"), ["", " ", "x  y ", " x", "a\tb\nc\r", None])
    assert got == [[""], [], ["x", "", "y"], ["", "x"], ["a", "b", "c"], None]


def test_word_tokens_edges(spark):
    got = one(spark, T.word_tokens("t"), ["", "Café_1 don't", "😉 q", None, "İYİ film", "#Movie @fan"])
    assert got == [[], ["caf", "_1", "don", "t"], ["q"], [], ["iyi", "film"], ["movie", "fan"]]


def test_classifier_tokens_remove_stop_words(spark):
    got = one(spark, T.classifier_tokens("t"), ["RT the Good good &amp; https://t.co/Ab1"])
    assert got == [["good", "good", "co", "ab1"]]


def test_remove_stop_words_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["The", "a", "RT", "a", "co", "C"],)], "w array<string>")
    assert df.select(T.remove_stop_words("w")).first()[0] == ["a", "a", "co"]


def test_space_words_keep_empties(spark):
    assert one(spark, T.space_words("t"), ["X  y ", "", "a\rb c"]) == [["x", "", "y", ""], [""], ["a\rb", "c"]]


def test_ngrams(spark):
    df = spark.createDataFrame(
        [([],), (["x"],), (["x", "y"],), (["Hi", "I", "heard", "about", "Spark"],)], "w array<string>"
    )
    got = [r[0] for r in df.select(T.ngrams("w", 2)).collect()]
    assert got == [[], [], ["x y"], ["Hi I", "I heard", "heard about", "about Spark"]]
    assert df.select(T.ngrams("w", 3)).collect()[3][0] == ["Hi I heard", "I heard about", "heard about Spark"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", "d", "", "zz"]), max_size=12), min_size=1, max_size=8))
def test_term_counts_match_counter(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "w array<string>")
    got = [r[0] for r in df.select(T.term_counts("w")).collect()]
    for tokens, pairs in zip(rows, got):
        assert {p["term"]: p["n"] for p in pairs} == dict(Counter(tokens))
        assert [p["term"] for p in pairs] == sorted(set(tokens))


def test_clean_whitespace(spark):
    assert one(spark, T.clean_whitespace("t"), ["a\n\tb\r", "x\r\ny", "  keep  "]) == ["a  b\r", "x\r y", "  keep  "]


def test_strip_urls(spark):
    got = one(
        spark,
        T.strip_urls("t"),
        ["see http://a.example/x?y=1, ok", "http://a.example/#top", "HTTPS://A.example/x stays", "x https://b.example/ü y"],
    )
    assert got == ["see  ok", "#top", "HTTPS://A.example/x stays", "x ü y"]


def python_collapse(text: str) -> str:
    for k in range(1, 5):
        text = re.sub("(.{%d})\\1{2,}" % k, r"\1\1", text)
    return text


def test_collapse_repeats_examples(spark):
    got = one(spark, T.collapse_repeats("t"), ["soooo", "hahahaha", "abcabcabc", "1000000", "a\n\n\n\nb", "😂😂😂😂"])
    assert got == ["soo", "haha", "abcabc", "100", "a\n\n\n\nb", "😂😂"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab\n😂 ", max_size=30), min_size=1, max_size=10))
def test_collapse_repeats_matches_python(spark, texts):
    got = one(spark, T.collapse_repeats("t"), texts)
    assert got == [python_collapse(t) for t in texts]
    assert all(len(g) <= len(t) for g, t in zip(got, texts))


def test_clean_text_order(spark):
    assert one(spark, T.clean_text("t"), ["see http://a.example/x?y=1, ok\tsoooo &amp;"]) == ["see  ok soo &amp;"]


def test_text_length_counts_code_points(spark):
    assert one(spark, T.text_length("t"), ["", "abc", "☺️", "😂", None]) == [0, 3, 2, 1, None]


def test_render_tokens(spark):
    df = spark.createDataFrame([([],), (["a", "b"],), (["a", None],)], "w array<string>")
    assert [r[0] for r in df.select(T.render_tokens("w")).collect()] == ["[]", "[a,b]", "[a,None]"]


def test_hashtags(spark):
    df = spark.createDataFrame([("#Movie! #movie # x#y",)], "t string")
    assert df.select(T.hashtags(T.space_words("t"))).first()[0] == ["#movie!", "#movie", "#"]


def test_unicode_word_tokens_for_keywords(spark):
    got = one(spark, T.unicode_word_tokens("t"), ["#Movie! movie's moviegoer ｍｏｖｉｅ película"])
    assert got == [["movie", "movie", "s", "moviegoer", "ｍｏｖｉｅ", "película"]]


def java_whitespace_split(text: str) -> list[str]:
    """Lower-case, then split at each whitespace character and drop trailing empties."""
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    if text == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_word_tokens(text: str) -> list[str]:
    return re.findall(r"[a-z0-9_]+", text.replace("İ", "i").lower())


TEXT_ALPHABET = st.sampled_from(list("aZ_9 \t\n\r\x0b\f.,'#@é😂İ-"))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=TEXT_ALPHABET, max_size=25), min_size=1, max_size=10))
def test_whitespace_tokens_match_java_split(spark, texts):
    assert one(spark, T.whitespace_tokens("t"), texts) == [java_whitespace_split(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=TEXT_ALPHABET, max_size=25), min_size=1, max_size=10))
def test_word_tokens_match_python_regex(spark, texts):
    assert one(spark, T.word_tokens("t"), texts) == [python_word_tokens(t) for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "The", "RT", "x y"]), max_size=8), min_size=1, max_size=8))
def test_bigrams_match_python(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "w array<string>")
    got = [r[0] for r in df.select(T.ngrams("w", 2)).collect()]
    assert got == [[f"{a} {b}" for a, b in zip(r, r[1:])] for r in rows]


def test_approx_top_words_bound(spark):
    import random

    from postflow.operators.feed import approx_top_words

    rng = random.Random(7)
    # Zipf-like made-up stream: a few heavy items and a long tail.
    items = [f"w{int(rng.paretovariate(1.1))}" for _ in range(20000)] + [f"tail{i}" for i in range(3000)] + [""] * 2000
    df = spark.createDataFrame([(x,) for x in items], "word string").repartition(6)
    exact = Counter(items)
    estimates = {r.word: r.estimate for r in approx_top_words(df, 10, tracked=1000).collect()}
    bound = 0.01 * len(items)
    assert len(estimates) == 10 and "" in estimates
    assert all(abs(n - exact[w]) <= bound for w, n in estimates.items())
    tenth = sorted(exact.values())[-10]
    assert all(w in estimates for w, n in exact.items() if n > tenth + 2 * bound)
    assert approx_top_words(df.limit(0), 10).count() == 0
