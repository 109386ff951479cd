"""Quality rules for documents.

Counted rules reject short and repetitive texts. Another rule compares how a
document spreads over character classes, and its common words among themselves,
with its language as a whole: keyboard noise, tables of symbols and texts filed
under the wrong language lie far from it by the Jensen-Shannon distance. Texts with
hardly any common words, though their language has many, are rejected as well.
Short texts spread unevenly by chance, so they are exempt from these rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import NOT_SPACE, let, staged

#: A text needs so many words; more than this percentage in repeated windows rejects it.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: The distance rules need this much text: characters, and words.
LEAST_CHARACTERS, LEAST_COMPARED = 400, 100
#: Most distance (0 equal, 1 nothing in common) from the language.
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.3, 0.6
#: Common words are compared if there are so many. Where the language leads one to
#: expect as many, a text needs this share of the expected number.
LEAST_COMMON, LEAST_COMMON_SHARE = 10, 0.1

#: Character classes as regular expressions; all else is the last class.
CLASSES = [r"[a-z]", r"\p{Lu}", r"[\p{Ll}&&[^a-z]]", r"\p{N}", r"[\x20\x09-\x0D]", r"[.,;:!?'\"()-]"]
#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "is", "was", "that", "it", "with", "for", "on",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist",
    "le", "la", "et", "les", "des", "un", "une", "est", "que", "dans", "pour", "du",
    "el", "los", "y", "en", "las", "del", "se", "por", "con", "una", "al", "lo",
]
COMMON_WORDS = list(dict.fromkeys(COMMON_WORDS))
#: Doesn't count at either end of a common word.
PUNCTUATION = string.punctuation + "«»„“”‘’¿¡…"


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in ``words``."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(starts: Column) -> Column:
        """Words under windows that begin at these ascending places."""
        step = lambda s, at: F.struct((s["n"] + F.least(F.lit(3), at - s["last"])).alias("n"), at.alias("last"))
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), step)["n"]

    def places(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        near = lambda of, x, k: F.coalesce(F.get(of, k)["h"] == x["h"], F.lit(False))
        again = let(ordered, lambda of: F.filter(of, lambda x, k: near(of, x, k - 1) | near(of, x, k + 1)))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(places(h))))


def measures(docs: DataFrame) -> DataFrame:
    """Counts of every whole text of ``docs`` (doc_id, text, lang), a row per row.

    doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    classes (characters of each class) and common (of each common word, and other
    words). A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.col("lang").cast("string"), text.alias("text"))
    spread = [F.regexp_count("text", F.lit(c)) for c in CLASSES]
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(NOT_SPACE))

    def of(words: Column) -> Column:
        common = F.filter(F.transform(words, lambda w: F.lower(F.btrim(w, F.lit(PUNCTUATION)))), lambda w: w.isin(COMMON_WORDS))
        counts = let(common, lambda c: F.concat(F.array(*[F.size(c) - F.size(F.array_remove(c, w)) for w in COMMON_WORDS]), F.array(F.size(words) - F.size(c))))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            counts.alias("common"),
        )

    rows = rows.select(
        "doc_id", "lang", F.length("text").alias("n"),
        let(F.regexp_extract_all("text", F.lit(NOT_SPACE), F.lit(0)), of).alias("w"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array(*spread).alias("classes"),
    )
    other = F.col("n") - F.aggregate("classes", F.lit(0), lambda a, b: a + b)
    return rows.select("doc_id", "lang", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", F.concat("classes", F.array(other)).alias("classes"), "w.common")


def distance(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance of two arrays of counts; null if one is all zero."""
    total = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)

    def of(sums: Column) -> Column:
        part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))

        def term(a: Column, b: Column) -> Column:
            p, q = a / sums["a"], b / sums["b"]
            return part(p, (p + q) / 2) + part(q, (p + q) / 2)

        both = F.aggregate(F.zip_with(one, other, term), F.lit(0.0), lambda a, b: a + b)
        return F.when((sums["a"] > 0) & (sums["b"] > 0), F.sqrt(F.greatest(both / 2, F.lit(0.0))))

    return let(F.struct(total(one).alias("a"), total(other).alias("b")), of)


def judge(docs: DataFrame) -> DataFrame:
    """Apply the rules to ``docs`` (doc_id, text, lang), a row per row.

    Returns the counts of :func:`measures` without the arrays, base_failed (the
    counted rules), the two distances from the document's language, and kept. The
    language's histograms are the sums over all its documents that pass the counted
    rules; a null language counts as one. Null and blank texts fail.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = staged(measures(docs).withColumn("base_failed", failed), "quality")
    cells = lambda name, n: F.array(*[F.sum(F.get(name, F.lit(k))).cast("double") for k in range(n)])
    language = rows.where("not base_failed").groupBy("lang").agg(cells("classes", len(CLASSES) + 1).alias("all_classes"), cells("common", len(COMMON_WORDS) + 1).alias("all_common"))
    rows = rows.join(language.withColumnRenamed("lang", "language"), F.col("lang").eqNullSafe(F.col("language")), "left")
    rows = rows.withColumn("character_distance", distance(F.col("classes"), F.col("all_classes")))
    among = lambda name: F.slice(name, 1, len(COMMON_WORDS))
    rows = rows.withColumn("word_distance", distance(among("common"), among("all_common")))
    far = (F.aggregate("classes", F.lit(0), lambda a, b: a + b) >= LEAST_CHARACTERS) & (F.col("character_distance") > MOST_CHARACTER_DISTANCE)
    total = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    found, expected = total(among("common")), F.col("n_words") * total(among("all_common")) / total(F.col("all_common"))
    foreign = (found >= LEAST_COMMON) & (F.col("word_distance") > MOST_WORD_DISTANCE)
    foreign = foreign | (expected >= LEAST_COMMON) & (found < LEAST_COMMON_SHARE * expected)
    far = F.coalesce(far, F.lit(False)) | (F.col("n_words") >= LEAST_COMPARED) & foreign
    kept = ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "character_distance", "word_distance")
