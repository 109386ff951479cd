"""Column -> Column text expressions.

Every function here builds a Spark SQL expression, so it runs inside the JVM
(whole-stage code generation where Spark supports it) for batch and
streaming DataFrames alike. None of them calls Python per row.

Three tokenizers exist because the jobs they serve split text differently:

* ``word_tokens`` - the classifier's tokenizer: lower-case, then split at
  every character other than ASCII letters, digits and ``_``; empty pieces
  are dropped. ``"Café_1 don't"`` gives ``caf, _1, don, t``.
* ``whitespace_tokens`` - lower-case, drop trailing whitespace, split at each
  single whitespace character, keeping inner empty tokens.
* ``space_words`` - lower-case, split at each single space, keeping every
  empty piece (two spaces give one empty word, a trailing space another).

``unicode_word_tokens`` is the keyword matcher's tokenizer: it keeps letters
and digits of any script.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The classifier's stop words. They replace Spark's default English list.
STOP_WORDS = ["http", "https", "amp", "rt", "t", "c", "the"]

# Whitespace as Java's \s defines it: space, tab, newline, vertical tab,
# form feed, carriage return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# The collector's link pattern. ``$-_`` is a character range, so a link runs
# over '!', lower-case letters and everything from '$' to '_' (digits,
# upper-case letters, most punctuation, the comma included) and stops at
# '#', '~', blanks and non-ASCII characters. Matching is case-sensitive.
URL_PATTERN = r"https?://[!$-_a-z]+"

# U+0130, whose simple lower case is the ASCII 'i'.
DOTTED_CAPITAL_I = "\u0130"



def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str) -> Column:
    """Lower-case ``text`` and keep the runs of ASCII letters, digits and ``_``.

    Same tokens as ``RegexTokenizer(pattern="\\W", toLowercase=True)``, except
    that a character whose simple lower case is ASCII yields that letter:
    ``'İ'`` becomes ``'i'`` (full Unicode lower-casing would add a combining dot
    that splits the word). Null text gives an empty array.
    """
    lowered = F.lower(F.translate(_col(text), DOTTED_CAPITAL_I, "i"))
    tokens = F.regexp_extract_all(lowered, F.lit("[a-z0-9_]+"), 0)
    return F.coalesce(tokens, _empty_strings())


def unicode_word_tokens(text: Column | str) -> Column:
    """Lower-case ``text`` and keep runs of Unicode letters, digits and ``_``.

    No Unicode normalisation happens: a decomposed accent splits a word, and
    full-width letters stay full-width.
    """
    tokens = F.regexp_extract_all(F.lower(_col(text)), F.lit(r"[\p{L}\p{Nd}_]+"), 0)
    return F.coalesce(tokens, _empty_strings())


def whitespace_tokens(text: Column | str) -> Column:
    """Split lower-cased text at each whitespace character.

    Trailing whitespace is removed first, inner empty tokens are kept:
    ``''`` gives ``['']``, a non-empty blank text ``[]``, ``'x  y '`` gives
    ``['x', '', 'y']`` and ``' x'`` gives ``['', 'x']``. Null stays null.
    """
    t = F.lower(_col(text))
    trimmed = F.regexp_replace(t, WHITESPACE_CLASS + r"+\z", "")
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", _empty_strings())
        .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1))
    )


def space_words(text: Column | str) -> Column:
    """Split lower-cased text at every single space, keeping empty pieces."""
    return F.split(F.lower(_col(text)), " ", -1)


def remove_stop_words(tokens: Column | str, words: Iterable[str] = STOP_WORDS) -> Column:
    """Drop tokens equal to one of ``words``, ignoring case; order and repeats stay."""
    stop = F.array(*[F.lit(w.lower()) for w in words])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stop, F.lower(t)))


def classifier_tokens(text: Column | str) -> Column:
    """Tokens the classifier counts: ``word_tokens`` without the stop words."""
    return remove_stop_words(word_tokens(text))


def ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Adjacent ``n`` tokens joined by one space; fewer than ``n`` tokens give ``[]``.

    Built from shifted slices with ``zip_with``, so each row is scanned a
    constant number of times whatever its length.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    t = _col(tokens)
    if n == 1:
        return t
    size = F.size(t)
    width = size - (n - 1)
    grams = F.slice(t, 1, F.greatest(width, F.lit(0)))
    for k in range(1, n):
        grams = F.zip_with(grams, F.slice(t, k + 1, F.greatest(width, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(size < n, _empty_strings()).otherwise(grams)


def term_counts(tokens: Column | str) -> Column:
    """Distinct tokens of a row with their number of occurrences.

    Returns ``array<struct<term string, n int>>`` sorted by term. The array is
    sorted once and run lengths are read off neighbouring positions, so the
    cost per row is O(n log n) and no shuffle is needed to count terms per row.
    """
    s = F.array_sort(_col(tokens))
    n = F.size(s)
    nxt = F.concat(F.slice(s, 2, F.greatest(n - 1, F.lit(0))), F.array(F.lit(None).cast("string")))
    is_end = F.zip_with(s, nxt, lambda a, b: b.isNull() | (a != b))
    end_pos = F.filter(F.transform(is_end, lambda e, i: F.when(e, i).otherwise(F.lit(-1))), lambda i: i >= 0)
    terms = F.filter(F.zip_with(s, is_end, lambda a, e: F.when(e, a)), lambda x: x.isNotNull())
    prev_end = F.concat(F.array(F.lit(-1)), F.slice(end_pos, 1, F.greatest(F.size(end_pos) - 1, F.lit(0))))
    counts = F.zip_with(end_pos, prev_end, lambda e, p: e - p)
    pairs = F.zip_with(terms, counts, lambda t, c: F.struct(t.alias("term"), c.cast("int").alias("n")))
    return F.when(n == 0, F.array().cast("array<struct<term:string,n:int>>")).otherwise(pairs)


def clean_whitespace(text: Column | str) -> Column:
    """Replace each newline and each tab by one space; nothing else changes."""
    return F.translate(_col(text), "\n\t", "  ")


def strip_urls(text: Column | str) -> Column:
    """Delete every match of the collector's link pattern, without a cap."""
    return F.regexp_replace(_col(text), URL_PATTERN, "")


def collapse_repeats(text: Column | str, max_unit: int = 4) -> Column:
    """Cut runs of three or more copies of a 1..max_unit code-point unit to two.

    Units are tried in increasing size, each pass on the previous result:
    ``soooo`` -> ``soo``, ``hahahaha`` -> ``haha``, ``1000000`` -> ``100``.
    ``(?d)`` makes ``.`` stop only at a newline, so a unit never spans one.
    """
    c = _col(text)
    for k in range(1, max_unit + 1):
        c = F.regexp_replace(c, "(?d)(.{%d})\\1{2,}" % k, "$1$1")
    return c


def clean_text(text: Column | str, urls: bool = True, whitespace: bool = True, repeats: bool = True) -> Column:
    """The collector's cleaning: links, then newlines and tabs, then repeats."""
    c = _col(text)
    if urls:
        c = strip_urls(c)
    if whitespace:
        c = clean_whitespace(c)
    if repeats:
        c = collapse_repeats(c)
    return c


def text_length(text: Column | str) -> Column:
    """Number of Unicode code points (an emoji with a variation selector is two)."""
    return F.length(_col(text))


def render_tokens(tokens: Column | str) -> Column:
    """``[a,b]``: tokens joined by commas in brackets; a null token is ``None``."""
    return F.concat(F.lit("["), F.array_join(_col(tokens), ",", "None"), F.lit("]"))


def hashtags(words: Column | str) -> Column:
    """Words that start with ``#``; trailing punctuation stays part of the tag."""
    return F.filter(_col(words), lambda w: w.startswith("#"))
