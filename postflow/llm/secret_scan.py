"""Secrets in texts: known forms, and strings too random to be words.

All positions count code points; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import let

#: Kind: pattern, group whose length counts, least length. Letters of the first in either case.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = [*FORMS, "entropy"]

#: Strings that may be random: runs of these characters that hold a digit.
WINDOW = 20
CANDIDATES = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
#: Character classes, narrowest first, and the bits per character of a random window.
CLASSES = [(r"^[0-9]+$", 3.0), (r"^[0-9A-Fa-f]+$", 3.1), (r"^[0-9a-z]+$|^[0-9A-Z]+$", 3.6), (r"", 3.8)]
#: Random-looking strings that aren't secret: UUIDs, names of examples, dates and times.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|sample|dummy|placeholder|^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _found(text: Column, pattern: str, group: int, keep, span) -> Column:
    """Spans of the matches of ``pattern`` that ``keep``, given the text of
    ``group``, accepts. Lengths of what lies between the matches give positions."""
    pattern = F.lit(pattern)
    all_matches = F.regexp_extract_all(text, pattern, F.lit(0))
    zipped = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        all_matches.alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        end = begin + F.length(m["match"])
        more = F.when(F.coalesce(keep(m["value"]), F.lit(False)), F.concat(state["spans"], span(begin, m["match"]))).otherwise(state["spans"])
        return F.struct(F.coalesce(end, begin).alias("at"), more.alias("spans"))

    return F.when(F.size(all_matches) > 0, F.aggregate(zipped, start, step)["spans"]).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def _span(start: Column, kind: str, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.cast("int").alias("end"))


def most_random_window(value: Column) -> Column:
    """Highest Shannon entropy, in bits per character, of the windows of ``value``.

    With n of a character in the window, the entropy is log2(w) - sum(n log2 n) / w.
    When the window moves, only the counts of the character that enters and of the
    one that leaves change the sum.
    """
    share = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def slide(chars: Column) -> Column:
        count = lambda window, c: F.size(window) - F.size(F.array_remove(window, c))

        def step(state: Column, i: Column) -> Column:
            enters = F.get(chars, i)
            rest = F.slice(chars, F.greatest(i - (WINDOW - 2), F.lit(1)), F.least(i, F.lit(WINDOW - 1)))
            more = count(rest, enters)
            leaves = F.get(chars, i - WINDOW)
            less = F.when(i >= WINDOW, count(rest, leaves)).otherwise(F.lit(-1))
            total = state["sum"] + share(more + 1) - share(more) - share(less + 1) + share(less)
            full = F.when(i >= WINDOW - 1, F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(total.alias("sum"), full.alias("least"))

        start = F.struct(F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step)["least"]

    return F.log2(F.lit(float(WINDOW))) - let(F.split(value, ""), slide) / WINDOW


def find_secrets(docs: DataFrame, allowed: str = ALLOWED) -> DataFrame:
    """Find secrets in every whole text of ``docs`` (doc_id, text).

    Returns one row per row: doc_id and spans, an array of (start, kind, end)
    ordered by start, then kind; kind is an index into KINDS. Spans of the known
    forms are always there. Further strings with a window of high entropy for
    their character class are added unless they match ``allowed`` or overlap a
    known form. A null or empty text has no spans; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    known = [_found(text, p, g, lambda v, n=n: F.length(v) >= n, lambda at, m, k=k: F.array(_span(at, k, at + F.length(m)))) for k, (p, g, n) in FORMS.items()]

    def random(value: Column) -> Column:
        limit = F.lit(CLASSES[-1][1])
        for pattern, bits in reversed(CLASSES[:-1]):
            limit = F.when(value.rlike(pattern), F.lit(bits)).otherwise(limit)
        return F.when(value.rlike(allowed), F.lit(False)).otherwise(most_random_window(value) >= limit)

    extra = _found(text, CANDIDATES, 0, random, lambda at, m: F.array(_span(at, "entropy", at + F.length(m))))
    rows = docs.select("doc_id", F.concat(*known).alias("known"), extra.alias("extra"))
    apart = lambda e: ~F.exists("known", lambda k: (k["start"] < e["end"]) & (e["start"] < k["end"]))
    return rows.select("doc_id", F.sort_array(F.concat("known", F.filter("extra", apart))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
