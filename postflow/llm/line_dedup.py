"""Removing lines that repeat across the corpus, also with small changes.

Lines are normalised to their words in lower case without punctuation. Equal lines
collapse first. The rest meet in blocks, each named by the SimHash of a part of the line's
words: of all but one in a short line, and of those that fall into one class by their
hashes in a longer one. A changed word touches few parts, so by the pigeonhole principle
others still agree. The edit similarity of the normalised lines then decides. Of each
connected group one occurrence stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import fresh, mix, small_side, staged, starts_of, text_bytes, text_chunks
from postflow.llm.linking import components, similar_links

#: Least edit similarity: 1 - distance / length of the longer line.
LEAST_SIMILARITY = 0.9
#: Lines of up to so many words are short; those of just as many have both kinds of blocks.
SHORT = 16
#: Blocks of a longer line, and the distinct words that name one at least. Longer lines
#: have more classes, of about twice as many words, but no more blocks.
BLOCKS, LEAST_WORDS = 8, 4

#: ASCII characters other than letters, digits and white space, and the same beyond ASCII.
_MARKS = bytes(c for c in range(128) if not chr(c).isalnum() and c not in b" \t\n\v\f\r")
_OTHER_MARKS = re.compile(r"[^\x00-\x7f\w]+")
#: A random value for each byte; a word's hash sums them, each times a power of an odd number.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_POWER = np.uint64(0x9E3779B97F4A7C13)
#: Whether a byte begins a character other than white space.
_BEGINS = np.array([c > 32 and c & 0xC0 != 0x80 for c in range(256)])


def normal_text(text: bytes) -> bytes:
    """Lower case; letters, digits and white space only."""
    if not text.isascii():
        text = _OTHER_MARKS.sub("", text.decode().lower()).encode()
    return text.lower().translate(None, _MARKS)


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a normal text begins, and its hash."""
    inside = text > 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    begins, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(begins):
        return begins, np.zeros(0, np.uint64)
    letters, starts = text[inside], starts_of(sizes)
    powers = np.cumprod(np.full(sizes.max(), _POWER))
    sums = np.add.reduceat(_BYTE_VALUES[letters] * powers[np.arange(len(letters)) - np.repeat(starts, sizes)], starts)
    return begins, mix(sums)


def simhashes(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of hashes the 64 bits that most of them have."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    half = sizes[:, None] // 2
    if sizes.max() < 256:
        #: Eight counts of a byte each are added at once.
        most = np.add.reduceat(bits.view(np.uint64), starts, axis=0).view(np.uint8) > half.astype(np.uint8)
    else:
        most = np.add.reduceat(bits, starts, axis=0, dtype=np.int64) > half
    return np.packbits(most, axis=1).view(np.uint64).ravel()


def _without_one(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and name of the blocks of short lines: each word is left out once, and none."""
    every = np.arange(len(counts))
    if not len(counts):
        return every, hashes
    line, left = np.repeat(every, counts), np.repeat(counts, counts) - 1
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduceat(bits.view(np.uint64), starts_of(counts), axis=0).view(np.uint8)
    names = np.packbits(ones[line] - bits > (left // 2).astype(np.uint8)[:, None], axis=1).view(np.uint64).ravel()
    #: A single word says too little about a line.
    some = left > 1
    return np.concatenate((line[some], every)), np.concatenate((names[some], simhashes(hashes, starts_of(counts), counts)))


def _by_class(hashes: np.ndarray, counts: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and name of the blocks of longer lines, whose words fall into ``classes``, a power of two."""
    of = hashes & np.uint64(classes - 1)
    inside = np.flatnonzero(of < BLOCKS)
    block = np.repeat(np.arange(len(counts)) * BLOCKS, counts)[inside] + of[inside].astype(np.int64)
    #: The block and 36 bits of the word, so that equal words of a block come together.
    words = np.sort((block << 36) + (hashes[inside] >> np.uint64(28)).astype(np.int64))
    words = words[np.diff(words, prepend=-1) != 0]
    block, hashes = words >> 36, mix(words.astype(np.uint64) & np.uint64((1 << 36) - 1))
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    met, sizes = block[starts], np.diff(starts, append=len(block))
    some = sizes >= LEAST_WORDS
    names = simhashes(hashes[np.repeat(some, sizes)], starts_of(sizes[some]), sizes[some])
    return met[some] // BLOCKS, mix(names + mix((met[some] % BLOCKS + BLOCKS * classes).astype(np.uint64)))


def _ranges(longest: int) -> Iterator[tuple[int, int, int]]:
    """Number of classes for lines of so many words at least and at most. Ranges overlap,
    so that lines of nearly equal length share one."""
    yield 4, SHORT, 40
    classes = BLOCKS
    while (least := 4 * classes - classes // 4) <= longest:
        yield classes, least, 8 * classes + classes // 4
        classes *= 2


def buckets(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the blocks of all lines, line after line, and their number for each line."""
    found = []
    for classes, least, most in [(0, 0, SHORT), *_ranges(counts.max(initial=0))]:
        chosen = (counts >= least) & (counts <= most)
        part = hashes[np.repeat(chosen, counts)], counts[chosen]
        of, names = _by_class(*part, classes) if classes else _without_one(*part)
        found.append((np.flatnonzero(chosen)[of], names))
    of, names = (np.concatenate(x) for x in zip(*found, strict=True))
    return names[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(counts))


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance; each bit of the integers is a column (Myers, 1999)."""
    ahead = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[ahead:], b[ahead:]
    behind = next((k for k, (x, y) in enumerate(zip(reversed(a), reversed(b), strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - behind], b[: len(b) - behind]
    if not a or not b:
        return max(len(a), len(b))
    where: dict[str, int] = {}
    for k, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << k
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, score = every, 0, len(a)
    for c in b:
        equal = where.get(c, 0)
        vertical = equal | down
        level = (((equal & up) + up) ^ up) | equal
        rises, falls = down | (every & ~(level | up)), up & level
        score += bool(rises & last) - bool(falls & last)
        rises, falls = (rises << 1 | 1) & every, falls << 1 & every
        up, down = falls | (every & ~(vertical | rises)), rises & vertical
    return score


def _places(words: list[str]) -> dict[str, int]:
    """The place of each word that occurs once, and -1 for the others."""
    places: dict[str, int] = {}
    for k, w in enumerate(words):
        places[w] = -1 if w in places else k
    return places


def edits_between_words(x: list[str], here: dict[str, int], b: str, most: float, enough: float = 0) -> float:
    """Edits that turn the words ``x`` (with their places) into the line ``b`` and keep the
    words that each has once, as many as are in the same order.

    That is hardly ever more than the edit distance, and only the text between those words
    has to be compared. Stops when there are surely more than ``most``, or surely no more
    than ``enough``, and returns a bound then.
    """
    y = b.split(" ")
    there = _places(y)
    #: Longest increasing run: the last place of the best run of each length, and the run.
    lasts: list[int] = []
    runs: list[tuple] = []
    for word, i in here.items():
        if i >= 0 and (j := there.get(word, -1)) >= 0:
            if not lasts or j > lasts[-1]:
                runs.append((i, j, runs[-1] if runs else None))
                lasts.append(j)
            else:
                k = bisect_left(lasts, j)
                lasts[k] = j
                runs[k] = i, j, runs[k - 1] if k else None
    run, i, j = runs[-1] if runs else None, len(x), len(y)
    between, least, total = [], 0, 0
    while (i, j) != (-1, -1):
        until = i, j
        i, j, run = run or (-1, -1, None)
        if (i + 1, j + 1) != until:
            one, other = " ".join([*x[i + 1 : until[0]], ""]), " ".join([*y[j + 1 : until[1]], ""])
            low, high = sorted((len(one), len(other)))
            between.append((high, low, one, other))
            least, total = least + high - low, total + high
    #: The longest texts tell most.
    for high, low, one, other in sorted(between, reverse=True):
        if least > most:
            return least
        if total <= enough:
            break
        edits = edit_distance(one, other)
        least, total = least + edits - (high - low), total + edits - high
    return total


def most_edits(size):
    """Most edits between linked lines, of which the longer has ``size`` characters."""
    return (1 - LEAST_SIMILARITY) * size + 1e-6


def spectrum(line: bytes) -> bytes:
    """How often the characters of a line fall into each of 32 classes. An edit
    changes at most two of the counts, each by one."""
    letters = np.frombuffer(line, np.uint8)
    counts = np.bincount(letters[(letters & 0xC0) != 0x80] & 31, minlength=32)
    return np.minimum(counts, 65535).astype(np.uint16).tobytes()


def similar_lines(one: bytes, others: list[bytes]) -> list[bool]:
    """Which lines link: the spectra (the first 64 bytes) sort most others out
    before edits are counted."""
    if not others:
        return []
    spectra = np.frombuffer(b"".join([o[:64] for o in others]), np.uint16).reshape(-1, 32).astype(np.int32)
    apart = np.abs(spectra - np.frombuffer(one[:64], np.uint16)).sum(axis=1)
    sizes = np.fromiter(map(len, others), np.int64, len(others))
    near = apart <= 2 * most_edits(np.maximum(sizes, len(one)) - 64)
    if not near.any():
        return [False] * len(others)
    line = one[64:].decode()
    words = line.split(" ")
    places = _places(words)

    def alike(other: str) -> bool:
        most = most_edits(max(len(line), len(other)))
        return abs(len(line) - len(other)) <= most and edits_between_words(words, places, other, most, most) <= most

    return [bool(n) and alike(o[64:].decode()) for n, o in zip(near, others, strict=True)]


@dataclass
class Lines:
    """The lines with a word of some texts: their text's row, number in it, word
    hashes and word counts, and length."""

    rows: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


def lines_of(texts: list[bytes]) -> Lines:
    """Lines of normal texts."""
    joined = np.frombuffer(b"\n".join(texts), np.uint8)
    begins, hashes = word_hashes(joined)
    line, counts = np.unique(np.searchsorted(np.flatnonzero(joined == 10), begins), return_counts=True)
    first = starts_of(np.fromiter((t.count(b"\n") + 1 for t in texts), np.int64, len(texts)))
    rows = np.searchsorted(first, line, side="right") - 1
    if not len(line):
        return Lines(rows, line, hashes, counts, counts)
    sizes = np.add.reduceat(_BEGINS[joined], begins[starts_of(counts)], dtype=np.int64) + counts - 1
    return Lines(rows, line - first[rows], hashes, counts, sizes)


def _keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Names each line by its sequence of words."""
    place = np.arange(len(hashes)) - np.repeat(starts_of(counts), counts)
    tied = mix(hashes + mix(place.astype(np.uint64) + np.uint64(1)))
    return mix(np.add.reduceat(tied, starts_of(counts)) ^ counts.astype(np.uint64)).astype(np.int64)


def _with_row(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Find the lines of ``docs`` (doc_id, text) that repeat an earlier one.

    Returns row (a hash of doc_id and text), doc_id, line (from 0) and first_doc,
    the document that keeps the group's occurrence: the one with the smallest
    doc_id (null first), there the first line. Lines without a letter or digit
    never count as repeats. Rows equal in doc_id and text count as one document.
    """
    job = "line_dedup"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            lines = lines_of([normal_text(t) for t in text_bytes(chunk)])
            if len(lines.rows):
                names, each = buckets(lines.hashes, lines.counts)
                rows = pa.array(lines.rows)
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("row").take(rows), chunk.column("doc_id").take(rows), pa.array(lines.numbers.astype(np.int32)), pa.array(_keys(lines.hashes, lines.counts)),
                     pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(each))).astype(np.int32), names.astype(np.int64)), pa.array(lines.sizes)],
                    names=["row", "doc_id", "line", "key", "buckets", "size"],
                )

    found = staged(_with_row(docs).mapInArrow(find, "row long, doc_id long, line int, key long, buckets array<long>, size long"), job)
    lines = found.select("row", "doc_id", "line", "key")
    place = F.struct("doc_id", "row", "line")
    unique = staged(lines.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")), job)
    #: Lines too short for a single edit link only if they are equal.
    members = found.where(most_edits(F.col("size")) >= 1).select(F.explode("buckets").alias("bucket"), F.col("key").alias("id"))

    def payloads(ids: DataFrame) -> DataFrame:
        """Spectrum and text of the lines ``ids``, read where each occurs first."""

        def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                found = []
                for text, wanted in zip(text_bytes(chunk), chunk.column("wanted").to_pylist(), strict=True):
                    lines = text.split(b"\n")
                    found += [(w["id"], b" ".join(normal_text(lines[w["line"]]).split())) for w in wanted]
                payload = pa.array([spectrum(line) + line for _, line in found], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), payload], names=["id", "payload"])

        places = unique.join(ids, F.col("key") == F.col("id"), "left_semi").select("first.*", F.col("key").alias("id"))
        places = staged(places.groupBy("row").agg(F.collect_list(F.struct("line", "id")).alias("wanted")), job)
        return _with_row(docs).join(small_side(places), "row").select("text", "wanted").mapInArrow(show, "id long, payload binary").dropDuplicates(["id"])

    links = similar_links(members, payloads, similar_lines, job)
    groups = components(links, job)
    heads = unique.join(groups.withColumnRenamed("id", "key"), "key").select("key", "first", "group")
    heads = heads.join(heads.groupBy("group").agg(F.min("first").alias("head")), "group").select("key", "head")
    #: A line that occurs once and links with none isn't a repeat.
    heads = unique.join(heads, "key", "left").where("head is not null or first < last").select("key", F.coalesce("head", "first").alias("head"))
    rest = lines.join(heads, "key").where(~place.eqNullSafe(F.col("head")))
    return rest.select("row", "doc_id", "line", F.col("head.doc_id").alias("first_doc"))


def line_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_lines, and dropped, the numbers of
    its repeated lines in ascending order. A null text has no lines."""
    found = repeated_lines(docs).groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("dropped"))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"))
    return rows.join(found, "row", "left").select("doc_id", "n_lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without its repeated lines, with all its columns.

    A document of which no line with a word is left goes, unless it had none
    before.
    """
    found = repeated_lines(docs).groupBy("row").agg(F.collect_set("line").alias("dropped"))
    row, dropped = fresh(docs, "row"), fresh(docs, "dropped")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text")).join(found.select(F.col("row").alias(row), F.col("dropped").alias(dropped)), row, "left")
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda x, i: ~F.array_contains(dropped, i)), "\n")
    text = F.when(F.col(dropped).isNull(), F.col("text")).otherwise(left)
    rows = rows.withColumn("text", text).where(F.col(dropped).isNull() | F.col("text").rlike(r"[\p{L}\p{N}]"))
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns])
