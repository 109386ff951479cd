"""Choosing documents by the cross-entropy difference of two language models.

A target model (documents known to be good) and a background model (all
documents) are bigram models over all words of the corpus. A document's score is the
mean over its words of the target model's loss less the background model's: low scores
read more like the target.

A word ``a`` after a word ``b`` has the probability (c(b, a) + PRIOR * p(a)) / (c(b) + PRIOR),
with c for counts and p(a) for the word's share of the text: pairs are trusted as far as
their first word is known. Words and pairs that make up a fixed share of the corpus are few,
so every task knows their counts. The occurrences of all others are brought together by
word or pair, where they are counted and scored, and their losses go back to the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import binary_array, mix, small_side, staged, starts_of, text_bytes, text_chunks

#: Words and pairs are frequent if they make up one part in so many of the corpus.
WORD_SHARE, PAIR_SHARE = 200_000, 4_000_000
#: Weight of single words against the counts of pairs.
PRIOR = 5.0
#: Words or pairs that a task holds before it hands them on.
HELD = 1_000_000
#: Occurrences of rare words and pairs that are scored together.
TOGETHER = 2_000_000
#: Stands for the start of a text, which no word equals.
START = b""
#: Ids from here on are hashes of rare words; lower ones number the frequent words.
RARE = 1 << 63


class Vocabulary(dict):
    """Ids of all words: only those of frequent words are stored."""

    def __missing__(self, word: bytes) -> int:
        return xxhash.xxh3_64_intdigest(word) | RARE

    def pairs(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the word before each word and of the word itself, and the words of each text."""
        texts = [t.lower().split() for t in text_bytes(chunk)]
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        after = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.uint64, int(counts.sum()))
        before = np.roll(after, 1)
        before[(np.cumsum(counts) - counts)[counts > 0]] = self[START]
        return before, after, counts


@dataclass
class Model:
    """One model's counts: words in all, different words, and how often each frequent word occurs."""

    total: int
    different: int
    words: np.ndarray

    def single(self, n: np.ndarray) -> np.ndarray:
        """What words that occur ``n`` times add to the counts of their pairs."""
        return PRIOR * (n + 1) / (self.total + self.different)

    def loss(self, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Of pairs that occur ``pairs`` times and whose second word occurs ``words`` times,
        without the part of the first word."""
        return -np.log(pairs + self.single(words))

    def first(self, n: np.ndarray) -> np.ndarray:
        """The part of a first word that occurs ``n`` times."""
        return np.log(n + PRIOR)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[bytes] = Counter()
    good: Counter[bytes] = Counter()

    def show() -> pa.RecordBatch:
        columns = [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64()), pa.array([good[w] for w in held], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n", "in_target"])

    for chunk in text_chunks(batches):
        for text, chosen in zip(text_bytes(chunk), chunk.column("in_target").to_pylist(), strict=True):
            if words := text.lower().split():
                words.append(START)
                held.update(words)
                if chosen:
                    good.update(words)
        if len(held) > HELD:
            yield show()
            held.clear()
            good.clear()
    yield show()


def _frequent_words(marked: DataFrame) -> tuple[Vocabulary, list[Model]]:
    """Ids of the frequent words, and the counts of the target and the background model."""
    counted = marked.mapInArrow(_count_words, "word binary, n long, in_target long")
    words = staged(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("in_target").alias("in_target")), "lm_scoring")
    start = F.col("word") == F.lit(START)
    different, total, in_target = (x or 0 for x in words.where(~start).agg(F.count("*"), F.sum("n"), F.sum("in_target")).first())
    kept = words.where(start | (F.col("n") >= max(2, total / WORD_SHARE))).orderBy("word").toArrow()
    vocabulary = Vocabulary((w, k) for k, w in enumerate(kept.column("word").to_pylist() or [START]))
    counts = {c: kept.column(c).to_numpy() for c in ("n", "in_target")}
    return vocabulary, [Model(in_target, different, counts["in_target"]), Model(total, different, counts["n"])]


def _frequent_pairs(marked: DataFrame, vocabulary, words: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the frequent pairs in ascending order, and their counts in the target and in all.

    Both words of a frequent pair are frequent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def show() -> pa.RecordBatch:
            marks, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(marks >> 1), pa.array(n), pa.array(np.where(marks & 1, n, 0))], names=["pair", "n", "in_target"])

        for chunk in text_chunks(batches):
            before, after, counts = vocabulary.value.pairs(chunk)
            marks = np.repeat(chunk.column("in_target").to_numpy(zero_copy_only=False), counts)
            both = (before < RARE) & (after < RARE)
            held.append((before[both].astype(np.int64) * words + after[both].astype(np.int64)) << 1 | marks[both])
            if sum(map(len, held)) > 4 * HELD:
                yield show()
                held.clear()
        if held:
            yield show()

    pairs = marked.mapInArrow(count, "pair long, n long, in_target long").groupBy("pair").agg(F.sum("n").alias("n"), F.sum("in_target").alias("in_target"))
    known = pairs.where(F.col("n") >= max(2, total / PAIR_SHARE)).orderBy("pair").toArrow()
    return tuple(known.column(c).to_numpy() for c in ("pair", "in_target", "n"))


def _places(names: np.ndarray, before: np.ndarray, after: np.ndarray, words: int) -> np.ndarray:
    """Index of each pair among the frequent ones, or -1."""
    if not len(names):
        return np.full(len(before), -1)
    both = (before < RARE) & (after < RARE)
    pair = np.where(both, before * np.uint64(words) + after, 0).astype(np.int64)
    at = np.minimum(np.searchsorted(names, pair), len(names) - 1)
    return np.where(both & (names[at] == pair), at, -1)


def _score_rest(marked: DataFrame, vocabulary, names, models, words: int, total: int) -> DataFrame:
    """Losses of all words in pairs that aren't frequent: row, n (such words), target, background.

    A rare word's occurrences lie in one part, and so do those of a pair of frequent words.
    Each batch of occurrences gets the losses of its documents back from every part as one row.
    """
    parts = np.uint64(total // TOGETHER + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def show() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            before, after = tokens[:, 0], tokens[:, 1]
            part = mix(np.where(after < RARE, before + mix(after), after)) % parts
            order = np.argsort(part, kind="stable")
            part = part[order].astype(np.int64)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            cut = binary_array(tokens[order].view(np.uint8).ravel(), np.append(starts, len(part)) * 24)
            #: A batch is named by its first document.
            batch = np.full(len(starts), tokens[0, 2]).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(batch), pa.array(part[starts]), cut], names=["batch", "part", "tokens"])

        for chunk in text_chunks(batches):
            before, after, counts = vocabulary.value.pairs(chunk)
            followed = np.ones(len(after), np.int64)
            followed[(np.cumsum(counts) - 1)[counts > 0]] = 0
            row = chunk.column("row").to_numpy() << 2 | chunk.column("in_target").to_numpy(zero_copy_only=False).astype(np.int64) << 1
            row = (np.repeat(row, counts) | followed).view(np.uint64)
            rest = _places(names.value, before, after, words) < 0
            held.append(np.column_stack((before[rest], after[rest], row[rest])))
            if sum(map(len, held)) > HELD:
                yield show()
                held.clear()
        if sum(map(len, held)):
            yield show()

    def settle(table: pa.Table) -> pa.Table:
        cells = table.column("tokens").to_pylist()
        before, after, row = np.frombuffer(b"".join(cells), np.uint64).reshape(-1, 3).T
        chosen, followed = (row >> np.uint64(1) & np.uint64(1)).astype(np.float64), row & np.uint64(1)
        rare = after >= RARE
        pair = np.unique(before + mix(after), return_inverse=True)[1]
        word = np.unique(after[rare], return_inverse=True)[1]
        row = row.view(np.int64) >> 2
        #: The words of one document follow each other in each batch.
        begins = starts_of(np.fromiter(map(len, cells), np.int64, len(cells)) // 24)
        change = np.diff(row, prepend=0) != 0
        change[begins] = True
        starts = np.flatnonzero(change)
        sums = [row[starts], np.diff(starts, append=len(row))]
        for model, weights in zip(models.value, (chosen, np.ones(len(row))), strict=True):
            n = np.zeros(len(row))
            n[~rare] = model.words[after[~rare].astype(np.int64)]
            n[rare] = np.bincount(word, weights[rare])[word]
            loss = model.loss(np.bincount(pair, weights)[pair], n) + np.where(rare, followed * model.first(n), 0)
            sums.append(np.add.reduceat(loss, starts).view(np.int64))
        cut = np.append(np.searchsorted(starts, begins), len(starts)) * 32
        return pa.table([table.column("batch"), binary_array(np.column_stack(sums).view(np.uint8).ravel(), cut)], names=["batch", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = np.frombuffer(b"".join(table.column("sums").to_pylist()), np.int64).reshape(-1, 4)
        rows, of = np.unique(sums[:, 0], return_inverse=True)
        target, background = (np.bincount(of, np.ascontiguousarray(sums[:, k]).view(np.float64)) for k in (2, 3))
        return pa.table([rows, np.bincount(of, sums[:, 1]).astype(np.int64), target, background], names=["row", "n", "target", "background"])

    settled = marked.mapInArrow(deal, "batch long, part long, tokens binary").groupBy("part").applyInArrow(settle, "batch long, sums binary")
    losses = settled.groupBy("batch").applyInArrow(add, "row long, n long, target double, background double")
    return losses.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n", "target", "background")])


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score every document by two models fitted on the corpus itself.

    ``docs`` has doc_id and text; ``target`` has the doc_id of each document that
    the target model learns from (repeats count once). Returns one row per row:
    doc_id, n_words, target_loss, background_loss (nats per word) and difference.
    A text without words has null losses.
    """
    share = docs.sparkSession.sparkContext.broadcast
    docs = docs.select(F.shiftright(F.xxhash64("doc_id", "text"), 2).alias("row"), F.col("doc_id").cast("long"), "text")
    chosen = staged(target.select(F.col("doc_id").cast("long").alias("id")).where("id is not null").distinct(), "lm_scoring")
    marked = docs.join(small_side(chosen), F.col("doc_id") == F.col("id"), "left").select("row", "text", F.col("id").isNotNull().alias("in_target"))

    vocabulary, both = _frequent_words(marked)
    words, total, vocabulary = len(vocabulary), both[1].total, share(vocabulary)
    names, *counts = _frequent_pairs(marked, vocabulary, words, total)
    known = share([(m.first(m.words), m.loss(n, m.words[names % words])) for m, n in zip(both, counts, strict=True)])
    names, models = share(names), share(both)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            before, after, counts = vocabulary.value.pairs(chunk)
            at = _places(names.value, before, after, words)
            text = np.repeat(np.arange(len(counts)), counts)
            frequent, met = before < RARE, at >= 0
            sums = [np.bincount(text[frequent], first[before[frequent].astype(np.int64)], len(counts)) + np.bincount(text[met], pair[at[met]], len(counts)) for first, pair in known.value]
            rest = np.bincount(text[~met], minlength=len(counts))
            yield pa.RecordBatch.from_arrays([chunk.column("row"), chunk.column("doc_id"), *map(pa.array, (counts, rest, *sums))], names=["row", "doc_id", "n_words", "n_rest", "known_target", "known_background"])

    scored = docs.mapInArrow(score, "row long, doc_id long, n_words long, n_rest long, known_target double, known_background double")
    scored = scored.join(_score_rest(marked, vocabulary, names, models, words, total), "row", "left")
    #: Rows equal in doc_id and text share their sums, so each takes its part.
    loss = lambda c: F.when(F.col("n_words") > 0, F.round((F.col(f"known_{c}") + F.coalesce(F.col(c) * F.col("n_rest") / F.col("n"), F.lit(0.0))) / F.col("n_words"), 9))
    scored = scored.select("doc_id", "n_words", loss("target").alias("target_loss"), loss("background").alias("background_loss"))
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
