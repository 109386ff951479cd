"""Benchmark items that leaked into training texts.

The items form a BM25 inverted index; every passage of every document queries it.
As in block-max WAND, the largest weight a term has in any item, then in a block of
items, bounds what a passage can score, so most passages and blocks drop out
before postings are read. Scores are relative to the item's own: 1 means that the
passage holds all its terms. Items above the threshold are verified: the passage must
hold both question and answer, by their word sequences or as a whole with few words
changed.
"""

from __future__ import annotations

import pickle
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import staged, starts_of, text_chunks

#: Least score of a passage, relative to the item's own.
LEAST_SCORE = 0.6
#: Least share of the question's, and of the answer's, five-word sequences.
WORDS, LEAST_OVERLAP = 5, 0.75
#: An index holds at most about so many items and bytes of text; more items make more indexes.
INDEX_ITEMS, INDEX_BYTES = 4096, 16 << 20
BLOCK_ITEMS = 16
K1, B = 1.2, 0.75
_OTHER = re.compile(r"[\W_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return [w for w in (_OTHER.sub("", w) for w in (text or "").lower().split()) if w]


def sequences(words: list[str]) -> set[tuple[str, ...]]:
    """Distinct runs of five words; all words as one run if there are fewer."""
    return {tuple(words[k : k + WORDS]) for k in range(max(1, len(words) - WORDS + 1))} if words else set()


def changed_words(part: list[str], words: list[str]) -> int:
    """Fewest words to add, drop or replace in ``part`` so that ``words`` hold it in
    one piece; each bit of the integers is a word of ``part`` (Myers, 1999)."""
    where: dict[str, int] = {}
    for k, w in enumerate(part):
        where[w] = where.get(w, 0) | 1 << k
    every, last = (1 << len(part)) - 1, 1 << len(part) >> 1
    up, down, score = every, 0, len(part)
    least = score
    for w in words:
        equal = where.get(w, 0)
        vertical = equal | down
        level = (((equal & up) + up) ^ up) | equal
        rises, falls = down | (every & ~(level | up)), up & level
        score += bool(rises & last) - bool(falls & last)
        least = min(least, score)
        rises, falls = rises << 1 & every, falls << 1 & every
        up, down = falls | (every & ~(vertical | rises)), rises & vertical
    return least


def split_item(text: Column) -> tuple[Column, Column]:
    """Question and answer of an item written as one text: its last sentence is
    the answer; a single sentence is the question."""
    answer = F.regexp_extract(text, r"[.?!:]\s+([^.?!:]*[^.?!:\s][^.?!:]*[.?!]?\s*)$", 1)
    return F.substring(text, F.lit(1), F.length(text) - F.length(answer)), answer


class Terms(dict):
    """Raw word to the number of its term: -1 if no item has it, -2 if no letter
    or digit is left of it."""

    def __init__(self, terms: dict[str, int], limit: int = 1_000_000):
        super().__init__()
        self.terms, self.limit = terms, limit
        self.names, self.values = pa.array(list(terms), pa.string()), np.array([*terms.values(), -1])

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        plain = _OTHER.sub("", word.decode().lower())
        value = self[word] = self.terms.get(plain, -1) if plain else -2
        return value

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Numbers of all ``words``. Arrow finds those of ASCII letters and digits between marks."""
        plain = pc.ascii_trim(pc.ascii_lower(words), string.punctuation)
        found = self.values[pc.fill_null(pc.index_in(plain, self.names), -1).to_numpy()]
        others = pc.invert(pc.ascii_is_alnum(plain)).to_numpy(zero_copy_only=False)
        found[others] = [self[w] for w in words.filter(pa.array(others)).cast(pa.binary()).to_pylist()]
        return found


@dataclass
class Index:
    """Items, and for each block the weights of its terms."""

    items: list[int | None]
    parts: list[tuple[list[str], list[str]]]
    terms: dict[str, int]
    passage: int
    most: np.ndarray
    block_most: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    @classmethod
    def build(cls, rows: list, documents_with: dict[str, int], items: int, mean_length: float) -> Index:
        """rows: item_id, question, answer; documents_with: items that hold each term."""
        split = [(words_of(question), words_of(answer)) for _, question, answer in rows]
        terms = {t: k for k, t in enumerate(sorted({w for q, a in split for w in q + a}))}
        blocks = -(-len(rows) // BLOCK_ITEMS)
        block_most = np.zeros((len(terms), blocks), np.float32)
        made = []
        for b in range(blocks):
            postings: dict[int, np.ndarray] = {}
            for k, (question, answer) in enumerate(split[b * BLOCK_ITEMS : (b + 1) * BLOCK_ITEMS]):
                counts = Counter(question + answer)
                length = K1 * (1 - B + B * counts.total() / mean_length)
                weight = {t: np.log1p((items - documents_with[t] + 0.5) / (documents_with[t] + 0.5)) * n * (K1 + 1) / (n + length) for t, n in counts.items()}
                own = sum(weight.values())
                for t, w in weight.items():
                    postings.setdefault(terms[t], np.zeros(BLOCK_ITEMS, np.float32))[k] = w / own
            at = np.full(len(terms), -1, np.int32)
            at[list(postings)] = np.arange(len(postings))
            table = np.array(list(postings.values()), np.float32).reshape(-1, BLOCK_ITEMS)
            block_most[list(postings), b] = table.max(axis=1)
            made.append((at, table))
        passage = 2 * max((len(q) + len(a) for q, a in split), default=1)
        return cls([item_id for item_id, _, _ in rows], split, terms, passage, block_most.max(axis=1), block_most, made)

    def search(self, terms: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(text, first word, item, score) of every passage and item above the
        threshold. Passages overlap by half, so each item fits into one."""
        step = self.passage // 2
        place = np.arange(len(terms)) - np.repeat(starts_of(counts), counts)
        per_text = -(-counts // step)
        first = starts_of(per_text)
        window = np.repeat(first, counts) + place // step
        known = terms >= 0
        window, place, term = window[known], place[known], terms[known]
        #: Each word lies in the passage that begins in its half, and in the one before.
        again = place >= step
        pairs = np.sort(np.concatenate((window, window[again] - 1)) * len(self.terms) + np.concatenate((term, term[again])))
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        window, term = np.divmod(pairs, max(len(self.terms), 1))
        possible = (np.bincount(window, weights=self.most[term]) >= LEAST_SCORE)[window] if len(window) else np.zeros(0, bool)
        window, term = window[possible], term[possible]
        if not len(window):
            return
        names, starts, sizes = np.unique(window, return_index=True, return_counts=True)
        bounds = np.add.reduceat(self.block_most[term], starts, axis=0)
        texts = np.searchsorted(first, names, side="right") - 1
        for b, (at, table) in enumerate(self.blocks):
            left = bounds[:, b] >= LEAST_SCORE
            if not left.any():
                continue
            chosen = np.repeat(left, sizes)
            row = at[term[chosen]]
            weights = np.where(row[:, None] >= 0, table[row], 0) if len(table) else np.zeros((len(row), BLOCK_ITEMS))
            scores = np.add.reduceat(weights, starts_of(sizes[left]), axis=0)
            for w, k in np.argwhere(scores >= LEAST_SCORE):
                name = np.flatnonzero(left)[w]
                yield int(texts[name]), int((names[name] - first[texts[name]]) * step), b * BLOCK_ITEMS + int(k), float(scores[w, k])

    def leaks(self, texts: pa.Array, terms: Terms) -> dict[tuple[int, int], tuple[float, float, float]]:
        """(text, item): score, question overlap, answer overlap, of verified leaks.

        Each distinct word of the texts is looked up once. A null text has none.
        """
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        numbers = terms.numbers(coded.dictionary)[codes]
        kept = numbers != -2
        counts = np.bincount(np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())[kept], minlength=len(texts))
        numbers, codes = numbers[kept], codes[kept]
        starts = starts_of(counts)
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for text, at, item, score in self.search(numbers, counts):
            passage = codes[starts[text] :][: counts[text]][at : at + self.passage]
            words = [_OTHER.sub("", w.lower()) for w in coded.dictionary.take(pa.array(passage)).to_pylist()]
            here, whole = sequences(words), f" {' '.join(words)} "
            shares, held = [], True
            for part in self.parts[item]:
                runs = sequences(part)
                share = sum(s in here or len(s) < WORDS and f" {' '.join(s)} " in whole for s in runs) / len(runs) if runs else 1.0
                if share < 1:
                    edits = changed_words(part, words)
                    share = max(share, 1 - edits / len(part))
                    #: One changed word hides no part that has others.
                    held &= share >= LEAST_OVERLAP or edits == 1 < len(part)
                shares.append(share)
            if held:
                found[text, item] = max(found.get((text, item), (0.0, 0.0, 0.0)), (score, *shares))
        return found


def build_indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes over all ``items`` (item_id, question, answer), each of bounded size.

    Tasks build them and write them to the shared folder, from which they are read one at a
    time. Items without words are left out. Term statistics cover all items.
    """
    items = items.select(F.col("item_id").cast("long"), F.coalesce("question", F.lit("")).alias("question"), F.coalesce("answer", F.lit("")).alias("answer"))
    items = items.where(F.concat("question", "answer").rlike(r"[\p{L}\p{N}]")).distinct()
    size = items.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.length("question") + F.length("answer")), F.lit(0)).alias("bytes")).first()
    if not size.n:
        return
    parts = -(-max(size.n * INDEX_BYTES, size.bytes * INDEX_ITEMS) // (INDEX_ITEMS * INDEX_BYTES))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)))
    count = F.udf(lambda q, a: words_of(q) + words_of(a), "array<string>")
    words = staged(items.select("part", count("question", "answer").alias("words")), "contamination")
    mean_length = words.agg(F.avg(F.size("words"))).first()[0]
    frequency = words.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    terms = words.select("part", F.explode("words").alias("term")).distinct().join(frequency, "term")

    def build(rows: pa.Table, terms: pa.Table) -> pa.Table:
        found = sorted(zip(*(rows.column(c).to_pylist() for c in ("item_id", "question", "answer")), strict=True), key=lambda r: (r[0] is not None, r))
        index = Index.build(found, dict(zip(*(terms.column(c).to_pylist() for c in ("term", "n")), strict=True)), size.n, mean_length)
        return pa.table({"index": pa.array([pickle.dumps(index)], pa.binary())})

    built = staged(items.groupBy("part").cogroup(terms.groupBy("part")).applyInArrow(build, "index binary"), "contamination")
    for row in built.toLocalIterator():
        yield pickle.loads(row["index"])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every (document, item) whose question and answer the document holds.

    ``docs`` has doc_id and text, ``items`` item_id, question and answer; an item
    without an answer is verified by its question, and the reverse. Returns doc_id,
    item_id, score, question_overlap and answer_overlap. Each index takes one pass
    over the documents. Null and empty texts hold nothing.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for index in build_indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            terms = Terms(shared.value.terms)
            for chunk in text_chunks(batches):
                leaks = shared.value.leaks(chunk.column("text"), terms)
                rows = [text for text, _ in leaks]
                cells = np.array(list(leaks.values()), np.float64).reshape(-1, 3)
                ids = pa.array([shared.value.items[item] for _, item in leaks], pa.int64())
                yield pa.RecordBatch.from_arrays([chunk.column("doc_id").take(pa.array(rows, pa.int64())), ids, *map(pa.array, cells.T)], names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = found.unionByName(docs.mapInArrow(scan, schema))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item, with all columns."""
    for index in build_indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            terms = Terms(shared.value.terms)
            for chunk in text_chunks(batches):
                leaked = {text for text, _ in shared.value.leaks(chunk.column("text"), terms)}
                yield chunk.filter(pa.array([k not in leaked for k in range(len(chunk))], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
