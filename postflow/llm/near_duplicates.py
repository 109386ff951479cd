"""Near-duplicate documents by MinHash bands, verified with odd sketches.

A document's set holds its distinct five-word shingles. MinHash bands bring
similar sets together; the MinHash samples of a candidate, folded into a parity
bitmap (an odd sketch), tell by the population count of the XOR of two bitmaps
how similar the sets are; pairs that may reach the threshold are confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import WordHashes, fresh, mix, small_side, staged, starts_of, text_bytes, text_chunks
from postflow.llm.linking import components, similar_links

WORDS = 5
#: Sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: A pair at the threshold shares none of 40 bands of 5 samples with probability 0.00002.
BANDS, ROWS = 40, 5
SKETCH_BITS = 512
_random = np.random.default_rng(20)
FLIP = _random.integers(0, 2**63, BANDS * ROWS).astype(np.uint64)
SPREAD = _random.integers(0, 2**63, BANDS * ROWS).astype(np.uint64) | np.uint64(1)


def _odd_bits(similarity: float, deviations: float) -> float:
    """Bits set in the XOR of two sketches at ``similarity``, plus so many
    standard deviations (of the samples that differ, and of the folding)."""
    k = BANDS * ROWS
    differ = k * (1 - similarity) + deviations * np.sqrt(k * similarity * (1 - similarity))
    bits = SKETCH_BITS / 2 * (1 - np.exp(-4 * differ / SKETCH_BITS))
    return bits + deviations * np.sqrt(SKETCH_BITS / 4 * (1 - np.exp(-8 * differ / SKETCH_BITS))) / 2


#: Beyond so many odd bits a pair can't reach the threshold.
MOST_ODD = int(_odd_bits(PERCENT / 100, 4))


def shingles(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text, and how many each has. A text with
    fewer than five words has its whole sequence as one; without words, none."""
    made = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    out = np.zeros(int(made.sum()), np.uint64)
    if not len(out):
        return out, made
    first = np.repeat(starts_of(counts) - starts_of(made), made) + np.arange(len(out))
    length = np.repeat(np.minimum(counts, WORDS), made)
    out += length.astype(np.uint64)
    for k in range(WORDS):
        there = length > k
        at = first + k
        if not there.all():
            at = np.where(there, at, 0)
        word = hashes[at]
        out = np.where(there, (out ^ word) * np.uint64(0x9E3779B97F4A7C15) + (out >> np.uint64(29)), out)
    return mix(out), made


def minhashes(values: np.ndarray, made: np.ndarray) -> np.ndarray:
    """One row of samples for each text that has shingles."""
    starts = starts_of(made)[made > 0]
    out = np.empty((len(starts), BANDS * ROWS), np.uint64)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat((values ^ FLIP[k]) * SPREAD[k], starts)
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: each sample flips one bit."""
    bits = mix(samples + np.arange(samples.shape[1], dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    flips = np.zeros((len(samples), SKETCH_BITS), np.uint8)
    np.add.at(flips, (np.arange(len(samples))[:, None], bits.astype(np.int64)), 1)
    return np.packbits(flips & 1, axis=1)


def _sets(values: np.ndarray, made: np.ndarray) -> list[np.ndarray]:
    return [np.unique(x) for x in np.split(values, np.cumsum(made)[:-1])] if len(made) else []


def _key(values: np.ndarray) -> int:
    """Names a set: equal sets have equal keys."""
    return int(mix(np.array([mix(values).sum(dtype=np.uint64) ^ np.uint64(len(values))], np.uint64))[0].astype(np.int64))


def _read(chunk: pa.RecordBatch, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    return shingles(*hashes.arrays([t.lower().split() for t in text_bytes(chunk)]))


def signatures(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, set_key (null without words), n_shingles, bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for chunk in text_chunks(batches):
            values, made = _read(chunk, hashes)
            sets = _sets(values, made)
            keys = [_key(s) if len(s) else None for s in sets]
            samples = minhashes(values, made)
            bands = np.zeros((len(samples), BANDS), np.uint64)
            for r in range(ROWS):
                bands = mix(bands + samples[:, r::ROWS])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
            full = np.cumsum(np.concatenate(([0], (made > 0) * BANDS))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(pa.array(full), pa.array(bands.ravel()))],
                names=["doc_id", "set_key", "n_shingles", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, set_key long, n_shingles long, bands array<long>")


def _payloads(docs: DataFrame) -> DataFrame:
    """(id, payload): a set's key, and its odd sketch followed by its sorted hashes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for chunk in text_chunks(batches):
            values, made = _read(chunk, hashes)
            sets = [s for s in _sets(values, made) if len(s)]
            sketches = odd_sketches(minhashes(values, made))
            yield pa.RecordBatch.from_pydict({
                "id": pa.array([_key(s) for s in sets], pa.int64()),
                "payload": pa.array([k.tobytes() + s.tobytes() for k, s in zip(sketches, sets, strict=True)], pa.binary()),
            })

    return docs.select("text").mapInArrow(pack, "id long, payload binary")


def similar_sets(one: bytes, others: list[bytes]) -> list[bool]:
    """Which of ``others`` reach the threshold: by sketch first, then on full sets."""
    if not others:
        return []
    head = SKETCH_BITS // 8
    sketch = np.frombuffer(one[:head], np.uint64)
    odd = np.bitwise_count(np.frombuffer(b"".join(o[:head] for o in others), np.uint64).reshape(len(others), -1) ^ sketch).sum(axis=1)
    mine = np.frombuffer(one[head:], np.uint64)
    sizes = np.array([(len(o) - head) // 8 for o in others])
    near = (odd <= MOST_ODD) & (100 * np.minimum(sizes, len(mine)) >= PERCENT * np.maximum(sizes, len(mine)))
    found = np.zeros(len(others), bool)
    if near.any():
        at = np.flatnonzero(near)
        theirs = np.frombuffer(b"".join(others[i][head:] for i in at), np.uint64)
        met = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
        both = np.add.reduceat(met.astype(np.int64), starts_of(sizes[at]))
        found[at] = 100 * both >= PERCENT * (sizes[at] + len(mine) - both)
    return found.tolist()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets are similar.

    Returns one row per row of ``docs`` (doc_id, text; other columns are
    ignored): doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (whether the document is that one).

    A null or blank text has no shingles and forms a group of its own. Repeated
    rows belong to one group. A null doc_id counts only if the whole group has
    no other, and then the group's component_id is null and the row is kept.
    """
    job = "near_duplicates"
    signed = staged(signatures(docs), job)
    classes = staged(signed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), job)
    members = classes.select(F.explode("bands").alias("bucket"), F.col("set_key").alias("id"))

    def payloads(ids: DataFrame) -> DataFrame:
        wanted = staged(classes.join(ids, classes.set_key == ids.id, "left_semi").select(F.col("doc_id").alias("wanted")).distinct(), job)
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        texts = texts.join(small_side(wanted), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
        #: Rows that share a doc_id can have other texts; one row for each set stays.
        return _payloads(texts).join(ids, "id", "left_semi").dropDuplicates(["id"])

    links = similar_links(members, payloads, similar_sets, job)
    groups = components(links, job).select(F.col("id").alias("set_key"), "group")
    classes = classes.select("set_key", "doc_id").join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    heads = classes.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(heads, "group").select("set_key", "component_id")
    out = signed.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group, with all columns of ``docs``.

    Of rows that repeat a doc_id one stays. Rows with a null doc_id stay.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    key = fresh(docs, "kept_id")
    rows = docs.join(kept.withColumnRenamed("kept_id", key), F.col("doc_id").cast("long") == F.col(key), "left_semi")
    return rows.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
