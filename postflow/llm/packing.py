"""Training sequences that never mix documents.

Each document's tokens are cut into pieces whose lengths are powers of two, as the
binary digits of their number say: whole windows first, then ever shorter ones. A piece
is a sequence of its own, so nothing attends across documents and nothing is padded.
Sequences of equal length lie together; a batch takes them from one length.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postflow.llm.common import binary_array, running_starts, staged, text_chunks
from postflow.llm.pieces import id_type
from postflow.llm.words import with_end, word_ids
from postflow.runtime import run_folder

#: Tokens of the longest sequences, a power of two.
WINDOW = 2048
SEQUENCES = "doc_id long, start long, doc_tokens long, part int, place long, ids binary, length int"


def binary_pieces(counts: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the pieces of texts with these numbers of tokens, text after text,
    and the number of pieces of each."""
    powers = window >> np.arange(window.bit_length())
    times = np.column_stack((counts // window, (counts[:, None] & powers[1:]) > 0)).astype(np.int64)
    return np.repeat(np.tile(powers, len(counts)), times.ravel()), times.sum(axis=1)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> str:
    """Encode every whole text of ``docs`` (doc_id, text) and write its sequences.

    ``tokenizer`` is the path of a tokenizer file whose tokens end words; ``end_id``
    follows each document, so a null or empty text has one token. Rows that share a
    doc_id, also a null one, are packed apart. Other columns are ignored. Returns a
    Parquet folder with one folder for each length.
    """
    text = Path(tokenizer).read_text(encoding="utf-8")
    kind = id_type(max(Tokenizer.from_str(text).get_vocab_size(with_added_tokens=True), end_id + 1))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part = word_ids(text, kind), TaskContext.get().partitionId()
        written = np.zeros(window + 1, np.int64)
        for chunk in text_chunks(batches, 8 << 20):
            ids, counts = with_end(*known.encode(chunk.column("text")), end_id)
            lengths, pieces = binary_pieces(counts, window)
            ends = np.cumsum(lengths)
            of = np.repeat(np.arange(len(counts)), pieces)
            #: Sequences of each length are numbered as they come.
            order = np.argsort(lengths, kind="stable")
            met, first, times = np.unique(lengths[order], return_index=True, return_counts=True)
            place = np.empty(len(lengths), np.int64)
            place[order] = np.arange(len(order)) - np.repeat(first - written[met], times)
            written[met] += times
            start = ends - lengths - (np.cumsum(counts) - counts)[of]
            columns = [chunk.column("doc_id").take(pa.array(of)), start, counts[of], np.full(len(of), part, np.int32), place, binary_array(ids.astype("<u4").view(np.uint8), 4 * np.concatenate(([0], ends))), lengths.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["doc_id", "start", "doc_tokens", "part", "place", "ids", "length"])

    folder = f"{run_folder(docs.sparkSession, 'packing')}/sequences"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, SEQUENCES).write.partitionBy("length").parquet(folder)
    return folder


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The sequences of :func:`pack_documents`: sequence_id, length, doc_id, start (tokens
    of its document before it), doc_tokens and ids (little-endian unsigned 32-bit integers).

    Ids count from 0 without gaps, shortest sequences first, so those of one length are
    a range.
    """
    rows = spark.read.schema(SEQUENCES).parquet(folder)
    totals = staged(rows.groupBy("part", "length").agg((F.max("place") + 1).alias("n")), "packing")
    #: A row for each length.
    shorter = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.groupBy("length").agg(F.sum("n").alias("n")).select("length", F.coalesce(F.sum("n").over(shorter), F.lit(0)).alias("base"))
    starts = running_starts(totals, ["length"]).withColumnRenamed("start", "before").join(bases, "length")
    rows = rows.join(staged(starts, "packing"), ["part", "length"])
    return rows.select((F.col("base") + F.col("before") + F.col("place")).alias("sequence_id"), "length", "doc_id", "start", "doc_tokens", "ids")
