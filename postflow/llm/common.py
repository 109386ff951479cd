"""Shared by the operators: staging, text chunks and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.runtime import run_folder, table_path

#: Characters that separate words: space and \t \n \v \f \r.
NOT_SPACE = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage: later steps and lost executors start from the files.
    """
    path = f"{run_folder(df.sparkSession, job)}/staged"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(folder, "documents"))


def text_chunks(batches: Iterable[pa.RecordBatch], size: int = 1 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices with about ``size`` bytes of text, or one longer text, so that
    working arrays stay small however long the texts are."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(chunk: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in chunk.column(column).cast(pa.binary()).to_pylist()]


class WordHashes(dict):
    """Word (bytes) to a stable 64-bit hash; remembers a bounded number of words."""

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.value(word)
        return value

    def value(self, word: bytes) -> int:
        return xxhash.xxh3_64_intdigest(word)

    def arrays(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, text after text, and the number of words of each text."""
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.uint64, int(counts.sum())), counts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Where each text begins in an array that holds ``counts`` items for each."""
    return np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int64) if len(counts) else np.zeros(0, np.int64)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, or a variant that ``df`` doesn't have (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_columns_replaced(df: DataFrame, **columns) -> DataFrame:
    """Add columns; those of the same name, in any case, make way."""
    new = {c.lower() for c in columns}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in new], *[e.alias(c) for c, e in columns.items()])


def running_starts(totals: DataFrame, keys: list[str]) -> DataFrame:
    """(part, keys, start): the sum of ``n`` over the lower parts with the same keys.

    ``totals`` has one row for each part and keys: part int, n long. Sums over
    thousands of parts come first, so no task orders all of them.
    """
    upper = F.floor(F.col("part") / 1000).alias("upper")
    sums = totals.groupBy(upper, *keys).agg(F.sum("n").alias("m"))
    before = lambda *by: Window.partitionBy(*(by or [F.lit(0)])).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("upper", *keys, F.coalesce(F.sum("m").over(before(*keys).orderBy("upper")), F.lit(0)).alias("base"))
    parts = totals.select("*", upper).join(sums, ["upper", *keys])
    inner = F.coalesce(F.sum("n").over(before("upper", *keys).orderBy("part")), F.lit(0))
    return parts.select("part", *keys, (F.col("base") + inner).alias("start"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), body).getItem(0)


#: Rows of ids or counts that a broadcast may hold: some tens of MB.
BROADCAST_ROWS = 500_000


def small_side(df: DataFrame) -> DataFrame:
    """Mark ``df``, a staged table of a few numbers a row, for broadcast if its
    count allows; otherwise the join shuffles both sides."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def joined_texts(chunk: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, where each begins, and the end of
    the last. A null text is empty."""
    texts = pc.fill_null(chunk.column(column).cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    joined = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
    return joined, starts - starts[0]


def binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Arrow values cut from ``data`` at ``starts``: where each begins, and the end of the last."""
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
