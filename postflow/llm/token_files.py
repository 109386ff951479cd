"""Token ids of a corpus in compact files.

Ids are replaced by their rank in the corpus's frequency order, so frequent
tokens have small numbers, and written in byte-aligned variable length: data
bytes hold each rank in 1 to 4 bytes, and separate control bytes hold four
lengths each, in two bits. Reading looks the lengths of a control byte up in a
table and gathers all ranks with array operations.

The files are a Parquet folder, so Spark commits them as a whole on any file
system. ``blocks`` has one row for each run of documents, in ascending doc_id
order by (part, block): doc_ids, n_tokens (of each document), control, data.
``ranks`` lists the token id of each rank.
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

from postflow.llm.common import binary_array, joined_texts, running_starts, staged, starts_of, text_chunks
from postflow.llm.pieces import id_type
from postflow.llm.words import with_end, word_ids
from postflow.runtime import run_folder

#: Tokens in a block, unless one document has more.
BLOCK_TOKENS = 1 << 18
#: Byte lengths of the four values that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
BLOCKS = "part int, block int, doc_ids array<long>, n_tokens array<long>, control binary, data binary"


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    wide = ranks.astype("<u4")
    extra = (wide > 0xFF).astype(np.uint8) + (wide > 0xFFFF) + (wide > 0xFFFFFF)
    codes = np.zeros(-(-len(wide) // 4) * 4, np.uint8)
    codes[: len(wide)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), wide.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks of :func:`pack`."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    at = starts_of(lengths)
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    out = padded[at].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        out |= np.where(lengths > k, padded[at + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return out


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int) -> str:
    """Encode every whole text of ``docs`` (doc_id, text) and write the files.

    ``tokenizer`` is the path of a tokenizer file whose tokens end words; ``end_id``
    follows each document. A null text counts as empty. Rows with a null doc_id come
    first; rows that share one are all written, ordered by length and content. Returns
    the folder.
    """
    text = Path(tokenizer).read_text(encoding="utf-8")
    size = max(Tokenizer.from_str(text).get_vocab_size(with_added_tokens=True), end_id + 1)
    kind = id_type(size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(text, kind)
        for chunk in text_chunks(batches, 8 << 20):
            ids, counts = with_end(*known.encode(chunk.column("text")), end_id)
            cuts = np.concatenate(([0], np.cumsum(counts))) * ids.itemsize
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), binary_array(ids.view(np.uint8), cuts)], names=["doc_id", "ids"])

    encoded = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary"), "token_files")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(joined_texts(batch, "ids")[0].view(kind), minlength=size)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(total[met])], names=["id", "n"])

    #: At most one row for each token of the vocabulary.
    ranked = encoded.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id")
    order = np.array([r.id for r in ranked.collect()], np.uint32)
    rank = np.zeros(size, np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        held: list[np.ndarray] = []
        total = 0

        def full() -> pa.RecordBatch:
            control, data = pack(rank[np.concatenate(held)])
            row = {"part": part, "block": block, "doc_ids": ids, "n_tokens": [len(h) for h in held], "control": control, "data": data}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                tokens = np.frombuffer(tokens, kind)
                if held and total + len(tokens) > BLOCK_TOKENS:
                    yield full()
                    ids, held, total, block = [], [], 0, block + 1
                ids.append(doc_id)
                held.append(tokens)
                total += len(tokens)
        if held:
            yield full()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])
    folder = run_folder(docs.sparkSession, "token_files")
    order_by = ["doc_id", F.length("ids"), F.xxhash64("ids")]
    sorted_ids = encoded.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_ids.mapInArrow(write, BLOCKS).write.parquet(f"{folder}/blocks")
    docs.sparkSession.createDataFrame(pa.table({"rank": np.arange(len(order), dtype=np.int64), "id": order.astype(np.int64)})).write.parquet(f"{folder}/ranks")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (tokens of all documents before it),
    n_tokens, ids (little-endian unsigned 32-bit integers)."""
    ranks = spark.read.schema("rank long, id long").parquet(f"{folder}/ranks").orderBy("rank").collect()
    order = np.array([r.id for r in ranks], "<u4")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = running_starts(sizes.groupBy("part").agg(F.sum("n").alias("n")), [])
    inner = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    starts = sizes.withColumn("inner", inner).join(parts, "part").select("part", "block", (F.col("start") + F.col("inner")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {c: batch.column(c)[row].as_py() for c in ("start", "doc_ids", "n_tokens", "control", "data")}
                counts = np.array(one["n_tokens"], np.int64)
                ids = order[unpack(one["control"], one["data"], int(counts.sum()))]
                begin = starts_of(counts)
                cut = [ids[a : a + n].tobytes() for a, n in zip(begin, counts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one["doc_ids"], pa.int64()), pa.array(begin + one["start"]), pa.array(counts), pa.array(cut, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.join(starts, ["part", "block"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
