"""Byte-level BPE by the ranks of a ``.tiktoken`` file.

The tokenizers library works on characters, so each byte stands as one printable
character. Tokens map back to bytes by the reverse table. A token can begin or
end inside a character; offsets point to the character that holds its first
byte, and decoding joins bytes before it reads them as text.
"""

from __future__ import annotations

import base64
import codecs
import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import binary_array, text_bytes, text_chunks
from postflow.llm.pieces import piece_ids

#: Splits a text before any merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and what follows it up to the next: no match of PATTERN crosses their borders.
PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

_shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: Bytes that aren't printable characters of Latin-1 stand as those from U+0100 on.
BYTE_CHARS = {b: chr(b) for b in _shown} | {b: chr(0x100 + k) for k, b in enumerate(b for b in range(256) if b not in _shown)}


def read_ranks(path: str) -> list[bytes]:
    """The bytes of each token, by id."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}
    return [ranks.get(k, b"") for k in range(max(ranks) + 1)]


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge makes ``token``."""
    parts = [token[k : k + 1] for k in range(len(token))]
    while len(parts) > 2:
        _, at = min((ranks.get(a + b, 1 << 32), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b != token)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def tokenizer_json(tokens: list[bytes]) -> str:
    """A tokenizer file for the tokenizers library with the same vocabulary."""
    ranks = {t: k for k, t in enumerate(tokens) if t}
    shown = lambda token: "".join(BYTE_CHARS[b] for b in token)
    merges = [[shown(part) for part in _last_merge(t, ranks)] for t in tokens if len(t) > 1]
    split = {"type": "Split", "pattern": {"Regex": PATTERN}, "behavior": "Isolated", "invert": False}
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, level]}, "post_processor": None, "decoder": level,
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": False, "vocab": {shown(t): k for t, k in ranks.items()}, "merges": merges},
    })


def character_offsets(text: bytes, lengths: np.ndarray) -> np.ndarray:
    """For tokens of these byte lengths, the character that holds each first byte."""
    begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return (np.cumsum(begins) - 1)[np.cumsum(lengths) - lengths].astype(np.int32)


def encode_documents(docs: DataFrame, ranks: str, offsets: bool = False, digest: bool = False) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text).

    ``ranks`` is the path of the ``.tiktoken`` file. Returns one row per row:
    doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and, if
    asked for, offsets (the character at which each token begins) and text_crc32
    (of the text's UTF-8, to compare with what the ids decode to). A null or
    empty text has no tokens; other columns are ignored.
    """
    tokens = read_ranks(ranks)
    tokenizer = tokenizer_json(tokens)
    widths = np.array([len(t) for t in tokens])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_ids(tokenizer, "<u4", 400_000)
        for chunk in text_chunks(batches):
            texts = text_bytes(chunk)
            ids, counts = pieces.encode([PIECES.findall(t.decode()) for t in texts])
            ends = np.cumsum(counts)
            out = {"doc_id": chunk.column("doc_id"), "n_tokens": pa.array(counts), "ids": binary_array(ids.view(np.uint8), 4 * np.concatenate(([0], ends)))}
            if offsets:
                out["offsets"] = pa.array([character_offsets(t, widths[ids[end - n : end]]) if n else [] for t, n, end in zip(texts, counts, ends, strict=True)], pa.list_(pa.int32()))
            if digest:
                out["text_crc32"] = pa.array(map(crc32, texts), pa.int64())
            yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id long, n_tokens long, ids binary" + ", offsets array<int>" * offsets + ", text_crc32 long" * digest
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes of each document, to rows with ids."""
    tokens = read_ranks(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, column="ids"):
            made = [b"".join(map(tokens.__getitem__, np.frombuffer(i, "<u4").tolist())) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit(b"")).schema)


def decode_parts(parts: Iterable[Iterable[int]], tokens: list[bytes]) -> Iterator[str]:
    """Text of consecutive runs of ids, such as training windows. A character
    whose bytes lie in two runs belongs to the one that completes it; bytes that
    never become a character yield U+FFFD."""
    reader = codecs.getincrementaldecoder("utf-8")("replace")
    text = None
    for part in parts:
        if text is not None:
            yield text
        text = reader.decode(b"".join(tokens[k] for k in part))
    if text is not None:
        yield text + reader.decode(b"", final=True)
