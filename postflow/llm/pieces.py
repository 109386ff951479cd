"""Encoding texts piece by piece.

The tokenizers used here never merge across a boundary between a character
that is white space and one before it that isn't, so texts can be cut there. Each
distinct piece then goes through the tokenizer once per worker, not once per
occurrence, which gives the same ids as encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from postflow.llm.common import starts_of

#: Bytes of pieces and ids that a worker remembers. Languages without spaces have
#: long pieces that hardly repeat.
MOST_BYTES = 32 << 20


def runs(ids: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` holds runs of these sizes. Those numbered ``which``, one after another, and their sizes."""
    each = sizes[which]
    ends = np.cumsum(each)
    return ids[np.repeat(starts_of(sizes)[which] - ends + each, each) + np.arange(each.sum())], each


def sums(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive ``sizes``: of so many each time, which can be none."""
    return np.diff(np.concatenate(([0], np.cumsum(sizes)))[np.cumsum(counts)], prepend=0)


class KnownIds:
    """Strings and the ids of each, in arrays, which take a fraction of a dict's memory.

    Remembers strings up to a number and a size.
    """

    def __init__(self, dtype: str, limit: int):
        self.dtype, self.limit = np.dtype(dtype), limit
        self.clear()

    def clear(self) -> None:
        self.texts, self.ids, self.sizes = pa.array([], pa.string()), np.zeros(0, self.dtype), np.zeros(0, np.int64)

    def look_up(self, texts: pa.Array, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts``, one after another, and how many each has.

        ``encode`` gives the same for distinct strings that are new.
        """
        if len(self.texts) >= self.limit or self.texts.nbytes + self.ids.nbytes >= MOST_BYTES:
            self.clear()
        coded = texts.cast(pa.string()).dictionary_encode()
        found = pc.index_in(coded.dictionary, value_set=self.texts)
        new = coded.dictionary.filter(found.is_null())
        at = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        at[at < 0] = len(self.texts) + np.arange(len(new))
        if len(new):
            ids, sizes = encode(new.to_pylist())
            self.texts = pa.concat_arrays([self.texts, new])
            self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))
        return runs(self.ids, self.sizes, at[coded.indices.to_numpy()])


class PieceIds:
    """Ids of texts that are given in pieces."""

    def __init__(self, tokenizer: str, dtype: str, limit: int):
        """tokenizer: its JSON text, as the driver read it; dtype: that of the ids."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer, self.known = Tokenizer.from_str(tokenizer), KnownIds(dtype, limit)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], []
        for at in range(0, len(pieces), 2000):
            found = self.tokenizer.encode_batch_fast(pieces[at : at + 2000], add_special_tokens=False)
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(e.ids for e in found), self.known.dtype))
        return np.concatenate(ids), np.array(sizes, np.int64)

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, text after text, and how many each has."""
        ids, sizes = self.known.look_up(pa.array(chain.from_iterable(texts), pa.string()), self._encode)
        return ids, sums(sizes, np.fromiter(map(len, texts), np.int64, len(texts)))


@lru_cache(maxsize=1)
def piece_ids(tokenizer: str, dtype: str, limit: int = 1_200_000) -> PieceIds:
    """The worker's own PieceIds, which later tasks use again."""
    return PieceIds(tokenizer, dtype, limit)


def id_type(size: int) -> str:
    """The smallest little-endian type that holds ids below ``size``."""
    return "<u2" if size <= 1 << 16 else "<u4"
