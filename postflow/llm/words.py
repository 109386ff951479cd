"""Token ids of texts by a tokenizer that lowers letters and drops white space.

Such a tokenizer cuts a text into words, digits and runs of marks and merges inside
each, the last token of which carries a word-end suffix. Arrow finds the distinct words
of many texts at once; a worker encodes each piece of them only when it first meets it.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from postflow.llm.pieces import KnownIds, runs, sums

#: Characters that mean the same with or without their neighbours: ASCII, and the letters of Latin-1.
_OTHER = re.compile(r"[^ -~À-ÖØ-öø-ÿ]")
#: Words, digits and runs of marks. Letters after an apostrophe stay with it ('s, 're).
_PIECES = re.compile(r"[a-zà-öø-ÿß]+|[0-9]|[^a-zà-öø-ÿß0-9]+(?:(?<=')[a-zà-öø-ÿß]+)?")


class WordIds:
    """Ids of whole texts. Remembers words, and apart from them the pieces that words share."""

    def __init__(self, tokenizer: str, dtype: str, limit: int):
        """tokenizer: its JSON text, as the driver read it; dtype: that of the ids."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer, self.words, self.pieces = Tokenizer.from_str(tokenizer), KnownIds(dtype, limit), KnownIds(dtype, limit)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        suffix = json.loads(tokenizer)["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True), bool)
        self.ends_word[[k for token, k in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(e.ids for e in found), self.pieces.dtype), [len(e) for e in found]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Those that are one word for the tokenizer go through it many at a time; the
        ids of each end with a token that ends a word."""
        alone = np.array([not _OTHER.search(p) and (p.isalpha() or not p[-1].isalpha()) for p in pieces])
        order = np.argsort(~alone, kind="stable")
        sizes, found, single = np.zeros(len(pieces), np.int64), [], int(alone.sum())
        for at in range(0, single, 1000):
            some = order[at : min(at + 1000, single)]
            ids, _ = self._encode([" ".join([pieces[k] for k in some])])
            sizes[at : at + len(some)] = np.diff(np.flatnonzero(self.ends_word[ids]) + 1, prepend=0)
            found.append(ids)
        for at in range(single, len(pieces), 2000):
            some = order[at : at + 2000]
            ids, sizes[at : at + len(some)] = self._encode([pieces[k] for k in some])
            found.append(ids)
        return runs(np.concatenate(found), sizes, np.argsort(order))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cut = [[w] if _OTHER.search(w) else _PIECES.findall(w.lower()) for w in words]
        ids, sizes = self.pieces.look_up(pa.array(chain.from_iterable(cut), pa.string()), self._encode_pieces)
        return ids, sums(sizes, np.fromiter(map(len, cut), np.int64, len(cut)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, text after text, and how many each has. A null text has none."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        ids, sizes = self.words.look_up(words.flatten(), self._encode_words)
        return ids, sums(sizes, words.value_lengths().to_numpy())


@lru_cache(maxsize=1)
def word_ids(tokenizer: str, dtype: str, limit: int = 1_200_000) -> WordIds:
    """The worker's own WordIds, which later tasks use again."""
    return WordIds(tokenizer, dtype, limit)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text, and the new counts."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
