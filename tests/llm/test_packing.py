"""Packing against the plain tokenizer. All texts are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from postflow.llm import packing
from postflow.llm.words import WordIds, word_ids
from tests.llm.conftest import tokenizer


def plain_ids(texts: list[str | None]) -> list[list[int]]:
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    plain.encode_special_tokens = True
    return [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_equal_those_of_whole_texts(odd_texts):
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        known = word_ids(file.read(), "<u2")
    for _ in range(2):  # the second time from memory
        ids, counts = known.encode(pa.array(odd_texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == plain_ids(odd_texts)


def test_only_new_words_are_cut_and_encoded(monkeypatch):
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        known = WordIds(file.read(), "<u2", 1000)
    known.encode(pa.array(["one two, two"]))
    encode, new = known._encode_words, []
    monkeypatch.setattr(known, "_encode_words", lambda words: new.extend(words) or encode(words))
    ids, counts = known.encode(pa.array([" two, three", None, "one "]))
    assert new == ["", "three"]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == plain_ids(["two, three", None, "one"])


def test_pieces_are_binary_digits():
    lengths, pieces = packing.binary_pieces(np.array([1, 8, 13, 29]), 8)
    assert lengths.tolist() == [1, 8, 8, 4, 1, 8, 8, 8, 4, 1]
    assert pieces.tolist() == [1, 1, 3, 5]


def test_sequences_hold_every_token_once(spark, odd_docs, odd_texts):
    window = 64
    rows = packing.read_sequences(spark, packing.pack_documents(odd_docs, tokenizer("word_bpe_49k.json"), 1, window)).collect()
    rows.sort(key=lambda r: r.sequence_id)
    assert [r.sequence_id for r in rows] == list(range(len(rows)))
    assert [r.length for r in rows] == sorted(r.length for r in rows)
    assert all(r.length <= window and r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length for r in rows)
    want = {k: [*ids, 1] for k, ids in enumerate(plain_ids(odd_texts))}
    for doc_id, ids in want.items():
        mine = sorted((r for r in rows if r.doc_id == doc_id and r.doc_tokens == len(ids)), key=lambda r: r.start)
        copies = 2 if doc_id == 5 else 1
        assert [r.start for r in mine[::copies]] == np.cumsum([0, *(r.length for r in mine[::copies])])[:-1].tolist()
        assert np.frombuffer(b"".join(r.ids for r in mine[::copies]), "<u4").tolist() == ids
    assert sorted(r.doc_tokens for r in rows if r.doc_id is None and r.start == 0) == [1, 3]


def test_no_documents_make_no_sequences(spark, odd_docs):
    assert packing.read_sequences(spark, packing.pack_documents(odd_docs.limit(0), tokenizer("word_bpe_49k.json"), 1)).count() == 0
