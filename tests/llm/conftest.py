"""Texts that the operators' tests share. All are made up."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, start string, n long, form string, ids string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank and long texts, marks, digits, contractions and several scripts."""
    rng = random.Random(12)
    parts = ["a", "bC", "é", "É", "İ", "ß", "'s", "'", ".", "--", "1", "23", "²", "漢字", "🙂", "é", "\xa0", " ", "  ", "\n", "\t", "<P>", "<S", "M>", "<|endoftext|>"]
    mixed = ["".join(rng.choices(parts, k=rng.choice([1, 2, 5, 40]))) for _ in range(60)]
    return [None, "", " ", "\n \t", "One", "it's one. it's two", *mixed, "word " * 5000, "x" * 20_000]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with repeated rows, a null and a repeated doc_id, and columns whose names the operators use themselves."""
    rows = [(k, t) for k, t in enumerate(odd_texts)] + [(5, odd_texts[5]), (6, "another text"), (None, "no id"), (None, None)]
    return spark.createDataFrame([(*r, None, "s", 1, "mine", 7, "mine", "mine") for r in rows], DOCS).repartition(3)
