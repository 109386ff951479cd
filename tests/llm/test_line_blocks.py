"""Lines against a comparison of all pairs. All lines are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from postflow.llm import line_dedup


def test_simhash_has_the_bits_of_most_words():
    rng = np.random.default_rng(3)
    sizes = np.array([1, 2, 5, 300, 4])
    hashes = rng.integers(0, 2**63, sizes.sum()).astype(np.uint64)
    got = line_dedup.simhashes(hashes, np.cumsum(sizes) - sizes, sizes)
    for value, some in zip(got, np.split(hashes, np.cumsum(sizes)[:-1]), strict=True):
        bits = lambda x: np.unpackbits(np.array([x], np.uint64).view(np.uint8))
        assert (bits(value) == (2 * sum(bits(h).astype(int) for h in some) > len(some))).all()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


@pytest.fixture(scope="module")
def lines() -> list[str]:
    """Lines of up to 60 words from a small vocabulary, each with copies of copies that have one to three changed words."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(300)]
    made = []
    for _ in range(25):
        line = rng.choices(vocabulary, k=rng.choice([4, 9, 16, 17, 25, 40, 60]))
        made.append(" ".join(line))
        for _ in range(3):
            for at in rng.sample(range(len(line)), 1 + len(line) // 30):
                line[at] = rng.choice(vocabulary)
            made.append(" ".join(line))
    return made


def test_groups_are_those_of_all_similar_pairs(spark, lines):
    group = list(range(len(lines)))
    for a, b in combinations(range(len(lines)), 2):
        longest = max(len(lines[a]), len(lines[b]))
        if abs(len(lines[a]) - len(lines[b])) <= 0.1 * longest and edits(lines[a], lines[b]) <= 0.1 * longest + 1e-6:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    first = {r.doc_id: r.first_doc for r in line_dedup.repeated_lines(docs).collect()}
    want = {k: g for k, g in enumerate(group) if k != g}
    assert set(first) <= set(want)
    assert sum(first.get(k) == g for k, g in want.items()) >= 0.95 * len(want)


def test_edits_between_words_are_an_alignment(lines):
    """Never fewer than the edit distance, and for near copies the same."""
    exact = close = 0
    for a, b in combinations(lines[:60], 2):
        words = a.split(" ")
        found, least = line_dedup.edits_between_words(words, line_dedup._places(words), b, 10**6), edits(a, b)
        assert found >= least
        if least <= 0.1 * len(a):
            close += 1
            exact += found == least
    assert close and exact >= 0.9 * close
