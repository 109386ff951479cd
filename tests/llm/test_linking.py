"""Groups of similar items against a comparison of all pairs that share a bucket."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from postflow.llm import line_dedup, linking


def alike(one: bytes, others: list[bytes]) -> list[bool]:
    return [abs(int(one) - int(o)) <= 2 for o in others]


@pytest.mark.parametrize("block", [4, 1024])
def test_groups_join_all_similar_members_of_a_bucket(spark, monkeypatch, block):
    monkeypatch.setattr(linking, "BLOCK_ROWS", block)
    rng = random.Random(5)
    values = dict(enumerate(rng.sample(range(400), 90)))
    buckets = {b: rng.sample(sorted(values), size) for b, size in enumerate([60, 30, 12, 5, 3, 2, 2, 1])}
    of = linking.Groups()
    for some in buckets.values():
        for a, b in combinations(some, 2):
            if abs(values[a] - values[b]) <= 2:
                of.join(a, b)
    want = {x: of.root(x) for x in values if any(of.root(y) == of.root(x) for y in values if y != x)}
    #: Rows may repeat.
    members = spark.createDataFrame([(b, x) for b, some in buckets.items() for x in [*some, some[0]]], "bucket long, id long")
    data = spark.createDataFrame([(x, str(v).encode()) for x, v in values.items()], "id long, payload binary")
    links = linking.similar_links(members, lambda ids: data.join(ids, "id"), alike, "test_linking")
    assert {r.id: r.group for r in linking.components(links, "test_linking").collect()} == want


def test_few_changed_words_link_lines_without_counting_edits(monkeypatch):
    words = [f"word{k}" for k in range(40)]
    one = " ".join(words)
    other = " ".join(w if k not in (3, 20) else "other" for k, w in enumerate(words))
    payloads = [line_dedup.spectrum(x.encode()) + x.encode() for x in (one, other)]
    monkeypatch.setattr(line_dedup, "edit_distance", lambda a, b: pytest.fail("counted edits"))
    assert line_dedup.similar_lines(payloads[0], payloads[1:]) == [True]
