"""Repairs of conversations against a search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from postflow.llm import turn_repair


def cheapest(turns: str) -> tuple[int, str]:
    """Best (cost, audit) for each last role, turn by turn; up to three turns are added between two."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    def grown(states):
        for _ in range(3):
            for role, (cost, audit) in list(states.items()):
                for new in after[role].replace("s", ""):
                    states[new] = min(states.get(new, (999, "")), (cost + 3, audit + "I"))
        return states

    states = grown({"": (0, "")})
    for t in turns:
        found = {}
        for role, (cost, audit) in states.items():
            ways = [(role, 4, "D")]
            if t not in "0123":
                for new in after[role]:
                    if t.lower() == new:
                        ways.append((new, 3 * t.isupper(), "K"))
                    elif new != "s":
                        ways.append((new, 3 + 3 * t.isupper(), "R"))
            for new, price, edit in ways:
                found[new] = min(found.get(new, (9999, "")), (cost + price, audit + edit))
        states = grown(found)
    return min(states[r] for r in ("", "a") if r in states)


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(4)
    for k in range(1500):
        turns = "".join(rng.choices("suaoSUAO0123", weights=[2, 9, 9, 1, 1, 2, 2, 1, 1, 1, 1, 1], k=rng.randint(0, 12) if k < 1300 else rng.randint(13, 90)))
        assert turn_repair.repair(turns) == cheapest(turns), turns


def test_band_leaves_out_dearer_alignments():
    assert turn_repair.align("uau", "ua", 4) == (4, "KKD")
    assert turn_repair.align("uau", "ua", 3) is None


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    out = []
    for k, (role, text) in enumerate(turns):
        plain = text.strip(" \t\n\v\f\r")
        out.append("blank" if not plain else "duplicate" if (role, text) in turns[:k] else None if plain[-1] in ".!?" else "truncated")
    return out


@pytest.fixture(scope="module")
def conversations() -> dict:
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "bot", ""]
    made = {c: [(rng.choice(roles), rng.choice(["One.", "Two!", "cut", " \n", "Is it? ", f"text {c}."]) if rng.random() < 0.4 else f"turn {k}.") for k in range(rng.randint(1, 9))] for c in range(60)}
    made[100] = [("user" if k % 2 == 0 else "assistant", "Again." if k % 50 == 49 else f"turn {k}" + "."[: k % 7]) for k in range(700)]
    return made


def test_reports_and_turns(spark, conversations):
    rows = [(c, 2 * k, r, t, "mine") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rows += [(200, None, "user", None, ""), (None, 1, None, "Who?", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, letter string").repartition(5)
    report, edited = turn_repair.repair_conversations(table)
    got = {r.conv_id: r for r in report.collect()}
    assert set(got) == {*conversations, 200, None}
    assert (got[200].blank, got[200].audit, got[200].gaps) == (1, "D", 0)
    assert got[None].cost == 4 and got[None].audit == "D"

    hashes = {r.conv_id: r.sha256 for r in turn_repair.text_digests(edited.where("edit != 'D'"), F.concat_ws(":", "role", "text")).collect()}
    for c, turns in conversations.items():
        faults = faults_of(turns)
        letters = "".join(("0123" if f in ("blank", "duplicate") else "SUAO" if f else "suao")["sua".find(r[:1]) if r[:1] and r[:1] in "sua" else 3] for (r, _), f in zip(turns, faults, strict=True))
        cost, audit = cheapest(letters)
        initials = [r[:1] for r, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        want = (len(turns) - 1, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit)
        assert (got[c].gaps, got[c].blank, got[c].duplicate, got[c].truncated, got[c].illegal, got[c].cost, got[c].audit) == want
        left, lines, size = iter(turns), [], len(audit) - audit.count("D")
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(left)
            if edit != "D":
                due = ("user", "assistant")[(len(lines) - size % 2) % 2]
                lines.append(f"{role if edit == 'K' else due}:{text}")
        assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines))
        assert hashes.get(c) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_no_turns(spark):
    report, edited = turn_repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == edited.count() == 0
