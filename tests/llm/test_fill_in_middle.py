"""Rearranged texts against a version that handles one text at a time. All texts are made up."""

from __future__ import annotations

import hashlib
import re

from postflow.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id: int | None, text: str) -> tuple:
    digits = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digits[k : k + 8], 16) for k in (0, 8, 16, 24))
    units = UNIT.findall(text)
    n = len(units)
    first, second = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, first), (first, second), (second, n)))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return n, "plain", None, None, text
    if d % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(odd_docs):
    rows = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(odd_docs)).collect()
    got = sorted((r.doc_id or -1, r.restored, r.n, r.form, r.prefix_chars or -1, r.middle_chars or -1, r.output) for r in rows)
    want = []
    for r in odd_docs.select("doc_id", "text").collect():
        n, form, prefix, middle, output = expected(r.doc_id, r.text or "")
        want.append((r.doc_id or -1, r.text or "", n, form, prefix or -1, middle or -1, output))
    assert got == sorted(want)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_no_documents(odd_docs):
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(odd_docs.limit(0))).count() == 0
