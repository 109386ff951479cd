"""Mending split posts and recovering arrivals, where files are long and runs pass midnight. All posts are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from postflow.operators import results

SCHEMA = "source_file string, written_at timestamp, line_no int, tweet_text string, prediction string"
AT = dt.datetime(2026, 2, 2, 23, 58)


@pytest.mark.parametrize("block", [1, 3, 10_000])
def test_split_posts_are_joined(spark, monkeypatch, block):
    monkeypatch.setattr(results, "BLOCK_LINES", block)
    rng = random.Random(block)
    rows, want = [], set()
    for name in ("a", "b", "c"):
        held = []
        for line in range(1, 30):
            text, prediction = rng.choice([None, "", f"piece {line}"]), rng.choice([None, None, None, "0.0", "4.0", "odd"])
            rows.append((name, AT, line, text, prediction))
            held.append(text or "")
            if prediction is not None:
                want.add((name, line, "\r".join(held), prediction, True))
                held = []
        if held:
            want.add((name, 29, "\r".join(held), None, False))
    got = results.mend_split_posts(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_arrivals_of_runs_that_pass_midnight(spark):
    rng = random.Random(1)
    rows, want = [], {}
    start = AT
    for run in range(4):
        before = 0
        for batch in range(1, rng.choice([3, 30, 9000 if run == 2 else 20])):
            written, arrivals = start + dt.timedelta(seconds=10 * batch), rng.randint(0, 3)
            name = f"{run}-{batch}"
            rows += [(name, written, line, "post", "4.0") for line in range(before + arrivals)] + [(name, written, 99, "piece", None)]
            want[name] = (start + dt.timedelta(seconds=10), batch, arrivals, before)
            before = arrivals
        start = written + dt.timedelta(seconds=60)
    got = results.recover_arrivals(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.source_file: (r.run_start, r.batch, r.arrivals, r.repeated) for r in got} == want
