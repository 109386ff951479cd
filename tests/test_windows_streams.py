"""Arrival windows, the windowed quota, arrival recovery and stream recovery.

The arrival counts are those of a 25-batch labelling run (one batch per
10 s); the rows themselves are generated here.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from postflow.operators import feed as feed_ops
from postflow.operators import results as result_ops
from postflow.operators.scoring import LinearTextModel

ARRIVALS = [57, 64, 68, 61, 66, 54, 69, 68, 50, 71, 57, 47, 45, 60, 58, 55, 68, 73, 65, 58, 71, 67, 86, 58, 61]
WINDOW_ROWS = [57, 121, 132, 129, 127, 120, 123, 137, 118, 121, 128, 104, 92, 105, 118, 113, 123, 141, 138, 123, 129, 138, 153, 144, 119]
T0 = dt.datetime(2026, 2, 2, 0, 0, 0)


def arrival_rows():
    rows = []
    for b, n in enumerate(ARRIVALS):
        for i in range(n):
            rows.append((T0 + dt.timedelta(seconds=10 * b, microseconds=i * 1000), f"post {b} {i} movie"))
    return rows


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(arrival_rows(), "arrived_at timestamp, line string")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_every_line_lies_in_two_windows(feed):
    w = feed_ops.sliding_windows(feed).collect()
    assert len(w) == 2 * sum(ARRIVALS)
    assert all(r.window_start <= r.arrived_at < r.window_end for r in w)
    assert all((r.window_end - r.window_start).total_seconds() == 20 for r in w)


def test_rows_per_window_reproduce_the_output_files(feed):
    counts = [r.rows for r in feed_ops.rows_per_window(feed).orderBy("window_start").collect()]
    assert counts == WINDOW_ROWS + [ARRIVALS[-1]]


def test_running_total(feed):
    rows = feed_ops.running_total(feed_ops.lines_per_interval(feed)).orderBy("interval_start").collect()
    assert [r.lines for r in rows] == ARRIVALS
    assert rows[-1].running_total == sum(ARRIVALS)


def test_word_counts_per_batch_marker(spark):
    df = spark.createDataFrame([(T0, "A a  b"), (T0, "b"), (T0 + dt.timedelta(seconds=12), "c ")], "arrived_at timestamp, line string")
    out = feed_ops.finish_word_counts_per_batch(feed_ops.word_counts_per_batch(df))
    got = {(r.batch_start, r.word): (r.occurrences, r.lines) for r in out.collect()}
    t10 = T0 + dt.timedelta(seconds=10)
    assert got == {(T0, "a"): (2, 2), (T0, ""): (1, 2), (T0, "b"): (2, 2), (t10, "c"): (1, 1), (t10, ""): (1, 1)}


def result_files(spark):
    """One output file per window, as a labelling run writes them."""
    rows = []
    for i, n in enumerate(WINDOW_ROWS):
        written = T0 + dt.timedelta(seconds=10 * (i + 1))
        for line in range(1, n + 1):
            rows.append((f"part-{i:05d}.csv", written, line, f"text {i} {line}", "4.0"))
    return spark.createDataFrame(rows, "source_file string, written_at timestamp, line_no int, tweet_text string, prediction string")


def test_recover_arrivals_undoes_the_double_writing(spark):
    out = result_ops.recover_arrivals(result_files(spark)).orderBy("batch").collect()
    assert [r.arrivals for r in out] == ARRIVALS
    assert [r.batch for r in out] == list(range(1, 26))
    assert len({r.run_start for r in out}) == 1


def tiny_model(spark):
    table = spark.createDataFrame(
        [(None, 0.0, 0.1), (None, 2.0, 0.0), (None, 4.0, 0.0), ("movie", 4.0, 1.0), ("movie", 0.0, 0.0), ("movie", 2.0, 0.0)],
        "term string, label double, weight double",
    )
    return LinearTextModel.from_table(table)


def landed(feed, base: str, slices: int = 3) -> None:
    for i in range(slices):
        lo = T0 + dt.timedelta(seconds=80 * i)
        part = feed.where((F.col("arrived_at") >= lo) & (F.col("arrived_at") < lo + dt.timedelta(seconds=80)))
        part.coalesce(1).write.parquet(f"{base}/landing/slice={i}")
