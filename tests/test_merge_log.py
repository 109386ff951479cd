"""Partial results of a stream: totals, the number of folders, and batches that stop half-way. All rows are made up."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.streaming import merge_log


@pytest.fixture
def log(spark, monkeypatch):
    monkeypatch.setattr(merge_log, "FAN", 2)
    count = lambda rows: rows.groupBy("word").agg(F.count("*").alias("n"))
    return merge_log.MergeLog(tempfile.mkdtemp(prefix="run-", dir="/tmp"), StructType.fromDDL("word string, n bigint"), count, merge_log.sums(["word"], "n"))


def batch(spark, k: int):
    """Every third batch is empty."""
    return spark.createDataFrame([(w,) for w in ("all", f"w{k % 3}")] if k % 3 else [], "word string").coalesce(1)


def expected(batches: int) -> dict:
    full = [k for k in range(batches) if k % 3]
    return {w: n for w, n in {"all": len(full), "w1": sum(k % 3 == 1 for k in full), "w2": sum(k % 3 == 2 for k in full)}.items() if n}


def test_totals_after_every_batch_and_few_folders(spark, log):
    assert log.read(spark).count() == 0
    for k in range(17):
        log(batch(spark, k), k)
        assert {r.word: r.n for r in log.read(spark).collect()} == expected(k + 1)
    assert len(glob.glob(f"{log.path}/level=*/slot=*")) <= 4 * 5


@pytest.mark.parametrize("stopped", [3, 7])
def test_a_batch_that_runs_again_replaces_its_output(spark, log, stopped):
    for k in range(stopped):
        log(batch(spark, k), k)
    #: The first attempt wrote other rows before it stopped.
    log(spark.createDataFrame([("lost",)] * 5, "word string"), stopped)
    log(batch(spark, stopped), stopped)
    assert {r.word: r.n for r in log.read(spark).collect()} == expected(stopped + 1)
    log(batch(spark, stopped + 1), stopped + 1)
    assert {r.word: r.n for r in log.read(spark).collect()} == expected(stopped + 2)
