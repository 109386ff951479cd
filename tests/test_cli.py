"""The command-line entry point."""

from __future__ import annotations

import tempfile

from postflow.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "vocabulary_fit" in out and "label_stream_windowed_quota" in out
    assert "feed_stream" not in out


def test_runs_a_job_into_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/top_words"
    assert main(["top_words", sf0001, "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 21))


def test_every_job_takes_a_folder():
    for fn in jobs().values():
        assert list(fn.__code__.co_varnames[:2]) == ["spark", "folder"]
