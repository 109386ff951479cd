"""Stream jobs over tables of several files that arrive in steps and out of order. All posts are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from postflow.plans import streams
from postflow.runtime import run_folder
from postflow.sources import tables
from postflow.streaming import io

AT = dt.datetime(2026, 2, 2, 10)
#: The second file lies a day before the first, the third repeats its time.
FILES = [[(AT + dt.timedelta(days=day, seconds=4 * k), f"Post {k % 7} of  file {n}") for k in range(12)] for n, day in enumerate((0, -1, 0))]
JOBS = [
    streams.rows_per_window,
    streams.posts_per_interval,
    streams.running_total,
    streams.repeat_text_counts,
    streams.stream_batch_word_counts,
    streams.stream_text_lengths,
    streams.stream_label_to_csv,
    streams.score_stream_to_parquet,
    streams.stream_first_n_posts,
    streams.label_stream_windowed_quota,
]


def land(spark, folder: str, rows: list) -> None:
    spark.createDataFrame(rows, "arrived_at timestamp, line string").coalesce(1).write.mode("append").parquet(f"{folder}/feed_lines.parquet")


@pytest.fixture
def new_folder(spark):
    def make() -> str:
        folder = run_folder(spark, "test_stream_jobs")
        weights = [(None, 0.0, 0.1), (None, 2.0, 0.0), (None, 4.0, 0.0), ("3", 4.0, 1.0)]
        spark.createDataFrame(weights, "term string, label double, weight double").write.parquet(f"{folder}/term_weights.parquet")
        return folder

    return make


@pytest.fixture
def small_batches(monkeypatch):
    """One file in each micro-batch, where a job allows several batches."""
    monkeypatch.setattr(streams, "feed_stream", lambda spark, folder, files=1: io.table_stream(spark, folder, tables.FEED_LINES, files))


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_steps_and_restarts_give_what_one_run_gives(spark, new_folder, small_batches, job):
    at_once, growing = new_folder(), new_folder()
    land(spark, at_once, [row for rows in FILES for row in rows])
    whole = sorted(job(spark, at_once).collect())
    assert whole
    land(spark, growing, FILES[0])
    job(spark, growing, job_folder=f"{growing}/job")
    for rows in FILES[1:]:
        land(spark, growing, rows)
    assert sorted(job(spark, growing, job_folder=f"{growing}/job").collect()) == whole


@pytest.mark.parametrize("n", [1, 15, 100])
def test_first_posts_stop_inside_a_batch(spark, new_folder, small_batches, n):
    folder = new_folder()
    for rows in FILES:
        land(spark, folder, rows)
    found = streams.stream_first_n_posts(spark, folder, n).collect()
    assert len(found) == min(n, 36)
    assert {tuple(r) for r in found} <= {row for rows in FILES for row in rows}


def status(spark, folder: str, *rows) -> None:
    """Land made-up status records: (seconds, payload)."""
    records = [(None, AT + dt.timedelta(seconds=s), payload) for s, payload in rows]
    spark.createDataFrame(records, "status_id bigint, received_at timestamp, payload string").coalesce(1).write.mode("append").parquet(f"{folder}/status_events.parquet")


def post(post_id: int, text: str, lang: str = "en") -> str:
    return json.dumps({"id": post_id, "text": text, "lang": lang, "user": {"id": 3}})


def test_collected_posts_keep_their_earliest_copy_across_runs(spark, new_folder, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    folder = new_folder()
    spark.createDataFrame([(" Movie ", True)], "term string, active boolean").write.parquet(f"{folder}/tracked_terms.parquet")
    status(spark, folder, (40, post(31, "movie\n3")), (50, post(31, "later copy of a movie")), (41, post(32, "a movie")), (42, post(33, "movie", "de")), (43, "{cut off"))
    status(spark, folder, (44, post(34, "movie 3 3")))
    job = f"{folder}/job"
    first = {r.status_id: tuple(r)[1:] for r in streams.label_collected_posts(spark, folder, job).collect()}
    at = lambda seconds: AT + dt.timedelta(seconds=seconds)
    assert first == {31: (at(40), "movie 3", 4.0), 32: (at(41), "a movie", 0.0), 34: (at(44), "movie 3 3", 4.0)}

    #: Earlier copies arrive late: one has another text, one doesn't mention the keyword.
    status(spark, folder, (10, post(31, "no number, movie")), (11, post(32, "nothing")), (60, post(34, "movie")), (61, post(35, "Movie 3")), (62, None))
    second = {r.status_id: tuple(r)[1:] for r in streams.label_collected_posts(spark, folder, job).collect()}
    assert second == {31: (at(10), "no number, movie", 0.0), 34: (at(44), "movie 3 3", 4.0), 35: (at(61), "Movie 3", 4.0)}
    bad = spark.read.parquet(f"{job}/quarantine")
    assert sorted((r.batch_id, r.reason) for r in bad.collect()) == [(0, "unparsable"), (2, "null")]


def test_text_lines_end_at_newlines_only(spark, new_folder):
    folder = new_folder()
    posts = ["one\r3", "", "  blanks  ", "\r", "3 x", "one\r3", "ends with a return\r"]
    lines = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for k, some in enumerate((posts[:4], posts[4:])):
        with open(f"{lines}/{k}.txt", "w", encoding="utf-8", newline="") as file:
            file.write("".join(f"{p}\n" for p in some))
    rows = streams.label_text_lines(spark, lines, folder).collect()
    assert sorted(tuple(r) for r in rows) == sorted((p, 4.0 if "3" in p else 0.0) for p in posts)


def test_quota_reads_no_more_files_than_it_needs(spark, new_folder, small_batches):
    """The earliest windows lie in the second of six files."""
    folder = new_folder()
    for rows in FILES + [[(AT + dt.timedelta(days=k), "later")] for k in (1, 2, 3)]:
        land(spark, folder, rows)
    rows = streams.label_stream_windowed_quota(spark, folder, 5, f"{folder}/job").collect()
    first = AT - dt.timedelta(days=1)
    assert {r.window_start: sum(x.window_start == r.window_start for x in rows) for r in rows} == {first - dt.timedelta(seconds=10): 3, first: 5}
    assert spark.read.parquet(f"{folder}/job/state/progress").agg({"batch_id": "max"}).first()[0] < 3
    assert len(streams.label_stream_windowed_quota(spark, folder, 5, f"{folder}/job").collect()) == len(rows)
