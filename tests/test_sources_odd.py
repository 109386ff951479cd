"""Sources and sketches over inputs that are easy to lose. All texts are made up."""

from __future__ import annotations

import datetime as dt
import uuid

from postflow.operators.feed import distinct_lines_per_hour
from postflow.runtime import run_folder
from postflow.sources.csv import read_headerless
from postflow.streaming import io

AT = dt.datetime(2026, 2, 2, 10)


def test_directory_tables_stream_like_single_files(spark):
    folder = run_folder(spark, "test_stream")
    lines = spark.createDataFrame([(AT + dt.timedelta(seconds=k), f"line {k}") for k in range(40)], "arrived_at timestamp, line string")
    lines.repartition(4).write.parquet(f"{folder}/feed_lines.parquet")
    name = f"seen_{uuid.uuid4().hex}"
    stream = io.table_stream(spark, folder, "feed_lines", max_files_per_trigger=1)
    query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    io.run_available(query)
    assert sorted(r.line for r in spark.table(name).collect()) == sorted(r.line for r in lines.collect())


def test_carriage_return_in_the_first_text_stays(spark, tmp_path):
    path = tmp_path / "posts.csv"
    path.write_bytes(b'"0","one\rtwo"\n"4","three\rfour"\n')
    assert [r[1] for r in read_headerless(spark, str(path)).collect()] == ["one\rtwo", "three\rfour"]


def test_empty_line_counts_as_a_distinct_text(spark):
    lines = spark.createDataFrame([(AT, ""), (AT, "")], "arrived_at timestamp, line string")
    assert {r.distinct_estimate for r in distinct_lines_per_hour(lines).collect()} == {1}
