"""Status parsing, quarantine, de-duplication, keyword matching, CSV dialects."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from postflow.operators import status as S
from postflow.sources import csv as C

T0 = dt.datetime(2026, 2, 2, 10, 0, 0)

# The records below are made up for the test: invented ids, names and texts,
# plus deliberately broken payloads.
POST_SHORT = '{"created_at":"Mon Feb 02 10:00:00 +0000 2026","id":11,"text":"short movie","lang":"en","user":{"id":9007199254740993,"screen_name":"ann"}}'
POST_LONG = (
    '{"created_at":"Mon Feb 02 10:00:05 +0000 2026","id":12,"text":"cut…","truncated":true,'
    '"extended_tweet":{"full_text":"the whole\\ntext about a #Movie!"},"lang":"en","user":{"id":5,"screen_name":"bo"}}'
)
POST_NULL_TEXT = '{"created_at":"Mon Feb 02 10:00:09 +0000 2026","id":13,"text":null,"lang":"und","user":{"id":5}}'
LIMIT = '{"limit":{"track":12,"timestamp_ms":"1769991734075"}}'
CUT = '{"created_at":"Mon Feb 02 10:00:00 +0000 2026","id":14'
HTML = "<html><body>503 Service Unavailable</body></html>"

ROWS = [
    (11, T0, POST_SHORT),
    (11, T0 + dt.timedelta(seconds=30), POST_SHORT),
    (11, T0 + dt.timedelta(seconds=30), POST_SHORT),
    (12, T0, POST_LONG),
    (13, T0, POST_NULL_TEXT),
    (None, T0, LIMIT),
    (14, T0, CUT),
    (None, T0, HTML),
    (None, T0, None),
]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(ROWS, "status_id long, received_at timestamp, payload string")


def test_extract_fields(events):
    rows = {(r.status_id, r.received_at, r.post_text) for r in S.extract_fields(events).collect()}
    assert len(S.extract_fields(events).collect()) == len(ROWS)
    by = {r.status_id: r for r in S.extract_fields(events).where("created_at is not null").collect()}
    assert by[11].user_id == "9007199254740993"
    assert by[11].post_text == "short movie"
    assert by[12].post_text == "the whole\ntext about a #Movie!"
    assert by[13].post_text is None
    assert by[12].created_at == dt.datetime(2026, 2, 2, 10, 0, 5)
    assert (14, T0, None) in rows


def test_quarantine_reasons_and_completeness(events):
    q = S.quarantine(events).collect()
    assert sorted((r.reason, r.status_id or 0) for r in q) == [
        ("not_a_post", 0),
        ("null", 0),
        ("unparsable", 0),
        ("unparsable", 14),
    ]
    assert len(q) + S.posts(events).count() == len(ROWS)


def test_dedupe(events):
    got = {r.status_id: (r.first_received_at, r.last_received_at, r.copies) for r in S.dedupe(S.posts(events)).collect()}
    assert got[11] == (T0, T0 + dt.timedelta(seconds=30), 3)
    assert sum(c for _, _, c in got.values()) == S.posts(events).count()


def test_posts_per_user_counts_distinct_posts(events):
    got = {r.user_id: r.posts for r in S.posts_per_user(S.posts(events)).collect()}
    assert got == {"9007199254740993": 1, "5": 2}


def test_keyword_match_laws(spark):
    tracked = spark.createDataFrame(
        [(" Movie ", True), ("movie", True), ("film", False), ("trailer", True)], "term string, active boolean"
    )
    lines = spark.createDataFrame(
        [("#Movie! tonight",), ("movie's end",), ("moviegoer",), ("ｍｏｖｉｅ",), ("FILM",), ("Trailer and movie",)], "line string"
    )
    got = {r.line: r.matched for r in S.match_keywords(lines, "line", tracked).collect()}
    assert got == {"#Movie! tonight": ["movie"], "movie's end": ["movie"], "Trailer and movie": ["movie", "trailer"]}


def test_keyword_match_paths_agree(spark):
    tracked = spark.createDataFrame([(" Movie ", True), ("trailer", True), ("film", False)], "term string, active boolean")
    lines = spark.createDataFrame(
        [("#Movie! tonight",), ("moviegoer",), ("Trailer and movie movie",), ("film",), ("",)], "line string"
    )
    many = tracked.unionByName(spark.range(1001).selectExpr("concat('other', id) as term", "true as active"), allowMissingColumns=True)
    few, more = (sorted((r.line, r.matched) for r in S.match_keywords(lines, "line", t).collect()) for t in (tracked, many))
    assert few == more == [("#Movie! tonight", ["movie"]), ("Trailer and movie movie", ["movie", "trailer"])]


def test_collect_clean_posts_takes_earliest_copy(spark, events):
    tracked = spark.createDataFrame([("movie", True)], "term string, active boolean")
    out = {r.status_id: r for r in S.collect_clean_posts(S.posts(events), tracked).collect()}
    assert set(out) == {11, 12}
    assert out[11].received_at == T0
    assert out[12].line == "the whole text about a #Movie!"


def test_collector_decides_on_the_earliest_copy(spark):
    # Made-up copies of one post whose payloads differ: the earliest copy is
    # not English, so the post is not sent on even though a later copy is.
    first = '{"id":21,"text":"movie night","lang":"und","user":{"id":1}}'
    later = '{"id":21,"text":"movie night","lang":"en","user":{"id":1}}'
    rows = [(21, T0, first), (21, T0 + dt.timedelta(seconds=5), later), (22, T0, later.replace("21", "22"))]
    events = spark.createDataFrame(rows, "status_id long, received_at timestamp, payload string")
    tracked = spark.createDataFrame([("movie", True)], "term string, active boolean")
    out = S.collect_clean_posts(S.posts(events), tracked).collect()
    assert [r.status_id for r in out] == [22]


def test_records_are_judged_by_json_type(spark):
    # Made-up records, each a valid post but for one part.
    post = '{"id":2,"text":"short","extended_tweet":"","user":{"id":8}}'
    cases = [
        (post, None),
        (post.replace('"id":2', '"id":"2"'), "not_a_post"),
        (post.replace('{"id":8}', '{"id":"8","place":{"id":9}}'), None),
        (post.replace('{"id":8}', '"8"'), "not_a_post"),
        (f"[{post}]", "unparsable"),
        (f"{post} and more", "unparsable"),
        (f"{post},{post}", "unparsable"),
        (post[:-1], "unparsable"),
        ("", "unparsable"),
        ("{}", "not_a_post"),
        (None, "null"),
    ]
    events = spark.createDataFrame([(k, T0, p) for k, (p, _) in enumerate(cases)], "status_id long, received_at timestamp, payload string")
    got = {r.status_id: r.reason for r in S.parse_records(events).select("status_id", "reason").collect()}
    assert got == {k: reason for k, (_, reason) in enumerate(cases)}
    assert {r.post_text for r in S.posts(events).collect()} == {"short"}
    assert [r.user_id for r in S.posts_per_user(S.posts(events)).collect()] == ["8"]
    assert S.posts_per_user(S.posts(events)).first().posts == 1


# Made-up texts for the test, each chosen to break a naive CSV dialect.
HOSTILE = [" outer spaces ", 'q"r,s', "", "line\nbreak", None, "trailing\\", "cr\rlf\r\n", "tab\there", "ünï 😂"]


def test_csv_round_trip_is_lossless(spark):
    df = spark.createDataFrame(list(enumerate(HOSTILE)), "id long, text string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    C.write_csv(df, path, files=2)
    back = {r.id: r.text for r in C.read_headed(spark, path, "id long, text string").collect()}
    assert back == dict(enumerate(HOSTILE))


def test_headerless_read_infers_types(spark):
    df = spark.createDataFrame([(0, 1, "x"), (4, 2, ""), (None, 3, None)], "p int, id long, t string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    C.write_csv(df, path, header=False)
    back = C.read_headerless(spark, path)
    assert back.columns == ["_c0", "_c1", "_c2"]
    assert dict(back.dtypes)["_c0"] == "int"
    assert sorted(back.collect(), key=lambda r: r._c1) == [(0, 1, "x"), (4, 2, ""), (None, 3, None)]


def test_compact_appends_a_copy(spark):
    df = spark.createDataFrame([("a", "0.0"), ('b"', None)], "tweet_text string, prediction string")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    C.write_csv(df, f"{base}/in", files=2)
    C.compact(spark, f"{base}/in", f"{base}/out", "tweet_text string, prediction string", files=1)
    assert C.read_headed(spark, f"{base}/out", "tweet_text string, prediction string").count() == 2
    C.compact(spark, f"{base}/in", f"{base}/out", "tweet_text string, prediction string", files=1)
    assert C.read_headed(spark, f"{base}/out", "tweet_text string, prediction string").count() == 4


def test_read_result_files_in_the_legacy_dialect(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up output files in the legacy dialect: backslash-escaped quotes.
    files = {
        "part-00000-a-c000.csv": 'tweet_text,prediction\nfirst post,4.0\n"say \\"hi\\", ok",0.0\n',
        "part-00000-b-c000.csv": "tweet_text,prediction\nsecond,2.0\nthird,2.0\nfourth,4.0\n",
    }
    for name, body in files.items():
        with open(f"{base}/{name}", "w") as fh:
            fh.write(body)
    rows = C.read_result_files(spark, base).collect()
    got = {(r.source_file, r.line_no): (r.tweet_text, r.prediction) for r in rows}
    assert got == {
        ("part-00000-a-c000.csv", 1): ("first post", "4.0"),
        ("part-00000-a-c000.csv", 2): ('say "hi", ok', "0.0"),
        ("part-00000-b-c000.csv", 1): ("second", "2.0"),
        ("part-00000-b-c000.csv", 2): ("third", "2.0"),
        ("part-00000-b-c000.csv", 3): ("fourth", "4.0"),
    }
    assert all(r.written_at is not None for r in rows)
