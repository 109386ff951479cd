"""Jobs without reference SQL, checked against brute-force Python over the
same sf0.01 tables, exact round trips, or their laws."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from postflow.plans import corpus, feed, model, results, status, streams


def table(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def collapse(text: str) -> str:
    for k in range(1, 5):
        text = re.sub("(.{%d})\\1{2,}" % k, r"\1\1", text)
    return text


def test_collapse_repeats(spark, sf001):
    lines = table(sf001, "feed_lines")
    want = Counter(collapse(t) for t in lines["line"])
    got = Counter(r.collapsed for r in feed.collapse_repeats(spark, sf001).collect())
    assert got == want


def test_clean_text_all_steps(spark, sf001):
    posts = table(sf001, "training_posts")
    want = Counter()
    for t in posts["text"].dropna():
        s = re.sub(r"https?://[!$-_a-z]+", "", t)
        s = s.replace("\n", " ").replace("\t", " ")
        want[collapse(s)] += 1
    got = Counter(r.cleaned for r in corpus.clean_text_all_steps(spark, sf001).collect())
    assert got == want


def feed_words(folder: str) -> Counter:
    c = Counter()
    for line in table(folder, "feed_lines")["line"]:
        c.update(line.lower().split(" "))
    return c


def test_approx_top_words_within_error(spark, sf001):
    exact = feed_words(sf001)
    total = sum(exact.values())
    got = {r.word: r.estimate for r in feed.approx_top_words(spark, sf001).collect()}
    assert len(got) == 20
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[19]
    for w, n in exact.items():
        if n > kth + 0.002 * total:
            assert w in got


def test_approx_distinct_lines_within_five_percent(spark, sf001):
    lines = table(sf001, "feed_lines")
    hours = lines["arrived_at"].dt.tz_convert("UTC").dt.floor("h").dt.tz_localize(None)
    exact = {h: g.nunique() for h, g in lines.groupby(hours)["line"]}
    exact[None] = lines["line"].nunique()
    rows = feed.approx_distinct_lines(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        key = None if r.hour is None else pd.Timestamp(r.hour)
        assert abs(r.distinct_estimate - exact[key]) <= 0.05 * exact[key]
    assert sum(r.lines for r in rows if r.hour is not None) == len(lines)


def test_first_n_posts(spark, sf001):
    lines = table(sf001, "feed_lines").sort_values("arrived_at")
    got = feed.first_n_posts(spark, sf001).collect()
    assert len(got) == 100
    cutoff = lines["arrived_at"].iloc[99]
    before = lines[lines["arrived_at"] < cutoff]
    got_before = [r for r in got if pd.Timestamp(r.arrived_at, tz="UTC") < cutoff]
    assert Counter(r.line for r in got_before) == Counter(before["line"])
    assert all(pd.Timestamp(r.arrived_at, tz="UTC") <= cutoff for r in got)


def test_recover_arrivals_laws(spark, sf001):
    rows = results.recover_arrivals_from_windows(spark, sf001).collect()
    by_run: dict = {}
    for r in rows:
        by_run.setdefault(r.run_start, []).append(r)
    for files in by_run.values():
        files.sort(key=lambda r: r.batch)
        assert [r.batch for r in files] == list(range(1, len(files) + 1))
        previous = 0
        for r in files:
            assert r.posts == previous + r.arrivals
            previous = r.arrivals
    assert sum(r.rows for r in rows) == len(table(sf001, "result_rows"))


def posts_frame(folder: str) -> pd.DataFrame:
    import json

    out = []
    for payload in table(folder, "status_events")["payload"]:
        try:
            j = json.loads(payload) if payload is not None else None
        except ValueError:
            continue
        if not isinstance(j, dict) or not isinstance(j.get("id"), int) or not isinstance(j.get("user"), dict):
            continue
        created = pd.to_datetime(j["created_at"][4:], format="%b %d %H:%M:%S +0000 %Y")
        out.append((j["id"], created))
    return pd.DataFrame(out, columns=["id", "created_at"])


def test_event_time_counts_close_only_finished_minutes(spark, sf001):
    posts = posts_frame(sf001)
    watermark = posts["created_at"].max() - pd.Timedelta(minutes=10)
    per_minute = posts.drop_duplicates("id").groupby(posts["created_at"].dt.floor("min"))["id"].nunique()
    got = {pd.Timestamp(r.minute_start): r.posts for r in streams.event_time_counts_with_watermark(spark, sf001).collect()}
    assert got
    for minute, n in got.items():
        assert minute + pd.Timedelta(minutes=1) <= watermark
        assert n == per_minute[minute]
    closed = [m for m in per_minute.index if m + pd.Timedelta(minutes=1) <= watermark]
    assert sorted(got) == sorted(closed)


def test_landing_delay_profile(spark, sf001):
    import json

    events = table(sf001, "status_events")
    first: dict = {}
    for received, payload in zip(events["received_at"], events["payload"]):
        try:
            j = json.loads(payload) if payload is not None else None
        except ValueError:
            continue
        if not isinstance(j, dict) or not isinstance(j.get("id"), int) or not isinstance(j.get("user"), dict):
            continue
        created = pd.Timestamp(pd.to_datetime(j["created_at"][4:], format="%b %d %H:%M:%S +0000 %Y"), tz="UTC")
        prev = first.get(j["id"])
        if prev is None or received < prev[0]:
            first[j["id"]] = (received, min(created, prev[1]) if prev else created)
        elif created < prev[1]:
            first[j["id"]] = (prev[0], created)
    by_hour: dict = {}
    for received, created in first.values():
        by_hour.setdefault(created.floor("h").tz_localize(None), []).append((received - created).total_seconds())
    rows = status.landing_delay_profile(spark, sf001).collect()
    assert {pd.Timestamp(r.hour): r.posts for r in rows} == {h: len(v) for h, v in by_hour.items()}
    for r in rows:
        delays = sorted(by_hour[pd.Timestamp(r.hour)])
        n = len(delays)
        assert r.max_delay_s == pytest.approx(delays[-1])
        for q, got in ((0.5, r.p50_delay_s), (0.9, r.p90_delay_s), (0.99, r.p99_delay_s)):
            k = max(math.ceil(q * n) - 1, 0)
            lo, hi = delays[max(k - 1, 0)], delays[min(k + 1, n - 1)]
            assert lo - 1e-6 <= got <= hi + 1e-6


def test_classifier_fit_laws(spark, sf001):
    coef = model.classifier_fit(spark, sf001).collect()
    vocab = {r.term for r in corpus.vocabulary_fit(spark, sf001).collect()}
    assert {r.term for r in coef} - {None} == vocab
    assert {r.label for r in coef} == {0.0, 1.0, 2.0, 3.0, 4.0}
    assert all(math.isfinite(r.weight) for r in coef)


def test_train_evaluate_save_classifier(spark, sf001):
    rows = model.train_evaluate_save_classifier(spark, sf001).collect()
    split = {r.label: 0 for r in rows}
    for r in corpus.train_test_split(spark, sf001).where("split = 'test'").collect():
        split[r.label] = split.get(r.label, 0) + 1
    per_label = Counter()
    for r in rows:
        per_label[r.label] += r.rows
        assert r.prediction in (0.0, 1.0, 2.0, 3.0, 4.0)
    assert dict(per_label) == {k: v for k, v in split.items() if v}


def test_model_round_trip_is_exact(spark, sf001):
    rows = model.model_round_trip(spark, sf001).collect()
    assert rows
    assert all(r.prediction_before == r.prediction_after for r in rows)
    assert all(r.probability_4_before == r.probability_4_after for r in rows)


def test_score_feed_with_fitted_model(spark, sf001):
    rows = model.score_feed_with_fitted_model(spark, sf001).collect()
    assert len(rows) == len(table(sf001, "feed_lines"))
    seen: dict = {}
    for r in rows:
        assert seen.setdefault(r.tweet_text, r.prediction) == r.prediction
        assert r.prediction in (0.0, 1.0, 2.0, 3.0, 4.0)
    assert np.isfinite([r.prediction for r in rows]).all()
