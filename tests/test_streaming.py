"""Streaming jobs on small made-up feeds: final output equals the table form."""

import datetime as dt
import threading
import time
from collections import Counter

import pytest

from reelpulse.operators import feed_windows as fw
from reelpulse.operators import gate
from reelpulse.operators import posts as ps
from reelpulse.schemas import MESSAGES
from reelpulse.streaming import jobs, landing
from tests.helpers import spark_rows

T0 = dt.datetime(2024, 1, 1)

# Made-up feed messages, delivered in three files; seq 3 arrives twice.
FEED_FILES = [
    [(1, 1, '{"lang":"en","text":"one","entities":{"hashtags":[{"text":"b"},{"text":"b"}]}}'),
     (2, 2, '{"lang":"de","text":"zwei","entities":{"hashtags":[{"text":"a"},{"text":"B"}]}}'),
     (3, 3, '{"delete":{"id":7}}'), (4, 4, '{bad')],
    [(3, 3, '{"delete":{"id":7}}'), (5, 29, '{"lang":"EN","text":"upper","entities":{"hashtags":[{"text":"a"}]}}'),
     (6, 30, '{"lang":"en","text":"edge","entities":{"hashtags":[{"text":"c"}]}}')],
    [(7, 61, '{"lang":"en","entities":{"hashtags":[]}}'), (8, 95, '{"lang":"en","text":"late tags"}')],
]
CONTROL_FILES = [[(101, 1, "en=TRUE,de=yes")], [(102, 10, "EN=true,EN=false")], [(103, 62, "de=true, en=false")]]


def _rows(rows):
    return [(seq, T0 + dt.timedelta(seconds=s), v) for seq, s, v in rows]


def _write_files(spark, path, files):
    for rows in files:
        spark.createDataFrame(_rows(rows), MESSAGES).coalesce(1).write.mode("append").parquet(path)


def _table(spark, files):
    return spark.createDataFrame(_rows([r for f in files for r in f]), MESSAGES)


def _same(a, b):
    return Counter(spark_rows(a)) == Counter(spark_rows(b.select(*a.columns)))


def test_stream_window_counts_equal_table_form(spark, tmp_path):
    src = str(tmp_path / "posts")
    _write_files(spark, src, FEED_FILES)
    out = jobs.stream_posts_per_language_window(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), close_at_end=True)
    assert _same(out, fw.posts_per_language_window(ps.extract_posts(_table(spark, FEED_FILES))))


def test_stream_top_hashtag_closes_windows_without_tags(spark, tmp_path):
    src = str(tmp_path / "posts")
    _write_files(spark, src, FEED_FILES)
    out = jobs.stream_top_hashtag_per_window(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), close_at_end=True)
    assert _same(out, fw.top_hashtag_per_window(ps.extract_posts(_table(spark, FEED_FILES))))
    assert out.count() == 2


def test_stream_gate_equals_table_gate(spark, tmp_path):
    posts_src, ctl_src = str(tmp_path / "posts"), str(tmp_path / "controls")
    _write_files(spark, posts_src, FEED_FILES)
    _write_files(spark, ctl_src, CONTROL_FILES)
    out = jobs.stream_gated_hashtags(spark, posts_src, ctl_src, str(tmp_path / "out"), str(tmp_path / "ck"), salts=3,
                                     messages_quarantine_path=str(tmp_path / "qm"),
                                     lines_quarantine_path=str(tmp_path / "ql"))
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "qm")).collect()] == [4]
    want = gate.gated_hashtags(ps.extract_posts(_table(spark, FEED_FILES)),
                               gate.parse_control_lines(_table(spark, CONTROL_FILES)))
    assert _same(out, want)
    assert sorted((r.language, r.tag) for r in out.collect()) == [("en", "b"), ("en", "b"), ("en", "c")]


def test_ingest_writes_each_seq_once(spark, tmp_path):
    src = str(tmp_path / "posts")
    _write_files(spark, src, FEED_FILES)
    posts = jobs.ingest_post_messages(spark, src, str(tmp_path / "p"), str(tmp_path / "q"), str(tmp_path / "ck"))
    assert sorted(r.seq for r in posts.collect()) == [1, 2, 3, 5, 6, 7, 8]
    assert [(r.seq, r.reason) for r in spark.read.parquet(str(tmp_path / "q")).collect()] == [(4, "invalid_json")]


def test_stream_english_posts_read_once(spark, tmp_path):
    src = str(tmp_path / "posts")
    _write_files(spark, src, FEED_FILES)
    out = jobs.stream_english_posts(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"),
                                    quarantine_path=str(tmp_path / "q"))
    assert sorted(r.seq for r in out.collect()) == [1, 6, 7, 8]
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "q")).collect()] == [4]


def test_overlapping_files_lose_no_message(spark, tmp_path):
    # Four made-up collectors deliver the same stretch of time one after the other.
    src, files = str(tmp_path / "posts"), [
        [(100 * c + i, 60 * i, '{"lang":"en","text":"x"}' if i < 4 else "{cut") for i in range(5)] for c in range(4)]
    _write_files(spark, src, files)
    places = [str(tmp_path / name) for name in ("posts-out", "bad-out", "ck")]
    assert jobs.ingest_post_messages(spark, src, *places).count() == 16
    assert spark.read.parquet(places[1]).count() == 4
    # A repeat and a new message that is an hour older than the rest.
    _write_files(spark, src, [[(100, 0, '{"lang":"en","text":"x"}'), (999, -3600, '{"lang":"en","text":"old"}')]])
    assert jobs.ingest_post_messages(spark, src, *places).count() == 17


def test_late_rows_fail_a_windowed_job(spark, tmp_path):
    src = str(tmp_path / "posts")
    _write_files(spark, src, [[(i, 600 * i, '{"lang":"en"}')] for i in range(3)] + [[(9, 0, '{"lang":"en"}')]])
    with pytest.raises(RuntimeError, match="later than the delay"):
        jobs.stream_posts_per_language_window(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"))
    # Trying again must not hide the loss.
    with pytest.raises(RuntimeError, match="earlier run missed late rows"):
        jobs.stream_posts_per_language_window(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"))
    out = jobs.stream_posts_per_language_window(spark, src, str(tmp_path / "out2"), str(tmp_path / "ck2"), delay="1 hour", close_at_end=True)
    assert out.groupBy().sum("post_count").first()[0] == 4


def test_late_rows_count_in_every_micro_batch(spark, tmp_path):
    src = str(tmp_path / "posts")
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    _write_files(spark, src, [[(i, 600 * i, '{"lang":"en"}')] for i in range(3)] + [[(9, 0, '{"lang":"en"}')]])
    _write_files(spark, src, [[(i, 600 * i, '{"lang":"en"}')] for i in range(10, 18)])
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 6)
    try:
        with pytest.raises(RuntimeError, match="later than the delay"):
            jobs.stream_posts_per_language_window(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"))
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)


def test_a_second_run_counts_new_input(spark, tmp_path):
    src, places = str(tmp_path / "posts"), (str(tmp_path / "out"), str(tmp_path / "ck"))
    _write_files(spark, src, FEED_FILES)
    jobs.stream_posts_per_language_window(spark, src, *places)
    more = [(50, 3600, '{"lang":"fr","text":"later"}')]
    _write_files(spark, src, [more])
    out = jobs.stream_posts_per_language_window(spark, src, *places, close_at_end=True)
    assert _same(out, fw.posts_per_language_window(ps.extract_posts(_table(spark, [*FEED_FILES, more]))))


def _strings(spark, path):
    return spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(path)


def test_landed_rows_keep_their_stamps(spark, tmp_path):
    # Made-up messages, blank, repeated, malformed and with line breaks.
    odd = ['{"lang":"en","text":"x"}', '{"lang":"en","text":"x"}', "", " ", "a\nb", "{cut"]
    posts, controls, out = str(tmp_path / "posts"), str(tmp_path / "controls"), str(tmp_path / "landed")
    for _ in range(2):
        spark.createDataFrame([(v,) for v in odd], "value string").repartition(2).write.mode("append").parquet(posts)
    spark.createDataFrame([("en=true",)], "value string").write.parquet(controls)
    places = (out, str(tmp_path / "ck"))
    first = {r.seq: r for r in landing.land_raw_feeds(spark, _strings(spark, posts), _strings(spark, controls), *places).collect()}
    assert Counter((r.feed, r.value) for r in first.values()) == Counter([("post", v) for v in odd * 2] + [("control", "en=true")])
    spark.createDataFrame([("new",)], "value string").write.mode("append").parquet(posts)
    again = {r.seq: r for r in landing.land_raw_feeds(spark, _strings(spark, posts), _strings(spark, controls), *places).collect()}
    assert sorted(again) == list(range(14)) and all(again[seq] == row for seq, row in first.items())
    # The landed posts are a source for the other jobs; equal strings are messages of their own.
    read = jobs.ingest_post_messages(spark, landing.landed_feed(out, "post"), *(str(tmp_path / name) for name in ("p", "q", "ck2")))
    assert read.count() == 4 and spark.read.parquet(str(tmp_path / "q")).count() == 9


def test_a_replayed_batch_lands_nothing_twice(spark, tmp_path):
    out = str(tmp_path / "landed")
    batch = spark.createDataFrame([("post", "a"), ("control", "b")], "feed string, value string")
    (tmp_path / "landed").mkdir()
    landing._land(spark, out, console=False)(batch, 0)
    before = sorted(landing.read_landed(spark, out).collect())
    restarted = landing._land(spark, out, console=False)
    restarted(batch, 0)
    assert sorted(landing.read_landed(spark, out).collect()) == before
    restarted(batch, 1)
    assert sorted(r.seq for r in landing.read_landed(spark, out).collect()) == [0, 1, 2, 3]


def _until(spark, condition, seconds=60):
    """Run until the condition holds, then stop all queries."""
    end = time.time() + seconds
    try:
        while time.time() < end:
            if condition():
                return True
            time.sleep(0.5)
        return False
    finally:
        for query in spark.streams.active:
            query.stop()


def test_a_quiet_stream_closes_its_window_by_the_clock(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "WINDOW", "2 seconds")
    src, out = str(tmp_path / "posts"), tmp_path / "out"
    spark.createDataFrame([(1, dt.datetime.now(), '{"lang":"en"}')], MESSAGES).write.parquet(src)
    results = []
    job = threading.Thread(target=lambda: results.append(jobs.stream_posts_per_language_window(
        spark, src, str(out), str(tmp_path / "ck"), delay="1 second", run=jobs.Run(True, "1 second"))))
    job.start()
    assert _until(spark, lambda: any(path.stat().st_size for path in out.glob("*.parquet")) and not spark.read.parquet(str(out)).isEmpty())
    job.join()
    assert [(r.language, r.post_count) for r in results[0].collect()] == [("en", 1)]


def test_a_job_prints_rows_until_it_is_stopped(spark, tmp_path):
    src = str(tmp_path / "controls")
    _write_files(spark, src, CONTROL_FILES)
    job = threading.Thread(target=lambda: jobs.ingest_control_lines(
        spark, src, None, str(tmp_path / "q"), str(tmp_path / "ck"), run=jobs.Run(True, "1 second")))
    job.start()

    def printed():
        steps = [step for query in spark.streams.active for step in query.recentProgress if "Console" in step["sink"]["description"]]
        return sum(step["numInputRows"] for step in steps) == 3

    assert _until(spark, printed)
    job.join()


def test_silences_begin_exactly_at_the_limit(spark, tmp_path):
    src = str(tmp_path / "posts")
    times = [("en", 0), ("de", 30), ("en", 59.999999), ("en", 119.999999), ("en", 130), ("de", 500)]
    _write_files(spark, src, [[(i, s, f'{{"lang":"{lang}"}}')] for i, (lang, s) in enumerate(times)] + [[(90, 501, "{cut")]])
    out = jobs.language_silence_alerts(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), quarantine_path=str(tmp_path / "q"), close_at_end=True)
    got = sorted((r.language, (r.active_from - T0).total_seconds(), (r.last_post_at - T0).total_seconds(), (r.alert_at - T0).total_seconds(), r.post_count) for r in out.collect())
    assert got == [("de", 30, 30, 90, 1), ("de", 500, 500, 560, 1), ("en", 0, 59.999999, 119.999999, 2), ("en", 119.999999, 130, 190, 2)]
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "q")).collect()] == [90]
