"""Maintained tables: summary merges and window backfills on hand-made rows."""

import datetime as dt

import pytest

from reelpulse.plans import maintenance
from reelpulse.sinks import VersionedTable

RATING_SCHEMA = "user_id string, movie_id bigint, rating double, rated_at string"


def rows(spark, data):
    return spark.createDataFrame(data, RATING_SCHEMA)


def summary(df):
    return sorted((r.movie_id, r.rating_count, r.rating_sum, r.avg_rating) for r in df.collect())


def test_merge_equals_recomputation_and_repeats_are_no_ops(spark, tmp_path):
    path = str(tmp_path / "summary")
    first = rows(spark, [("1", 1, 4.0, "100"), ("2", 1, 2.0, "100"), ("1", 2, 5.0, "100")])
    second = rows(spark, [("3", 1, 3.0, "x"), ("3", 3, 1.0, None)])
    maintenance.write_rating_summary(spark, path, first)
    merged = summary(maintenance.merge_rating_batch(spark, path, second, 1))
    assert merged == [(1, 3, 9.0, 3.0), (2, 1, 5.0, 5.0), (3, 1, 1.0, 1.0)]
    again = summary(maintenance.merge_rating_batch(spark, path, second, 1))
    assert again == merged
    assert VersionedTable(spark, path).versions() == [0, 1]


def test_merge_refuses_a_gap(spark, tmp_path):
    path = str(tmp_path / "summary")
    maintenance.write_rating_summary(spark, path, rows(spark, [("1", 1, 4.0, "1")]))
    with pytest.raises(ValueError):
        maintenance.merge_rating_batch(spark, path, rows(spark, [("1", 1, 4.0, "1")]), 2)


def test_backfill_replaces_only_windows_in_range(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    path = str(tmp_path / "windows")
    stale = spark.createDataFrame(
        [("en", t0 + dt.timedelta(seconds=30), 0), ("en", t0 + dt.timedelta(seconds=60), 0),
         ("de", t0 + dt.timedelta(seconds=90), 7)],
        "language string, window_end timestamp, post_count bigint")
    VersionedTable(spark, path).write(stale, 0)
    # Made-up messages: two English posts in the second window, one German post in the third.
    messages = spark.createDataFrame(
        [(1, t0 + dt.timedelta(seconds=31), '{"lang":"en"}'), (1, t0 + dt.timedelta(seconds=31), '{"lang":"en"}'),
         (2, t0 + dt.timedelta(seconds=40), '{"lang":"en"}'), (3, t0 + dt.timedelta(seconds=70), '{"lang":"de"}'),
         (4, t0 + dt.timedelta(seconds=5), '{"lang":"en"}')],
        "seq long, ts timestamp, value string")
    lo, hi = t0 + dt.timedelta(seconds=30), t0 + dt.timedelta(seconds=90)
    out = maintenance.backfill_posts_per_language_window(spark, path, messages, lo, hi)
    want = [("de", 90, 1), ("en", 30, 0), ("en", 60, 2)]
    got = sorted((r.language, int((r.window_end - t0).total_seconds()), r.post_count) for r in out.collect())
    assert got == want
    out2 = maintenance.backfill_posts_per_language_window(spark, path, messages, lo, hi)
    assert sorted((r.language, int((r.window_end - t0).total_seconds()), r.post_count)
                  for r in out2.collect()) == want


def test_notices_delete_posts_of_any_batch(spark, tmp_path):
    # Made-up posts and deletion notices; some posts lack a usable id.
    def batch(*rows):
        return spark.createDataFrame([(seq, dt.datetime(2024, 1, 1, 0, 0, seq), value) for seq, value in rows], "seq long, ts timestamp, value string")

    first = batch((1, '{"id_str":"a","text":"x"}'), (2, '{"delete":{"status":{"id_str":"late"}}}'), (3, "{cut"), (4, '{"id_str":5}'), (5, '{"id_str":"A"}'))
    second = batch((6, '{"id_str":"late"}'), (7, '{"id_str":"b"}'), (8, '{"delete":{"status":{"id_str":"a"}}}'), (5, '{"id_str":"A"}'))
    folder = str(tmp_path / "posts")
    assert sorted(r.post_id for r in maintenance.apply_post_messages(spark, folder, first, 0).collect()) == ["A", "a"]
    for _ in range(2):
        kept = maintenance.apply_post_messages(spark, folder, second, 1)
        assert sorted((r.seq, r.post_id) for r in kept.collect()) == [(5, "A"), (7, "b")]
    assert sorted(r.post_id for r in maintenance.apply_post_messages(spark, folder, second, 2).collect()) == ["A", "b"]
    with pytest.raises(ValueError):
        maintenance.apply_post_messages(spark, folder, second, 9)
    assert [r.seq for r in spark.read.parquet(f"{folder}/quarantine/v=0").collect()] == [3]
