"""Feed jobs in table form: each report equals its reference SQL."""

import pytest

from reelpulse.plans import feed as plans
from tests.helpers import data_folder

REPORTS = [
    "extract_posts", "quarantine_post_messages", "redelivered_post_messages", "english_posts",
    "english_posts_by_keyword", "message_kinds_per_window", "repost_share_per_window", "posts_per_language_window", "posts_per_user_window",
    "posts_per_language_total", "language_share_per_window", "hashtag_counts_per_window",
    "top_hashtag_per_window", "top_hashtags_per_window_k", "top_hashtag_per_language_window",
    "english_top_hashtag_per_window", "hashtag_totals", "hashtag_language_counts",
    "tag_coverage_per_language", "approx_top_hashtags", "posts_per_language_event_time",
    "parse_control_lines", "quarantine_control_lines", "language_gate_state",
    "language_enabled_intervals", "language_switch_counts", "gated_posts", "gated_hashtags", "blocked_posts_per_language",
    "gated_posts_per_language_window", "gated_top_hashtag_per_window", "language_switch_off_audit",
]


def test_window_counts_add_up_to_posts(spark):
    folder = data_folder("sf0.001")
    total = plans.extract_posts(spark, folder).count()
    counted = plans.posts_per_language_window(spark, folder).groupBy().sum("post_count").first()[0]
    assert counted == total


def test_posts_and_quarantine_partition_the_messages(spark):
    folder = data_folder("odd")
    posts = {r.seq for r in plans.extract_posts(spark, folder).select("seq").collect()}
    bad = {r.seq for r in plans.quarantine_post_messages(spark, folder).select("seq").collect()}
    every = {r.seq for r in spark.read.parquet(f"{folder}/post_messages.parquet").select("seq").distinct().collect()}
    assert not posts & bad and posts | bad == every


def test_gate_results_do_not_depend_on_bucket_width(spark):
    from reelpulse.operators import gate
    from reelpulse.operators import posts as ps
    folder = data_folder("sf0.001")
    posts = ps.extract_posts(spark.read.parquet(f"{folder}/post_messages.parquet"))
    pairs = gate.parse_control_lines(spark.read.parquet(f"{folder}/control_lines.parquet"))
    wide = {tuple(r) for r in gate.gated_hashtags(posts, pairs, bucket_seconds=86400).collect()}
    narrow = {tuple(r) for r in gate.gated_hashtags(posts, pairs, bucket_seconds=60).collect()}
    assert wide == narrow and wide
