"""Per-window and whole-feed statistics over posts.

Counts use partial aggregation, so a very common language or hashtag is
combined on the map side and never lands on one task as raw rows.  Ties for
the most frequent hashtag go to the smallest tag in binary order, chosen with
``min(struct(-count, tag))``, which also combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.config import ensure_checkpoint_dir
from reelpulse.functions.windows import DEFAULT_WINDOW, window_end


def tag_occurrences(posts: DataFrame) -> DataFrame:
    """One row per element of a post's tags: seq, ts, language, tag_index, tag."""
    return posts.select("seq", "ts", "language",
                        F.posexplode("tags").alias("tag_index", "tag"))


def posts_per_language_window(posts: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    return (posts.groupBy("language", window_end(F.col("ts"), window).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("post_count")))


def posts_per_language_total(posts: DataFrame) -> DataFrame:
    return posts.groupBy("language").agg(F.count(F.lit(1)).alias("post_count"))


def language_share_per_window(posts: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Each language's share of the posts in every window."""
    counts = posts_per_language_window(posts, window)
    totals = Window.partitionBy("window_end")
    return (counts.withColumn("window_posts", F.sum("post_count").over(totals))
            .withColumn("share", F.col("post_count") / F.col("window_posts"))
            .select("language", "window_end", "post_count", "window_posts", "share"))


def hashtag_counts_per_window(posts: DataFrame, window: str = DEFAULT_WINDOW,
                              by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per (window, [by...], tag); repeats within a post count."""
    occ = posts.select("ts", *by, F.explode("tags").alias("tag"))
    return (occ.groupBy(window_end(F.col("ts"), window).alias("window_end"), *by, "tag")
            .agg(F.count(F.lit(1)).alias("tag_count")))


def _arg_max_tag(counts: DataFrame, keys: list[str]) -> DataFrame:
    best: Column = F.min(F.struct((-F.col("tag_count")).alias("neg"), F.col("tag").alias("tag")))
    return (counts.groupBy(*keys).agg(best.alias("b"))
            .select(*keys, F.col("b.tag").alias("tag"), (-F.col("b.neg")).alias("tag_count")))


def top_hashtag_per_window(posts: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """The single most frequent tag of each window (ties: smallest tag)."""
    return _arg_max_tag(hashtag_counts_per_window(posts, window), ["window_end"])


def top_hashtag_per_language_window(posts: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    counts = hashtag_counts_per_window(posts, window, by=("language",))
    return _arg_max_tag(counts, ["window_end", "language"])


def top_hashtags_per_window_k(posts: DataFrame, k: int = 10, window: str = DEFAULT_WINDOW) -> DataFrame:
    """The k most frequent tags of each window, ranked from 1.

    ``row_number() <= k`` is planned as a window group limit, so each task
    keeps only its local top k per window before the shuffle.
    """
    w = Window.partitionBy("window_end").orderBy(F.desc("tag_count"), F.asc("tag"))
    return (hashtag_counts_per_window(posts, window)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_end", F.col("rank").cast("int").alias("rank"), "tag", "tag_count"))


def hashtag_totals(posts: DataFrame) -> DataFrame:
    """Occurrences, posts, first and last arrival of every tag.

    Each post's distinct tags and their in-post counts are computed inside the
    row, so the only shuffle is the partial-then-final aggregation by tag.
    """
    per_post = posts.select(
        "ts", F.col("tags"),
        F.explode(F.array_distinct("tags")).alias("tag"))
    per_post = per_post.select(
        "ts", "tag", F.size(F.filter("tags", lambda t: t == F.col("tag"))).alias("n"))
    return (per_post.groupBy("tag")
            .agg(F.sum("n").cast("bigint").alias("tag_count"),
                 F.count(F.lit(1)).alias("post_count"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))


def hashtag_language_counts(posts: DataFrame) -> DataFrame:
    return (posts.select("language", F.explode("tags").alias("tag"))
            .groupBy("language", "tag").agg(F.count(F.lit(1)).alias("tag_count")))


def tag_coverage_per_language(posts: DataFrame) -> DataFrame:
    n = F.size("tags")
    return posts.groupBy("language").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(n > 0, True)).alias("tagged_posts"),
        F.sum(n).cast("bigint").alias("tag_occurrences"))


def heavy_hitter_tags(posts: DataFrame, support: float = 0.001) -> DataFrame:
    """Tags holding at least ``support`` of all occurrences, with their counts.

    Counts are exact: a partial-then-final aggregation holds one counter per
    tag per task and spills when needed.  The counts are materialised once in
    the shared checkpoint folder; the total and the threshold test both read
    them, so the feed is parsed once and only a scalar reaches the driver.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    counts = (posts.select(F.explode("tags").alias("tag"))
              .groupBy("tag").agg(F.count(F.lit(1)).alias("approx_count"))
              .checkpoint())
    total = counts.select(F.coalesce(F.sum("approx_count"), F.lit(0))).first()[0]
    return counts.where(F.col("approx_count") >= F.lit(support * total))


def distinct_tags_per_window(posts: DataFrame, window: str = DEFAULT_WINDOW,
                             relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct tags per window (HyperLogLog++ sketches)."""
    return (posts.select("ts", F.explode("tags").alias("tag"))
            .groupBy(window_end(F.col("ts"), window).alias("window_end"))
            .agg(F.approx_count_distinct("tag", relative_error).alias("approx_distinct_tags")))
