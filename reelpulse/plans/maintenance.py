"""Jobs that keep stored tables current: summary merges, window backfills and deleted posts.

They write a new version of a ``VersionedTable`` and never touch the files
of an older one, so readers see either the old or the new table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import messages as msg
from reelpulse.operators import feed_windows as fw
from reelpulse.operators import posts as ps
from reelpulse.operators.ratings import movie_stats
from reelpulse.sinks import VersionedTable

SUMMARY_COLUMNS = ("movie_id", "rating_count", "rating_sum")


def _with_mean(table: DataFrame) -> DataFrame:
    return table.select(*SUMMARY_COLUMNS, (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"))


def write_rating_summary(spark: SparkSession, table_path: str, ratings: DataFrame) -> DataFrame:
    """Store the per-movie count and sum of a first batch of ratings as version 0."""
    table = VersionedTable(spark, table_path)
    if 0 not in table.versions():
        table.write(movie_stats(ratings).select(*SUMMARY_COLUMNS), 0)
    return _with_mean(table.read(0))


def merge_rating_batch(spark: SparkSession, table_path: str, ratings: DataFrame, batch_no: int) -> DataFrame:
    """Upsert batch ``batch_no`` of ratings into the summary table.

    Batch n is merged into version n-1 and stored as version n, so the stored
    versions record which batches are merged: merging a batch again is a
    no-op, and a merge lost half way is simply redone.  The batch is reduced
    to one row per movie before the full outer join, so no movie's ratings
    meet in one task.
    """
    table = VersionedTable(spark, table_path)
    if batch_no in table.versions():
        return _with_mean(table.read())
    previous = table.read(batch_no - 1)
    if previous is None:
        raise ValueError(f"batch {batch_no - 1} has not been merged yet")
    update = movie_stats(ratings).select(*SUMMARY_COLUMNS).alias("u")
    merged = previous.alias("t").join(update, "movie_id", "full_outer").select(
        "movie_id",
        (F.coalesce("t.rating_count", F.lit(0)) + F.coalesce("u.rating_count", F.lit(0))).alias("rating_count"),
        (F.coalesce("t.rating_sum", F.lit(0.0)) + F.coalesce("u.rating_sum", F.lit(0.0))).alias("rating_sum"))
    table.write(merged, batch_no)
    return _with_mean(table.read())


def backfill_posts_per_language_window(spark: SparkSession, table_path: str, messages: DataFrame,
                                       from_ts: dt.datetime, to_ts: dt.datetime,
                                       window_seconds: int = 30) -> DataFrame:
    """Recompute per-language window counts for windows ending in (from_ts, to_ts].

    Stored rows in the range are replaced, rows outside it kept, missing rows
    added.  Only messages that can fall in those windows are read (the time
    filter reaches the scan).  Running the same backfill again yields the same
    table.
    """
    table = VersionedTable(spark, table_path)
    current = table.read()
    lo = F.lit(from_ts).cast("timestamp")
    hi = F.lit(to_ts).cast("timestamp")
    in_range = (F.col("window_end") > lo) & (F.col("window_end") <= hi)
    recent = messages.where((F.col("ts") >= lo - F.expr(f"INTERVAL {window_seconds} SECONDS"))
                            & (F.col("ts") < hi))
    fresh = fw.posts_per_language_window(ps.extract_posts(recent), f"{window_seconds} seconds") \
              .where(in_range).select("language", "window_end", "post_count")
    kept = current.where(~in_range) if current is not None else None
    result = fresh if kept is None else kept.unionByName(fresh)
    version = (table.current_version() or 0) + 1
    table.write(result, version)
    return table.read(version)


def identified_posts(messages: DataFrame) -> DataFrame:
    """Posts with the feed's own id for them, once per ``seq``; posts without a string id are left out."""
    return msg.json_objects(messages).select(
        "seq", F.explode(F.array_compact(F.array(msg.string_field("id_str")))).alias("post_id"), "ts",
        msg.text_field("lang").alias("language"), msg.text_field("text").alias("text"), msg.hashtag_texts().alias("tags")).distinct()


def deleted_ids(messages: DataFrame) -> DataFrame:
    """The ids that deletion notices name, each once."""
    named = F.array_compact(F.array(msg.string_field("delete.status.id_str")))
    return msg.json_objects(messages).select(F.explode(named).alias("post_id")).distinct()


def apply_post_messages(spark: SparkSession, folder: str, messages: DataFrame, batch_no: int) -> DataFrame:
    """Add a batch's posts to the stored posts and delete those that any notice so far names.

    Named ids are stored too, so a notice also removes a post that comes in a
    later batch.  Batches are numbered from 0; applying one again changes
    nothing.  Tables below ``folder``: ``posts``, ``deleted`` and ``quarantine``
    (malformed messages).  Each batch rewrites the posts, which really removes
    the deleted ones from the new version, so prefer few large batches.
    """
    posts, deleted, quarantine = (VersionedTable(spark, f"{folder}/{name}") for name in ("posts", "deleted", "quarantine"))
    if batch_no in posts.versions():
        return posts.read()
    fresh, named = identified_posts(messages), deleted_ids(messages)
    if batch_no > 0:
        if batch_no - 1 not in posts.versions():
            raise ValueError(f"batch {batch_no - 1} has not been applied yet")
        # A message may be delivered again in a later batch.
        fresh = posts.read(batch_no - 1).unionByName(fresh).distinct()
        named = deleted.read(batch_no - 1).union(named).distinct()
    quarantine.write(ps.quarantine_post_messages(messages), batch_no)
    deleted.write(named, batch_no)
    posts.write(fresh.join(deleted.read(batch_no), "post_id", "left_anti").select(*fresh.columns), batch_no)
    return posts.read(batch_no)
