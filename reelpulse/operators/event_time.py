"""Windows on the time a post was created, with late posts dropped.

Posts are handled in arrival order (``ts``, then ``seq``).  A post is late
when its creation time is more than ``lateness`` before the largest creation
time among the posts handled before it.  That running maximum is computed in
two levels so no task sees the whole feed: per arrival bucket a maximum, a
running maximum over the (few) bucket rows, then a running maximum inside
each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.config import ensure_checkpoint_dir
from reelpulse.functions import messages as msg
from reelpulse.functions.windows import DEFAULT_WINDOW, window_end

DEFAULT_BUCKET_SECONDS = 60


def posts_with_creation_time(messages: DataFrame) -> DataFrame:
    """``seq, ts, language, created`` for posts with a readable created_at.

    Repeated deliveries of a message are still present; ``mark_late`` drops
    them where they meet anyway.
    """
    created = msg.created_at_time(msg.text_field("created_at"))
    return msg.json_objects(messages).select(
        "seq", "ts", msg.text_field("lang").alias("language"), F.explode(F.array_compact(F.array(created))).alias("created"))


def mark_late(posts: DataFrame, lateness: str = "10 minutes",
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Adds ``late``: created more than ``lateness`` before the running maximum.

    Each message is kept once, even when delivered twice.  The posts are read
    twice (bucket maxima, then rows), so their few needed columns are
    materialised once in the shared checkpoint folder rather than parsed
    from the raw feed twice.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    b = F.floor(F.unix_micros("ts") / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    p = posts.select("seq", "ts", "language", "created", b.alias("b")).checkpoint()
    before_bucket = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (p.groupBy("b").agg(F.max("created").alias("bucket_max"))
             .select("b", F.max("bucket_max").over(before_bucket).alias("carry")))
    order = Window.partitionBy("b").orderBy("ts", "seq")
    before_row = order.rowsBetween(Window.unboundedPreceding, -1)
    # Copies of a message share ts and seq, so they sit next to each other.
    p = (p.withColumn("prior_in_bucket", F.max("created").over(before_row))
         .withColumn("prev_seq", F.lag("seq").over(order))
         .where(F.col("prev_seq").isNull() | (F.col("prev_seq") != F.col("seq")))
         .drop("prev_seq")
         .join(carry, "b"))
    prior = F.greatest("prior_in_bucket", "carry")
    late = F.coalesce(F.col("created") < prior - F.expr(f"INTERVAL {lateness}"), F.lit(False))
    return p.withColumn("late", late).drop("b", "prior_in_bucket", "carry")


def posts_per_language_event_time(posts: DataFrame, lateness: str = "10 minutes",
                                  window: str = DEFAULT_WINDOW,
                                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Kept and late posts per language and creation-time window."""
    marked = mark_late(posts, lateness, bucket_seconds)
    return (marked.groupBy("language", window_end(F.col("created"), window).alias("window_end"))
            .agg(F.count(F.when(~F.col("late"), True)).alias("post_count"),
                 F.count(F.when(F.col("late"), True)).alias("dropped_late")))
