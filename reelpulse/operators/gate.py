"""Language gate: control lines switch languages on and off for posts.

Every language key has a flag, off until a control pair sets it; the last
write wins and flags never expire.  Posts and control pairs are taken in
order of ``ts``, then controls before posts, then ``seq``, then ``pos``; a
post is admitted when its exact language key is on at its turn.

The table form never sorts a whole language and never compares a post with
more than its own time bucket.  Posts and per-line settings are partitioned
by ``(language, time bucket)``; inside a bucket a running ``last`` carries
the flag forward.  The flag a bucket starts with comes from per-bucket
summaries (one row per language and bucket), ordered per language, so posts
are never shuffled by language alone.  The
work is one sort of each bucket, whatever the number of control lines, and a
language holding a third of all posts spreads over as many tasks as it has
buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import controls as ctl

DEFAULT_BUCKET_SECONDS = 60


def bucket_seconds_for(rows: int, span_seconds: float, rows_per_bucket: int = 1_000_000,
                       shortest: int = 1, longest: int = 3600) -> int:
    """A bucket width that puts about ``rows_per_bucket`` rows in a bucket on average.

    Even a language holding a third of all rows then sorts at most that many
    rows in one task, while small inputs get few, large buckets.
    """
    if rows <= 0 or span_seconds <= 0:
        return longest
    width = int(span_seconds * rows_per_bucket / rows)
    return max(shortest, min(longest, width))


def _bucket(ts_col, seconds: int):
    return F.floor(F.unix_micros(ts_col) / F.lit(seconds * 1_000_000)).cast("bigint")


def parse_control_lines(lines: DataFrame) -> DataFrame:
    """Valid control lines as ordered pairs: seq, ts, pos, language, enabled."""
    valid = lines.where(ctl.line_is_valid(F.col("value")))
    pieces = valid.select("seq", "ts", F.posexplode(ctl.pieces(F.col("value"))).alias("pos", "piece"))
    parts = ctl.piece_parts(F.col("piece"))
    return pieces.select(
        "seq", "ts", F.col("pos").cast("int").alias("pos"),
        F.get(parts, 0).alias("language"),
        ctl.flag_is_true(F.get(parts, 1)).alias("enabled"))


def quarantine_control_lines(lines: DataFrame) -> DataFrame:
    """Control lines with a piece lacking a key or a flag."""
    return lines.where(~ctl.line_is_valid(F.col("value"))).select("seq", "ts", "value")


def language_gate_state(pairs: DataFrame) -> DataFrame:
    """The last pair of every language key (a combinable max, no sort)."""
    last = F.max(F.struct("ts", "seq", "pos", "enabled"))
    return (pairs.groupBy("language").agg(last.alias("l"))
            .select("language", F.col("l.enabled").alias("enabled"),
                    F.col("l.ts").alias("set_at"), F.col("l.seq").alias("set_seq")))


def line_settings(pairs: DataFrame) -> DataFrame:
    """The flag each control line leaves for each language it names."""
    return (pairs.groupBy("language", "seq", "ts")
            .agg(F.max(F.struct("pos", "enabled")).alias("l"))
            .select("language", "seq", "ts", F.col("l.enabled").alias("enabled")))


def language_enabled_intervals(pairs: DataFrame,
                               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per language and setting line: ``[valid_from, valid_to)`` and the flag.

    ``valid_to`` is the time of the next line, in (ts, seq) order, that sets
    the same language.  It is found in two levels so that no task sorts a
    whole language: the next line inside the same time bucket, else the first
    line of the language's next non-empty bucket.
    """
    s = line_settings(pairs).withColumn("b", _bucket(F.col("ts"), bucket_seconds))
    in_bucket = Window.partitionBy("language", "b").orderBy("ts", "seq")
    s = s.withColumn("next_in_bucket", F.lead("ts").over(in_bucket))
    firsts = s.groupBy("language", "b").agg(F.min("ts").alias("first_ts"))
    by_bucket = Window.partitionBy("language").orderBy("b")
    nexts = firsts.select("language", "b", F.lead("first_ts").over(by_bucket).alias("next_bucket_ts"))
    return (s.join(nexts, ["language", "b"])
            .select("language", "seq", F.col("ts").alias("valid_from"),
                    F.coalesce("next_in_bucket", "next_bucket_ts").alias("valid_to"),
                    "enabled"))


def starting_flags(settings: DataFrame, last_bucket: DataFrame) -> DataFrame:
    """``language, b, carry``: the flag each time bucket starts with, up to the feed's last bucket.

    A bucket's last setting holds for the following ones, up to and including
    the next with a setting.  ``settings`` has the bucket ``b`` of each line;
    ``last_bucket`` is a single row.
    """
    left = (settings.groupBy("language", "b").agg(F.max(F.struct("ts", "seq", "enabled")).alias("l"))
            .select("language", "b", F.col("l.enabled").alias("carry")))
    spans = left.withColumn("next", F.lead("b").over(Window.partitionBy("language").orderBy("b")))
    spans = spans.crossJoin(F.broadcast(last_bucket.toDF("last"))).withColumn("until", F.coalesce("next", "last"))
    return spans.where(F.col("until") > F.col("b")).select(
        "language", F.explode(F.sequence(F.col("b") + 1, "until")).alias("b"), "carry")


def mark_admitted(posts: DataFrame, pairs: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  may_repeat: bool = False, times: DataFrame | None = None) -> DataFrame:
    """Posts with an ``admitted`` flag from the gate state at their turn.

    With ``may_repeat`` the posts may still hold repeated rows of one ``seq``
    (identical copies); they are dropped inside the same bucket partitions,
    where copies sit next to each other, so no separate shuffle by ``seq``
    is needed.  ``times`` is a table with the feed's ``ts`` that is cheaper
    to read than the posts, such as their messages.
    """
    cols = posts.columns
    settings = line_settings(pairs).withColumn("b", _bucket(F.col("ts"), bucket_seconds))
    post_rows = posts.withColumn("b", _bucket(F.col("ts"), bucket_seconds)) \
                     .withColumn("kind", F.lit(1)).withColumn("enabled", F.lit(None).cast("boolean"))
    control_rows = settings.select("language", "ts", "seq", "b", F.lit(0).alias("kind"), "enabled")
    events = post_rows.unionByName(control_rows, allowMissingColumns=True)
    order = Window.partitionBy("language", "b").orderBy("ts", "kind", "seq")
    flagged = (events
               .withColumn("flag", F.last("enabled", ignorenulls=True).over(
                   order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("prev_seq", F.lag("seq").over(order))
               .withColumn("prev_kind", F.lag("kind").over(order))
               .where(F.col("kind") == 1))
    if may_repeat:
        flagged = flagged.where(~F.coalesce((F.col("prev_kind") == 1) & (F.col("prev_seq") == F.col("seq")),
                                            F.lit(False)))
    last_bucket = (posts if times is None else times).agg(F.max(_bucket(F.col("ts"), bucket_seconds)))
    marked = flagged.join(starting_flags(settings, last_bucket), ["language", "b"], "left")
    return marked.select(*cols, F.coalesce("flag", "carry", F.lit(False)).alias("admitted"))


def gated_posts(posts: DataFrame, pairs: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                may_repeat: bool = False, times: DataFrame | None = None) -> DataFrame:
    """Posts admitted by the gate, with all their columns."""
    return (mark_admitted(posts, pairs, bucket_seconds, may_repeat, times).where(F.col("admitted"))
            .drop("admitted"))


def gated_hashtags(posts: DataFrame, pairs: DataFrame,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS, may_repeat: bool = False) -> DataFrame:
    """One row per tag of an admitted post: seq, tag_index, language, tag."""
    admitted = gated_posts(posts.select("seq", "ts", "language", "tags"), pairs, bucket_seconds, may_repeat)
    return admitted.select("seq", F.posexplode("tags").alias("tag_index", "tag"), "language") \
                   .select("seq", F.col("tag_index").cast("int").alias("tag_index"), "language", "tag")


def blocked_posts_per_language(posts: DataFrame, pairs: DataFrame,
                               bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                               may_repeat: bool = False, times: DataFrame | None = None) -> DataFrame:
    """Admitted and blocked posts per language."""
    marked = mark_admitted(posts.select("seq", "ts", "language"), pairs, bucket_seconds, may_repeat, times)
    return marked.groupBy("language").agg(
        F.count(F.when(F.col("admitted"), True)).alias("admitted_posts"),
        F.count(F.when(~F.col("admitted"), True)).alias("blocked_posts"))


def language_switch_counts(pairs: DataFrame) -> DataFrame:
    """Per language key: how many control lines left it on and off, first and last setting time."""
    settings = line_settings(pairs)
    return settings.groupBy("language").agg(
        F.count(F.when(F.col("enabled"), True)).alias("switched_on"),
        F.count(F.when(~F.col("enabled"), True)).alias("switched_off"),
        F.min("ts").alias("first_set_at"), F.max("ts").alias("last_set_at"))


def switch_off_audit(posts: DataFrame, pairs: DataFrame, authors: DataFrame,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every control line that switched a language off: by whom, until when, and how many posts that blocked.

    ``posts`` holds each ``seq`` once.  A line's running total is the number
    of its language's posts before it; two totals give the posts between two
    lines, so no post is compared with an interval.  Posts are ordered inside
    time buckets only; whole languages are ordered by bucket and control line.
    """
    by_bucket = posts.select("language", "ts", "seq").withColumn("b", _bucket(F.col("ts"), bucket_seconds))
    settings = line_settings(pairs).withColumn("b", _bucket(F.col("ts"), bucket_seconds))
    events = (by_bucket.withColumn("kind", F.lit(1))
              .unionByName(settings.withColumn("kind", F.lit(0)), allowMissingColumns=True))
    so_far = Window.partitionBy("language", "b").orderBy("ts", "kind", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = events.withColumn("inside", F.sum("kind").over(so_far)).where(F.col("kind") == 0)
    # Buckets of posts and of lines; each gets the posts of all earlier ones.
    buckets = by_bucket.groupBy("language", "b").agg(F.count("*").alias("n")).unionByName(
        settings.select("language", "b").distinct().withColumn("n", F.lit(0).cast("bigint")))
    buckets = buckets.groupBy("language", "b").agg(F.sum("n").alias("n"))
    by_language = Window.partitionBy("language")
    earlier = F.sum("n").over(by_language.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    totals = buckets.select("language", "b", earlier.alias("earlier"), F.sum("n").over(by_language).alias("all_posts"))
    in_order = by_language.orderBy("ts", "seq")
    changes = (lines.join(totals, ["language", "b"])
               .withColumn("before", F.coalesce(F.lag("enabled").over(in_order), F.lit(False)))
               .where(F.col("enabled") != F.col("before"))
               .withColumn("total", F.col("earlier") + F.col("inside")))
    offs = changes.select(
        "language", "seq", "enabled", F.col("ts").alias("off_from"), F.lead("ts").over(in_order).alias("off_to"),
        (F.coalesce(F.lead("total").over(in_order), "all_posts") - F.col("total")).alias("blocked_posts")).where(~F.col("enabled"))
    return offs.join(authors.select("seq", "operator"), "seq", "left").select(
        "language", "seq", "operator", "off_from", "off_to", "blocked_posts")
