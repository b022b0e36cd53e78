"""Raw feed messages to posts, plus message-level checks.

Rows repeating a ``seq`` are one message delivered twice, identical in every
column.  Jobs parse first, pick the parsed columns they need and then drop
repeated rows with a hash ``distinct``, so the de-duplicating shuffle carries
only those columns, is combined map-side and never sorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import messages as msg
from reelpulse.functions.render import post_line
from reelpulse.functions.windows import DEFAULT_WINDOW, window_end


def parse_posts(messages: DataFrame) -> DataFrame:
    """One post per JSON-object message row, repeats not yet removed."""
    return msg.json_objects(messages).select(
        "seq", "ts", msg.text_field("lang").alias("language"), msg.text_field("text").alias("text"),
        msg.hashtag_texts().alias("tags"))


def extract_posts(messages: DataFrame, where: Column | None = None, columns: tuple[str, ...] = ()) -> DataFrame:
    """Posts with language, text and hashtags, one per distinct ``seq``.

    Deletion and limit notices and ``{}`` are posts with language and text
    ''; messages that are not JSON objects yield none.  ``where`` filters
    posts before repeats are dropped (copies are identical, so this is
    exact) and ``columns`` are all that is returned beside ``seq``; both keep
    the de-duplicating shuffle small.
    """
    posts = parse_posts(messages)
    if where is not None:
        posts = posts.where(where)
    if columns:
        posts = posts.select("seq", *columns)
    return posts.distinct()


def classify_messages(messages: DataFrame, keep_post: Column | None = None,
                      dedupe: bool = True) -> DataFrame:
    """Every distinct message once, either as a post or as a quarantined message.

    Rows carry ``output`` (``posts`` or ``quarantine``), the post columns
    (null for quarantined rows) and ``value`` with ``reason`` (null for
    posts).  One pass over the raw feed yields both tables; ``keep_post``
    drops posts (not quarantined rows) before repeats are removed.  Streams,
    which drop repeats under their watermark, pass ``dedupe=False``.
    """
    post = msg.is_object()
    fields = F.struct(
        F.when(post, F.lit("posts")).otherwise(F.lit("quarantine")).alias("output"),
        F.when(post, msg.text_field("lang")).alias("language"), F.when(post, msg.text_field("text")).alias("text"),
        F.when(post, msg.hashtag_texts()).alias("tags"), F.when(~post, F.col("value")).alias("value"),
        msg.malformed_reason().alias("reason"))
    # Expanding a list of one keeps later filters from parsing the messages again.
    rows = msg.with_parsed(messages).select("seq", "ts", F.explode(F.array(fields)).alias("row")).select("seq", "ts", "row.*")
    if keep_post is not None:
        rows = rows.where((F.col("output") == "quarantine") | keep_post)
    return rows.distinct() if dedupe else rows


def quarantine_post_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not a JSON object, once per ``seq``, with the reason."""
    reason = F.explode(F.array_compact(F.array(msg.malformed_reason())))
    return msg.with_parsed(messages).select("seq", "ts", "value", reason.alias("reason")).distinct()


def redelivered_post_messages(messages: DataFrame) -> DataFrame:
    """``seq`` values carried by two or more rows, with the number of copies."""
    return (messages.groupBy("seq")
            .agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def filter_by_language(posts: DataFrame, language: str = "en") -> DataFrame:
    """Posts whose language equals ``language`` exactly (no trimming or folding)."""
    return posts.where(F.col("language") == F.lit(language))


def filter_by_keyword(posts: DataFrame, keyword: str) -> DataFrame:
    """Posts whose lower-cased text contains ``keyword`` (taken as given)."""
    # Character by character, a capital sigma becomes the same letter everywhere in a word.
    return posts.where(F.lower(F.translate("text", "\u03a3", "\u03c3")).contains(F.lit(keyword)))


def render_posts(posts: DataFrame) -> DataFrame:
    """Posts as ``Tweet{language='L', text='T', tags=[a, b]}`` lines."""
    return posts.select(post_line(F.col("language"), F.col("text"), F.col("tags")).alias("value"))


def message_kinds(messages: DataFrame) -> DataFrame:
    """``seq, ts, kind`` once per message."""
    return msg.with_parsed(messages).select("seq", "ts", msg.message_kind().alias("kind")).distinct()


def message_kinds_per_window(messages: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Messages per kind in each tumbling window of arrival time."""
    return (message_kinds(messages)
            .groupBy(window_end(F.col("ts"), window).alias("window_end"), "kind")
            .agg(F.count(F.lit(1)).alias("message_count")))


def posts_per_user_window(messages: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Posts per account and window, with the account's latest screen name in it.

    Accounts are told apart by the integer ``user.id``; posts without one are
    left out.  ``screen_name`` is that of the last post by ts, then seq, and
    '' where it is missing or not a string.
    """
    number = F.when(F.schema_of_variant(msg.field("user.id")) == "BIGINT", F.try_variant_get("parsed", "$[0].user.id", "bigint"))
    posts = msg.json_objects(messages).select(
        "seq", "ts", F.explode(F.array_compact(F.array(number))).alias("user_id"), msg.string_field("user.screen_name").alias("name"))
    return (posts.distinct()
            .groupBy("user_id", window_end(F.col("ts"), window).alias("window_end"))
            .agg(F.coalesce(F.max(F.struct("ts", "seq", "name"))["name"], F.lit("")).alias("screen_name"),
                 F.count(F.lit(1)).alias("post_count")))


def repost_share_per_window(messages: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Per window: post messages, how many repost another post, and their share.

    A post message is a JSON object with a top-level ``text``, ``lang`` or
    ``entities`` field (and no ``delete`` or ``limit`` notice); it is a repost
    when it also carries a top-level ``retweeted_status`` object.
    """
    repost = F.coalesce(F.schema_of_variant(msg.field("retweeted_status")).startswith("OBJECT"), F.lit(False))
    posts = F.when(msg.message_kind() == "post", F.array(repost))
    kinds = msg.with_parsed(messages).select("seq", "ts", F.explode(posts).alias("repost")).distinct()
    return (kinds.groupBy(window_end(F.col("ts"), window).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("repost"), True)).alias("reposts"))
            .withColumn("share", F.col("reposts") / F.col("posts")))
