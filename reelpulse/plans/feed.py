"""Feed jobs over a folder of stored tables (``post_messages``, ``control_lines``).

These are the table forms of the streaming jobs: they give the result a
stream has once all input is processed, and serve backfills.  The ``*_job``
functions also write their result and quarantine tables to an output folder;
the report functions named after them run the job into a fresh work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.config import allow_repeated_json_keys, new_work_folder
from reelpulse.operators import event_time as et
from reelpulse.operators import feed_windows as fw
from reelpulse.operators import gate
from reelpulse.operators import posts as ps
from reelpulse.operators import models, tag_graph
from reelpulse.sources.tables import read_table, spread_narrow_scan


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    allow_repeated_json_keys(spark)
    return spread_narrow_scan(read_table(spark, folder, "post_messages"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "control_lines")


def _posts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return ps.extract_posts(_messages(spark, folder), columns=columns)


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return gate.parse_control_lines(_lines(spark, folder))


def _bucket_seconds(spark: SparkSession, folder: str, table: str = "post_messages") -> int:
    """Time-bucket width sized to a feed: one pass over its arrival-time column."""
    stats = read_table(spark, folder, table).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if stats.n == 0:
        return gate.DEFAULT_BUCKET_SECONDS
    return gate.bucket_seconds_for(stats.n, (stats.hi - stats.lo).total_seconds())


def write_with_quarantine(spark: SparkSession, result: DataFrame, quarantines: dict[str, DataFrame],
                          output_folder: str) -> DataFrame:
    """Write a job's result and its quarantine tables; return the written result.

    Outputs go to ``<output_folder>/result`` and ``<output_folder>/<name>``,
    which must not exist yet.
    """
    result.write.mode("errorifexists").parquet(f"{output_folder}/result")
    for name, rows in quarantines.items():
        rows.write.mode("errorifexists").parquet(f"{output_folder}/{name}")
    return spark.read.parquet(f"{output_folder}/result")


POST_COLUMNS = ("seq", "ts", "language", "text", "tags")
QUARANTINE_COLUMNS = ("seq", "ts", "value", "reason")


def write_classified(spark: SparkSession, classified: DataFrame, output_folder: str) -> DataFrame:
    """Write posts and quarantined messages in one pass; return the posts.

    The single write is partitioned by ``output``, so ``<output_folder>/output=posts``
    holds the posts and ``<output_folder>/output=quarantine`` the quarantined
    messages; read them back with ``read_classified``.
    """
    classified.write.mode("errorifexists").partitionBy("output").parquet(output_folder)
    return read_classified(spark, output_folder, "posts")


def read_classified(spark: SparkSession, output_folder: str, output: str = "posts") -> DataFrame:
    """Posts (``output='posts'``) or quarantined messages from a classified folder."""
    cols = POST_COLUMNS if output == "posts" else QUARANTINE_COLUMNS
    return spark.read.parquet(output_folder).where(F.col("output") == output).select(*cols)


def extract_posts_job(spark: SparkSession, folder: str, output_folder: str) -> DataFrame:
    """Posts table plus the quarantined messages, from one pass over the feed."""
    return write_classified(spark, ps.classify_messages(_messages(spark, folder)), output_folder)


def english_posts_job(spark: SparkSession, folder: str, output_folder: str, language: str = "en") -> DataFrame:
    """Posts of one language plus the quarantined messages, from one pass over the feed."""
    classified = ps.classify_messages(_messages(spark, folder), F.col("language") == F.lit(language))
    return write_classified(spark, classified, output_folder)


def parse_control_lines_job(spark: SparkSession, folder: str, output_folder: str) -> DataFrame:
    """Control pairs plus the quarantined lines, written to ``output_folder``."""
    lines = _lines(spark, folder)
    return write_with_quarantine(spark, gate.parse_control_lines(lines),
                                 {"quarantine": gate.quarantine_control_lines(lines)}, output_folder)


def gated_hashtags_job(spark: SparkSession, folder: str, output_folder: str) -> DataFrame:
    """Gated hashtags plus quarantined messages and control lines, written to ``output_folder``.

    The raw feed is parsed once: messages are classified and written as posts
    and quarantine (``<output_folder>/messages``), and the gate then reads the
    written posts.  Gated tags go to ``result``, rejected control lines to
    ``quarantine_lines``.
    """
    lines = _lines(spark, folder)
    posts = write_classified(spark, ps.classify_messages(_messages(spark, folder)),
                             f"{output_folder}/messages")
    tags = gate.gated_hashtags(posts, gate.parse_control_lines(lines), _bucket_seconds(spark, folder))
    return write_with_quarantine(spark, tags, {"quarantine_lines": gate.quarantine_control_lines(lines)},
                                 output_folder)


def extract_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of the stored feed; the run also writes its quarantine to a fresh work folder."""
    return extract_posts_job(spark, folder, new_work_folder(spark, "extract-posts"))


def quarantine_post_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ps.quarantine_post_messages(_messages(spark, folder))


def redelivered_post_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ps.redelivered_post_messages(_messages(spark, folder))


def english_posts(spark: SparkSession, folder: str, language: str = "en") -> DataFrame:
    """Posts of one language; the run also writes its quarantine to a fresh work folder."""
    return english_posts_job(spark, folder, new_work_folder(spark, "english-posts"), language)


def _english_posts(spark: SparkSession, folder: str, language: str = "en") -> DataFrame:
    return ps.extract_posts(_messages(spark, folder), where=F.col("language") == F.lit(language))


def english_posts_by_keyword(spark: SparkSession, folder: str, keyword: str = "ka",
                             language: str = "en") -> DataFrame:
    """Posts of one language whose lower-cased text contains ``keyword`` (lower case)."""
    return ps.filter_by_keyword(_english_posts(spark, folder, language), keyword)


def message_kinds_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return ps.message_kinds_per_window(_messages(spark, folder))


def repost_share_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return ps.repost_share_per_window(_messages(spark, folder))


def posts_per_language_window(spark: SparkSession, folder: str) -> DataFrame:
    return fw.posts_per_language_window(_posts(spark, folder, "ts", "language"))


def posts_per_user_window(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per account in each 30-second window, to spot bursts from single accounts."""
    return ps.posts_per_user_window(_messages(spark, folder))


def posts_per_language_total(spark: SparkSession, folder: str) -> DataFrame:
    return fw.posts_per_language_total(_posts(spark, folder, "language"))


def language_share_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return fw.language_share_per_window(_posts(spark, folder, "ts", "language"))


def hashtag_counts_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return fw.hashtag_counts_per_window(_posts(spark, folder, "ts", "tags"))


def top_hashtag_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return fw.top_hashtag_per_window(_posts(spark, folder, "ts", "tags"))


def top_hashtags_per_window_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return fw.top_hashtags_per_window_k(_posts(spark, folder, "ts", "tags"), k=k)


def top_hashtag_per_language_window(spark: SparkSession, folder: str) -> DataFrame:
    return fw.top_hashtag_per_language_window(_posts(spark, folder, "ts", "language", "tags"))


def english_top_hashtag_per_window(spark: SparkSession, folder: str, language: str = "en") -> DataFrame:
    return fw.top_hashtag_per_window(_english_posts(spark, folder, language))


def hashtag_totals(spark: SparkSession, folder: str) -> DataFrame:
    return fw.hashtag_totals(_posts(spark, folder, "ts", "tags"))


def hashtag_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fw.hashtag_language_counts(_posts(spark, folder, "language", "tags"))


def tag_coverage_per_language(spark: SparkSession, folder: str) -> DataFrame:
    return fw.tag_coverage_per_language(_posts(spark, folder, "language", "tags"))


def approx_top_hashtags(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    return fw.heavy_hitter_tags(_posts(spark, folder, "tags"), support)


def approx_distinct_tags_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return fw.distinct_tags_per_window(_posts(spark, folder, "ts", "tags"))


def posts_per_language_event_time(spark: SparkSession, folder: str,
                                  lateness: str = "10 minutes") -> DataFrame:
    return et.posts_per_language_event_time(et.posts_with_creation_time(_messages(spark, folder)),
                                            lateness, bucket_seconds=_bucket_seconds(spark, folder))


# Language gate.

def parse_control_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Control pairs; the run also writes its quarantine to a fresh work folder."""
    return parse_control_lines_job(spark, folder, new_work_folder(spark, "control-pairs"))


def quarantine_control_lines(spark: SparkSession, folder: str) -> DataFrame:
    return gate.quarantine_control_lines(_lines(spark, folder))


def language_gate_state(spark: SparkSession, folder: str) -> DataFrame:
    return gate.language_gate_state(_pairs(spark, folder))


def language_enabled_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return gate.language_enabled_intervals(_pairs(spark, folder),
                                           _bucket_seconds(spark, folder, "control_lines"))


def _raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that may still repeat a seq; the gate drops copies itself."""
    return ps.parse_posts(_messages(spark, folder))


def language_switch_counts(spark: SparkSession, folder: str) -> DataFrame:
    return gate.language_switch_counts(_pairs(spark, folder))


def gated_posts(spark: SparkSession, folder: str) -> DataFrame:
    return gate.gated_posts(_raw_posts(spark, folder), _pairs(spark, folder), _bucket_seconds(spark, folder),
                            may_repeat=True, times=read_table(spark, folder, "post_messages"))


def gated_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Gated hashtags; the run also writes both quarantines to a fresh work folder."""
    return gated_hashtags_job(spark, folder, new_work_folder(spark, "gated-hashtags"))


def blocked_posts_per_language(spark: SparkSession, folder: str) -> DataFrame:
    return gate.blocked_posts_per_language(_raw_posts(spark, folder), _pairs(spark, folder),
                                           _bucket_seconds(spark, folder), may_repeat=True,
                                           times=read_table(spark, folder, "post_messages"))


def language_switch_off_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Who switched each language off, when, for how long, and how many posts that blocked."""
    return gate.switch_off_audit(_posts(spark, folder, "ts", "language"), _pairs(spark, folder),
                                 read_table(spark, folder, "control_authors"), _bucket_seconds(spark, folder))


def gated_posts_per_language_window(spark: SparkSession, folder: str) -> DataFrame:
    return fw.posts_per_language_window(gated_posts(spark, folder))


def gated_top_hashtag_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return fw.top_hashtag_per_window(gated_posts(spark, folder))


# Co-occurrence graph.

def hashtag_cooccurrence_components(spark: SparkSession, folder: str) -> DataFrame:
    return tag_graph.cooccurrence_components(_posts(spark, folder, "tags"))


def hashtag_rank(spark: SparkSession, folder: str) -> DataFrame:
    return tag_graph.tag_rank(_posts(spark, folder, "tags"))


def post_language_identifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.language_predictions(_posts(spark, folder, "language", "text"))
