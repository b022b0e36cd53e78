"""Property checks: parsing rules against plain-Python models, partition independence, plans."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelpulse.functions.genres import first_genre, genre_list
from reelpulse.operators import feed_windows as fw
from reelpulse.operators import gate
from reelpulse.operators import posts as ps
from reelpulse.plans import feed, movies
from tests.helpers import data_folder


def java_split(text, sep):
    """String.split with a literal separator: trailing empty parts dropped."""
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if text != "" else [""]


def model_pairs(value):
    pieces = java_split(value.rstrip(","), ",") if value.rstrip(",") else [""]
    pairs = []
    for pos, piece in enumerate(pieces):
        parts = java_split(piece, "=")
        if len(parts) < 2:
            return None
        pairs.append((pos, parts[0], parts[1].lower() == "true"))
    return pairs


LINE_CHARS = st.sampled_from(list("en=de,TRUEtrue yes1 "))
GENRE_CHARS = st.sampled_from(list("ab|D |"))
SLOW = settings(max_examples=1, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.text(LINE_CHARS, max_size=14), min_size=60, max_size=60))
def test_control_line_parsing_matches_model(spark, values):
    lines = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], "seq long, ts timestamp, value string")
    got = {}
    for r in gate.parse_control_lines(lines).collect():
        got.setdefault(r.seq, []).append((r.pos, r.language, r.enabled))
    bad = {r.seq for r in gate.quarantine_control_lines(lines).collect()}
    for i, v in enumerate(values):
        want = model_pairs(v)
        if want is None:
            assert i in bad and i not in got, v
        else:
            assert sorted(got.get(i, [])) == want and i not in bad, v


@SLOW
@given(st.lists(st.text(GENRE_CHARS, max_size=8), min_size=60, max_size=60))
def test_genre_split_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, g string")
    rows = df.select("i", genre_list(F.col("g")).alias("l"), first_genre(F.col("g")).alias("f")).collect()
    for r in rows:
        v = values[r.i]
        assert r.l == java_split(v, "|"), v
        assert r.f == v.split("|")[0], v


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_folder("sf0.001")
    messages = spark.read.parquet(f"{folder}/post_messages.parquet")
    lines = spark.read.parquet(f"{folder}/control_lines.parquet")
    base = ps.extract_posts(messages)
    spread = ps.extract_posts(messages.repartition(7, "value"))
    for job in (fw.top_hashtag_per_window, fw.posts_per_language_window, fw.hashtag_totals):
        assert sorted(map(tuple, job(base).collect())) == sorted(map(tuple, job(spread).collect()))
    a = gate.gated_hashtags(base, gate.parse_control_lines(lines))
    b = gate.gated_hashtags(spread, gate.parse_control_lines(lines.repartition(5)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def _executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_stay_in_the_jvm(spark):
    folder = data_folder("sf0.001")
    top = _executed_plan(movies.top_rated_movies(spark, folder))
    assert "TakeOrderedAndProject" in top
    for df in (movies.average_rating_by_genre(spark, folder), feed.gated_hashtags(spark, folder),
               feed.top_hashtag_per_window(spark, folder)):
        assert not re.search(r"Python|ArrowEval|BatchEval", _executed_plan(df))


def test_ratings_scan_reads_two_columns(spark):
    plan = _executed_plan(movies.average_rating_by_genre(spark, data_folder("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "movie_id:bigint,rating:double" in schemas


def _optimized(spark, df):
    analyzed = df._jdf.queryExecution().analyzed()
    return spark._jsparkSession.sessionState().optimizer().execute(analyzed).toString()


def test_posts_without_tags_reach_the_stream_watermark(spark, tmp_path):
    from reelpulse.schemas import MESSAGES
    from reelpulse.streaming import jobs
    from reelpulse.streaming.sources import END_OF_INPUT_VALUE, is_real
    src = str(tmp_path / "src")
    spark.createDataFrame([], MESSAGES).write.parquet(src)
    messages = (spark.readStream.schema(MESSAGES).parquet(src).withWatermark("ts", "1 minute")
                .dropDuplicates(["seq", "ts"]).where(is_real()))
    plan = _optimized(spark, jobs.top_tag_per_window(messages))
    below = plan[plan.index("EventTimeWatermark"):].split("\n", 1)[1]
    assert "Filter" not in below and "Generate" not in below
    # Whatever message filter sits below the watermark lets the end marker through.
    marker = spark.createDataFrame([(None, None, END_OF_INPUT_VALUE)], MESSAGES)
    assert ps.parse_posts(marker).count() == 1
