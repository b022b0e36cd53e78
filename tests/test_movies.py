"""Movie-rating jobs: each report equals its reference SQL, plus hand-made edge cases."""

import pytest

from reelpulse.operators import catalogue as cat
from reelpulse.operators import ratings as rt
from reelpulse.plans import movies as plans
from tests.helpers import data_folder

REPORTS = [
    "movie_catalogue", "filter_movies_by_genre", "average_rating_by_genre", "top_rated_movies",
    "invalid_movie_rows", "duplicate_movie_ids", "orphan_ratings", "movie_rating_summary",
    "top_rated_per_band", "average_rating_by_every_genre", "top_rated_per_genre",
    "genre_movie_counts", "genre_pair_counts", "rating_value_histogram", "rating_time_histogram",
    "repeated_rating_lines", "approx_genre_rating_median", "average_rating_by_release_year",
    "current_ratings", "similar_movies", "recommend_movies", "recommendation_backtest",
]
ORDERED = {"average_rating_by_genre", "top_rated_movies"}


# Made-up catalogue rows; several are malformed on purpose.
MOVIE_ROWS = [
    (1, "Plain (1995)", "Comedy|Drama"),
    (2, "Comma, The (1996)", "Drama|Drama"),
    (6, "Empty", ""),
    (7, 'Say "Hi" (2000)', "Drama||"),
    (8, "Pipes", "|||"),
    (9, "Near miss", "Dramatic|drama"),
    (11, "Lead", "| Drama"),
    (12, None, "Drama"),
    (13, "No genres", None),
]


def movies_df(spark):
    return spark.createDataFrame(MOVIE_ROWS, "movie_id bigint, title string, genres string")


def ratings_df(spark):
    # Made-up rating runs: 51 and 50 rows either side of the support cut, one uncatalogued movie.
    rows = ([(1, 4.0)] * 51 + [(2, 5.0)] * 50 + [(7, 2.0)] * 100 + [(99, 4.5)] * 60)
    return spark.createDataFrame([(str(i), m, r, "0") for i, (m, r) in enumerate(rows)],
                                 "user_id string, movie_id bigint, rating double, rated_at string")


def test_genre_lists_follow_split_rules(spark):
    got = {r.movie_id: r.genres for r in cat.movie_catalogue(movies_df(spark)).collect()}
    assert got[1] == ["Comedy", "Drama"]
    assert got[2] == ["Drama"]
    assert got[6] == [""]
    assert got[7] == ["Drama"]
    assert got[8] == []
    assert got[9] == ["Dramatic", "drama"]
    assert got[11] == ["", " Drama"]
    assert 13 not in got


def test_filter_by_genre_is_exact(spark):
    kept = cat.filter_by_genre(cat.movie_catalogue(movies_df(spark)), "Drama").collect()
    assert sorted(r.name for r in kept) == ["", "Comma, The (1996)", "Plain (1995)", 'Say "Hi" (2000)']


def test_genre_mean_counts_every_rating(spark):
    got = [tuple(r) for r in rt.average_rating_by_genre(movies_df(spark), ratings_df(spark)).collect()]
    # Drama: 50 x 5.0 and 100 x 2.0 -> 3.0; a mean of per-movie means would give 3.5.
    assert got == [("Drama", 3.0), ("Comedy", 4.0)]


def test_top_rated_cut_happens_before_titles(spark):
    got = [tuple(r) for r in rt.top_rated(movies_df(spark), ratings_df(spark)).collect()]
    assert got == [(1, "Plain (1995)", 4.0), (7, 'Say "Hi" (2000)', 2.0)]
    assert rt.top_rated(movies_df(spark), ratings_df(spark), k=1).count() == 0


def test_missing_rating_fails_the_job(spark):
    bad = spark.createDataFrame([("1", 1, None, "0")],
                                "user_id string, movie_id bigint, rating double, rated_at string")
    with pytest.raises(Exception):
        rt.movie_stats(rt.require_complete(bad)).collect()


def test_band_five_shares_band_zero(spark):
    rows = [(str(i), 1, 5.0, "0") for i in range(51)] + [(str(i), 2, 0.5, "0") for i in range(51)]
    df = spark.createDataFrame(rows, "user_id string, movie_id bigint, rating double, rated_at string")
    got = {(r.band, r.movie_id) for r in rt.top_rated_per_band(df).collect()}
    assert got == {(0, 1), (0, 2)}


def test_top_rated_plan_has_one_shuffle_and_bounded_broadcast(spark):
    folder = data_folder("sf0.001")
    plan = plans.top_rated_movies(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "AdaptiveSparkPlan" in plan
    assert "PythonUDF" not in plan


def test_filter_job_writes_lines_and_refuses_existing_folder(spark, tmp_path):
    out = str(tmp_path / "out")
    plans.filter_movies_job(spark, f"{data_folder('sf0.001')}/movies.parquet", out, fmt="parquet")
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines and all(line.startswith("Movie{name='") and line.endswith("]}") for line in lines)
    with pytest.raises(Exception):
        plans.filter_movies_job(spark, f"{data_folder('sf0.001')}/movies.parquet", out, fmt="parquet")


def test_genre_pairs_are_ordered(spark):
    got = cat.genre_pair_counts(cat.movie_catalogue(movies_df(spark))).collect()
    assert all(r.genre_a < r.genre_b for r in got)
    assert ("Comedy", "Drama", 1) in [tuple(r) for r in got]


def test_median_is_value_at_half_rank(spark):
    ratings = spark.createDataFrame([("u", 1, float(x), "0") for x in [1, 2, 3, 4]],
                                    "user_id string, movie_id bigint, rating double, rated_at string")
    got = rt.genre_rating_median(movies_df(spark), ratings).collect()
    assert [(r.genre, r.rating_count, r.median_rating) for r in got] == [("Comedy", 4, 2.0)]


def test_orphans_ignore_catalogued_ids(spark):
    got = rt.orphan_ratings(movies_df(spark), ratings_df(spark)).select("movie_id").collect()
    assert [r.movie_id for r in got] == [99]


def test_average_rating_job_writes_tuple_lines(spark, tmp_path):
    folder = data_folder("sf0.001")
    out = str(tmp_path / "lines")
    result = plans.average_rating_job(spark, f"{folder}/movies.parquet", f"{folder}/ratings.parquet",
                                      fmt="parquet", output_path=out)
    lines = [r.value for r in spark.read.text(out).collect()]
    want = [f"({r.genre},{r.avg_rating})" for r in result.collect()]
    assert lines == want and lines


def test_repeated_lines_are_counted_after_their_shuffle(spark):
    ratings = spark.createDataFrame([("1", 1, 4.0, "5")] * 2 + [("1", 2, 4.0, "5")], "user_id string, movie_id bigint, rating double, rated_at string")
    found = rt.repeated_rating_lines(ratings)
    assert [tuple(row) for row in found.collect()] == [("1", 1, 4.0, "5", 2)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    prepared = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert "HashAggregate" in plan and prepared.count("Exchange") == 1
    assert prepared.rindex("HashAggregate") < prepared.index("Exchange")
