"""Recommendations on made-up ratings: chunks of a busy user, ties, and ratings that say nothing."""

from collections import Counter
from itertools import combinations

from reelpulse.operators import ratings as rt
from reelpulse.operators import recommend

RATINGS = "user_id string, movie_id bigint, rating double, rated_at string"


def test_pairs_of_a_busy_user_equal_all_combinations(spark, monkeypatch):
    monkeypatch.setattr(recommend, "CHUNK", 3)
    liked = {"busy": range(1, 15), "": [2, 9, 30], "one": [4], "two": [9, 2]}
    rows = [(user, movie) for user, movies in liked.items() for movie in movies]
    got = recommend.common_likers(spark.createDataFrame(rows, "user_id string, movie_id bigint"))
    expected = Counter(pair for movies in liked.values() for pair in combinations(sorted(movies), 2))
    assert Counter({(r.a, r.b): r.common_likers for r in got.collect()}) == expected
    assert got.count() == len(expected)


def test_current_rating_is_the_latest_readable_one(spark):
    nan = float("nan")
    rows = [("a", 1, 2.0, "10"), ("a", 1, 5.0, "9"), ("a", 1, 4.0, "010"), ("a", 2, 5.0, "zz"), ("a", 2, 1.0, "0"),
            ("a", 3, nan, "7"), ("a", 3, 0.5, "7"), ("a", 4, nan, None), (None, 5, 5.0, "1"), ("", 5, 1.0, "253402300800"), (" a", 1, 3.0, "1.5e9")]
    got = {(r.user_id, r.movie_id): (str(r.rating), r.rated_at) for r in rt.current_ratings(spark.createDataFrame(rows * 2, RATINGS)).collect()}
    assert got == {("a", 1): ("4.0", 10), ("a", 2): ("1.0", 0), ("a", 3): ("0.5", 7), ("a", 4): ("nan", None),
                   ("", 5): ("1.0", None), (" a", 1): ("3.0", None)}


def test_nothing_to_recommend(spark):
    movies = spark.createDataFrame([], "movie_id bigint, title string")
    assert recommend.recommend_movies(movies, spark.createDataFrame([], RATINGS)).count() == 0
    everything = spark.createDataFrame([(str(u), m, 5.0, "1") for u in range(60) for m in (1, 2)], RATINGS)
    assert recommend.recommend_movies(movies, everything).count() == 0
    tested = recommend.backtest(movies, everything)
    assert {(r.movie_id, r.rank, r.recommended) for r in tested.collect()} == {(1, None, 0)}


def test_reason_and_rank_take_the_lower_id(spark):
    # Made-up users: everybody likes 1 to 3, and the last one knows only 1 and 2.
    rows = [(str(u), m, 5.0, "1") for u in range(60) for m in (1, 2, 3, 4)] + [("new", 1, 4.0, "1"), ("new", 2, 4.0, "1")]
    movies = spark.createDataFrame([(3, "B"), (3, "A"), (3, None)], "movie_id bigint, title string")
    got = recommend.recommend_movies(movies, spark.createDataFrame(rows, RATINGS)).collect()
    assert [(r.user_id, r.movie_id, r.rank, r.title, r.because_of) for r in sorted(got, key=lambda r: r.rank)] == [
        ("new", 3, 1, "A", 1), ("new", 4, 2, None, 1)]


def test_large_tables_of_movie_values_are_joined_under_several_keys(spark, monkeypatch):
    ratings = spark.createDataFrame([(str(u), m) for u in range(40) for m in (1, 2, 3)], "user_id string, movie_id bigint")
    values = spark.createDataFrame([(1, "x"), (2, "y")], "movie_id bigint, value string")
    for most in (2, 1):
        monkeypatch.setattr(recommend, "SENT_TO_ALL", most)
        got = recommend.join_movie_values(ratings, values, "left").groupBy("movie_id", "value").count().collect()
        assert {tuple(r) for r in got} == {(1, "x", 40), (2, "y", 40), (3, None, 40)}


def test_hidden_movies_come_back_however_values_are_joined(spark, monkeypatch):
    # Made-up users who like the same four movies; half of them liked 3 last, half 4.
    rows = [(str(u), m, 5.0, "9" if m == 3 + u % 2 else "1") for u in range(120) for m in (1, 2, 3, 4)]
    ratings = spark.createDataFrame(rows, RATINGS)
    movies = spark.createDataFrame([(3, "C")], "movie_id bigint, title string")
    for most in (recommend.SENT_TO_ALL, 0):
        monkeypatch.setattr(recommend, "SENT_TO_ALL", most)
        got = Counter((r.movie_id, r.rank, r.recommended) for r in recommend.backtest(movies, ratings).collect())
        assert got == {(3, 1, 1): 60, (4, 1, 1): 60}
