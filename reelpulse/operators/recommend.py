"""Similar movies by shared likers, and what they suggest to each user.

One movie can hold a tenth of all ratings and one user id can have rated most
movies.  Values of a movie are therefore joined to ratings under several keys,
and pairs of a user's likes are counted in blocks of movies, never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.config import ensure_checkpoint_dir
from reelpulse.operators.models import numbered
from reelpulse.operators.ratings import current_ratings, movie_stats
from reelpulse.operators.shared_likers import shared_likers

LIKED = 4.0
MORE_THAN = 50
SALTS = 32
#: Values of at most so many movies are sent to every executor instead.
SENT_TO_ALL = 500_000
#: Pairs of likes that a task lists at once while it counts them.
CHUNK = 1 << 20


def join_movie_values(ratings: DataFrame, values: DataFrame, how: str = "inner") -> DataFrame:
    """Ratings with the columns of their movie's row in ``values`` (a stored table, one row per movie)."""
    if values.count() <= SENT_TO_ALL:
        return ratings.join(F.broadcast(values), "movie_id", how)
    spread = values.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = ratings.withColumn("salt", F.pmod(F.xxhash64("user_id"), F.lit(SALTS)).cast("int"))
    return salted.join(spread, ["movie_id", "salt"], how).drop("salt")


def likes(current: DataFrame, liked: float = LIKED) -> DataFrame:
    """``user_id, movie_id`` of current ratings that say a user likes a movie; NaN doesn't."""
    return current.where((F.col("rating") >= liked) & ~F.isnan("rating")).select("user_id", "movie_id")


def _numbered_likes(liked: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Likes of the given movies as ``user_id, number``, and the table ``movie_id, number``, in the ids' order."""
    numbers = numbered(movies, "movie_id", "number")
    return join_movie_values(liked, numbers).select("user_id", "number"), numbers


def _with_ids(pairs: DataFrame, numbers: DataFrame) -> DataFrame:
    """Pairs with movie ids in place of the numbers ``a`` and ``b``."""
    for end in ("a", "b"):
        pairs = pairs.withColumnRenamed(end, "number").join(numbers.withColumnRenamed("movie_id", end), "number").drop("number")
    return pairs


def common_likers(liked: DataFrame) -> DataFrame:
    """``a, b, common_likers`` for movies a < b that at least one user likes both."""
    likes_by_number, numbers = _numbered_likes(liked, liked)
    return _with_ids(shared_likers(likes_by_number, numbers.count(), None, CHUNK), numbers).select("a", "b", "common_likers")


def similar_movies(ratings: DataFrame, current: DataFrame, k: int = 10, more_than: int = MORE_THAN, liked: float = LIKED) -> DataFrame:
    """The k movies whose likers overlap most with those of each movie with more than ``more_than`` ratings.

    ``current`` is ``current_ratings`` of the same ratings.  Similarity is the
    share of users liking both among those liking either; ties go to the lower id.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    known = movie_stats(ratings).where(F.col("rating_count") > more_than).select("movie_id")
    likes_by_number, numbers = _numbered_likes(likes(current, liked), known)
    pairs = shared_likers(likes_by_number, numbers.count(), k, CHUNK)
    either = F.col("likers_a") + F.col("likers_b") - F.col("common_likers")
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    ranked = (pairs.select("a", "b", "common_likers", (F.col("common_likers") / either).alias("similarity"))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    return _with_ids(ranked, numbers).select(F.col("a").alias("movie_id"), F.col("b").alias("similar_id"), F.col("rank").cast("int").alias("rank"), "common_likers", "similarity")


def recommend_movies(movies: DataFrame, ratings: DataFrame, k: int = 10, liked: float = LIKED) -> DataFrame:
    """For every user the k unrated movies most similar to one they like, with title and reason.

    ``because_of`` is the liked movie that gives a movie its score.  Ties go
    to the lower ids; a movie without a title in the catalogue keeps its place.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    current = current_ratings(ratings).select("user_id", "movie_id", "rating").checkpoint()
    near = similar_movies(ratings, current, liked=liked).checkpoint()
    lists = near.groupBy("movie_id").agg(F.collect_list(F.struct("similar_id", "similarity")).alias("near")).checkpoint()
    # A rating offers what its movie is similar to, if liked, and rules out the movie itself.
    likes_it = (F.col("rating") >= liked) & ~F.isnan("rating")
    rated = current.select("user_id", "movie_id", likes_it.alias("likes_it")).repartition("user_id")
    own = F.array(F.struct(F.col("movie_id").alias("similar_id"), F.lit(None).cast("double").alias("similarity")))
    found = F.when(F.col("likes_it") & F.col("near").isNotNull(), F.concat(own, "near")).otherwise(own)
    offers = (join_movie_values(rated, lists, "left").select("user_id", F.col("movie_id").alias("because_of"), F.inline(found))
              .groupBy("user_id", F.col("similar_id").alias("movie_id"))
              .agg(F.max(F.struct("similarity", (-F.col("because_of")).alias("reason"))).alias("best"),
                   F.max(F.col("similarity").isNull()).alias("seen")))
    first = Window.partitionBy("user_id").orderBy(F.desc("best.similarity"), "movie_id")
    chosen = offers.where(~F.col("seen")).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    titles = (movies.where(F.col("title").isNotNull()).join(near.select(F.col("similar_id").alias("movie_id")).distinct(), "movie_id", "left_semi")
              .groupBy("movie_id").agg(F.min("title").alias("title")).checkpoint())
    return (join_movie_values(chosen, titles, "left")
            .select("user_id", "movie_id", F.col("rank").cast("int").alias("rank"), "title",
                    F.col("best.similarity").alias("score"), (-F.col("best.reason")).alias("because_of")))


def backtest(movies: DataFrame, ratings: DataFrame, k: int = 10, liked: float = LIKED) -> DataFrame:
    """Whether recommendations bring back each user's latest liked movie after hiding it.

    All ratings a user gave the hidden movie are taken out before anything
    is computed.  ``rank`` is null where the movie isn't recommended;
    ``recommended`` counts the user's recommendations.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    current = current_ratings(ratings).where((F.col("rating") >= liked) & ~F.isnan("rating") & F.col("rated_at").isNotNull())
    latest = F.max(F.struct("rated_at", (-F.col("movie_id")).alias("movie")))
    hidden = current.groupBy("user_id").agg((-latest["movie"]).alias("movie_id")).checkpoint()
    rest = ratings.join(hidden, ["user_id", "movie_id"], "left_anti")
    found = recommend_movies(movies, rest, k, liked)
    counts = found.join(hidden.withColumnRenamed("movie_id", "hidden_id"), "user_id").groupBy("user_id").agg(
        F.max(F.when(F.col("movie_id") == F.col("hidden_id"), F.col("rank"))).alias("rank"), F.count("*").alias("recommended"))
    return hidden.join(counts, "user_id", "left").select("user_id", "movie_id", "rank", F.coalesce("recommended", F.lit(0)).alias("recommended"))
