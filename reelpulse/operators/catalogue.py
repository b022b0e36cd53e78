"""Movie catalogue: normalisation, genre filter and catalogue checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.genres import genre_list, genre_set


def readable_rows(movies: DataFrame) -> DataFrame:
    """Catalogue rows the genre jobs can use: genres present, null title as ''."""
    return (movies.where(F.col("genres").isNotNull())
            .select("movie_id", F.coalesce("title", F.lit("")).alias("title"), "genres"))


def titled_rows(movies: DataFrame) -> DataFrame:
    """Catalogue rows the ranking jobs can use: id and title present."""
    return movies.where(F.col("movie_id").isNotNull() & F.col("title").isNotNull()) \
                 .select("movie_id", "title")


def movie_catalogue(movies: DataFrame) -> DataFrame:
    """One row per readable catalogue row with its sorted set of genres.

    Repeated and re-listed ids stay; near misses such as ``drama`` or
    ``Dramatic`` are genres of their own.
    """
    return readable_rows(movies).select(
        "movie_id", F.col("title").alias("name"), genre_set(F.col("genres")).alias("genres"))


def filter_by_genre(catalogue: DataFrame, genre: str = "Drama") -> DataFrame:
    """Catalogue entries whose genre set holds ``genre`` (whole, case-sensitive)."""
    return catalogue.where(F.array_contains("genres", genre)).select("name", "genres")


def invalid_movie_rows(movies: DataFrame) -> DataFrame:
    """Catalogue rows a job cannot use, with the first failing check."""
    genres = genre_list(F.col("genres"))
    reason = (F.when(F.col("genres").isNull(), F.lit("no_genres"))
              .when(F.col("title").isNull(), F.lit("no_title"))
              .when((F.size(genres) == 0) | F.array_contains(genres, ""), F.lit("empty_genres")))
    return (movies.select("movie_id", "title", "genres", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Ids listed on two or more rows, with how many distinct versions exist."""
    return (movies.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(F.struct("title", "genres")).alias("distinct_versions"))
            .where(F.col("row_count") >= 2))


def movie_genres(catalogue: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) memberships over all rows of each id."""
    return (catalogue.select("movie_id", F.explode("genres").alias("genre"))
            .distinct())


def genre_movie_counts(catalogue: DataFrame) -> DataFrame:
    """Number of distinct movies listing each genre."""
    return movie_genres(catalogue).groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))


def genre_pair_counts(catalogue: DataFrame) -> DataFrame:
    """Movies carrying each unordered pair of distinct genres.

    A movie's genre set is small (it is bounded by the genres listed on its
    own rows), so its pairs are built from its sorted set in place; the
    counting is a partial-then-final aggregation on the pair.
    """
    sets = (movie_genres(catalogue).groupBy("movie_id")
            .agg(F.array_sort(F.collect_list("genre")).alias("g")))
    n = F.size("g")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(-1))),
        lambda i: F.transform(F.slice("g", i + 2, F.greatest(n - i - 1, F.lit(1))),
                              lambda b: F.struct(F.element_at("g", i + 1).alias("genre_a"),
                                                 b.alias("genre_b")))))
    return (sets.where(n >= 2).select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("movie_count")))
