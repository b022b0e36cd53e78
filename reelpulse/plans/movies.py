"""Movie-rating jobs over a folder of stored tables (``movies``, ``ratings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.config import new_work_folder
from reelpulse.functions.render import movie_line, tuple_line
from reelpulse.operators import catalogue as cat
from reelpulse.operators import ratings as rt
from reelpulse.operators import recommend
from reelpulse.schemas import MOVIES
from reelpulse.sources.csv_files import read_damaged_movies_csv, read_movies_csv, read_ratings_csv
from reelpulse.sources.tables import read_table, table_path


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return rt.require_complete(read_table(spark, folder, "ratings"))


def load_catalogue(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Raw catalogue rows from a CSV file (read leniently) or a Parquet table."""
    if fmt == "csv":
        return read_movies_csv(spark, path)
    return spark.read.schema(MOVIES).parquet(path)


def load_damaged_catalogue(spark: SparkSession, path: str, output_folder: str) -> DataFrame:
    """Load catalogue files with broken-off records; returns the loaded catalogue.

    One pass writes the readable rows to ``<output_folder>/output=catalogue``
    and the dropped records, with the reason, to ``output=quarantine``.
    """
    rows = read_damaged_movies_csv(spark, path)
    output = F.when(F.col("reason").isNull(), "catalogue").otherwise("quarantine")
    rows.withColumn("output", output).write.mode("errorifexists").partitionBy("output").parquet(output_folder)
    return spark.read.parquet(output_folder).where("output = 'catalogue'").select("movie_id", "title", "genres")


def load_ratings(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """``movie_id, rating`` from a CSV file (read strictly) or a Parquet table."""
    if fmt == "csv":
        return read_ratings_csv(spark, path)
    return rt.require_complete(spark.read.parquet(path))


def filter_movies_job(spark: SparkSession, catalogue_path: str, output_path: str,
                      genre: str = "Drama", fmt: str = "csv") -> DataFrame:
    """Keep movies whose genre set holds ``genre`` and write them as text lines.

    Each line reads ``Movie{name='N', genres=[A, B]}``.  The output folder must
    not exist yet; the job fails rather than overwrite it.  Returns the kept
    movies as ``name, genres``.
    """
    kept = cat.filter_by_genre(cat.movie_catalogue(load_catalogue(spark, catalogue_path, fmt)), genre)
    kept.select(movie_line(F.col("name"), F.col("genres")).alias("value")) \
        .write.mode("errorifexists").text(output_path)
    return kept


def _write_tuple_lines(df: DataFrame, output_path: str) -> None:
    """Write rows as ``(a,b)`` lines, in row order, to a new folder."""
    df.select(tuple_line(*[F.col(c) for c in df.columns]).alias("value")) \
      .coalesce(1).write.mode("errorifexists").text(output_path)


def average_rating_job(spark: SparkSession, catalogue_path: str, ratings_path: str,
                       fmt: str = "csv", output_path: str | None = None) -> DataFrame:
    """Mean rating per first-listed genre, lowest first.

    With ``output_path`` the sorted result is also written as ``(genre,mean)``
    lines; it has one row per genre, so one file holds it.
    """
    result = rt.average_rating_by_genre(load_catalogue(spark, catalogue_path, fmt),
                                        load_ratings(spark, ratings_path, fmt))
    if output_path is not None:
        _write_tuple_lines(result, output_path)
    return result


def top_rated_job(spark: SparkSession, catalogue_path: str, ratings_path: str,
                  k: int = 10, more_than: int = 50, fmt: str = "csv",
                  output_path: str | None = None) -> DataFrame:
    """The k best-rated movies with more than ``more_than`` ratings, titled.

    With ``output_path`` the result (at most k rows per catalogue listing) is
    also written as ``(movie_id,title,mean)`` lines.
    """
    result = rt.top_rated(load_catalogue(spark, catalogue_path, fmt),
                          load_ratings(spark, ratings_path, fmt), k=k, more_than=more_than)
    if output_path is not None:
        _write_tuple_lines(result, output_path)
    return result


# Reports over a folder of stored tables.

def movie_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return cat.movie_catalogue(_movies(spark, folder))


def filter_movies_by_genre(spark: SparkSession, folder: str, genre: str = "Drama") -> DataFrame:
    """The genre-filter job on the stored catalogue, writing to a fresh folder."""
    return filter_movies_job(spark, table_path(folder, "movies"),
                             new_work_folder(spark, "movies-by-genre"), genre, fmt="parquet")


def average_rating_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return rt.average_rating_by_genre(_movies(spark, folder), _ratings(spark, folder))


def top_rated_movies(spark: SparkSession, folder: str, k: int = 10, more_than: int = 50) -> DataFrame:
    return rt.top_rated(_movies(spark, folder), _ratings(spark, folder), k=k, more_than=more_than)


def invalid_movie_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cat.invalid_movie_rows(_movies(spark, folder))


def duplicate_movie_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cat.duplicate_movie_ids(_movies(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return rt.orphan_ratings(_movies(spark, folder), _ratings(spark, folder))


def movie_rating_summary(spark: SparkSession, folder: str, more_than: int = 50) -> DataFrame:
    return rt.movie_rating_summary(_ratings(spark, folder), more_than=more_than)


def top_rated_per_band(spark: SparkSession, folder: str, k: int = 10, bands: int = 5,
                       more_than: int = 50) -> DataFrame:
    return rt.top_rated_per_band(_ratings(spark, folder), k=k, bands=bands, more_than=more_than)


def average_rating_by_every_genre(spark: SparkSession, folder: str) -> DataFrame:
    return rt.average_rating_by_every_genre(movie_catalogue(spark, folder), _ratings(spark, folder))


def top_rated_per_genre(spark: SparkSession, folder: str, k: int = 10, more_than: int = 50) -> DataFrame:
    return rt.top_rated_per_genre(movie_catalogue(spark, folder), _ratings(spark, folder),
                                  k=k, more_than=more_than)


def genre_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cat.genre_movie_counts(movie_catalogue(spark, folder))


def genre_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cat.genre_pair_counts(movie_catalogue(spark, folder))


def rating_value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return rt.rating_value_histogram(_ratings(spark, folder))


def rating_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per calendar year of rated_at, unreadable times under a null year."""
    return rt.rating_time_histogram(read_table(spark, folder, "ratings"))


def repeated_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return rt.repeated_rating_lines(read_table(spark, folder, "ratings"))


def approx_genre_rating_median(spark: SparkSession, folder: str) -> DataFrame:
    return rt.genre_rating_median(_movies(spark, folder), _ratings(spark, folder))


def rating_prediction_factorization(spark: SparkSession, folder: str) -> DataFrame:
    from reelpulse.operators.models import rating_predictions
    return rating_predictions(read_table(spark, folder, "ratings"))


def average_rating_by_release_year(spark: SparkSession, folder: str) -> DataFrame:
    return rt.average_rating_by_release_year(_movies(spark, folder), _ratings(spark, folder))


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current rating of every movie, without repeated and superseded rows."""
    return rt.current_ratings(read_table(spark, folder, "ratings"))


def similar_movies(spark: SparkSession, folder: str, k: int = 10, more_than: int = 50) -> DataFrame:
    """For every movie with enough ratings, those whose likers overlap most with its own."""
    ratings = read_table(spark, folder, "ratings")
    return recommend.similar_movies(ratings, rt.current_ratings(ratings), k=k, more_than=more_than)


def recommend_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every user, unseen movies similar to those they like, with titles and the reason."""
    return recommend.recommend_movies(_movies(spark, folder), read_table(spark, folder, "ratings"), k=k)


def recommendation_backtest(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """How often recommendations bring back a liked movie that was hidden from them."""
    return recommend.backtest(_movies(spark, folder), read_table(spark, folder, "ratings"), k=k)
