"""Rating statistics, rankings and checks.

Every job that joins ratings to the catalogue first reduces ratings to one row
per movie (count and sum, combined map-side), then joins that small result.
A movie holding a large share of all ratings therefore never skews a join.
Half-star ratings sum exactly in doubles, so the means are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.genres import first_genre
from reelpulse.operators.catalogue import movie_genres, readable_rows, titled_rows


def require_complete(ratings: DataFrame) -> DataFrame:
    """Fail the job on any rating without a movie id or a rating value.

    The check is a row filter over both columns, so it runs (and keeps both
    columns read) whatever a later step selects or counts.
    """
    bad = F.col("movie_id").isNull() | F.col("rating").isNull() | F.isnan("rating")
    fail = F.raise_error(F.lit("a rating line lacks its movie id or rating"))
    return (ratings.where(F.coalesce(F.when(bad, fail).cast("boolean"), F.lit(True)))
            .select("movie_id", "rating"))


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: number of rating rows (repeats count), their sum and mean."""
    return (ratings.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rating_count"),
                 F.sum("rating").alias("rating_sum"))
            .withColumn("avg_rating", F.col("rating_sum") / F.col("rating_count")))


def movie_rating_summary(ratings: DataFrame, more_than: int = 50) -> DataFrame:
    """Count, mean and the support flag (count > more_than) per rated movie."""
    return movie_stats(ratings).select(
        "movie_id", "rating_count", "avg_rating",
        (F.col("rating_count") > more_than).alias("supported"))


def top_rated(movies: DataFrame, ratings: DataFrame, k: int = 10, more_than: int = 50) -> DataFrame:
    """The k best means among movies with more than ``more_than`` ratings.

    The cut happens before titles are added (ties go to the lower id), so a
    winner missing from the catalogue leaves fewer than k rows.  The winners
    are at most k rows, which bounds the broadcast side of the title join.
    """
    winners = (movie_stats(ratings).where(F.col("rating_count") > more_than)
               .orderBy(F.desc("avg_rating"), F.asc("movie_id")).limit(k)
               .select("movie_id", "avg_rating"))
    return (titled_rows(movies).join(F.broadcast(winners), "movie_id")
            .select("movie_id", "title", "avg_rating")
            .orderBy(F.desc("avg_rating"), F.asc("movie_id"), F.asc("title")))


def top_rated_per_band(ratings: DataFrame, k: int = 10, bands: int = 5,
                       more_than: int = 50) -> DataFrame:
    """The k best movies inside each band ``int(mean) % bands``.

    The band is a column, so the result does not depend on how rows are laid
    out over tasks; the per-band limit runs as a partial top-k before the
    shuffle.
    """
    stats = (movie_stats(ratings).where(F.col("rating_count") > more_than)
             .withColumn("band", (F.col("avg_rating").cast("int") % bands).cast("int")))
    w = Window.partitionBy("band").orderBy(F.desc("avg_rating"), F.asc("movie_id"))
    return (stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("band", F.col("rank").cast("int").alias("rank"), "movie_id", "avg_rating"))


def _catalogue_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Readable catalogue rows joined to their movie's count and sum."""
    return readable_rows(movies).join(movie_stats(ratings), "movie_id")


def average_rating_by_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean of all matched ratings by each catalogue row's first-listed genre.

    A movie listed twice counts its ratings twice; ratings without a catalogue
    row drop out.  Lowest mean first.
    """
    return (_catalogue_stats(movies, ratings)
            .groupBy(first_genre(F.col("genres")).alias("genre"))
            .agg((F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating"))
            .orderBy(F.asc("avg_rating"), F.asc("genre")))


def average_rating_by_every_genre(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per genre where every genre of a catalogue row counts."""
    joined = catalogue.join(movie_stats(ratings), "movie_id")
    return (joined.select(F.explode("genres").alias("genre"), "rating_count", "rating_sum")
            .groupBy("genre")
            .agg(F.sum("rating_count").alias("rating_count"),
                 (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating")))


def top_rated_per_genre(catalogue: DataFrame, ratings: DataFrame, k: int = 10,
                        more_than: int = 50) -> DataFrame:
    """The k best supported movies inside each genre any of their rows lists."""
    stats = movie_stats(ratings).where(F.col("rating_count") > more_than)
    members = movie_genres(catalogue).join(stats, "movie_id")
    w = Window.partitionBy("genre").orderBy(F.desc("avg_rating"), F.asc("movie_id"))
    return (members.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("genre", F.col("rank").cast("int").alias("rank"), "movie_id",
                    "avg_rating", "rating_count"))


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Number of rating rows per distinct rating value."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count"))


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings of movies absent from the catalogue, per movie id."""
    known = movies.select("movie_id").where(F.col("movie_id").isNotNull())
    return (movie_stats(ratings).join(known, "movie_id", "left_anti")
            .select("movie_id", "rating_count", "avg_rating"))


def repeated_rating_lines(ratings: DataFrame) -> DataFrame:
    """Rating lines occurring more than once exactly (nulls equal nulls).

    Most lines occur once, so counting them before they are shuffled would
    only fill the memory of the tasks that read them.
    """
    return (ratings.repartition("user_id", "movie_id", "rated_at").groupBy("user_id", "movie_id", "rating", "rated_at")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def genre_rating_median(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Median rating per first-listed genre, over every matched rating.

    Ratings are reduced to a per-movie histogram of values, joined to the
    catalogue and summed per genre; the median is then read off the genre's
    cumulative histogram.  This is exact (the value at rank ceil(n/2)) and
    never moves single ratings through a join.
    """
    per_movie = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    hist = (readable_rows(movies).join(per_movie, "movie_id")
            .groupBy(first_genre(F.col("genres")).alias("genre"), "rating")
            .agg(F.sum("n").alias("n")))
    w_total = Window.partitionBy("genre")
    w_cum = w_total.orderBy("rating").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (hist.withColumn("rating_count", F.sum("n").over(w_total))
              .withColumn("cum", F.sum("n").over(w_cum)))
    middle = F.ceil(F.col("rating_count") / 2)
    return (ranked.where((F.col("cum") >= middle) & (F.col("cum") - F.col("n") < middle))
            .select("genre", "rating_count", F.col("rating").alias("median_rating")))


def release_year(title: Column) -> Column:
    """The year in a trailing ``(YYYY)`` of a title (trailing spaces allowed), else null."""
    year = F.regexp_extract(title, r"\((\d{4})\)\s*$", 1)
    return F.when(year != "", year.cast("int"))


def average_rating_by_release_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per release year read from catalogue titles.

    Every titled catalogue row with a year pairs with all ratings of its id
    (a movie listed twice counts twice, as in the genre means); ratings are
    reduced per movie before the join.
    """
    rows = (titled_rows(movies).select("movie_id", release_year(F.col("title")).alias("release_year"))
            .where(F.col("release_year").isNotNull()))
    return (rows.join(movie_stats(ratings), "movie_id")
            .groupBy("release_year")
            .agg(F.count_distinct("movie_id").alias("movie_count"),
                 F.sum("rating_count").alias("rating_count"),
                 (F.sum("rating_sum") / F.sum("rating_count")).alias("avg_rating")))


def readable_time(rated_at: Column) -> Column:
    """Seconds since 1970 from plain digits up to the end of the year 9999, else null."""
    digits = F.when(rated_at.rlike(r"^[0-9]+\z"), F.regexp_replace(rated_at, "^0+(?=[0-9])", ""))
    seconds = F.when(F.length(digits) <= 12, digits.cast("bigint"))
    return F.when(seconds <= 253402300799, seconds)


def rating_time_histogram(ratings: DataFrame) -> DataFrame:
    """Rating rows per calendar year (UTC) of rated_at; unreadable times count under a null year."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(readable_time(F.col("rated_at")) / 86400).cast("int"))
    return ratings.groupBy(F.year(day).alias("year")).agg(F.count(F.lit(1)).alias("rating_count"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of every movie; rows without a user are left out.

    Unreadable times are older than all others.  Of equally late ratings the
    highest counts, where NaN is below every number.
    """
    time = F.coalesce(readable_time(F.col("rated_at")), F.lit(-1))
    latest = F.max(F.struct(time.alias("time"), (~F.isnan("rating")).alias("number"), "rating"))
    return (ratings.where(F.col("user_id").isNotNull()).groupBy("user_id", "movie_id").agg(latest.alias("l"))
            .select("user_id", "movie_id", F.col("l.rating").alias("rating"),
                    F.when(F.col("l.time") >= 0, F.col("l.time")).alias("rated_at")))
