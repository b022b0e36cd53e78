"""CSV catalogue and ratings files, as the batch jobs receive them.

Both readers use a fixed schema and a header line.  The catalogue reader is
lenient: a line without a numeric id or without a genres field is dropped,
extra fields are ignored and a missing title reads as ''.  The ratings reader
is strict on the two columns the jobs use: one unreadable movie id or rating
fails the whole job.  The rater and time columns are never validated.

A record that breaks off inside quotes swallows the lines after it.  Where
that happens, ``read_damaged_movies_csv`` finds the next record by its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse import schemas
from reelpulse.operators.ratings import require_complete

CATALOGUE_HEADER = ("movieId", "title", "genres")
RATINGS_HEADER = ("userId", "movieId", "rating", "timestamp")
RECORD_START = r"^-?[0-9]+,"
# A quoted empty field ("") is an empty string and an unquoted empty field a
# null; the null token is set to a character that never occurs so that the two
# stay apart.
MOVIE_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "", "mode": "PERMISSIVE",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_movies_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a catalogue CSV file leniently into ``movie_id, title, genres``.

    Quoted fields may hold commas, doubled quotes and line breaks
    (``multi_line`` keeps the latter intact; turn it off to split very large
    files across tasks when no field holds a line break).
    """
    raw = spark.read.schema(schemas.MOVIES).options(**MOVIE_OPTIONS).option("header", True).option("multiLine", multi_line).csv(path)
    return (raw.where(F.col("movie_id").isNotNull() & F.col("genres").isNotNull())
            .select("movie_id", F.coalesce("title", F.lit("")).alias("title"), "genres"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record, complete``: the records of CSV files whose records begin with a number and a comma.

    A line that begins so starts a record even if a quote is still open; the
    record before it is then not complete.  Other line breaks inside quotes
    belong to their field.  Files are read in splits.  Each line is placed by
    the record starts before it, first inside its split and then by the counts
    of earlier splits, so no task reads a whole file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"), "value")
    # The first of these ids in a split depends on other splits, but their order inside it doesn't.
    in_split = Window.partitionBy("file", "split").orderBy("line")
    starts = F.col("value").rlike(RECORD_START).cast("int")
    lines = lines.withColumn("start", F.sum(starts).over(in_split.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    splits = lines.groupBy("file", "split").agg(F.max("start").alias("starts"))
    earlier = F.sum("starts").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    placed = lines.join(splits.select("file", "split", F.coalesce(earlier, F.lit(0)).alias("earlier")), ["file", "split"])
    # After a complete record, lines that don't begin with an id are records of their own.
    in_group = Window.partitionBy("file", "group").orderBy("split", "line")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = F.coalesce(F.sum(quotes).over(in_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = placed.withColumn("group", F.col("earlier") + F.col("start")).withColumn("opens", (before % 2 == 0).cast("int"))
    parts = parts.withColumn("part", F.sum("opens").over(in_group.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("split", "line", "value"))), lambda row: row["value"]), "\n")
    return parts.groupBy("file", "group", "part").agg(joined.alias("record"), (F.sum(quotes) % 2 == 0).alias("complete")).select(
        F.regexp_replace("record", "\r$", "").alias("record"), "complete")


def read_damaged_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue files in which records may break off inside quotes: ``movie_id, title, genres, record, reason``.

    Readable records have a null ``reason`` and are read as by
    ``read_movies_csv``.  The others keep only their text and why they can't be
    used: ``cut_off``, ``no_id`` or ``no_genres``.  Unlike there, a line break
    inside a title must not be followed by a number and a comma.
    """
    records = csv_records(spark, path).where(F.col("record") != ",".join(CATALOGUE_HEADER))
    fields = F.from_csv("record", F.lit("movie_id BIGINT, title STRING, genres STRING"), {**MOVIE_OPTIONS, "multiLine": "true"})
    rows = records.select("record", "complete", F.when(F.col("complete"), fields).alias("row"))
    reason = (F.when(~F.col("complete"), "cut_off").when(F.col("row.movie_id").isNull(), "no_id")
              .when(F.col("row.genres").isNull(), "no_genres"))
    good = reason.isNull()
    return rows.select(
        F.when(good, F.col("row.movie_id")).alias("movie_id"), F.when(good, F.coalesce("row.title", F.lit(""))).alias("title"),
        F.when(good, F.col("row.genres")).alias("genres"), F.when(~good, F.col("record")).alias("record"), reason.alias("reason"))


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings CSV file strictly into ``movie_id, rating``."""
    schema = T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.StringType()),
    ])
    raw = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
           .option("quote", "").csv(path))
    return require_complete(raw)


def write_movies_csv(movies: DataFrame, path: str) -> None:
    """Write catalogue rows as a CSV file with the catalogue header.

    Fields holding a comma, quote or line break are quoted with quotes
    doubled; an empty string is written as ``""`` and a null as nothing.
    """
    (movies.select(F.col("movie_id").alias(CATALOGUE_HEADER[0]),
                   F.col("title").alias(CATALOGUE_HEADER[1]),
                   F.col("genres").alias(CATALOGUE_HEADER[2]))
     .write.mode("errorifexists").option("header", True)
     .option("quote", '"').option("escape", '"').option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Write rating rows unquoted, nulls as empty fields."""
    (ratings.select(F.col("user_id").alias(RATINGS_HEADER[0]),
                    F.col("movie_id").alias(RATINGS_HEADER[1]),
                    F.col("rating").alias(RATINGS_HEADER[2]),
                    F.col("rated_at").alias(RATINGS_HEADER[3]))
     .write.mode("errorifexists").option("header", True).option("quote", "")
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
