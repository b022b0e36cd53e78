"""Learned models: rating factorisation and a post-language identifier.

Both predict every usable row by cross-fitting: rows are dealt into folds by
a hash of what identifies them (the same on every run and recomputation), and each
fold is predicted by a model trained on all other folds.  Every row is thus
predicted once, by a model that never saw it, and the predictions measure
accuracy on unseen data.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.config import ensure_checkpoint_dir

DEFAULT_FOLDS = 3
#: A movie with over one in so many of the ratings is joined under several keys.
FREQUENT_SHARE = 1000
SALTS = 32


def fold_of(folds: int, *cols: Column) -> Column:
    """The fold (0 .. folds-1) a row belongs to, by a hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(folds)).cast("int")


def numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of a column with numbers from 0 without gaps, in the values' order.

    Sorted partitions are counted first, so no task sees all values.  The table is checkpointed, so
    the numbers stay the same.
    """
    placed = (rows.select(column).distinct().orderBy(column)
              .select(column, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")).checkpoint())
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"), F.min("place").alias("first")).orderBy("part").collect()
    starts, total = [], 0
    for part in sizes:
        starts.append((part["part"], total - part["first"]))
        total += part["size"]
    shifts = rows.sparkSession.createDataFrame(starts, "part int, shift bigint")
    return placed.join(F.broadcast(shifts), "part").select(column, (F.col("place") + F.col("shift")).cast("int").alias(number))


def frequent_movies(ratings: DataFrame) -> list:
    """Ids of the movies, FREQUENT_SHARE at most, whose ratings would make one task of a join too large."""
    counts = ratings.groupBy("movie_id").count()
    return [r["movie_id"] for r in counts.where(F.col("count") * FREQUENT_SHARE > ratings.count()).select("movie_id").collect()]


def join_per_movie(ratings: DataFrame, values: DataFrame, frequent: list, how: str = "inner") -> DataFrame:
    """Ratings with their movie's row in ``values``; the ratings of frequent movies are spread over many tasks."""
    is_frequent = F.col("movie_id").isin(frequent)
    spread = values.withColumn("salt", F.explode(F.sequence(F.lit(0), F.when(is_frequent, SALTS - 1).otherwise(0))))
    salted = ratings.withColumn("salt", F.when(is_frequent, F.pmod(F.xxhash64("user_id"), F.lit(SALTS)).cast("int")).otherwise(0))
    return salted.join(spread, ["movie_id", "salt"], how).drop("salt")


def rating_predictions(ratings: DataFrame, rank: int = 10, max_iter: int = 10,
                       reg: float = 0.1, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """A prediction for every rating row whose rater is identified.

    Raters are identified by decimal-digit ``user_id`` values of any length; other
    rows and those without a movie are neither trained on nor predicted.  Each
    fold is predicted by an ALS model fitted on the other folds; a pair whose user or movie that model never saw
    gets the movie's mean over those folds, else their overall mean, so no
    row is dropped.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    known = ratings.where(F.col("user_id").rlike(r"^[0-9]+\z"))
    # Ids that differ only in leading zeros are one rater.
    known = known.withColumn("rater", F.regexp_replace("user_id", "^0+(?=[0-9])", ""))
    # ALS takes integers only, so ids of any size are numbered.
    frequent = frequent_movies(known)
    rows = (join_per_movie(known.join(numbered(known, "rater", "user"), "rater"), numbered(known, "movie_id", "item"), frequent)
            .select("user_id", "user", "movie_id", "item", "rating", "rated_at")
            .withColumn("fold", fold_of(folds, "user_id", "movie_id")).checkpoint())
    parts = []
    for fold in range(folds):
        train = rows.where(F.col("fold") != fold)
        als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item",
                  ratingCol="rating", coldStartStrategy="nan", checkpointInterval=5, seed=7)
        model = als.fit(train)
        overall = train.select(F.avg("rating")).scalar()
        # The model's own transform would join all ratings of a movie in one task.
        of_user, of_movie = (factors.select(F.col("id").alias(number), F.col("features").alias(f"of_{number}"))
                             for factors, number in ((model.userFactors, "user"), (model.itemFactors, "item")))
        means = train.groupBy("movie_id", "item").agg(F.avg("rating").alias("movie_mean"))
        values = means.join(of_movie, "item", "left").drop("item")
        scored = join_per_movie(rows.where(F.col("fold") == fold).join(of_user, "user", "left"), values, frequent, "left")
        product = F.aggregate(F.zip_with("of_user", "of_item", lambda x, y: x * y), F.lit(0.0).cast("float"), lambda total, x: total + x)
        prediction = F.when(F.isnan(product) | product.isNull(), F.coalesce(F.col("movie_mean"), overall)).otherwise(product)
        parts.append(scored.select("user_id", "movie_id", "rating",
                                   prediction.cast("double").alias("prediction")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def language_label(language: Column) -> Column:
    """Primary language code: trimmed, lower-cased, region dropped (``en-GB`` -> ``en``)."""
    return F.substring_index(F.lower(F.trim(language)), "-", 1)


def char_trigrams(text: Column) -> Column:
    """Overlapping three-character pieces of the lower-cased, space-padded text."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    # The padded text is bound once; named inside the inner function, it would be made anew for every piece.
    return F.transform(F.array(padded), lambda whole: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(whole) - 2, F.lit(1))), lambda i: F.substring(whole, i, 3)))[0]


def language_predictions(posts: DataFrame, num_features: int = 1 << 15,
                         folds: int = DEFAULT_FOLDS) -> DataFrame:
    """A predicted language for every post with some text.

    Features are hashed character trigrams; the model is multinomial naive
    Bayes, trained in one aggregation pass per fold.  Posts without
    a usable language (missing or ``und``) train nothing; they are predicted
    by a model of all others and have a null label.  The featurised posts
    are materialised once in the shared checkpoint folder, since every fold
    reads them twice.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    labelled = (posts.select("seq", "language", "text", language_label(F.col("language")).alias("label_text"))
                .where(F.length("text") > 0)
                .withColumn("label_text", F.when(~F.col("label_text").isin("", "und"), F.col("label_text")))
                .withColumn("grams", char_trigrams(F.col("text")))
                .withColumn("fold", F.when(F.col("label_text").isNull(), F.lit(-1)).otherwise(fold_of(folds, "seq"))))
    tf = HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features)
    featurised = tf.transform(labelled).select("seq", "language", "label_text", "features", "fold").checkpoint()
    parts = []
    for fold in range(-1, folds):
        # A fold can lack a language, so classes are numbered from the texts a model learns from.
        train = featurised.where((F.col("fold") != fold) & F.col("label_text").isNotNull())
        if train.isEmpty():
            continue
        indexer = StringIndexer(inputCol="label_text", outputCol="label").fit(train)
        labels = F.array(*[F.lit(x) for x in indexer.labels])
        model = NaiveBayes(modelType="multinomial", smoothing=0.5).fit(indexer.transform(train))
        scored = model.transform(featurised.where(F.col("fold") == fold))
        predicted = F.element_at(labels, F.col("prediction").cast("int") + 1)
        parts.append(scored.select("seq", "language", F.col("label_text").alias("label"),
                                   predicted.alias("predicted")))
    if not parts:
        return featurised.select("seq", "language", F.col("label_text").alias("label"), F.lit(None).cast("string").alias("predicted"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
