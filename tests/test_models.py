"""Learned models judged by held-out accuracy on rows built here."""

import random
from collections import Counter

from pyspark.sql import functions as F

from reelpulse.operators import models


def test_factorisation_beats_the_mean(spark):
    # Made-up ratings from a rank-2 taste model, with a few junk rater ids.
    rng = random.Random(3)
    users = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(120)]
    items = [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(80)]
    rows = []
    for u, (a, b) in enumerate(users):
        for i, (c, d) in enumerate(items):
            if rng.random() < 0.5:
                r = min(5.0, max(0.5, round((3 + 1.5 * (a * c + b * d)) * 2) / 2))
                rows.append((str(u), i, r, str(1_000_000 + u * 100 + i)))
    rows += [("zz", 1, 4.0, "1"), ("", 2, 3.0, None)]
    df = spark.createDataFrame(rows, "user_id string, movie_id bigint, rating double, rated_at string")
    pred = models.rating_predictions(df, rank=4, max_iter=15, reg=0.05)
    mean = df.select(F.avg("rating")).first()[0]
    got = pred.select(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)),
                      F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)), F.count(F.lit(1))).first()
    assert got[2] == len(rows) - 2 and pred.where(F.isnan("prediction")).count() == 0
    assert got[0] < 0.8 * got[1]


def test_ids_of_any_length_are_predicted(spark):
    # Made-up ratings: every second rater likes odd movies only.
    far = 10**12
    rows = [(str(far * 10**10 + u), far + i, 5.0 if (u + i) % 2 else 1.0, None) for u in range(30) for i in range(30)]
    df = spark.createDataFrame(rows, "user_id string, movie_id bigint, rating double, rated_at string")
    pred = models.rating_predictions(df, rank=2)
    assert pred.count() == len(rows)
    assert pred.where(F.abs(F.col("prediction") - F.col("rating")) > 1).count() == 0


def test_language_identifier_beats_majority(spark):
    # Made-up posts in three scripts; labels written in odd forms on purpose.
    rng = random.Random(5)
    alphabets = {"en": "etaoinshrdlu", "ru": "оеаинтсрвлк", "ja": "あいうえおかきくけこ"}
    forms = {"en": ["en", "EN", "en-gb"], "ru": ["ru"], "ja": ["ja", " ja"]}
    rows = []
    for seq in range(1500):
        lang = rng.choice(list(alphabets))
        text = " ".join("".join(rng.choice(alphabets[lang]) for _ in range(5)) for _ in range(6))
        rows.append((seq, rng.choice(forms[lang]), text, []))
    rows += [(9001, "", "no label", []), (9002, "und", "unknown", []), (9003, "en", "", [])]
    df = spark.createDataFrame(rows, "seq long, language string, text string, tags array<string>")
    pred = models.language_predictions(df, num_features=1 << 12)
    acc = pred.select(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert pred.where("seq < 9000").count() == 1500 and acc > 0.95
    # Posts without a usable language are predicted too; those without text aren't.
    unlabelled = pred.where("seq > 9000").collect()
    assert {r.seq for r in unlabelled} == {9001, 9002}
    assert all(r.label is None and r.predicted == "en" for r in unlabelled)


def test_a_language_in_one_fold_shifts_no_label(spark):
    # One made-up French post: the model for its fold has never seen the language.
    rows = [(i, "en" if i % 2 else "ja", ("hello there " if i % 2 else "あいう えお ") * 3) for i in range(60)]
    rows.append((100, "fr", "où êtes-vous"))
    pred = models.language_predictions(spark.createDataFrame(rows, "seq long, language string, text string"), num_features=1 << 10)
    assert pred.where("seq < 100 and label <> predicted").count() == 0


def test_ratings_of_a_frequent_movie_are_joined_in_many_tasks(spark):
    ratings = spark.createDataFrame([(str(u), 17) for u in range(400)] + [("1", m) for m in range(2000, 2600)], "user_id string, movie_id bigint")
    assert models.frequent_movies(ratings) == [17]
    values = spark.createDataFrame([(17, "x"), (2001, "y")], "movie_id bigint, value string").hint("shuffle_merge")
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = models.join_per_movie(ratings, values, [17], "left").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    assert Counter(r.value for r in got) == {"x": 400, "y": 1, None: 599}
    assert len({r.task for r in got if r.value == "x"}) > 1


def test_trigrams_lower_a_text_once(spark):
    grams = models.char_trigrams(F.col("text"))
    assert str(grams).count("lower(") == 1
    rows = spark.createDataFrame([("ÄbC",), ("",), (None,)], "text string").select(grams).collect()
    assert [r[0] for r in rows] == [[" äb", "äbc", "bc "], ["  "], [None]]
