"""Licence phrases and notices in texts, found by votes on diagonals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.llm.storage import stored
from reelpulse.llm.word_columns import plain_words

GRAM = 2
#: Neighbouring diagonals that one notice may spread over where words were added or lost.
SLACK = 3
LEAST_COVERAGE = 0.8

#: (label, phrase) that must occur word for word.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: (label, opening words of a public licence notice) that may differ in a few words.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc", "licensed under cc by"),
    ("cc", "licensed under a creative commons"),
]


def template_grams(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """(template, label, exact, n_grams, gram, offset) of every word pair of every template."""
    rows = [(i, label, i < len(phrases), text) for i, (label, text) in enumerate([*phrases, *notices])]
    words = spark.createDataFrame(rows, "template int, label string, exact boolean, text string").withColumn("words", plain_words(F.col("text")))
    return words.withColumn("n_grams", F.size("words") - GRAM + 1).select("template", "label", "exact", "n_grams", F.posexplode(rolling_grams("words")).alias("offset", "gram")).where("gram is not null")


def rolling_grams(words: str) -> Column:
    """The hash of every two consecutive words; null at the last word."""
    return F.transform(words, lambda word, i: F.when(F.get(words, i + 1).isNotNull(), F.xxhash64(word, F.get(words, i + 1))))


def scan(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """(id, n_words, spans) for every row of documents.

    spans lists (first_word, last_word, label, exact, coverage) of each place where a template
    stands, words counted from 0. Every word pair of a text votes for the diagonal (its place less
    the pair's place in the template). A phrase needs all its votes on one diagonal. For a notice,
    diagonals up to 3 apart are merged and at least 0.8 of its pairs must be there. Null texts count
    as empty; texts without a match have an empty list. Repeated rows are scanned each for itself.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), plain_words(F.col(text_column)).alias("words"))
    grams = texts.select("row", "id", F.posexplode_outer(rolling_grams("words")).alias("place", "gram"))
    # The templates are a given list of some hundred pairs. The last word of each text has no pair;
    # its row stays to tell the number of words.
    templates = template_grams(documents.sparkSession, phrases, notices)
    votes = stored(grams.join(F.broadcast(templates), "gram", "left").where("gram is null or template is not null"))

    template = ["template", "label", "exact", "n_grams"]
    on_template = votes.where("template is not null").withColumn("diagonal", F.col("place") - F.col("offset"))
    by_place = Window.partitionBy("row", "template").orderBy("diagonal")
    begins = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_place) > SLACK, F.lit(True))
    diagonals = on_template.groupBy("row", *template, "diagonal").agg(F.collect_set("offset").alias("offsets"), F.min("place").alias("low"), F.max("place").alias("high"))
    spans = diagonals.withColumn("begins", begins.cast("int")).withColumn("span", F.sum("begins").over(by_place)).groupBy("row", *template, "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("offsets")))).alias("found"), F.min("low").alias("first_word"), (F.max("high") + GRAM - 1).alias("last_word")
    )
    verified = spans.withColumn("coverage", F.col("found") / F.col("n_grams")).where((F.col("coverage") == 1) | (~F.col("exact") & (F.col("coverage") >= LEAST_COVERAGE)))
    lists = verified.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first_word", "last_word", "label", "exact", "coverage"))).alias("spans"))
    words = votes.where("gram is null").select("row", "id", F.coalesce(F.col("place") + 1, F.lit(0)).cast("bigint").alias("n_words"))
    empty = F.array().cast(lists.schema["spans"].dataType)
    return words.join(lists, "row", "left").select(F.col("id").alias(id_column), "n_words", F.coalesce("spans", empty).alias("spans"))
