"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from reelpulse.llm import spelling_groups


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_groups(counts: dict[str, int]) -> Counter:
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return Counter((word, form[word], root(word), counts[word], len(near[word]), counts.get(form[word])) for word in counts)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    counts = {"".join(rng.choices("abé", k=rng.randrange(4, 9))): rng.randrange(3, 60) for _ in range(900)}
    # A long chain of forms, each twice as common as the one before.
    counts |= {"z" * 6 + "y" * i: 2**i for i in range(12)}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(5)
    assert Counter(map(tuple, spelling_groups.group_spellings(words).collect())) == expected_groups(counts)


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "Straße STRASSE straße,straße Éclair éclair", "c"), (4, "w0rds words_words Words\nwords " + "long " * 20_000 + "tiny", "d"), (4, "ÉCLAIR éclair éclair", "d")]
    counted = spelling_groups.count_words(spark.createDataFrame(rows, "id int, text string, word string"))
    assert {row.word: row.n for row in counted.collect()} == {"straße": 3, "words": 4, "éclair": 3}


def test_empty_and_single_words(spark):
    assert spelling_groups.group_spellings(spark.createDataFrame([], "word string, n bigint")).count() == 0
    alone = spelling_groups.group_spellings(spark.createDataFrame([("alone", 3)], "word string, n bigint"))
    assert [tuple(row) for row in alone.collect()] == [("alone", None, "alone", 3, 0, None)]
