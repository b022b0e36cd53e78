"""The edit-distance check against the textbook table."""

from __future__ import annotations

import random

from reelpulse.llm.edit_distance import least_distances, similar_pairs, within_distance, within_distances


def table_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_within_distance_equals_the_table():
    rng = random.Random(1)
    for number in range(4000):
        longest = 14 if number % 4 else 90
        draw = lambda: [rng.choice("abcé ") for _ in range(rng.randrange(longest))]
        a = draw()
        b = list(a) if rng.random() < 0.6 else draw()
        for _ in range(rng.randrange(4)):
            if b:
                b[rng.randrange(len(b))] = rng.choice(["", "x", "ab", " "])
        a, b = "".join(a), "".join(b)
        distance = table_distance(a, b)
        for allowed in (0, 1, 2, 4, distance - 1, distance, distance + 1):
            assert within_distance(a, b, allowed) == (distance <= allowed), (a, b, allowed)


def test_lower_bounds_spare_unrelated_texts_only():
    rng = random.Random(2)
    syllables = ["de ", "la ", "que", "ción", "en", "ar ", "os ", "mi"]
    pairs, distances = [], []
    for number in range(120):
        a = "".join(rng.choice(syllables) for _ in range(rng.randrange(30, 130)))
        b = "".join(rng.choice(syllables) for _ in range(len(a) // 3))[: len(a)]
        if number % 2:
            b = list(a)
            for place in rng.sample(range(len(a)), rng.randrange(len(a) // 3)):
                b[place] = rng.choice(["", "x", "ab"])
            b = "".join(b)
        distances.append(table_distance(a, b))
        pairs.append((a, b, rng.choice([len(a) // 5, distances[-1], distances[-1] - 1])))
    expected = [distance <= allowed for distance, (_, _, allowed) in zip(distances, pairs, strict=True)]
    assert within_distances(pairs) == expected
    spared = [least > allowed for least, (_, _, allowed) in zip(least_distances(pairs), pairs, strict=True)]
    assert sum(spared) > 20
    assert not any(a and b for a, b in zip(spared, expected, strict=True))


def test_similar_pairs_keep_pairs_up_to_the_limit(spark):
    rows = [(1, 2, "abcdefghij", "abcdefghxy"), (1, 3, "abcdefghij", "abcdefgxyz"), (4, 5, "", ""), (6, 7, "", "a")]
    pairs = spark.createDataFrame(rows, "a bigint, b bigint, line_a string, line_b string")
    assert {tuple(row) for row in similar_pairs(pairs, 0.8).collect()} == {(1, 2), (4, 5)}
    assert similar_pairs(pairs.limit(0), 0.8).count() == 0
