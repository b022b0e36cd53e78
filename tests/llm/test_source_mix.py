"""Mixing sources: targets, whole copies, drawn words and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelpulse.llm import source_mix

SCHEMA = "doc_id bigint, text string, source string, target string, unit int, size string"


def expected_targets(sizes: dict[str | None, int], weights=(5, 2, 1), share=1.5, most=2) -> dict[str | None, float]:
    """Plain resharing: whoever is above the cap is set to it, and the rest is shared again."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full: set[str | None] = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[name] for name in full)
        free = sum(weight[name] for name in names if name not in full)
        targets = {name: most * sizes[name] if name in full else left * weight[name] / free for name in names}
        above = {name for name in names if targets[name] > most * sizes[name]}
        if not above:
            return targets
        full |= above


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    rows = []
    for i in range(900):
        source = "big" if i % 3 == 0 else rng.choice([None, "", "a", "b", "é", "z", "日本"])
        text = rng.choice([None, "", " \n"]) if i % 50 == 0 else " w " * rng.randrange(1, 60)
        rows.append((i, text, source, "x", 1, "y"))
    rows.append((5000, "long " * 30_000, "big", "x", 1, "y"))
    rows += [(None, "without an id", "a", "x", 1, "y")] * 3 + [(6000, "twice there", "b", "x", 1, "y")] * 2
    return rows


def test_taken_words_come_near_their_targets(spark, rows):
    drawn = source_mix.draw(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    sizes: Counter = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").replace(" ", "_").split())
    targets = expected_targets(sizes)
    taken: Counter = Counter()
    for row in drawn:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= 2
        taken[row.source] += row.copies * row.size * row.rows
    assert sum(row.rows for row in drawn) == len(rows)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        # The long text is more than half of its source, so it alone decides how near that one comes.
        assert abs(taken[source] - target) <= (15_000 if source == "big" else 3)


def test_the_same_documents_are_drawn_again(spark, rows):
    draws = [Counter(map(tuple, source_mix.draw(spark.createDataFrame(rows, SCHEMA).repartition(parts)).select("id", "source", "size", "copies").collect())) for parts in (2, 9)]
    assert draws[0] == draws[1]


def test_inclusion_follows_the_target(spark):
    """Equal documents are drawn as often as their source's target says, whatever their place."""
    rows = [(i, "five words in this text", "ab"[i % 2], "", 0, "") for i in range(4000)]
    drawn = source_mix.draw(spark.createDataFrame(rows, SCHEMA), weights=(3, 1), share=0.5).collect()
    early = Counter((row.source, row.id < 2000) for row in drawn if row.copies)
    assert early["a", True] + early["a", False] == 1500 and early["b", True] + early["b", False] == 500
    assert abs(early["a", True] - 750) < 75 and abs(early["b", True] - 250) < 60


def test_mix_holds_every_copy_with_its_columns(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mix.mix(documents)
    assert mixed.columns == documents.columns
    copies = source_mix.draw(documents).groupBy("id").agg(F.sum(F.col("copies") * F.col("rows")).alias("n")).where("n > 0")
    assert Counter(row.doc_id for row in mixed.collect()) == Counter({row.id: row.n for row in copies.collect()})


def test_tables_without_words(spark):
    assert source_mix.draw(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, None, "", 0, ""), (2, "", "a", "", 0, "")]
    drawn = source_mix.draw(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(row.source_size, row.target, row.copies) for row in drawn] == [(0, 0.0, 0)] * 2
