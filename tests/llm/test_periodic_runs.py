"""Runs of repeated words against a search of every period, with tiles small enough to cut runs."""

from __future__ import annotations

import random

import pytest

from reelpulse.llm import periodic_runs

SCHEMA = "doc_id bigint, text string, runs int, id string, tag string, start int, _runs string"


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, from comparing all words a period apart."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = max(end, start) + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: few different words, and often a tail that repeats."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "a b " * 3 + "a", "a b " * 4, "x y y y y y y x " * 5, "ñ b " * 9, "same " * 3000]
    for _ in range(150):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 2, 3, 8])]) for _ in range(rng.choice([7, 40, 200]))]
        start = rng.randrange(len(words))
        period = 1 + rng.randrange(1 + (len(words) - start) // 3)
        if rng.random() < 0.7:
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
        texts.append(rng.choice([" ", "\n", " \x0b "]).join(words))
    return texts


@pytest.mark.parametrize("tile_words", [16, periodic_runs.TILE_WORDS])
def test_runs_equal_a_full_search(spark, texts, tile_words):
    rows = [(i, text, 1, "x", "y", 2, "z") for i, text in enumerate(texts)]
    rows += [(None, "b " * 20, 1, "x", "y", 2, "z"), (8, "c " * 20, 1, "x", "y", 2, "z"), (8, "c " * 20, 1, "x", "y", 2, "z")]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = periodic_runs.without_repetitions(documents, tile_words=tile_words)
    got = sorted((str(row.doc_id), row.text or "", [tuple(run) for run in row.runs], row.collapsed_text) for row in found.collect())
    expected = []
    for i, text, *_ in rows:
        words = (text or "").replace(" ", "_").split()
        runs = all_runs(words)
        gone = {place for start, length, period in runs for place in range(start + period, start + length)}
        expected.append((str(i), text or "", runs, " ".join(word for place, word in enumerate(words) if place not in gone).replace("_", " ")))
    assert got == sorted(expected)


def test_empty_table(spark):
    found = periodic_runs.without_repetitions(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0
    assert found.columns == ["doc_id", "text", "id", "tag", "start", "_runs", "runs", "collapsed_text"]
