"""Marks of short lines: they rule out unrelated lines and never similar ones."""

from __future__ import annotations

import random

import numpy as np

from reelpulse.llm.fuzzy_lines import may_be_within, short_signatures

SYLLABLES = ["de ", "la ", "que", "ción", "en", "ar ", "os ", "mi", "ta", "do ", "re", "el "]


def test_marks_rule_out_unrelated_lines_only(spark):
    rng = random.Random(4)
    rows = []
    for number in range(400):
        a = "".join(rng.choice(SYLLABLES) for _ in range(19))[:48]
        b = list(a)
        edits = rng.randrange(10)
        for place in rng.sample(range(len(a)), edits):
            b[place] = rng.choice(["", "x", a[place] + "y"])
        if number % 2:
            b = "".join(rng.choice(SYLLABLES) for _ in range(19))[:48]
        rows.append((number, a, "".join(b), edits if number % 2 == 0 else 9))
    ends = []
    for end in (1, 2):
        marks = short_signatures([row[end] for row in rows])[2]
        assert marks.dtype == np.int64
        ends.append(marks.tolist())
    names = ", ".join(f"{kind}_{number}: bigint" for kind in ("characters", "pairs") for number in range(4))
    table = spark.createDataFrame([(row[0], row[3], tuple(a), tuple(b)) for row, a, b in zip(rows, *ends, strict=True)], f"number int, edits int, a struct<{names}>, b struct<{names}>")
    kept = {row.number for row in table.where(may_be_within(table.a, table.b, table.edits)).collect()}
    assert {number for number in range(0, 400, 2)} <= kept
    assert len(kept) < 200 + 60
