"""Co-occurrence clusters and tag scores against brute-force computations."""

from collections import Counter

import numpy as np
import pytest

from reelpulse.operators import tag_graph

# Hand-made posts: repeated tags, a lone tag, a post without tags, case variants.
POSTS = [
    (1, ["a", "b", "b"]), (2, ["b", "c"]), (3, ["Z"]), (4, []), (5, ["d", "e", "f"]),
    (6, ["f", "g"]), (7, ["A", "a"]), (8, ["x"]), (9, ["x", "x"]), (10, ["c", "a", "b"]),
]


def posts_df(spark, rows=POSTS):
    return spark.createDataFrame(rows, "seq long, tags array<string>")


def brute_components(rows):
    tags = sorted({t for _, ts in rows for t in ts})
    parent = {t: t for t in tags}

    def find(t):
        while parent[t] != t:
            t = parent[t]
        return t
    for _, ts in rows:
        for t in ts[1:]:
            a, b = find(ts[0]), find(t)
            parent[max(a, b)] = min(a, b)
    comp = {t: find(t) for t in tags}
    size = Counter(comp.values())
    return {t: (comp[t], size[comp[t]]) for t in tags}


def brute_rank(rows, d=0.85):
    tags = sorted({t for _, ts in rows for t in ts})
    idx = {t: i for i, t in enumerate(tags)}
    n = len(tags)
    w = np.zeros((n, n))
    for _, ts in rows:
        distinct = list(dict.fromkeys(ts))
        for a in distinct:
            for b in distinct:
                if a != b:
                    w[idx[a], idx[b]] += 1
    big_w = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        x = np.where(big_w > 0, r / np.where(big_w > 0, big_w, 1), 0.0)
        r = (1 - d) / n + d * (x @ w + r[big_w == 0].sum() / n)
    return {t: r[idx[t]] for t in tags}


def test_components_match_union_find(spark):
    got = {r.tag: (r.component, r.component_size)
           for r in tag_graph.cooccurrence_components(posts_df(spark)).collect()}
    assert got == brute_components(POSTS)
    assert got["A"] == ("A", 4) and got["Z"] == ("Z", 1)


def test_long_chain_converges(spark):
    rows = [(i, [f"t{i:03d}", f"t{i + 1:03d}"]) for i in range(40)]
    got = {r.tag: r.component for r in tag_graph.cooccurrence_components(posts_df(spark, rows)).collect()}
    assert set(got.values()) == {"t000"} and len(got) == 41


def test_rank_matches_power_iteration(spark):
    got = {r.tag: r.score for r in tag_graph.tag_rank(posts_df(spark)).collect()}
    want = brute_rank(POSTS)
    assert got.keys() == want.keys()
    for t, v in want.items():
        assert got[t] == pytest.approx(v, rel=1e-3)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
