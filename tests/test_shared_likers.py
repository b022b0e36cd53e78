"""Common likers counted in blocks equal those counted pair by pair, on made-up likes."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelpulse.operators import shared_likers as sl

MOVIES, K = 90, 3
RANDOM = np.random.default_rng(5)
# The first users like most movies, the last ones a few.
LIKED = {f"u{n}": sorted(RANDOM.choice(MOVIES, size=max(1, 80 // (n + 1)), replace=False).tolist()) for n in range(60)}
PAIRS = Counter(pair for movies in LIKED.values() for pair in combinations(movies, 2))
LIKERS = Counter(movie for movies in LIKED.values() for movie in movies)


@pytest.mark.parametrize("most_dense", [0, 2, 1024])
@pytest.mark.parametrize("chunk", [1, 50, 1 << 20])
def test_counts_of_a_block(monkeypatch, most_dense, chunk):
    monkeypatch.setattr(sl, "DENSE_USERS", most_dense)
    monkeypatch.setattr(sl, "CELLS", 7 * MOVIES)
    user, place = (np.array(x) for x in zip(*((n, movie) for n, movies in enumerate(LIKED.values()) for movie in movies), strict=True))
    row = {"part": 0, "users": len(LIKED), "user": user.astype(np.int32).tobytes(), "place": place.astype(np.uint16).tobytes()}
    side = sl._Likes([row], MOVIES)
    counts = np.concatenate([part for _, part in sl._counts(side, side, chunk)])
    assert {(a, b): counts[a, b] for a, b in combinations(range(MOVIES), 2) if counts[a, b]} == dict(PAIRS)
    assert (counts == counts.T).all()


def test_only_the_best_pairs_leave_a_block(spark):
    likes = spark.createDataFrame([(user, movie) for user, movies in LIKED.items() for movie in movies], "user_id string, number int")
    rows = sl.shared_likers(likes, MOVIES, K, 100).collect()
    assert len(rows) <= MOVIES * K * sl.LEAST_GROUPS < 2 * len(PAIRS)
    got = {}
    for r in rows:
        assert (r.common_likers, r.likers_a, r.likers_b) == (PAIRS[min(r.a, r.b), max(r.a, r.b)], LIKERS[r.a], LIKERS[r.b])
        got.setdefault(r.a, []).append((-r.common_likers / (r.likers_a + r.likers_b - r.common_likers), r.b))
    for a in range(MOVIES):
        common = {b: PAIRS[min(a, b), max(a, b)] for b in range(MOVIES) if b != a}
        best = sorted((-n / (LIKERS[a] + LIKERS[b] - n), b) for b, n in common.items() if n)[:K]
        assert sorted(got.get(a, []))[:K] == best
