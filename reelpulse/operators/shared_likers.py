"""How many users like both of two movies, counted in blocks of movies.

A row for every two movies that one user likes would grow with the square of
a busy user's likes.  Movies are therefore dealt into groups, and one task
gets the likes of two groups and counts all their pairs in memory.  Each like
is sent once per group, and only counts, or the best of them, leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of movies: enough blocks for many tasks, and at most so many movies in one.
LEAST_GROUPS = 8
GROUP_MOVIES = 1 << 14
#: Counts held at a time in one task.
CELLS = 1 << 20
#: A user who likes over one in so many of a block's pairs is counted by a matrix product, at most so many of them.
DENSE_SHARE = 300
DENSE_USERS = 1024

BLOCK = "part bigint, users int, movie_group int, user binary, place binary"


def _pack(groups: int):
    """Users' lists of movie numbers as one row per batch and movie group; a movie's place is its number within the group."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for part, batch in enumerate(batches):
            lists = batch.column("numbers")
            sizes, numbers = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            group = numbers % groups
            order = np.argsort(group, kind="stable")
            cuts = np.cumsum(np.bincount(group, minlength=groups))[:-1]
            columns = [np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), (numbers // groups).astype(np.uint16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + part] * groups, pa.int64()), pa.array([len(sizes)] * groups, pa.int32()), pa.array(range(groups), pa.int32()),
                 *(pa.array([piece.tobytes() for piece in np.split(column[order], cuts)], pa.binary()) for column in columns)],
                names=["part", "users", "movie_group", "user", "place"])
    return pack


class _Likes:
    """The likes of one group's movies, in the users' order; parts come in the same order for every group."""

    def __init__(self, rows: list[dict], movies: int) -> None:
        rows = sorted(rows, key=lambda row: row["part"])
        starts = np.cumsum([0, *(row["users"] for row in rows)])
        self.users = int(starts[-1])
        self.user = np.concatenate([np.frombuffer(row["user"], np.int32) + start for row, start in zip(rows, starts[:-1], strict=True)])
        self.place = np.concatenate([np.frombuffer(row["place"], np.uint16) for row in rows])
        self.likers = np.bincount(self.place, minlength=movies)
        self.per_user = np.bincount(self.user, minlength=self.users)

    def table(self, users: np.ndarray) -> np.ndarray:
        """One row per given user and one column per movie, 1 for a like."""
        row = np.full(self.users, -1)
        row[users] = np.arange(len(users))
        chosen = row[self.user] >= 0
        table = np.zeros((len(users), len(self.likers)), np.float32)
        table[row[self.user[chosen]], self.place[chosen]] = 1
        return table


def _counts(a: _Likes, b: _Likes, chunk: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first place, common likers) for a few movies of ``a`` at a time, with a column for each movie of ``b``."""
    width = len(b.likers)
    share = a.per_user * b.per_user * DENSE_SHARE
    dense = np.flatnonzero(share > len(a.likers) * width)
    dense = dense[np.argsort(-share[dense], kind="stable")[:DENSE_USERS]]
    left, right = a.table(dense), b.table(dense)
    partners = b.per_user.copy()
    partners[dense] = 0
    starts = np.cumsum(b.per_user) - b.per_user
    order = np.argsort(a.place, kind="stable")
    order = order[partners[a.user[order]] > 0]
    user, place = a.user[order], a.place[order].astype(np.int64)
    height = max(1, CELLS // width)
    for low in range(0, len(a.likers), height):
        high = min(low + height, len(a.likers))
        counts = (left[:, low:high].T @ right).astype(np.int32)
        at, end = np.searchsorted(place, [low, high])
        # Likes are taken in such steps that about `chunk` pairs are listed at once.
        pairs = np.cumsum(partners[user[at:end]])
        while at < end:
            done = pairs[-(end - at) - 1] if end - at < len(pairs) else 0
            stop = max(at + 1, end - len(pairs) + int(np.searchsorted(pairs, done + chunk, "right")))
            size = partners[user[at:stop]]
            offset = np.cumsum(size) - size
            other = np.repeat(starts[user[at:stop]] - offset, size) + np.arange(size.sum())
            np.add.at(counts.reshape(-1), np.repeat((place[at:stop] - low) * width, size) + b.place[other], np.int32(1))
            at = stop
        yield low, counts


def _best(counts: np.ndarray, likers: np.ndarray, others: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the k most similar movies in every row; ties go to the first columns."""
    similarity = counts / np.maximum(likers[:, None] + others - counts, 1)
    least = np.partition(similarity, -k, axis=1)[:, -k, None] if k < counts.shape[1] else 0
    row, column = np.nonzero((similarity >= least) & (counts > 0))
    order = np.lexsort((column, -similarity[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def shared_likers(likes: DataFrame, movies: int, k: int | None, chunk: int) -> DataFrame:
    """``a, b, common_likers, likers_a, likers_b`` of movies that at least one user likes both.

    ``likes`` has ``user_id, number``, each pair once, with movies numbered from 0
    to ``movies`` - 1.  With ``k`` a row goes from each movie ``a`` to at least
    the k most similar ones, those with lower numbers first; otherwise every
    pair comes once, with a < b.
    """
    groups = max(LEAST_GROUPS, -(-movies // GROUP_MOVIES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                rows.setdefault(row["movie_group"], []).append(row)
        sides = {group: _Likes(rows.pop(group), len(range(group, movies, groups))) for group in sorted(rows)}
        low, high = min(sides), max(sides)
        for a, b in dict.fromkeys([(low, high)] if k is None else [(low, high), (high, low)]):
            if not len(sides[a].likers) or not len(sides[b].likers):
                continue
            for first, counts in _counts(sides[a], sides[b], chunk):
                likers, others = sides[a].likers[first : first + len(counts)], sides[b].likers
                if a == b:
                    own = np.arange(len(counts))
                    counts[own, first + own] = 0
                row, column = np.nonzero(counts) if k is None else _best(counts, likers, others, k)
                one, other = (first + row) * groups + a, column * groups + b
                found = [one, other, counts[row, column], likers[row], others[column]]
                if k is None:
                    kept = (one < other) | (a != b)
                    swapped = one > other
                    found = [np.where(swapped, other, one), np.where(swapped, one, other), found[2], np.where(swapped, found[4], found[3]), np.where(swapped, found[3], found[4])]
                    found = [column[kept] for column in found]
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], names=["a", "b", "common_likers", "likers_a", "likers_b"])

    packed = likes.groupBy("user_id").agg(F.collect_list("number").alias("numbers")).select("numbers").mapInArrow(_pack(groups), BLOCK)
    sent = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    blocks = sent.select(F.least("movie_group", "other").alias("low"), F.greatest("movie_group", "other").alias("high"), *packed.columns)
    # With a number of partitions, small ones aren't merged: a block is little data but much work.
    return (blocks.repartition(groups * (groups + 1) // 2, "low", "high").groupBy("low", "high")
            .applyInArrow(count, "a bigint, b bigint, common_likers bigint, likers_a bigint, likers_b bigint"))
