"""Whether two texts are within an edit distance, checked on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: So many characters are read between two looks at whether the distance can still be small enough.
STEP = 16
#: Characters that are searched in another text together, and so many such searches at once.
PIECE = 64
SEARCHES = 1024
#: Longer texts aren't searched: their pieces take more time and memory than the distance itself.
LONGEST_SEARCHED = 2048
#: Bound of memory: pairs of texts handled together.
PAIRS_AT_ONCE = 1000
#: Characters are told apart by their lowest bits only.
CHARACTERS = 64


def allowed_edits(longer: int, least_similarity: float) -> int:
    """The largest edit distance at which two texts are similar; `longer` is the longer one's length."""
    return int(longer * (1 - least_similarity) + 1e-9)


def common_start(a: str, b: str) -> int:
    """How many characters two texts share at their beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def replaced_words(a: str, b: str) -> int:
    """An upper bound of the edit distance: the length of all words that differ from the one in their place."""
    left, right = a.split(" "), b.split(" ")
    if len(left) != len(right):
        return max(len(a), len(b))
    return sum(max(len(x), len(y)) for x, y in zip(left, right, strict=True) if x != y)


def has_distance(a: str, b: str, allowed: int) -> bool:
    """Whether the Levenshtein distance is at most `allowed`.

    One column of the distance table is held in the bits of two integers. `distance` is that between the
    whole of `a` and what was read of `b`; each further character lowers it by one at most.
    """
    if not a or not b:
        return len(a) + len(b) <= allowed
    places: dict[str, int] = {}
    bit = 1
    for character in a:
        places[character] = places.get(character, 0) | bit
        bit <<= 1
    whole, last = bit - 1, bit >> 1
    rises, falls, distance = whole, 0, len(a)
    for read, character in enumerate(b):
        if read % STEP == 0 and distance - (len(b) - read) > allowed:
            return False
        same = places.get(character, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up = falls | (whole & ~(level | rises))
        down = level & rises
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
        up, down = (up << 1) | 1, down << 1
        rises = (down | ~(level | up)) & whole
        falls = up & level & whole
    return distance <= allowed


def search_pieces(pieces: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The smallest edit distance of each piece to any part of its text; rows hold character numbers, which CHARACTERS fills up.

    As in `has_distance`, one column of each table is held in bits, here those of one number per piece.
    """
    count, one, last = len(pieces), np.uint64(1), np.uint64(PIECE - 1)
    rows = np.arange(count) * (CHARACTERS + 1)
    places = np.zeros(count * (CHARACTERS + 1), np.uint64)
    for number in range(PIECE):
        places[rows + pieces[:, number]] |= one << np.uint64(number)
    rises, falls = np.full(count, ~np.uint64(0)), np.zeros(count, np.uint64)
    distance = np.full(count, PIECE, np.uint64)
    least = distance.copy()
    # Results go to the same few arrays; new ones would take longer than the operations.
    same, level, up, down = (np.empty(count, np.uint64) for _ in range(4))
    for characters in texts.T:
        np.take(places, rows + characters, out=same, mode="clip")
        np.bitwise_and(same, rises, out=level)
        np.add(level, rises, out=level)
        np.bitwise_xor(level, rises, out=level)
        np.bitwise_or(level, same, out=level)
        np.bitwise_and(rises, level, out=down)
        np.bitwise_or(level, rises, out=up)
        np.invert(up, out=up)
        np.bitwise_or(up, falls, out=up)
        np.bitwise_or(same, falls, out=same)
        np.right_shift(up, last, out=level)
        np.add(distance, level, out=distance)
        np.right_shift(down, last, out=level)
        np.subtract(distance, level, out=distance)
        np.minimum(least, distance, out=least)
        np.left_shift(up, one, out=up)
        np.left_shift(down, one, out=down)
        np.bitwise_and(up, same, out=falls)
        np.bitwise_or(same, up, out=rises)
        np.invert(rises, out=rises)
        np.bitwise_or(rises, down, out=rises)
    return least


def least_distances(pairs: list[tuple[str, str, int]]) -> np.ndarray:
    """For each pair (a, b, allowed) a number that is above `allowed` only if the edit distance is.

    Every piece of `a` costs at least its distance to the nearest part of `b` that so few edits can move it to.
    """
    first, second = (np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint8) % CHARACTERS for part in list(zip(*pairs, strict=True))[:2])
    size_a, size_b, allowed = np.array([(len(a), len(b), most) for a, b, most in pairs]).T
    pieces = size_a // PIECE
    pair = np.repeat(np.arange(len(pairs)), pieces)
    place = (np.arange(len(pair)) - (np.cumsum(pieces) - pieces)[pair]) * PIECE
    low, high = np.maximum(place - allowed[pair], 0), np.minimum(place + PIECE + allowed[pair], size_b[pair])
    start_a, start_b = (np.cumsum(size_a) - size_a)[pair] + place, (np.cumsum(size_b) - size_b)[pair] + low
    costs, width = np.zeros(len(pair)), high - low
    order = np.argsort(width)
    for begin in range(0, len(order), SEARCHES):
        some = order[begin : begin + SEARCHES]
        spots = np.arange(width[some].max())
        texts = second[np.minimum(start_b[some, None] + spots, len(second) - 1)]
        texts[spots >= width[some, None]] = CHARACTERS
        costs[some] = search_pieces(first[start_a[some, None] + np.arange(PIECE)], texts)
    return np.bincount(pair, costs, len(pairs))


def without_equal_ends(a: str, b: str) -> tuple[str, str]:
    """Two texts without their common beginning and end, which don't add to the distance."""
    start = common_start(a, b)
    a, b = a[start:], b[start:]
    end = common_start(a[::-1], b[::-1])
    return a[: len(a) - end], b[: len(b) - end]


def within_distances(pairs: list[tuple[str, str, int]]) -> list[bool]:
    """Whether at most `allowed` edits turn one text into the other, for each (a, b, allowed).

    Texts that differ in a few replaced words need no distance at all, and most unrelated ones only a
    lower bound, which is found for many pairs together.
    """
    within, open_pairs = [False] * len(pairs), {}
    for number, (a, b, allowed) in enumerate(pairs):
        if abs(len(a) - len(b)) <= allowed:
            a, b = without_equal_ends(a, b)
            within[number] = max(len(a), len(b)) <= allowed or replaced_words(a, b) <= allowed
            if not within[number] and PIECE <= len(a) <= LONGEST_SEARCHED:
                open_pairs[number] = (a, b, allowed)
            elif not within[number]:
                within[number] = has_distance(a, b, allowed)
    if open_pairs:
        for (number, (a, b, allowed)), least in zip(open_pairs.items(), least_distances(list(open_pairs.values())), strict=True):
            within[number] = least <= allowed and has_distance(a, b, allowed)
    return within


def within_distance(a: str, b: str, allowed: int) -> bool:
    """Whether at most `allowed` edits turn one text into the other."""
    return within_distances([(a, b, allowed)])[0]


def similar_pairs(pairs: DataFrame, least_similarity: float) -> DataFrame:
    """(a, b) of the rows (a, b, line_a, line_b) whose edit distance is at most 1 - `least_similarity` of the longer text."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, PAIRS_AT_ONCE) for whole in batches for start in range(0, whole.num_rows, PAIRS_AT_ONCE)):
            texts = zip(batch.column("line_a").to_pylist(), batch.column("line_b").to_pylist(), strict=True)
            kept = within_distances([(a, b, allowed_edits(max(len(a), len(b)), least_similarity)) for a, b in texts])
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.select("a", "b", "line_a", "line_b").mapInArrow(check, "a bigint, b bigint")
