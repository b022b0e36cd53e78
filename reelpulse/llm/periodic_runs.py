"""Stretches of words that repeat with a fixed period, such as stuck generators and copied rows leave.

Periods are handled one octave [P, 2P) at a time. Each octave cuts the words into overlapping tiles
that are solved on their own; what they find are fragments of runs. Fragments are shuffled by document
and period, and those that overlap by a period or more are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.token_hashes import mixed, word_hashes

#: A run has at least so many words and repeats its period at least so often.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Words of a tile; octaves whose periods need more take sixteen times their shortest period.
TILE_WORDS = 1 << 16
#: Documents are solved together until they have so many words.
WORDS_AT_ONCE = 1 << 20
BASE = 0x9E3779B97F4A7C15


class Blocks:
    """Comparable hashes of any block of consecutive words."""

    def __init__(self, codes: np.ndarray):
        power, inverse = (np.full(len(codes) + 1, x & (2**64 - 1), np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))
        power[0] = inverse[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * np.cumprod(power)[:-1], dtype=np.uint64)])
        self.inverse = np.cumprod(inverse)

    def at(self, start: np.ndarray, size: int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.inverse[start]

    def reach(self, place: np.ndarray, period: np.ndarray, size: int, low: int, high: int, side: int) -> np.ndarray:
        """The Z-function at given boundaries: how far the words on one side equal those a period later.

        `side` is 1 for the words from the boundary on and -1 for those before it. The answer is below
        `size`, a power of two, and stays inside [low, high).
        """
        place = place.copy()
        begin = place.copy()
        while size := size // 2:
            start = place if side > 0 else place - size
            fits = (start >= low) & (start + period + size <= high)
            safe = np.where(fits, start, low)
            shift = np.where(fits, period, 0)
            place += side * size * (fits & (self.at(safe, size) == self.at(safe + shift, size)))
        return np.abs(place - begin)


def tile_fragments(blocks: Blocks, low: int, high: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of stretches in [low, high) with a period of `least` up to twice that.

    Boundaries lie `least` words apart. In a stretch with two more blocks than its period, the block
    after some boundary stands a period later again. Of several periods of one stretch the smallest stays.
    """
    count = max(0, high - low - least + 1)
    rows = -(-count // least)
    values = np.zeros(rows * least, np.uint64)
    values[:count] = blocks.at(np.arange(low, low + count), least)
    same = (values[least:].reshape(-1, least) == values[:-least:least, None]).ravel() if rows > 1 else np.empty(0, bool)
    row, column = np.divmod(np.flatnonzero(same[: max(0, count - least)]), least)
    order = np.lexsort((row, column))
    row, column = row[order], column[order]
    breaks = np.flatnonzero((np.diff(column) != 0) | (np.diff(row) != 1)) + 1
    first, last = (np.concatenate([[0], breaks]), np.concatenate([breaks, [len(row)]]) - 1) if len(row) else (np.empty(0, int),) * 2
    period = column[first] + least
    left, right = low + row[first] * least, low + (row[last] + 1) * least
    start = left - blocks.reach(left, period, least, low, high, -1)
    end = right + blocks.reach(right, period, least, low, high, 1) + period
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    return start[new], end[new], period[new]


def fragments(documents: list[np.ndarray], tile_words: int = TILE_WORDS) -> tuple[np.ndarray, ...]:
    """(document, start, end, period) of all fragments in documents given as word hashes.

    Fragments too short for a run are left out unless a tile cuts them off.
    """
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
    sizes = np.array([len(documents[i]) + 1 for i in order])
    ends = np.cumsum(sizes)
    # Behind each document stands a word that occurs nowhere else.
    codes = np.concatenate([part for i in order for part in (documents[i], mixed(np.array([i + 1], np.uint64)))])
    blocks = Blocks(codes)
    found, least = [], 1
    while (long := np.count_nonzero(sizes > max(LEAST_WORDS, LEAST_PERIODS * least))) > 0:
        total, core = int(ends[long - 1]), max(tile_words, 16 * least)
        for low in range(0, total, core):
            high = min(total, low + core + 4 * least)
            start, end, period = tile_fragments(blocks, low, high, least)
            keep = (end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)) | (start == low) | (end == high)
            found.append((start[keep], end[keep], period[keep]))
        least *= 2
    start, end, period = (np.concatenate(parts) for parts in zip(*found, strict=True)) if found else (np.empty(0, int),) * 3
    place = np.searchsorted(ends, start, "right")
    begin = (ends - sizes)[place]
    return np.array(order, int)[place], start - begin, end - begin, period


def stitched(pieces: DataFrame) -> DataFrame:
    """(id, tag, runs) from fragments (id, tag, start, end, period); runs are sorted by start, then period."""
    along = Window.partitionBy("id", "tag", "period").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    # Two runs of one period share fewer words than the period.
    opens = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")
    islands = pieces.withColumn("opens", opens).withColumn("island", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    whole = islands.groupBy("id", "tag", "period", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    whole = whole.where(F.col("end") - F.col("start") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    # A stretch also repeats with multiples of its period.
    runs = whole.groupBy("id", "tag", "start", "end").agg(F.min("period").alias("period"))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return runs.groupBy("id", "tag").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def find_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", tile_words: int = TILE_WORDS) -> DataFrame:
    """(id, tag, runs) of every text with a run; tag tells apart different texts under one id.

    Words end at ASCII white space. A run is a stretch of at least LEAST_WORDS words that repeats its
    smallest period at least LEAST_PERIODS times and can't be extended; runs is an array of (start,
    length, period) in words.
    """
    rows = documents.select(F.col(id_column).alias("id"), text_tag(F.col(text_column)).alias("tag"), F.col(text_column).cast("binary").alias("text"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending, rows_of, size = [], [], 0
            for row, text in enumerate(batch.column("text")):
                words = (text.as_py() or b"").split()
                if len(words) >= LEAST_WORDS:
                    pending.append(word_hashes(words))
                    rows_of.append(row)
                    size += len(words)
                if pending and (size >= WORDS_AT_ONCE or row == batch.num_rows - 1):
                    document, *columns = fragments(pending, tile_words)
                    taken = pa.array(np.array(rows_of)[document], pa.int64())
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(taken), batch.column("tag").take(taken), *(pa.array(c, pa.int64()) for c in columns)], names=["id", "tag", "start", "end", "period"])
                    pending, rows_of, size = [], [], 0

    kind = rows.schema["id"].dataType.simpleString()
    return stitched(rows.mapInArrow(solve, f"id {kind}, tag bigint, start bigint, end bigint, period bigint"))


def without_repetitions(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", tile_words: int = TILE_WORDS) -> DataFrame:
    """Documents whose runs keep only their first period.

    `runs` and `collapsed_text` are added, replacing columns of these names: a text's runs (see
    find_runs) and its remaining words joined by one space. A word goes if any run holds it after that
    run's first period. A null or empty text has no runs and becomes ''. Repeated rows are treated alike.
    """
    found = find_runs(documents, id_column, text_column, tile_words).select(F.struct("id", "tag").alias("key"), "runs")
    kept = [name for name in documents.columns if name not in ("runs", "collapsed_text")]
    key = F.struct(F.col(id_column).alias("id"), text_tag(F.col(text_column)).alias("tag"))
    own = documents.select(F.struct(*kept).alias("own"), key.alias("own_key"), F.col(text_column).cast("binary").alias("words"))
    joined = own.join(found, F.col("own_key").eqNullSafe(F.col("key")), "left").select("own", "runs", "words")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, runs in zip(batch.column("words"), batch.column("runs"), strict=True):
                words = (text.as_py() or b"").split()
                if runs.is_valid:
                    keep = np.ones(len(words), bool)
                    for run in runs.as_py():
                        keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("own"), batch.column("runs"), pa.array(texts, pa.binary())], names=["own", "runs", "words"])

    runs = F.coalesce("runs", F.array().cast(joined.schema["runs"].dataType))
    return joined.mapInArrow(collapse, joined.schema).select("own.*", runs.alias("runs"), F.col("words").cast("string").alias("collapsed_text"))


def text_tag(text: Column) -> Column:
    """Tells apart different texts under one id."""
    return F.xxhash64(text)
