"""Document fingerprints by winnowing, and their likeness."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.token_hashes import run_hashes, window_minima

GRAM = 20
WINDOW = 40
POSITION_BITS = np.uint64(32)
POSITIONS = (np.uint64(1) << POSITION_BITS) - np.uint64(1)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of a text's fingerprint, in order of position.

    Every run of `gram` characters has a 32-bit hash; each `window` consecutive hashes give their
    smallest, the rightmost if several are equal. Two texts that share gram + window - 1 characters
    in a row therefore share a hash, at the same distance in both. A text shorter than a gram is one
    gram, a text with fewer hashes than a window one window; an empty or null text has none.
    """
    letters = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(letters):
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    hashes = run_hashes(letters + np.uint64(1), min(gram, len(letters)))
    backwards = POSITIONS - np.arange(len(hashes), dtype=np.uint64)
    ranked = (hashes >> POSITION_BITS << POSITION_BITS) | backwards
    minima = window_minima(ranked, window)
    chosen = minima[np.flatnonzero(np.diff(minima, prepend=~minima[:1]))]
    return (POSITIONS - (chosen & POSITIONS)).astype(np.int64), (chosen >> POSITION_BITS).astype(np.uint32)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Shared hashes among all of both fingerprints, each once; 1 if both are empty."""
    shared = len(np.intersect1d(left, right))
    total = len(np.unique(left)) + len(np.unique(right)) - shared
    return shared / total if total else 1.0


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """(id, positions, hashes) for every row: where each chosen gram starts, and its hash."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow(text.as_py(), gram, window) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x[0] for x in found], pa.list_(pa.int64())), pa.array([x[1].astype(np.int64) for x in found], pa.list_(pa.int64()))],
                names=["id", "positions", "hashes"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(choose, f"id {kind}, positions array<bigint>, hashes array<bigint>").withColumnRenamed("id", id_column)


def with_next_text(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text, next_text): each row with the text of the next lower id; the lowest gets the highest's.

    Ids are dealt into ranges, one for each shuffle partition. The first row of every range is also
    copied behind the range before it, so each range finds all its neighbours by itself and a text
    is shuffled once. Rows with equal ids follow each other in any order, and so do rows with null ids, which have
    no other neighbours.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(documents.approxQuantile(id_column, [i / ranges for i in range(1, ranges)], 0.1 / ranges))) if ranges > 1 else []
    place = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: F.col("id") > bound)) if bounds else F.lit(0)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("range", F.when(F.col("id").isNotNull(), place))
    # One row for each range, however many documents there are.
    tops = rows.where("id is not null").groupBy("range").agg(F.max("id").alias("top")).orderBy(F.desc("range")).collect()
    before = [(F.lit(x["top"]), F.lit(tops[i - 1]["range"])) for i, x in enumerate(tops)]
    guest = F.try_element_at(F.create_map(*itertools.chain(*before)), F.col("id")) if before else F.lit(None).cast("int")
    host = F.struct(F.col("range"), F.lit(False).alias("guest"))
    copy = F.struct(guest.alias("range"), F.lit(True).alias("guest"))
    dealt = rows.select("id", "text", F.explode(F.array(host, copy)).alias("at")).where("at.range is not null or not at.guest")
    follows = Window.partitionBy("at.range").orderBy("at.guest", F.col("id").desc_nulls_last())
    return dealt.withColumn("next_text", F.lead(F.coalesce("text", F.lit(""))).over(follows)).where("not at.guest").select(F.col("id").alias(id_column), F.col("text").alias(text_column), "next_text")


def half_replaced(text: str, other: str) -> str:
    """The text with its last half (rounded down) replaced by as much of the other's beginning."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def edit_robustness(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How far fingerprints survive a heavy edit, for every row of documents.

    Returns (id, n_chars, edited_text, fingerprint, edited_fingerprint, near_edited, near_next): the
    text's last half is replaced from the next document's beginning, and the likeness to that edited
    text stands beside the likeness to the next document itself. Fingerprints are the chosen hashes
    in order, eight hexadecimal digits each. A null text counts as empty.
    """
    rows = with_next_text(documents, id_column, text_column).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), "next_text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_text, last_hashes = "", winnow("")[1]
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for text, following in zip(batch.column("text"), batch.column("next_text"), strict=True):
                text, following = text.as_py() or "", following.as_py() or ""
                own = last_hashes if text == last_text else winnow(text)[1]
                # Rows come in order, so the next document is usually the next row.
                last_text, last_hashes = following, winnow(following)[1]
                edited = half_replaced(text, following)
                changed = winnow(edited)[1]
                values = (len(text), edited, own.astype(">u4").tobytes().hex(), changed.astype(">u4").tobytes().hex(), likeness(own, changed), likeness(own, last_hashes))
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, columns, types)],
                names=["id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compare, f"id {kind}, n_chars bigint, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("id", id_column)
