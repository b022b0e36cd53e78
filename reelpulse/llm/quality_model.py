"""Text quality learned from trusted good texts and unlabelled ones.

The classifier minimises the non-negative unbiased risk of positive-unlabelled learning: the risk of
unlabelled texts as bad ones, less what the good texts among them add, never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that the fit uses at most: trusted texts, and as many unlabelled ones, by lowest id hashes.
FIT_ROWS = 6_000
CHARACTERS_AT_ONCE = 1 << 16
SYMBOLS = 64


def text_features(text: str | None) -> np.ndarray:
    """Shares of character kinds, of changes between them and of repeated words, and mean lengths."""
    text = text or ""
    kinds, singles, length = np.zeros(25), np.zeros(SYMBOLS), max(1, len(text))
    for start in range(0, len(text), CHARACTERS_AT_ONCE):
        code = np.frombuffer(text[start : start + CHARACTERS_AT_ONCE].encode("utf-32-le", "surrogatepass"), "<u4")
        lower, upper = ((code >= 97) & (code <= 122)) | (code >= 192), (code >= 65) & (code <= 90)
        kind = np.where(lower, 0, np.where(upper, 1, np.where((code == 32) | (code == 10), 2, np.where((code >= 48) & (code <= 57), 3, 4))))
        kinds += np.bincount(kind[:-1] * 5 + kind[1:], minlength=25)
        singles += np.bincount(code[code < 64], minlength=SYMBOLS)
    words = text.split()
    lines = text.split("\n")
    distinct = len(set(words)) / max(1, len(words))
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False)) / max(1, len(words))
    pairs = len(set(zip(words, words[1:], strict=False))) / max(1, len(words) - 1)
    rest = [distinct, distinct * np.log1p(len(words)), repeats, pairs, len(set(lines)) / len(lines), np.log1p(len(text)), np.log1p(len(words)), np.log1p(length / max(1, len(words))), np.log1p(length / len(lines))]
    return np.concatenate([np.sqrt(kinds / length), np.sqrt(singles / length), rest]).astype(np.float32)


@dataclass
class QualityModel:
    """Standardised features through one hidden layer of rectified units."""

    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        hidden = np.maximum(0, np.c_[x, np.ones(len(x))] @ self.inner)
        return 1 / (1 + np.exp(-np.clip(np.c_[hidden, np.ones(len(x))] @ self.outer, -30, 30)))


def _gradient(inner: np.ndarray, outer: np.ndarray, x: np.ndarray, side: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean sigmoid loss of x as the given side, and its gradients."""
    hidden = np.maximum(0, x @ inner)
    wide = np.c_[hidden, np.ones(len(x))]
    loss = 1 / (1 + np.exp(np.clip(side * (wide @ outer), -30, 30)))
    slope = -side * loss * (1 - loss) / len(x)
    return float(loss.mean()), x.T @ (np.outer(slope, outer[:-1]) * (hidden > 0)), wide.T @ slope


def fit_arrays(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, units: int = 24, rate: float = 0.01) -> QualityModel:
    """Minimise the non-negative risk by gradient steps on the given feature rows."""
    rng = np.random.default_rng(0)
    both = np.r_[good, unlabelled]
    centre, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    good, unlabelled = (np.c_[np.clip((x - centre) / scale, -8, 8), np.ones(len(x))].astype(np.float64) for x in (good, unlabelled))
    weights = [rng.normal(0, 1 / np.sqrt(both.shape[1]), (both.shape[1] + 1, units)), rng.normal(0, 0.1, units + 1)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p, u = good[rng.integers(0, len(good), 512)], unlabelled[rng.integers(0, len(unlabelled), 512)]
        as_good, as_bad, rest = _gradient(*weights, p, 1), _gradient(*weights, p, -1), _gradient(*weights, u, -1)
        remainder = rest[0] - prior * as_bad[0]
        for i in (0, 1):
            # A negative remainder means overfitting to the good texts: step back from it.
            other = rest[i + 1] - prior * as_bad[i + 1]
            gradient = prior * as_good[i + 1] + other if remainder >= 0 else -other
            means[i] = 0.9 * means[i] + 0.1 * gradient
            squares[i] = 0.999 * squares[i] + 0.001 * gradient**2
            weights[i] = weights[i] - rate * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(centre, scale, weights[0], weights[1], prior)


def _features(rows: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(found, pa.list_(pa.float32()))], names=["good", "features"])

    return rows.mapInArrow(measure, "good boolean, features array<float>")


def chosen_texts(documents: DataFrame, ids: DataFrame, id_column: str = "doc_id", rows: int = FIT_ROWS) -> DataFrame:
    """The documents of at most `rows` ids, those with the lowest hashes; only ids are sorted and shuffled."""
    lowest = ids.select(id_column).distinct().orderBy(F.xxhash64(id_column), id_column).limit(rows)
    return documents.join(F.broadcast(lowest), id_column, "left_semi")


def fit(trusted: DataFrame, unlabelled: DataFrame, prior: float, id_column: str = "doc_id", text_column: str = "text", rows: int = FIT_ROWS) -> QualityModel | None:
    """Learn from trusted good texts and unlabelled texts; None if either table is empty.

    `prior` is the estimated share of good texts among the unlabelled. At most `rows` ids of each table
    are used (see chosen_texts); the features of their texts are gathered in the driver.
    """
    chosen = [chosen_texts(table, table, id_column, rows).select(F.lit(good).alias("good"), F.col(text_column).alias("text")) for table, good in ((trusted, True), (unlabelled, False))]
    found = _features(chosen[0].union(chosen[1])).toArrow()
    good = found.column("good").to_numpy()
    if good.all() or not good.any():
        return None
    features = np.array(found.column("features").to_pylist(), np.float32)
    order = np.lexsort(features.T)  # rows arrive in any order
    return fit_arrays(features[order][good[order]], features[order][~good[order]], min(max(prior, 0.01), 0.99))


def score(documents: DataFrame, model: QualityModel | None, id_column: str = "doc_id", text_column: str = "text", without_model: float = 0.5) -> DataFrame:
    """(id, score) for every row: how likely its text is good, from 0 to 1.

    Null texts count as empty. Without a model every score is `without_model`.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(np.array([text_features(text.as_py()) for text in batch.column("text")])) if model and batch.num_rows else np.full(batch.num_rows, without_model)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores.astype(float))], names=["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"id {kind}, score double").withColumnRenamed("id", id_column)
