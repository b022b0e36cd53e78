"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each bit a binary classifier over hashed character
n-grams tells the languages with +1 from those with -1; the language whose codeword lies closest to
all answers wins, where bits that err more often on the training texts count less.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.storage import stored

UNDETERMINED = "und"
#: About so many training texts per language; they are those with the lowest hashes of their id.
TEXTS_PER_LANGUAGE = 2_000
FEATURES = 1 << 15
LETTERS_AT_ONCE = 1 << 16
#: Log-odds of a text's n-grams at which a bit counts as certain.
CERTAIN = 8.0
#: Below this lead over the second language a text is ambiguous.
LEAST_LEAD = 0.05
#: Above this loss to the nearest codeword a text of at least LEAST_LETTERS letters is in no learned language.
MOST_LOSS = 0.2
LEAST_LETTERS = 200
LETTERS = re.compile(r"[^\W\d_]+")


def ngram_slots(text: str | None) -> Iterator[np.ndarray]:
    """Hashed n-grams of one to three letters, word ends included, a stretch of the text at a time."""
    line = " ".join(LETTERS.findall((text or "").lower()))
    if not any(map(str.isalpha, line)):
        return  # signs such as a half or a circled one are no letters
    for start in range(0, len(line), LETTERS_AT_ONCE):
        part = f" {line[max(0, start - 2) : start + LETTERS_AT_ONCE]} "
        code = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4") * np.uint32(2654435761)
        two = (code[:-1] ^ (code[1:] >> 7)) * np.uint32(2246822519)
        three = (two[:-1] ^ (code[2:] >> 5)) * np.uint32(3266489917)
        yield np.concatenate([code, two, three]) >> np.uint32(17)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language; every two rows differ in about half of the columns.

    Up to seven languages use every way to split them in two, more use random splits.
    """
    if languages <= 7:
        splits = [[1 if not (split << 1 >> language) & 1 else -1 for language in range(languages)] for split in range(1, 1 << max(0, languages - 1))]
        return np.array(splits, np.float64).reshape(len(splits), languages).T
    bits = 10 * int(np.ceil(np.log2(languages)))
    return np.random.default_rng(0).choice([-1.0, 1.0], (languages, bits))


@dataclass
class LanguageCodes:
    """A fitted model: languages, their codewords, n-gram weights per bit and a weight per bit."""

    languages: list[str]
    words: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def bits(self, text: str | None) -> np.ndarray | None:
        """The classifiers' answers between -1 and 1; None for a text without letters."""
        total, seen = np.zeros(self.words.shape[1]), False
        for slots in ngram_slots(text):
            total += self.weights[slots].sum(axis=0, dtype=np.float64)
            seen = True
        return np.tanh(total / CERTAIN) if seen else None

    def losses(self, bits: np.ndarray) -> np.ndarray:
        """How far the answers lie from each language's codeword: 0 if all agree, 1 if none says anything."""
        return (np.maximum(0, 1 - self.words * bits) * self.trust).sum(axis=1) / max(self.trust.sum(), 1e-9)

    def rejects(self, text: str | None) -> bool:
        """Whether a text has no letter, or many letters and an answer far from every codeword."""
        bits = self.bits(text)
        if bits is None:
            return True
        return bool(self.losses(bits).min() > MOST_LOSS) and sum(map(len, LETTERS.findall(text))) >= LEAST_LETTERS

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, ambiguous)."""
        bits = self.bits(text)
        if bits is None or not self.languages:
            return UNDETERMINED, 0.0, True
        loss = self.losses(bits)
        near = np.exp(-4 * (loss - loss.min()))
        order = np.argsort(loss, kind="stable")
        lead = 1.0 if len(order) == 1 else loss[order[1]] - loss[order[0]]
        return self.languages[order[0]], float(near.max() / near.sum()), bool(lead < LEAST_LEAD)


def fit(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageCodes:
    """Learn from texts with a language; rows without either are left out.

    About `texts_per_language` texts are used for each language, all if there are no more. They are
    picked by a hash of their id and the language's number of texts, so no text is shuffled. The driver
    gets one table of n-gram counts per language, whose size doesn't depend on the texts.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    # One row per language, as in the model.
    shares = rows.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("share"))
    place = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53)
    sample = stored(rows.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("text", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                for slots in ngram_slots(text.as_py()):
                    counts[lang] = counts.get(lang, 0) + np.bincount(slots, minlength=FEATURES)
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used.astype(np.int32)), pa.array(total[used])], names=["lang", "slot", "n"])

    slots = sample.mapInArrow(count, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    per_language = slots.groupBy("lang").agg(F.collect_list(F.struct("slot", "n")).alias("counts")).orderBy("lang").toArrow()
    languages = per_language.column("lang").to_pylist()
    table = np.zeros((len(languages), FEATURES))
    for row, counts in enumerate(per_language.column("counts")):
        table[row, counts.values.field("slot").to_numpy()] = counts.values.field("n").to_numpy()
    share = (table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * FEATURES)
    words = codewords(len(languages))
    sides = [np.log((share.T @ (words == side)) / np.maximum((words == side).sum(axis=0), 1) + 1e-12) for side in (1, -1)] if languages else [np.zeros((FEATURES, 0))] * 2
    model = LanguageCodes(languages, words, (sides[0] - sides[1]).astype(np.float32), np.ones(words.shape[1]))
    if len(languages) < 2:
        return model

    def err(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrong, seen = np.zeros(words.shape[1]), 0
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                bits = model.bits(text.as_py())
                if bits is not None:
                    wrong, seen = wrong + (bits * words[languages.index(lang)] <= 0), seen + 1
            yield pa.RecordBatch.from_arrays([pa.array(range(len(wrong)), pa.int32()), pa.array(wrong), pa.array([float(seen)] * len(wrong))], names=["bit", "wrong", "seen"])

    errors = sample.mapInArrow(err, "bit int, wrong double, seen double").groupBy("bit").agg(F.sum("wrong").alias("wrong"), F.sum("seen").alias("seen")).orderBy("bit").collect()
    rate = np.array([(x["wrong"] + 1) / (x["seen"] + 2) for x in errors])
    model.trust = np.maximum(np.log((1 - rate) / rate), 0.01)
    return model


def predict(documents: DataFrame, model: LanguageCodes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score, ambiguous) for every row, from its text alone.

    Null texts and texts without a letter are `und` with score 0, as is everything under a model
    that has learned no language.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("text")]
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns, (pa.string(), pa.float64(), pa.bool_()))], names=["id", "lang_pred", "score", "ambiguous"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"id {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_column)


def with_known_language(documents: DataFrame, model: LanguageCodes, text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, that can be in one of the model's languages.

    Texts without a letter go, and long ones that fit no language; short ones say too little to be
    rejected. A model that has learned no language can't tell, so all documents stay.
    """
    if not model.languages:
        return documents

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [not model.rejects(text.as_py()) for text in batch.column(batch.schema.get_field_index(text_column))]
            yield batch.filter(pa.array(known, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
