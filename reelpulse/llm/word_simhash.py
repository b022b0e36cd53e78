"""SimHash of a text's word shingles, computed on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_SEED = 42
#: Shingles counted at once, so that a very long text needs no more memory than a few texts.
SHINGLES_PER_STEP = 1 << 15
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def shingle_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text as a signed integer.

    A-Z are lower-cased, words end at ASCII white space, and every shingle counts as often as it
    occurs. A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, SHINGLES_PER_STEP):
        part = words[start : min(total, start + SHINGLES_PER_STEP) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(min(shingle_words, len(part)))), strict=False))
        if len(words) < shingle_words:
            shingles = [b" ".join(words)]
        hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > total, bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint BIGINT) of every row; a null text has fingerprint 0."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], names=["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(fingerprint, f"id {kind}, fingerprint bigint")
