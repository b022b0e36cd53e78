"""Near-copies of documents by SimHash fingerprints within a bit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.linking import link_buckets
from reelpulse.llm.storage import stored
from reelpulse.llm.word_simhash import with_fingerprints


def deletion_keys(fingerprint: Column, max_distance: int) -> Column:
    """Keys of which two fingerprints within `max_distance` bits share at least one.

    The 64 bits are cut into max_distance // 2 + 1 segments, so that one segment of a close pair
    differs by at most one bit. Each segment is listed once per bit with that bit cleared; a key
    holds the position of the cleared bit and the hashed rest of its segment.
    """
    segments = max_distance // 2 + 1
    bounds = [64 * i // segments for i in range(segments + 1)]
    masks = []
    for low, high in zip(bounds, bounds[1:], strict=False):
        whole = (1 << high) - (1 << low)
        masks += [whole & ~(1 << bit) for bit in range(low, high)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    if segments == 2:
        # 32 bits and a position fit into the key itself.
        return F.array(*[F.shiftrightunsigned(fingerprint.bitwiseAND(F.lit(m)), 32 if i >= 32 else 0).bitwiseOR(F.lit(i << 32)) for i, m in enumerate(signed)])
    return F.array(*[F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def near_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of documents.

    Fingerprints link at `max_distance` or fewer differing bits; component_id is the smallest id
    that links reach, the row's own included. Rows with equal fingerprints are linked, so rows
    without words (null, empty or blank texts, fingerprint 0) form one group with all that lie
    close to 0. A row with a null id keeps its fingerprint and gets the smallest non-null id of its
    group. Repeated rows are all returned. The id column keeps its name.
    """
    prints = stored(with_fingerprints(documents, id_column, text_column, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    keys = distinct.select(F.explode(deletion_keys(F.col("fingerprint"), max_distance)).alias("key"), F.col("fingerprint").alias("node")).repartition("key")
    groups = link_buckets(keys, lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= max_distance)
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    smallest = placed.groupBy("group").agg(F.min("first_id").alias("component_id"))
    heads = placed.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(heads, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def without_near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """Documents with one row of each group of near-copies: the one with the smallest id.

    All columns are kept. Rows that repeat the kept id and text count as copies, so one stays. In a
    group without any id, each different text stays.
    """
    heads = near_copies(documents, id_column, text_column, **settings).select(F.col("component_id").alias("kept_id")).distinct()
    kept = documents.join(heads, documents[id_column].eqNullSafe(heads["kept_id"]), "left_semi")
    return kept.dropDuplicates([id_column, text_column])
