"""Benchmark items inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.storage import stored
from reelpulse.llm.word_columns import broadcast_if_small, hamming, plain_words, simhash

SHINGLE = 5
LEAST_SIMILARITY = 0.8
#: Windows with a similarity of 0.8 differ in about 10 of 64 bits, very rarely in more than 20.
MAX_DISTANCE = 20
#: Places of a document looked up: every fourth. A window that similar to an item agrees with it in a
#: run of more than four shingles (or in all, where it has fewer), so one of them is met.
STRIDE = 4


def shingles(words: Column) -> Column:
    """Hashes of all runs of five words; at least five words are expected."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE + 1), lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))


def block_keys(length: Column, fingerprint: Column, max_distance: int) -> Column:
    """One key per block of bits; fingerprints within `max_distance` agree in at least one block."""
    blocks = max_distance + 1
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    cut = [F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(bounds, bounds[1:], strict=False)]
    return F.array(*[F.xxhash64(length, F.lit(i), bits) for i, bits in enumerate(cut)])


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    max_distance: int = MAX_DISTANCE,
    least_similarity: float = LEAST_SIMILARITY,
) -> DataFrame:
    """(id, item, start_word, n_words, distance, similarity) of each item found in a document.

    Words are runs of letters and digits, A-Z lower-cased. A document's windows are as long as the
    item and start where a shared five-word shingle places it. Windows and items whose SimHashes
    differ in at most `max_distance` bits are compared exactly: shared shingles among all, each as
    often as it occurs, must reach `least_similarity`. The best window stands for each item.

    Items of fewer than five words have no shingle and are never found; neither are null texts.
    Items with equal words are all listed. Rows that repeat an id and text give one result; a null
    id is returned as such.
    """
    items = benchmark.select(F.col(item_column).alias("item"), plain_words(F.col(item_text_column)).alias("words")).where(F.size("words") >= SHINGLE)
    items = stored(items.withColumn("item_key", F.xxhash64("words")))
    distinct = items.dropDuplicates(["item_key"]).select("item_key", F.size("words").alias("length"), shingles(F.col("words")).alias("grams"))
    distinct = stored(distinct.withColumn("fingerprint", simhash(F.col("grams"))))
    least = distinct.agg(F.min(F.size("grams"))).first()[0] or 1

    source = documents.select(F.col(id_column).alias("id"), F.hash(text_column).alias("tag"), plain_words(F.col(text_column)).alias("words"))
    places = F.sequence(F.lit(1), F.size("words") - SHINGLE + 1, F.lit(min(STRIDE, least)))
    looked_up = source.where(F.size("words") >= SHINGLE).select(
        "id", "tag", F.size("words").alias("total"), F.explode(F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice("words", i, SHINGLE)).alias("gram")))).alias("place")
    )
    known = stored(distinct.select("item_key", "length", F.posexplode("grams").alias("offset", "gram")))
    hits = looked_up.join(broadcast_if_small(known), F.col("place.gram") == F.col("gram"))
    start = F.greatest(F.lit(0), F.least(F.col("place.at") - 1 - F.col("offset"), F.col("total") - F.col("length")))
    windows = stored(hits.select("id", "tag", start.alias("start"), "length").distinct())

    lists = stored(windows.groupBy(F.col("id").alias("own_id"), F.col("tag").alias("own_tag")).agg(F.collect_list(F.struct("start", "length")).alias("windows")))
    read = source.join(broadcast_if_small(lists, 100_000), F.col("id").eqNullSafe(F.col("own_id")) & (F.col("tag") == F.col("own_tag")))
    cut = F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["length"].alias("length"), shingles(F.slice("words", w["start"] + 1, w["length"])).alias("grams")))
    cut = read.select("id", "tag", F.inline(cut)).dropDuplicates(["id", "tag", "start", "length"]).withColumn("fingerprint", simhash(F.col("grams")))
    cut = stored(cut)

    place = ["id", "tag", "start", "length"]
    keyed = cut.select(*place, "fingerprint", F.explode(block_keys(F.col("length"), F.col("fingerprint"), max_distance)).alias("key"))
    item_keys = distinct.select("item_key", F.col("fingerprint").alias("item_fingerprint"), F.explode(block_keys(F.col("length"), F.col("fingerprint"), max_distance)).alias("key"))
    distance = hamming(F.col("fingerprint"), F.col("item_fingerprint"))
    near = keyed.join(item_keys, "key").where(distance <= max_distance).select(*place, "item_key", distance.alias("distance")).distinct()

    counted = cut.select(*place, F.size("grams").alias("n_grams"), F.explode("grams").alias("gram")).groupBy(*place, "n_grams", "gram").agg(F.count("*").alias("here"))
    item_counts = distinct.select("item_key", F.size("grams").alias("item_grams"), F.explode("grams").alias("gram")).groupBy("item_key", "item_grams", "gram").agg(F.count("*").alias("there"))
    shared = counted.join(item_counts, "gram").groupBy(*place, "n_grams", "item_key", "item_grams").agg(F.sum(F.least("here", "there")).alias("shared"))
    similarity = F.col("shared") / (F.col("n_grams") + F.col("item_grams") - F.col("shared"))
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*place, "item_key"]]
    verified = near.alias("n").join(shared.withColumn("similarity", similarity).where(F.col("similarity") >= least_similarity).alias("s"), same)
    best = verified.groupBy("n.id", "n.tag", "n.item_key").agg(F.max(F.struct("similarity", -F.col("distance"), -F.col("n.start"), "n.length")).alias("best"))
    return best.join(items.select("item_key", "item"), "item_key").select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), (-F.col("best.col3")).cast("bigint").alias("start_word"),
        F.col("best.length").cast("bigint").alias("n_words"), (-F.col("best.col2")).alias("distance"), F.col("best.similarity").alias("similarity"),
    )


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """Documents in which no benchmark item is found; all columns stay. A null id is never dropped."""
    found = stored(find_benchmark_items(documents, benchmark, id_column, **settings).select(id_column).distinct())
    return documents.join(broadcast_if_small(found), id_column, "left_anti")
