"""Corpus jobs over stored tables: each takes a session and the folder with the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import (
    decontamination,
    fuzzy_lines,
    language_codes,
    license_scan,
    periodic_runs,
    piece_codec,
    quality_model,
    repeated_spans,
    simhash_dedup,
    source_mix,
    spelling_groups,
    url_filter,
    winnowing,
)
from reelpulse.llm.storage import stored

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def digest(text: str) -> F.Column:
    """SHA-256 of a text in UTF-8, in lower-case hexadecimal digits."""
    return F.sha2(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 256)


def fold(id_column: str, folds: int) -> F.Column:
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return simhash_dedup.near_copies(read(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after half of it is replaced."""
    found = winnowing.edit_robustness(read(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", digest("edited_text").alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of training."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = language_codes.fit(documents.where(~held_out))
    return language_codes.predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without word sequences that occur elsewhere too."""
    found = repeated_spans.without_repeated_spans(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", digest("kept_text").alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of them is held out of training."""
    documents, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels").select("doc_id", "quality")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    known = labels.where(~held_out & F.col("quality").isNotNull())
    share = known.agg(F.avg("quality")).first()[0]
    prior = 0.5 if share is None else share
    good, labelled = known.where("quality = 1"), labels.where("quality is not null")
    ids = documents.select("doc_id")
    trusted = quality_model.chosen_texts(documents, ids.join(good, "doc_id", "left_semi"))
    unlabelled = quality_model.chosen_texts(documents, ids.join(labelled, "doc_id", "left_anti"))
    model = quality_model.fit(stored(trusted), stored(unlabelled), prior)
    scored = quality_model.score(documents, model, without_model=prior)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = license_scan.scan(read(spark, folder, "documents"))
    base = F.filter("spans", lambda span: span["exact"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")
    starts = F.transform(base, lambda span: span["first_word"].cast("bigint"))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("spans")).alias("labels"), F.coalesce(F.array_max(F.transform("spans", lambda span: span["coverage"])), F.lit(0.0)).alias("score"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    found = piece_codec.encode_and_decode(read(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), digest("decoded").alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.find_benchmark_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def line_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with one occurrence left of each group of equal or similar lines."""
    return fuzzy_lines.without_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of sources takes, copies included."""
    drawn = source_mix.draw(read(spark, folder, "documents"))
    each = drawn.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return each.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document: its runs of repeated words, the longest one, and digests of the runs and of the text without them."""
    found = periodic_runs.without_repetitions(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], (-run["start"]).alias("early"), (-run["period"]).alias("short"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    rows = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"), F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).alias("lines"), "collapsed_text")
    length, start, period = F.col("longest.length"), -F.col("longest.early"), -F.col("longest.short")
    return rows.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        digest("lines").alias("runs_sha256"), digest("collapsed_text").alias("collapsed_sha256"),
    )


def spelling_report(documents: DataFrame) -> DataFrame:
    """Every common word of the documents with its form, root and number of near words."""
    return spelling_groups.group_spellings(spelling_groups.count_words(documents))
