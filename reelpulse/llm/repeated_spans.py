"""Long word sequences that occur more than once in a corpus, and their removal.

A window of k consecutive words is an edge of the corpus's De Bruijn graph. Writing all edges out
would multiply the corpus, so neighbouring edges travel together: those that share the smallest
inner word sequence (their anchor) form one path. Equal edges always lie at the same distance from
equal anchors, so only paths with the same anchor need comparing. Paths that occur whole in several
places are settled at once; only where texts part ways (one anchor, different paths) are the edges
themselves compared, read again from the texts at the paths' source coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.storage import stored
from reelpulse.llm.token_hashes import mixed, run_hashes, window_minima, word_hashes
from reelpulse.llm.word_columns import broadcast_if_small

ANCHOR_WORDS = 12
POSITION_BITS = np.uint64(28)


def paths_of(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, path, start, edges) of each path of a text.

    start is the first edge's first word; edges counts the edges. Among equal anchors the first wins.
    """
    if len(words) < window:
        none = np.empty(0, np.int64)
        return none, none, none, none
    hashes = word_hashes(words)
    anchor_words = min(ANCHOR_WORDS, window)
    anchors = run_hashes(hashes, anchor_words)
    ranked = (anchors >> POSITION_BITS << POSITION_BITS) | np.arange(len(anchors), dtype=np.uint64)
    chosen = window_minima(ranked, window - anchor_words + 1) & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))
    start = np.flatnonzero(np.diff(chosen, prepend=chosen[:1] + np.uint64(1)))
    edges = np.diff(start, append=len(chosen))
    edge = run_hashes(hashes, window)
    # The first and the last edge overlap, so they fix the words of the whole path.
    path = mixed(edge[start] * np.uint64(3) + edge[start + edges - 1]) + edges.astype(np.uint64)
    return anchors[chosen[start]].view(np.int64), path.view(np.int64), start, edges


def _words(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or "").encode("utf-8", "surrogatepass").split()


def _paths(rows: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [paths_of(_words(text), window) for text in batch.column("text")]
            source = np.repeat(np.arange(batch.num_rows), [len(x[0]) for x in found])
            anchor, path, start, edges = (np.concatenate(x) if found else np.empty(0, np.int64) for x in zip(*found, strict=True))
            at = pa.array(source)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("tag").take(at), pa.array(anchor, pa.int64()), pa.array(path, pa.int64()), pa.array(start.astype(np.int32)), pa.array(edges.astype(np.int32))],
                names=["id", "tag", "anchor", "path", "start", "edges"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, tag int, anchor bigint, path bigint, start int, edges int")


def _compared_edges(rows: DataFrame, window: int) -> DataFrame:
    """(id, tag, start, edge) of every edge of the listed spans."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                spans = batch.column("spans")[row].as_py()
                edge = run_hashes(word_hashes(_words(batch.column("text")[row])), window)
                start = np.concatenate([np.arange(s["start"], s["start"] + s["edges"]) for s in spans])
                at = pa.array(np.full(len(start), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(at), batch.column("tag").take(at), pa.array(start.astype(np.int32)), pa.array(edge[start].view(np.int64))],
                    names=["id", "tag", "start", "edge"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {kind}, tag int, start int, edge bigint")


def _without_spans(rows: DataFrame, window: int) -> DataFrame:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, totals, removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = _words(text)
                covered = np.zeros(len(words) + 1, np.int64)
                for span in spans.as_py() or []:
                    covered[span["start"]] += 1
                    covered[span["start"] + span["edges"] + window - 1] -= 1
                stays = np.cumsum(covered[:-1]) == 0
                kept.append(b" ".join(words[i] for i in np.flatnonzero(stays)).decode("utf-8", "surrogatepass"))
                totals.append(len(words))
                removed.append(len(words) - int(stays.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept_text"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(remove, f"id {kind}, n_words bigint, n_removed bigint, kept_text string")


def without_repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35) -> DataFrame:
    """(id, n_words, n_removed, kept_text) for every row of documents.

    Words end at ASCII white space. Every word covered by a window of `window` words that also
    starts at another place of the corpus, in the same text or another, is removed, all copies
    alike; the kept words are joined by one space. Null, empty and shorter texts have no windows and
    keep all words. Rows may repeat: each copy counts as a place of its own. Null ids are kept.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.hash(text_column).alias("tag"), F.col(text_column).alias("text"))
    paths = _paths(texts, window)
    shared = paths.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor")
    candidates = stored(paths.join(shared, "anchor"))

    source = F.struct("id", "tag", "start")
    distinct = candidates.groupBy("anchor", "path").agg(F.count("*").alias("copies"), F.min(source).alias("first"))
    parting = distinct.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1").select("anchor", F.lit(True).alias("parts"))
    judged = candidates.join(distinct, ["anchor", "path"]).join(parting, "anchor", "left")
    spans = stored(
        judged.select(
            "id", "tag", "start", "edges",
            (F.col("copies") > 1).alias("repeated"),
            (F.col("parts").isNotNull() & ((F.col("copies") == 1) | source.eqNullSafe(F.col("first")))).alias("compare"),
        ).where("repeated or compare")
    )

    def with_spans(found: DataFrame, how: str) -> DataFrame:
        # Spans that touch become one, so that a copied text has a single span.
        in_text = Window.partitionBy("id", "tag").orderBy("start")
        end = F.col("start") + F.col("edges")
        apart = F.coalesce(F.max(end).over(in_text.rowsBetween(Window.unboundedPreceding, -1)) < F.col("start"), F.lit(True))
        numbered = found.withColumn("apart", apart.cast("int")).withColumn("number", F.sum("apart").over(in_text))
        joined = numbered.groupBy("id", "tag", "number").agg(F.min("start").alias("start"), (F.max(end) - F.min("start")).alias("edges"))
        lists = stored(joined.groupBy(F.col("id").alias("span_id"), F.col("tag").alias("span_tag")).agg(F.collect_list(F.struct("start", "edges")).alias("spans")))
        same = F.col("id").eqNullSafe(F.col("span_id")) & (F.col("tag") == F.col("span_tag"))
        # Texts are shuffled only if the lists are too many to send to every executor.
        return texts.join(broadcast_if_small(lists, 200_000), same, how).select("id", "tag", "text", "spans")

    edges = stored(_compared_edges(with_spans(spans.where("compare"), "inner"), window))
    again = edges.groupBy("edge").agg(F.count("*").alias("places")).where("places > 1").select("edge")
    single = edges.join(again, "edge").select("id", "tag", "start", F.lit(1).alias("edges"))
    removed = spans.where("repeated").select("id", "tag", "start", "edges").unionByName(single)
    return _without_spans(with_spans(removed, "left"), window).withColumnRenamed("id", id_column)
