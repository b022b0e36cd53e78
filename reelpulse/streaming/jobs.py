"""Streaming jobs, each running until its input is used up or until it is stopped.

Every job takes its source folder(s), an output folder and a checkpoint
folder.  Output is written by Spark's file sink in append mode, which records
committed files in the checkpointed sink log, so a stopped job restarts
where it left off without losing or repeating rows.  The functions return
the output table as a batch DataFrame.  Without an output folder a job prints
its rows to the console instead and returns nothing.

``run=UNTIL_STOPPED`` keeps a job running, blocking its caller, until its
queries are stopped (``spark.streams.active``).  Windows then close by the
clock, so the last one comes out even if nothing more arrives.  A checkpoint
serves one way of running only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelpulse.functions import messages as msg
from reelpulse.operators import gate
from reelpulse.operators import posts as ps
from reelpulse.sinks import VersionedTable, folder_exists
from reelpulse.streaming.gate_state import gate_stream
from reelpulse.streaming.sources import (is_real, make_folder, read_clock, read_message_stream,
                                         write_end_marker)

DEFAULT_DELAY = "1 minute"
WINDOW = "30 seconds"
SILENCE_SECONDS = 60
REPORT_SECONDS = 0.5


@dataclass(frozen=True)
class Run:
    """When a job ends, and how often one that runs on looks for new input."""

    until_stopped: bool = False
    interval: str = "10 seconds"


UNTIL_DONE = Run()
UNTIL_STOPPED = Run(until_stopped=True)


def _has_ended(query: StreamingQuery) -> bool:
    try:
        return bool(query.awaitTermination(REPORT_SECONDS))
    except StreamingQueryException:
        return True  # reported once all queries have ended


def run_queries(spark: SparkSession, writers: list[DataStreamWriter], run: Run, late_path: str | None = None) -> None:
    """Run queries side by side to their end.

    ``late_path`` is where a job notes that rows came too late for its
    windows.  They can't be added afterwards, so the job then refuses to go
    on: a scheduler that simply retries must not hide the loss.
    """
    if late_path is not None and folder_exists(spark, late_path):
        raise RuntimeError(f"an earlier run missed late rows ({late_path}); run again from the start, with a longer delay and new folders")
    trigger = {"processingTime": run.interval} if run.until_stopped else {"availableNow": True}
    queries = [writer.trigger(**trigger).start() for writer in writers]
    # A query remembers only its latest reports, so they are read while it runs.
    late_rows: dict[tuple[int, int], int] = {}
    running = True
    while running:
        ended = [_has_ended(query) for query in queries]
        running = not all(ended)
        for number, query in enumerate(queries):
            for step in query.recentProgress:
                late = sum(state.get("numRowsDroppedByWatermark", 0) for state in step["stateOperators"])
                if late and not late_rows.get((number, step["batchId"])) and late_path is not None:
                    make_folder(spark, late_path)
                late_rows[number, step["batchId"]] = max(late, late_rows.get((number, step["batchId"]), 0))
        if running and any(ended) and (run.until_stopped or any(query.exception() for query in queries)):
            for query in queries:
                query.stop()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    late = sum(late_rows.values())
    if late:
        raise RuntimeError(f"{late} rows arrived later than the delay allows and are missing from the output; run with a longer delay")
    for number in range(len(queries)):
        seen = [batch for query, batch in late_rows if query == number]
        if seen and len(seen) <= max(seen) - min(seen):
            raise RuntimeError("reports of some micro-batches were lost, so rows may be missing from the output; raise spark.sql.streaming.numRecentProgressUpdates")


def _written(df: DataFrame, output_path: str | None) -> DataFrame | None:
    """What a query on ``df`` has written so far."""
    return None if output_path is None else df.sparkSession.read.schema(df.schema).parquet(output_path).select(df.columns)


def _sink(df: DataFrame, output_path: str | None, checkpoint: str) -> DataStreamWriter:
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if output_path is None:
        return writer.format("console").option("truncate", False)
    return writer.format("parquet").option("path", output_path)


def _messages(spark: SparkSession, source: str, checkpoint: str, max_files: int,
              delay: str, with_marker: bool, run: Run = UNTIL_DONE) -> DataFrame:
    """Messages once per seq under a watermark on arrival time.

    Repeats share seq and ts, so de-duplicating on both lets the watermark
    expire the state.  With ``with_marker`` the stream also reads the job's
    own end-of-input folder or, in a job that runs on, the clock.
    """
    stream = read_message_stream(spark, source, max_files)
    if with_marker and run.until_stopped:
        stream = stream.unionByName(read_clock(spark))
    elif with_marker:
        markers = f"{checkpoint}/end-of-input"
        make_folder(spark, markers)
        stream = stream.unionByName(read_message_stream(spark, markers, max_files))
    return (stream.withWatermark("ts", delay)
            .dropDuplicates(["seq", "ts"])
            .where(is_real()))


def _windowed(spark: SparkSession, source: str, output_path: str | None, checkpoint: str, build,
              max_files: int, delay: str, close_at_end: bool, run: Run,
              beside: list[DataStreamWriter] | None = None) -> DataFrame | None:
    """Run a windowed aggregation over the available input, or until it is stopped.

    With ``close_at_end`` the job then appends an end-of-input marker to its
    own marker folder and runs once more from the same checkpoint, which
    moves the watermark past every open window so each is emitted; only use
    it when the input has really ended.
    """
    def once() -> DataFrame | None:
        messages = _messages(spark, source, checkpoint, max_files, delay, True, run)
        result = build(messages)
        run_queries(spark, [_sink(result, output_path, f"{checkpoint}/query"), *(beside or [])], run, f"{checkpoint}/late-rows")
        return _written(result, output_path)

    result = once()
    if close_at_end and not run.until_stopped:
        write_end_marker(spark, f"{checkpoint}/end-of-input")
        result = once()
    return result


CLASSIFIED_COLUMNS = {"posts": ["seq", "ts", "language", "text", "tags"], "quarantine": ["seq", "ts", "value", "reason"]}


def _write_classified(paths: dict[str, str | None]):
    """A micro-batch writer for classified messages, idempotent per batch id.

    ``paths`` names the outputs to write; one without a path goes to the
    console.  Messages repeat with their seq and ts.  Each batch drops its own
    repeats and those that earlier batches wrote, looking only at the arrival
    times it spans, so a message may come in any order and as late as it likes.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.distinct().persist()
        first, last = batch.agg(F.min("ts"), F.max("ts")).first()
        for output, path in paths.items():
            columns = CLASSIFIED_COLUMNS[output]
            rows = batch.where(F.col("output") == output).select(*columns)
            if path is None:
                rows.write.format("console").option("truncate", False).mode("append").save()
                continue
            if epoch_id > 0 and first is not None:
                written = batch.sparkSession.read.parquet(path).where(F.col("epoch") < epoch_id)
                rows = rows.join(written.where(F.col("ts").between(first, last)).select("seq", "ts"), ["seq", "ts"], "left_anti").select(*columns)
            rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
        batch.unpersist()
    return write_batch


def _ingest(spark: SparkSession, classified: DataFrame, posts_path: str | None, quarantine_path: str | None,
            checkpoint: str, run: Run) -> DataFrame | None:
    paths = {"posts": posts_path} | ({} if quarantine_path is None else {"quarantine": quarantine_path})
    writer = classified.writeStream.foreachBatch(_write_classified(paths))
    run_queries(spark, [writer.option("checkpointLocation", checkpoint)], run)
    return _written(classified.select(*CLASSIFIED_COLUMNS["posts"]), posts_path)


def stream_english_posts(spark: SparkSession, source: str, output_path: str | None, checkpoint: str,
                         quarantine_path: str | None = None, language: str = "en",
                         max_files: int = 1, run: Run = UNTIL_DONE) -> DataFrame | None:
    """Append posts of one language as messages arrive; malformed ones to quarantine.

    The stream is read once; each micro-batch appends its posts (and
    quarantined messages) as an ``epoch=<n>`` folder, which a replayed batch
    rewrites with the same rows.
    """
    messages = read_message_stream(spark, source, max_files)
    classified = ps.classify_messages(messages, F.col("language") == F.lit(language), dedupe=False)
    return _ingest(spark, classified, output_path, quarantine_path, f"{checkpoint}/posts", run)


def language_window_counts(messages: DataFrame) -> DataFrame:
    """Posts per language and window, from watermarked, de-duplicated messages."""
    posts = ps.parse_posts(messages)
    return (posts.groupBy(F.window("ts", WINDOW), "language").count()
            .select("language", F.col("window.end").alias("window_end"), F.col("count").alias("post_count")))


def top_tag_per_window(messages: DataFrame) -> DataFrame:
    """Top tag per window: a keyed window count chained into a per-window arg-max.

    Tags are expanded with ``explode_outer`` so that posts without tags still
    move event time (a plain ``explode`` would let Catalyst drop them below
    the watermark); their null rows are dropped after expansion.
    """
    occ = (ps.parse_posts(messages).select("ts", F.explode_outer("tags").alias("tag"))
           .where(F.col("tag").isNotNull()))
    counts = occ.groupBy(F.window("ts", WINDOW), "tag").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("tag").alias("tag")))
    return (counts.groupBy(F.window(F.window_time("window"), WINDOW).alias("w")).agg(best.alias("b"))
            .select(F.col("w.end").alias("window_end"), F.col("b.tag").alias("tag"),
                    (-F.col("b.neg")).alias("tag_count")))


def message_kind_counts(messages: DataFrame) -> DataFrame:
    """Messages per kind and window."""
    kinds = msg.with_parsed(messages).select("ts", msg.message_kind().alias("kind"))
    return (kinds.groupBy(F.window("ts", WINDOW), "kind").count()
            .select(F.col("window.end").alias("window_end"), "kind", F.col("count").alias("message_count")))


def language_silences(messages: DataFrame, limit_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """One row for every stretch in which a language had posts, followed by ``limit_seconds`` without one.

    A post exactly that much later begins a new stretch, so sessions of Spark,
    which such a post would extend, are a microsecond shorter.
    """
    session = F.session_window("ts", f"{limit_seconds * 1_000_000 - 1} microseconds")
    return (ps.parse_posts(messages).groupBy("language", session.alias("active"))
            .agg(F.max("ts").alias("last_post_at"), F.count(F.lit(1)).alias("post_count"))
            .select("language", "last_post_at",
                    (F.col("last_post_at") + F.expr(f"INTERVAL {limit_seconds} SECONDS")).alias("alert_at"),
                    F.col("active.start").alias("active_from"), "post_count"))


def stream_posts_per_language_window(spark: SparkSession, source: str, output_path: str | None,
                                     checkpoint: str, max_files: int = 1, delay: str = DEFAULT_DELAY,
                                     close_at_end: bool = False, run: Run = UNTIL_DONE) -> DataFrame | None:
    """Posts per language and window, each window appended once when it closes."""
    return _windowed(spark, source, output_path, checkpoint, language_window_counts,
                     max_files, delay, close_at_end, run)


def stream_top_hashtag_per_window(spark: SparkSession, source: str, output_path: str | None,
                                  checkpoint: str, max_files: int = 1, delay: str = DEFAULT_DELAY,
                                  close_at_end: bool = False, run: Run = UNTIL_DONE) -> DataFrame | None:
    """The most frequent tag of each window, appended once per closed window."""
    return _windowed(spark, source, output_path, checkpoint, top_tag_per_window,
                     max_files, delay, close_at_end, run)


def stream_message_kinds_per_window(spark: SparkSession, source: str, output_path: str | None,
                                    checkpoint: str, max_files: int = 1, delay: str = DEFAULT_DELAY,
                                    close_at_end: bool = False, run: Run = UNTIL_DONE) -> DataFrame | None:
    """Messages per kind and window, appended once per closed window."""
    return _windowed(spark, source, output_path, checkpoint, message_kind_counts,
                     max_files, delay, close_at_end, run)


def language_silence_alerts(spark: SparkSession, source: str, output_path: str | None, checkpoint: str,
                            quarantine_path: str | None = None, max_files: int = 1, delay: str = DEFAULT_DELAY,
                            close_at_end: bool = False, run: Run = UNTIL_DONE,
                            limit_seconds: int = SILENCE_SECONDS) -> DataFrame | None:
    """An alert for each time a language falls silent: no post for ``limit_seconds``.

    Alerts are appended once.  In a job that runs until stopped they are
    raised by the clock, ``delay`` after the limit has passed, even if
    nothing else arrives.  Malformed messages go to the quarantine table.
    """
    def build(messages: DataFrame) -> DataFrame:
        return language_silences(messages, limit_seconds)

    beside = [] if quarantine_path is None else [_quarantined_messages(spark, source, quarantine_path, f"{checkpoint}/quarantine", max_files)]
    return _windowed(spark, source, output_path, checkpoint, build, max_files, delay, close_at_end, run, beside)


def ingest_post_messages(spark: SparkSession, source: str, posts_path: str | None, quarantine_path: str,
                         checkpoint: str, max_files: int = 1, run: Run = UNTIL_DONE) -> DataFrame | None:
    """Parse arriving messages into a posts table and a quarantine table.

    The stream is read once: each micro-batch classifies its messages and
    writes both tables into ``epoch=<n>`` folders, which a replayed batch
    simply rewrites with the same rows.  Messages already written are skipped.
    """
    classified = ps.classify_messages(read_message_stream(spark, source, max_files), dedupe=False)
    return _ingest(spark, classified, posts_path, quarantine_path, f"{checkpoint}/ingest", run)


def ingest_control_lines(spark: SparkSession, source: str, pairs_path: str | None, quarantine_path: str,
                         checkpoint: str, max_files: int = 1, run: Run = UNTIL_DONE) -> DataFrame | None:
    """Parse arriving control lines into a pairs table and a quarantine table."""
    lines = read_message_stream(spark, source, max_files)
    pairs = gate.parse_control_lines(lines)
    writers = [_sink(pairs, pairs_path, f"{checkpoint}/pairs"),
               _quarantined_lines(spark, source, quarantine_path, f"{checkpoint}/quarantine", max_files)]
    run_queries(spark, writers, run)
    return _written(pairs, pairs_path)


def stream_language_gate_state(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                               quarantine_path: str | None = None, max_files: int = 1,
                               run: Run = UNTIL_DONE) -> DataFrame:
    """Keep a switch table (one row per language) current as control lines arrive.

    Each micro-batch reduces its pairs to the last one per language and
    upserts them into a versioned table; a stored row is replaced only by a
    later pair.  Versions are numbered by micro-batch, so a replayed batch
    rewrites the same version.
    """
    table = VersionedTable(spark, table_path)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        updates = gate.language_gate_state(gate.parse_control_lines(batch))
        previous_version = table.current_version(before=epoch_id)
        current = table.read(previous_version) if previous_version is not None else None
        if current is None:
            merged = updates
        else:
            both = current.unionByName(updates)
            merged = gate.language_gate_state(
                both.select("language", F.col("set_at").alias("ts"), F.col("set_seq").alias("seq"),
                            F.lit(0).alias("pos"), "enabled"))
        table.write(merged, epoch_id)

    lines = read_message_stream(spark, source, max_files)
    writers = [lines.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{checkpoint}/upsert")]
    if quarantine_path is not None:
        writers.append(_quarantined_lines(spark, source, quarantine_path, f"{checkpoint}/quarantine", max_files))
    run_queries(spark, writers, run)
    return table.read()


def _quarantined_messages(spark: SparkSession, source: str, path: str, checkpoint: str, max_files: int) -> DataStreamWriter:
    bad = ps.classify_messages(read_message_stream(spark, source, max_files), F.lit(False), dedupe=False)
    return bad.writeStream.foreachBatch(_write_classified({"quarantine": path})).option("checkpointLocation", checkpoint)


def _quarantined_lines(spark: SparkSession, source: str, path: str, checkpoint: str, max_files: int) -> DataStreamWriter:
    return _sink(gate.quarantine_control_lines(read_message_stream(spark, source, max_files)), path, checkpoint)


def stream_gated_hashtags(spark: SparkSession, posts_source: str, controls_source: str,
                          output_path: str | None, checkpoint: str, max_files: int = 1,
                          delay: str = DEFAULT_DELAY, salts: int = 8,
                          messages_quarantine_path: str | None = None,
                          lines_quarantine_path: str | None = None, run: Run = UNTIL_DONE) -> DataFrame | None:
    """Tags of posts admitted by the language gate, from two streams.

    The flag of every language lives in checkpointed group state and never
    expires.  Both sources should deliver time-aligned files so that each
    micro-batch holds both inputs for the same stretch of time.  Malformed
    messages and control lines go to their quarantine sinks when given.
    """
    posts = ps.parse_posts(_messages(spark, posts_source, checkpoint + "/posts-in", max_files, delay, False))
    pairs = gate.parse_control_lines(read_message_stream(spark, controls_source, max_files))
    admitted = gate_stream(posts, pairs, salts)
    tags = admitted.select("seq", F.posexplode("tags").alias("tag_index", "tag"), "language") \
                   .select("seq", F.col("tag_index").cast("int").alias("tag_index"), "language", "tag")
    writers = [_sink(tags, output_path, f"{checkpoint}/gate")]
    if messages_quarantine_path is not None:
        writers.append(_quarantined_messages(spark, posts_source, messages_quarantine_path, f"{checkpoint}/quarantine-messages", max_files))
    if lines_quarantine_path is not None:
        writers.append(_quarantined_lines(spark, controls_source, lines_quarantine_path, f"{checkpoint}/quarantine-lines", max_files))
    run_queries(spark, writers, run, f"{checkpoint}/late-rows")
    return _written(tags, output_path)
