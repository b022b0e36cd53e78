"""Landing raw text feeds: every arriving string gets an offset and a time, and keeps them.

The feeds may come from any stream with a column of strings.  Landed rows are
what the other jobs read: ``seq, ts, value``, by feed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.sinks import file_system, folder_exists
from reelpulse.streaming.jobs import UNTIL_DONE, Run, run_queries
from reelpulse.streaming.sources import make_folder

LANDED = "feed string, seq bigint, ts timestamp, value string"
ROW_BITS = 33  # of monotonically_increasing_id; the partition stands above them


def landed_feed(output_path: str, feed: str) -> str:
    """The path under which the other jobs read one landed feed, as a stream or a table."""
    return f"{output_path}/epoch=*/feed={feed}"


def _stamped(batch: DataFrame, first_seq: int, now: dt.datetime) -> tuple[DataFrame, int]:
    """The batch with offsets from ``first_seq`` on without gaps, and the next free one."""
    placed = batch.withColumn("place", F.monotonically_increasing_id())
    part = F.shiftright("place", ROW_BITS)
    # The driver gets one row for each partition.
    starts, next_seq = [], first_seq
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((row["part"], next_seq - (row["part"] << ROW_BITS)))
        next_seq += row["count"]
    shifts = batch.sparkSession.createDataFrame(starts, "part bigint, shift bigint")
    stamped = placed.join(F.broadcast(shifts), part == F.col("part"))
    return stamped.select("feed", (F.col("place") + F.col("shift")).alias("seq"), F.lit(now).cast("timestamp").alias("ts"), "value"), next_seq


def _land(spark: SparkSession, output_path: str, console: bool):
    next_seq: list[int] = []

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        target = f"{output_path}/epoch={epoch_id}"
        if not next_seq:
            landed = read_landed(spark, output_path).agg(F.max("seq")).first()[0]
            next_seq.append(0 if landed is None else landed + 1)
        if folder_exists(spark, target):
            return  # landed before the last stop; its stamps stay
        rows, after = _stamped(batch, next_seq[0], dt.datetime.now(dt.timezone.utc))
        if after == next_seq[0]:
            return
        # The folder appears whole, under its final name, once all its files are written.
        staged = f"{output_path}/_staged-{uuid.uuid4().hex}"
        rows.write.partitionBy("feed").parquet(staged)
        fs, place = file_system(spark, staged)
        if not fs.rename(place, file_system(spark, target)[1]):
            raise RuntimeError(f"can't move {staged} to {target}")
        next_seq[0] = after
        if console:
            spark.read.schema(LANDED).parquet(target).select("feed", "seq", "ts", "value").write.format("console").option("truncate", False).mode("append").save()
    return write_batch


def read_landed(spark: SparkSession, output_path: str) -> DataFrame:
    """Everything landed so far: ``feed, seq, ts, value``."""
    return spark.read.schema(LANDED + ", epoch bigint").parquet(output_path).select("feed", "seq", "ts", "value")


def land_raw_feeds(spark: SparkSession, posts: DataFrame, controls: DataFrame, output_path: str, checkpoint: str,
                   console: bool = False, run: Run = UNTIL_DONE) -> DataFrame:
    """Stamp and store two streams of bare strings; returns everything landed so far.

    ``posts`` and ``controls`` are streaming tables whose only column holds
    the strings.  Each row gets ``seq``, unique over both feeds and rising
    with arrival, and ``ts``, the clock time of the micro-batch that received
    it.  The string stays as it is, also if it is blank, repeated or holds
    line breaks.  A landed row keeps its stamps, also if the job is stopped and
    started again.  Read a feed with ``landed_feed``; ``console`` also prints
    arriving rows.
    """
    feeds = [feed.toDF("value").select(F.lit(name).alias("feed"), "value") for name, feed in (("post", posts), ("control", controls))]
    make_folder(spark, output_path)
    writer = feeds[0].unionByName(feeds[1]).writeStream.foreachBatch(_land(spark, output_path, console))
    run_queries(spark, [writer.option("checkpointLocation", checkpoint)], run)
    return read_landed(spark, output_path)
