"""Stream sources and the end-of-input marker."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.config import allow_repeated_json_keys
from reelpulse.schemas import MESSAGES

# A marker row has no seq and a time after any real row; it advances the
# watermark so that every window closes once a replay has ended.  Its value is
# an empty JSON object, so filters on the message text that Catalyst places
# below the watermark let it through; `is_real` removes it above.
END_OF_INPUT_TS = dt.datetime(9999, 12, 31, 0, 0, 0)
END_OF_INPUT_VALUE = "{}"


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """``seq, ts, value`` rows from the Parquet files arriving in ``path``."""
    allow_repeated_json_keys(spark)
    return (spark.readStream.schema(MESSAGES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def read_clock(spark: SparkSession) -> DataFrame:
    """One marker row a second with the time of the clock, so that windows close while nothing arrives."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(
        F.lit(None).cast("bigint").alias("seq"), F.col("timestamp").alias("ts"), F.lit(END_OF_INPUT_VALUE).alias("value"))


def make_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def write_end_marker(spark: SparkSession, marker_path: str) -> None:
    """Append one end-of-input marker row to a job-owned marker folder."""
    row = spark.createDataFrame([(None, END_OF_INPUT_TS, END_OF_INPUT_VALUE)], MESSAGES)
    row.coalesce(1).write.mode("append").parquet(marker_path)


def is_real(seq_col: str = "seq", ts_col: str = "ts"):
    """Keeps real rows, drops markers.

    The test also names the event-time column, so Catalyst keeps it above the
    watermark and markers still move event time forward.
    """
    return F.col(seq_col).isNotNull() | F.col(ts_col).isNull()
