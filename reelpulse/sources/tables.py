"""Stored Parquet tables, one folder (or file) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse import schemas

_KNOWN = {
    "movies": schemas.MOVIES,
    "ratings": schemas.RATINGS,
    "post_messages": schemas.MESSAGES,
    "control_lines": schemas.MESSAGES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema.

    Column pruning and filters reach the Parquet scan, so a job that needs two
    columns reads two columns.
    """
    reader = spark.read
    schema = _KNOWN.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A Parquet file splits only at row-group boundaries, so a small file with
    one row group is read by one task.  For CPU-heavy parsing it pays to
    spread such input; a scan that is already wide (any real feed) is left
    as it is and costs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
