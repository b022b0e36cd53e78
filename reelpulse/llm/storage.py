"""Cutting lineage through storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to the session's checkpoint folder and read them from there afterwards.

    The folder is the one named by spark.checkpoint.dir; a session without it uses a folder beside
    its tables (spark.sql.warehouse.dir).
    """
    session = rows.sparkSession
    context = session.sparkContext
    if context.getCheckpointDir() is None:
        named = session.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or session.conf.get("spark.sql.warehouse.dir") + "/_checkpoints")
    return rows.checkpoint()
