"""Maintained tables on plain Parquet: one folder per committed version.

Jobs that update a stored table (merges, upserts, backfills) write a complete
new version next to the old ones and never modify files in place.  A version
counts once its folder holds Spark's ``_SUCCESS`` marker, so a job lost half
way leaves the previous version current, and re-running the same version
number rewrites it with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of a path, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, place = file_system(spark, path)
    return bool(fs.exists(place))


class VersionedTable:
    """A table stored as ``<path>/v=<n>/`` folders; the highest committed ``n`` is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and \
                    fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def current_version(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        if v is None or v not in self.versions():
            return None
        return self.spark.read.parquet(f"{self.path}/{_PREFIX}{v}")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{_PREFIX}{version}")
