"""Versions of a set of tables: each is written whole, then becomes visible in one step.

A version is a folder of tables.  It counts as published once an empty file
with its number exists, and creating one file either happens or does not.
Readers follow the highest published number, so they never see a half-written
version or tables of two versions, and earlier versions stay as they are.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Versions:
    """The versions under ``path``.  One job at a time may write a new one; any number may read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_published/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def published(self) -> list[int]:
        """Numbers of all published versions, the current one last."""
        fs, path = self._file("x")
        folder = path.getParent()
        return sorted(int(f.getPath().getName()) for f in fs.listStatus(folder)) if fs.exists(folder) else []

    def current(self) -> int | None:
        return max(self.published(), default=None)

    def folder(self, version: int) -> str:
        """Where the tables of a version lie."""
        return f"{self.path}/version-{version:05d}"

    def next(self) -> int:
        """Number of the version to write next; what an unfinished run left in its folder is to be overwritten."""
        return (self.current() or 0) + 1

    def publish(self, version: int) -> None:
        """Make a completely written version the current one."""
        fs, path = self._file(f"{version:05d}")
        if not fs.createNewFile(path):
            raise RuntimeError(f"version {version} of {self.path} was published by another run")
