"""An archive of blocks laid out by height, grown download by download.

Each range of heights is a folder of its own.  A small table lists the folders
that make up a version of the archive, with the heights in each.  Adding a
download writes new folders only for the ranges in which something changes; the
others are listed again where they lie.  Readers take the folders of the heights
they ask for and open no other file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from satlake.operators import blocks
from satlake.session import stage
from satlake.sources.versions import Versions

#: Heights in one folder, and in one file of it (blocks take megabytes).
RANGE_HEIGHTS, FILE_HEIGHTS = 1024, 64

SCHEMA = ("block_hash string, height bigint, prev_hash string, time_seconds bigint, tx_count int, content_sha256 string, "
          "raw binary")


def _range(height: str = "height"):
    return F.floor(F.col(height) / RANGE_HEIGHTS)


def one_line_per_block(decoded: DataFrame) -> DataFrame:
    """Each valid block of a download once: the lowest height written for it, and the bytes whose hex sorts first.

    ``decoded`` is read from a written table with ``block_raw``.  The bytes are
    only compared where lines of one block differ in them.
    """
    lines = blocks.valid_blocks(decoded).withColumn("content_sha256", F.sha2("block_raw", 256))
    found = lines.groupBy("block_hash").agg(
        F.min("height").alias("_lowest"), F.min("line_no").alias("_line"),
        (F.min("content_sha256") != F.max("content_sha256")).alias("_differ"))
    unlike = (lines.join(found.where("_differ").select("block_hash"), "block_hash", "left_semi")
              .groupBy("block_hash").agg(F.min(F.struct("block_raw", "line_no"))["line_no"].alias("_first")))
    chosen = stage(found.join(unlike, "block_hash", "left").select(
        F.coalesce("_first", "_line").alias("line_no"), F.col("_lowest").alias("height")), "archive-lines")
    return lines.drop("height").join(chosen, "line_no").select(
        "block_hash", "height", "prev_hash", "time_seconds", "tx_count", "content_sha256", F.col("block_raw").alias("raw"))


class BlockArchive:
    """The archive under ``path``; see :class:`satlake.sources.versions.Versions` for how versions are published."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = Versions(spark, path)

    def ranges(self) -> DataFrame:
        """The folders of the current version: ``(range, folder, lowest, highest, blocks)``, one row for each."""
        version = self.versions.current()
        if version is None:
            return self.spark.createDataFrame([], "range bigint, folder string, lowest bigint, highest bigint, blocks bigint")
        return self.spark.read.parquet(f"{self.versions.folder(version)}/ranges")

    def _open(self, ranges: DataFrame) -> DataFrame:
        folders = [r["folder"] for r in ranges.select("folder").collect()]
        return self.spark.read.schema(SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMA)

    def read(self, start: int | None = None, n: int | None = None) -> DataFrame:
        """Blocks of the heights from ``start`` up to, but not including, ``start + n``.

        Without ``start`` they begin at the lowest height, without ``n`` they go on to the highest.
        """
        ranges = self.ranges()
        if start is None:
            start = ranges.agg(F.min("lowest")).first()[0] if n is not None else None
        if start is None:
            return self._open(ranges)
        below = F.lit(True) if n is None else F.col("lowest") < start + n
        found = self._open(ranges.where((F.col("highest") >= start) & below)).where(F.col("height") >= start)
        return found if n is None else found.where(F.col("height") < start + n)

    def recent(self, n: int) -> DataFrame:
        """Blocks of the ``n`` highest heights, counted down from the highest one there is."""
        top = self.ranges().agg(F.max("highest")).first()[0]
        return self._open(self.ranges().limit(0)) if top is None else self.read(top - n + 1, n)

    def add(self, path: str, fmt: str = "parquet") -> int:
        """Merge a download into the archive; returns the number of blocks that it added or changed.

        Lines that cannot be decoded are written to ``quarantine`` in the new
        version, with their height and reason.  A download that brings nothing
        new publishes no version.
        """
        version = self.versions.next()
        folder = self.versions.folder(version)
        decoded = blocks.decoded_block_file(self.spark, path, fmt, detail=False, keep_raw=True)
        decoded = stage(decoded.drop("txs"), "downloaded-blocks")
        blocks.quarantine(decoded).write.mode("overwrite").parquet(f"{folder}/quarantine")

        known = self.read().select("block_hash", F.col("height").alias("_height"), F.col("content_sha256").alias("_content"))
        new = one_line_per_block(decoded).join(known, "block_hash", "left")
        differs = F.col("_height").isNull() | (F.col("height") < F.col("_height")) | (F.col("content_sha256") != F.col("_content"))
        changed = stage(new.where(differs), "changed-blocks")
        touched = (changed.select(_range().alias("range")).union(changed.select(_range("_height")))
                   .where("range is not null").distinct())
        current = self.ranges()
        # Both copies of a changed block meet; every other block of a touched range is copied as it is.
        old = self._open(current.join(touched, "range", "left_semi"))
        again = changed.where("_height is not null").select("block_hash")
        both = changed.drop("_height", "_content").unionByName(old.join(again, "block_hash", "left_semi"))
        lowest = Window.partitionBy("block_hash")
        merged = stage(both.withColumn("height", F.min("height").over(lowest))
                       .withColumn("_nth", F.row_number().over(lowest.orderBy("raw"))).where("_nth = 1").drop("_nth"), "merged-blocks")
        count = merged.join(known, "block_hash", "left").where(differs).count()
        if not count:
            return 0
        kept = old.join(changed.select("block_hash"), "block_hash", "left_anti")
        rows = merged.unionByName(kept).withColumn("range", _range()).repartition("range", F.floor(F.col("height") / FILE_HEIGHTS))
        rows.sortWithinPartitions("range", "height").write.mode("overwrite").partitionBy("range").parquet(f"{folder}/blocks")
        written = self.spark.read.parquet(f"{folder}/blocks").groupBy(F.col("range").cast("long").alias("range")).agg(
            F.min("height").alias("lowest"), F.max("height").alias("highest"), F.count(F.lit(1)).alias("blocks"))
        listed = written.withColumn("folder", F.concat(F.lit(f"{folder}/blocks/range="), F.col("range").cast("string")))
        (listed.unionByName(current.join(touched, "range", "left_anti")).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/ranges"))
        self.versions.publish(version)
        return count
