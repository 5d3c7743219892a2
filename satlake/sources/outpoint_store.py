"""A stored history of outputs that later jobs join to without moving it.

The table is bucketed by outpoint.  Spark reads each bucket as a partition that
is ready for a join on the outpoint, so only the inputs that look up their
outputs are shuffled, however long the history is.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COLUMNS = "tx_hash string, output_index bigint, output_value bigint, output_address string"
_KEY = ["tx_hash", "output_index"]


class OutpointStore:
    """Outputs under ``path``, one row for each outpoint.

    The number of buckets is fixed when the table is made.  Choose it so that a
    bucket of the longest history to come fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.name = f"outpoints_{sha256(path.encode()).hexdigest()[:16]}"
        if not spark.catalog.tableExists(self.name):
            keys = ", ".join(_KEY)
            spark.sql(f"create table {self.name} ({_COLUMNS}) using parquet clustered by ({keys}) sorted by ({keys}) "
                      f"into {buckets} buckets location '{path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def missing(self, outs: DataFrame) -> DataFrame:
        """Those of ``outs`` that are not stored yet, each once.

        Rows are dealt out to the buckets once, where they also meet their repeats and the stored rows.
        """
        new = outs.select("tx_hash", F.col("output_index").cast("long").alias("output_index"),
                          F.col("output_value").cast("long").alias("output_value"), "output_address")
        return new.repartition(self.buckets, *_KEY).dropDuplicates(_KEY).join(self.read(), _KEY, "left_anti")

    def add(self, outs: DataFrame) -> None:
        """Append the outputs that are not there yet; repeated rows count once."""
        self.missing(outs).write.mode("append").format("parquet").bucketBy(self.buckets, *_KEY).sortBy(*_KEY).saveAsTable(self.name)
