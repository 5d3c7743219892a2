"""Taint: how much of each unspent output stems from watched addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from satlake.session import scratch_path, stage


def _watched_by(rows: DataFrame, address: str, watched: DataFrame) -> DataFrame:
    """Add ``watched``: whether the row's address is on the list."""
    listed = watched.select(F.col("address").alias(address)).distinct().withColumn("_listed", F.lit(True))
    return rows.join(listed, address, "left").withColumn("watched", F.col("_listed").isNotNull()).drop("_listed")


def transaction_shares(resolved: DataFrame, watched: DataFrame) -> DataFrame:
    """Share of each transaction's inputs that stems from watched addresses: ``(tx_hash, share)``, above 0 only.

    A transaction mixes its inputs by value, and an output of a watched
    address counts in full.  Value is passed on one payment at a time: each
    step carries only what the last one moved, and the steps are added up at
    the end.  Their number is that of the longest chain of payments that starts
    at a watched address.
    """
    spark = resolved.sparkSession
    known = resolved.where(F.col("input_value") > 0)
    totals = known.groupBy("tx_hash").agg(F.sum("input_value").alias("_total"))
    parts = stage(_watched_by(known, "input_address", watched).join(totals, "tx_hash")
                  .groupBy("tx_hash", "watched", F.when(~F.col("watched") & (F.col("source") == "block"),
                                                        F.col("prev_tx_hash")).alias("payer_tx"))
                  .agg(F.sum(F.col("input_value") / F.col("_total")).alias("part")), "taint-parts")
    links = parts.where(F.col("payer_tx").isNotNull()).select("tx_hash", "payer_tx", "part")
    folder = scratch_path(spark, "taint-steps")
    moved = parts.where("watched").select("tx_hash", F.col("part").alias("share"))
    step = 0
    while True:
        path, rows = f"{folder}/step={step}", Observation()
        moved.observe(rows, F.count(F.lit(1)).alias("n")).write.parquet(path)
        if not rows.get["n"]:
            break
        last = spark.read.parquet(path).select(F.col("tx_hash").alias("payer_tx"), "share")
        moved = links.join(last, "payer_tx").groupBy("tx_hash").agg(F.sum(F.col("part") * F.col("share")).alias("share"))
        step += 1
    # Rounding may lift a sum of parts slightly above the whole.
    return (spark.read.schema("tx_hash string, share double, step int").parquet(folder)
            .groupBy("tx_hash").agg(F.least(F.sum("share"), F.lit(1.0)).alias("share")))


def tainted_outputs(unspent: DataFrame, resolved: DataFrame, watched: DataFrame) -> DataFrame:
    """Unspent outputs that hold value from watched addresses, with the share and the amount.

    Outputs of a watched address belong to it in full; outputs known only from
    the earlier export have no known origin and count only in that case.
    """
    shares = transaction_shares(resolved, watched).withColumnRenamed("share", "_share")
    share = (F.when(F.col("watched"), 1.0).when(F.col("source") == "block", F.coalesce("_share", F.lit(0.0)))
             .otherwise(0.0))
    return (_watched_by(unspent, "output_address", watched).join(shares, "tx_hash", "left")
            .withColumn("share", share).where(F.col("share") > 0)
            .select("tx_hash", "output_index", "output_address", "output_value", "share",
                    (F.col("output_value") * F.col("share")).alias("tainted_value")))
