"""Chains of spends: packages that pay for each other within a block, and sums that are peeled off bit by bit.

Both follow spends over any number of steps.  Each round doubles the distance
that is already covered, so their number grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from satlake.functions.addresses import scan_address
from satlake.operators.ledger import is_coinbase_input
from satlake.session import scratch_path, stage


def _until_nothing_moves(state: DataFrame, step, moved) -> DataFrame:
    """Write ``step(state)`` again and again until no row counts as ``moved``, a column of its result."""
    spark = state.sparkSession
    state = stage(state, "spend-chains")
    while True:
        path, seen = scratch_path(spark, "spend-chains"), Observation()
        step(state).observe(seen, F.count_if(moved).alias("n")).write.parquet(path)
        state = spark.read.parquet(path)
        if not seen.get["n"]:
            return state


def package_members(ledger: DataFrame, inputs: DataFrame) -> DataFrame:
    """``(tx_hash, member)``: each transaction with itself and all its ancestors at its own height.

    ``ledger`` has ``tx_hash, height, outputs``; ``inputs`` has ``tx_hash, height, prev_tx_hash, prev_output_index``.
    """
    made = ledger.select(F.col("tx_hash").alias("prev_tx_hash"), "height", F.size("outputs").alias("_outputs"))
    parents = (inputs.join(made, ["prev_tx_hash", "height"]).where(F.col("prev_output_index") < F.col("_outputs"))
               .select("tx_hash", F.col("prev_tx_hash").alias("member")).distinct())

    def further(known: DataFrame) -> DataFrame:
        """The known pairs, and those that lead over two of them."""
        known = known.select("tx_hash", "member")
        joined = known.join(known.select(F.col("tx_hash").alias("member"), F.col("member").alias("_far")), "member").select("tx_hash", "_far")
        both = known.withColumn("old", F.lit(True)).union(joined.withColumn("old", F.lit(False)))
        return both.groupBy("tx_hash", "member").agg(F.max("old").alias("old"))

    found = _until_nothing_moves(parents, further, ~F.col("old"))
    return found.select("tx_hash", "member").unionByName(ledger.select("tx_hash", F.col("tx_hash").alias("member")))


def package_fee_rates(members: DataFrame, fees: DataFrame) -> DataFrame:
    """Fee rate of each transaction with its ancestors in the block, and the best one that any package gives it.

    Packages in which a fee is unknown are left out.  ``effective_fee_rate`` is
    what a miner sees: a cheap parent is worth the rate of the child that pays for it.
    """
    members = stage(members, "packages")
    known = fees.select(F.col("tx_hash").alias("member"), "fee", "vsize")
    whole = (members.join(known, "member", "left").groupBy("tx_hash")
             .agg(F.count(F.lit(1)).alias("_members"), F.count("fee").alias("_known"), F.sum("fee").alias("package_fee"),
                  F.sum("vsize").alias("package_vsize"))
             .where(F.col("_members") == F.col("_known")))
    packages = stage(whole.join(fees.select("tx_hash", "height"), "tx_hash").select(
        "tx_hash", "height", F.col("_members").cast("int").alias("package_txs"), "package_fee", "package_vsize",
        (F.col("package_fee") / F.col("package_vsize")).alias("package_fee_rate")), "package-rates")
    best = (members.join(packages.select("tx_hash", "package_fee_rate"), "tx_hash").groupBy("member")
            .agg(F.max("package_fee_rate").alias("effective_fee_rate")).withColumnRenamed("member", "tx_hash"))
    return packages.join(best, "tx_hash")


def peels(ledger: DataFrame) -> DataFrame:
    """Transactions that split one input into two outputs of value: the larger is the ``rest``, the other is paid out.

    Returns ``tx_hash, block_time, prev_tx_hash, prev_output_index`` and ``rest_index, rest_value, rest_script, paid``.
    """
    outs = F.filter(F.transform("outputs", lambda o, k: F.struct((-o["value"]).alias("falling"), k.alias("index"), o["script"].alias("script"))),
                    lambda o: o["falling"] < 0)
    one = ledger.where(F.size("inputs") == 1).select("tx_hash", "block_time", F.element_at("inputs", 1).alias("i"), F.array_sort(outs).alias("o"))
    return (one.where((F.size("o") == 2) & ~is_coinbase_input(F.col("i.prev_tx_hash")))
            .select("tx_hash", "block_time", "i.prev_tx_hash", "i.prev_output_index", F.col("o")[0]["index"].alias("rest_index"),
                    (-F.col("o")[0]["falling"]).alias("rest_value"), F.col("o")[0]["script"].alias("rest_script"),
                    (-F.col("o")[1]["falling"]).alias("paid")))


def peel_chains(ledger: DataFrame) -> DataFrame:
    """Chains of two or more :func:`peels`, each of which spends the rest of the one before.

    If several spend the same rest, the one whose hash sorts first goes on with
    the chain and the others start chains of their own.
    """
    found = stage(peels(ledger), "peels")
    rests = found.select(F.col("tx_hash").alias("prev_tx_hash"), F.col("rest_index").cast("long").alias("prev_output_index"))
    follows = (found.join(rests, ["prev_tx_hash", "prev_output_index"]).groupBy(F.col("prev_tx_hash").alias("up"))
               .agg(F.min("tx_hash").alias("tx_hash")))
    start = found.select("tx_hash").join(follows, "tx_hash", "left").select(
        "tx_hash", F.coalesce("up", "tx_hash").alias("up"), F.when(F.col("up").isNull(), 0).otherwise(1).cast("long").alias("place"))

    def further(known: DataFrame) -> DataFrame:
        above = known.select(F.col("tx_hash").alias("up"), F.col("up").alias("_far"), F.col("place").alias("_more"))
        return known.join(above, "up").select("tx_hash", F.col("_far").alias("up"), (F.col("place") + F.col("_more")).alias("place"),
                                              (F.col("_far") != F.col("up")).alias("moved"))

    placed = _until_nothing_moves(start.withColumn("moved", F.lit(True)), lambda s: further(s.drop("moved")), F.col("moved"))
    at = lambda pick, column: pick(column, F.col("place"))
    chains = (found.join(placed, "tx_hash").groupBy(F.col("up").alias("first_tx_hash"))
              .agg(at(F.max_by, F.struct("tx_hash", "rest_value", "rest_script", "block_time")).alias("last"), F.count(F.lit(1)).alias("peels"),
                   F.sum("paid").alias("paid_total"), at(F.min_by, F.col("block_time")).alias("first_time"))
              .where(F.col("peels") > 1))
    return chains.select("first_tx_hash", F.col("last.tx_hash").alias("last_tx_hash"), "peels", "paid_total",
                         F.col("last.rest_value").alias("rest_value"), scan_address("last.rest_script").alias("rest_address"),
                         "first_time", F.col("last.block_time").alias("last_time"))
