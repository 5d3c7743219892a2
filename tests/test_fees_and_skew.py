"""Fee percentiles, freshly mined coins, and the split of a transaction with very many inputs."""

import numpy as np
from pyspark.sql import functions as F

from satlake.operators import flows
from satlake.operators.analytics import immature_coinbase_spends


def test_only_young_coinbase_outputs_count(spark):
    ledger = spark.sql("""select * from values ('c', 100L, 0, array(1, 2)), ('d', 100L, 1, array(1))
        as t(tx_hash, height, tx_index, outputs)""")
    spends = spark.createDataFrame([("a", 0, "c", 1, 199), ("a", 1, "c", 2, 199), ("b", 0, "c", 0, 200), ("e", 0, "c", 0, 90), ("f", 0, "d", 0, 101)],
                                   "tx_hash string, input_index int, prev_tx_hash string, prev_output_index long, height long")
    got = sorted(map(tuple, immature_coinbase_spends(ledger, spends).collect()))
    assert got == [("a", 0, 199, "c", 100, 99), ("e", 0, 90, "c", 100, -10)]


def test_pairs_of_a_huge_transaction_are_split_over_tasks(spark):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in low}
    for key, value in low.items():
        spark.conf.set(key, value)
    try:
        name = F.when(F.col("id") % 10 < 7, "hot").otherwise(F.col("id").cast("string"))
        ins = spark.range(0, 60_000, 1, 8).select(name.alias("tx_hash"), F.lit(5).alias("input_value"), F.sha1(F.col("id").cast("string")).alias("input_address"),
                                                  F.lit(None).cast("timestamp_ntz").alias("time"))
        outs = ins.select("tx_hash", F.lit(7).alias("output_value"), F.lit("x").alias("output_address")).distinct()
        pairs = flows.payment_flows(ins, outs)
        assert len(pairs.collect()) == 60_000
        assert "skew=true" in pairs._jdf.queryExecution().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
