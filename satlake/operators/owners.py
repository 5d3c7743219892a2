"""Presumed owners: addresses grouped by common spending and change, and payments between the groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satlake.operators import flows, graph
from satlake.operators.ledger import BROADCAST_COPIES, possibly_spent, with_possible_match
from satlake.session import stage


def _paid_once(outs: DataFrame, prior_outputs: DataFrame) -> DataFrame:
    """Addresses that one output of the ledger pays, with a value, and no other output ever: ``(tx_hash, address)``."""
    once = (outs.where(F.col("output_address").isNotNull()).groupBy(F.col("output_address").alias("address"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("tx_hash", "output_value")).alias("o"))
            .where((F.col("n") == 1) & (F.col("o.output_value") > 0)).select("o.tx_hash", "address"))
    once = stage(once, "addresses-paid-once")
    # Few outputs of the earlier export pay such an address, so the others are left out before they are shuffled.
    earlier = with_possible_match(prior_outputs, F.xxhash64("output_address"), once, F.xxhash64("address"))
    earlier = stage(earlier.where("_match").select(F.col("tx_hash").alias("prev_tx_hash"), F.col("output_index").cast("long").alias("prev_output_index"),
                                                   F.col("output_address").alias("address")), "earlier-payments")
    # An output that is also in the ledger counts there.
    known = stage(possibly_spent(outs, earlier).select(F.col("tx_hash").alias("prev_tx_hash"), F.col("output_index").cast("long").alias("prev_output_index")),
                  "outputs-known-earlier")
    few = known.limit(BROADCAST_COPIES + 1).count() <= BROADCAST_COPIES
    return once.join(earlier.join(F.broadcast(known) if few else known, known.columns, "left_anti"), "address", "left_anti").select("tx_hash", "address")


def change_addresses(outs: DataFrame, spends: DataFrame, prior_outputs: DataFrame) -> DataFrame:
    """Per transaction that seems to return change, the address it goes to: ``(tx_hash, address)``.

    That is the one address among its positive outputs which no other output
    ever pays.  Transactions with a single positive output, with several such
    addresses, or that also pay one of their own input addresses have none.

    ``outs`` holds ledger outputs, ``spends`` the known input addresses as
    ``(tx_hash, address)`` and ``prior_outputs`` an earlier export of outputs.
    """
    once = _paid_once(outs, prior_outputs)
    no, yes = F.lit(0), F.lit(1)
    marks = (outs.where(F.col("output_value") > 0)
             .select("tx_hash", F.col("output_address").alias("address"), yes.alias("paid"), no.alias("spent"),
                     no.alias("once"))
             .unionByName(spends.select("tx_hash", "address", no.alias("paid"), yes.alias("spent"), no.alias("once")))
             .unionByName(once.select("tx_hash", "address", no.alias("paid"), no.alias("spent"), yes.alias("once"))))
    by_address = marks.groupBy("tx_hash", "address").agg(
        F.sum("paid").alias("paid"), F.max("spent").alias("spent"), F.max("once").alias("once"))
    paid_back = F.col("address").isNotNull() & (F.col("paid") > 0) & (F.col("spent") > 0)
    return (by_address.groupBy("tx_hash")
            .agg(F.sum("paid").alias("paid"), F.max("spent").alias("spent"), F.sum("once").alias("once"),
                 F.max(paid_back).alias("paid_back"),
                 F.min(F.when(F.col("once") > 0, F.col("address"))).alias("address"))
            .where((F.col("paid") >= 2) & (F.col("spent") > 0) & (F.col("once") == 1) & ~F.col("paid_back"))
            .select("tx_hash", "address"))


def owner_clusters(outs: DataFrame, resolved: DataFrame, prior_outputs: DataFrame) -> DataFrame:
    """Addresses linked by common spending or as change: ``(address, cluster_id, cluster_size)``."""
    spends = (resolved.where(F.col("input_address").isNotNull())
              .select("tx_hash", F.col("input_address").alias("address")))
    return graph.common_input_clusters(spends.unionByName(change_addresses(outs, spends, prior_outputs)))


def _with_owners(rows: DataFrame, column: str, clusters: DataFrame) -> DataFrame:
    """``rows`` with the owner in place of the address in ``column``; an address outside all clusters is its own owner."""
    owner = clusters.select(F.col("address").alias(column), F.col("cluster_id").alias("_owner"))
    return rows.join(owner, column, "left").withColumn(column, F.coalesce("_owner", column)).drop("_owner")


def owner_flows(resolved: DataFrame, outs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Payments between different owners, from resolved inputs and ledger outputs.

    Inputs and outputs get their owners before they are paired, since their
    pairs are many more.  They meet the clusters, which have one row per address,
    in plain joins, so adaptive execution can split the rows of a busy address.
    """
    ins = stage(_with_owners(resolved.select("tx_hash", "input_value", "input_address", "time"), "input_address", clusters), "inputs-with-owners")
    paid = _with_owners(outs.select("tx_hash", "output_value", "output_address"), "output_address", clusters)
    return (flows.payment_flows(ins, paid)
            .withColumnsRenamed({"payer_address": "payer_owner", "payee_address": "payee_owner"})
            .where(F.col("payer_owner") != F.col("payee_owner"))
            .groupBy("payer_owner", "payee_owner")
            .agg(F.sum("value").alias("total_value"), F.count(F.lit(1)).alias("flow_count"),
                 F.count_distinct("tx_hash").alias("tx_count"), F.min("time").alias("first_time"),
                 F.max("time").alias("last_time")))
