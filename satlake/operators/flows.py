"""Payer-to-payee flows: each transaction's outputs shared among its payers.

For a transaction with resolved inputs ``i`` and outputs ``o`` (value > 0),
every pair gives ``value = i x o / S`` where ``S`` is the sum of its resolved
input values.  Pairs are produced by a join on ``tx_hash`` so they stream
through the join rather than being built in one list.  The input total, a
grouped sum, is attached to the outputs, and those are written before the pairs
are made: the join then reads both sides straight from a shuffle, which lets
adaptive execution split a transaction with very many inputs or outputs.  Products are taken in doubles: valid amounts are below 2^53, and the
product of two 50-coin amounts would overflow a long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from satlake.session import stage


def nonzero_outputs(outs: DataFrame) -> DataFrame:
    """Outputs that carry value (zero-value data outputs dropped), all columns kept."""
    return outs.where(F.col("output_value") != 0)


def payment_flows(inputs: DataFrame, outs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pair every input with every positive output of the same transaction.

    ``inputs``: ``tx_hash, input_value, input_address, time`` (plus ``keep``);
    ``outs``: ``tx_hash, output_value, output_address``.  Inputs with a null
    value are ignored.  A transaction whose inputs sum to 0 yields nothing
    (its share is undefined).  Rows are not merged: change back to a payer and
    repeated pairs stay separate, and one transaction's values sum to its
    positive output total.
    """
    out_keep = ("output_index",) if "output_index" in keep else ()
    keep = tuple(k for k in keep if k != "output_index")
    ins = inputs.where(F.col("input_value").isNotNull()).select(
        "tx_hash", "input_value", "input_address", "time", *keep)
    totals = (ins.groupBy("tx_hash").agg(F.sum("input_value").alias("_total"))
              .where(F.col("_total") != 0))
    pos = outs.where(F.col("output_value") > 0).select("tx_hash", "output_value", "output_address", *out_keep)
    pairs = ins.join(stage(pos.join(totals, "tx_hash"), "outputs-with-totals"), "tx_hash")
    value = (F.col("input_value").cast("double") * F.col("output_value").cast("double")
             / F.col("_total").cast("double"))
    return pairs.select(F.col("input_address").alias("payer_address"),
                        F.col("output_address").alias("payee_address"),
                        value.alias("value"), "tx_hash", *keep, *out_keep, "time")


def transaction_sides(inputs: DataFrame, outs: DataFrame) -> DataFrame:
    """Per transaction present on both sides: its payers and its payees as sorted lists.

    Each side is grouped by ``tx_hash`` (a list per transaction, bounded by the
    transaction's size), then the two are inner-joined on the same key.
    """
    payers = (inputs.groupBy("tx_hash")
              .agg(F.array_sort(F.collect_list(F.struct(
                  F.col("input_index").cast("int").alias("input_index"),
                  F.col("input_value").cast("long").alias("input_value"),
                  F.col("input_address").alias("input_address")))).alias("payers")))
    payees = (outs.groupBy("tx_hash")
              .agg(F.array_sort(F.collect_list(F.struct(
                  F.col("output_index").cast("int").alias("output_index"),
                  F.col("output_value").cast("long").alias("output_value"),
                  F.col("output_address").alias("output_address")))).alias("payees")))
    return payers.join(payees, "tx_hash")


def input_totals(inputs: DataFrame) -> DataFrame:
    """Sum of input value and number of input rows per transaction (repeats count)."""
    return inputs.groupBy("tx_hash").agg(F.sum("input_value").cast("long").alias("input_total"),
                                         F.count(F.lit(1)).alias("input_rows"))


def pair_flow_totals(flows: DataFrame) -> DataFrame:
    """Per (payer, payee) with both addresses known: total value, counts and time span."""
    return (flows.where(F.col("payer_address").isNotNull() & F.col("payee_address").isNotNull())
            .groupBy("payer_address", "payee_address")
            .agg(F.sum("value").alias("total_value"), F.count(F.lit(1)).alias("flow_count"),
                 F.countDistinct("tx_hash").alias("tx_count"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time")))


def top_receivers(pairs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` addresses receiving the most from others (self-payments excluded).

    The final ranking is a top-``n`` (``orderBy`` + ``limit``), which Spark
    runs as a per-partition top-n followed by a merge of ``n`` rows per task.
    """
    per = (pairs.where(F.col("payer_address") != F.col("payee_address"))
           .groupBy("payee_address")
           .agg(F.sum("total_value").alias("received"), F.countDistinct("payer_address").alias("payers")))
    top = per.orderBy(F.col("received").desc(), F.col("payee_address").asc()).limit(n)
    w = Window.orderBy(F.col("received").desc(), F.col("payee_address").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("payee_address").alias("address"),
                      "received", "payers")
