"""Ledger analytics: fees, balances, activity, daily and per-block summaries.

``ledger`` below is the nested transaction table counted once
(:func:`satlake.operators.ledger.ledger_transactions`); ``resolved`` is its
inputs joined to history (:func:`satlake.operators.ledger.resolve_with_history`).
All aggregates are algebraic or distinct counts, so Spark combines them
map-side before the shuffle and a hot address collapses to one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from satlake.functions.addresses import scan_address, script_type

SEQUENCE_FINAL = 4294967294  # sequences below this signal replaceability


def output_total(outputs_col: str = "outputs"):
    """Sum of the output values in a transaction's ``outputs`` array."""
    return F.aggregate(outputs_col, F.lit(0).cast("long"), lambda acc, o: acc + o["value"])


def utc_day(ts: str = "block_time"):
    return F.to_date(F.col(ts))


def fee_rates(ledger: DataFrame, resolved: DataFrame) -> DataFrame:
    """Fee and fee rate of every transaction with inputs, all of which resolve."""
    per_tx = (resolved.groupBy("tx_hash")
              .agg(F.count(F.lit(1)).alias("_inputs"), F.count("input_value").alias("_known"),
                   F.sum("input_value").alias("input_total"))
              .where((F.col("_inputs") > 0) & (F.col("_inputs") == F.col("_known")))
              .select("tx_hash", F.col("input_total").cast("long").alias("input_total")))
    weight = F.col("stripped_size") * 3 + F.col("total_size")
    txs = ledger.select("tx_hash", "height", output_total().alias("output_total"),
                        ((weight + 3) / 4).cast("long").cast("int").alias("vsize"))
    fee = F.col("input_total") - F.col("output_total")
    return (per_tx.join(txs, "tx_hash")
            .select("tx_hash", "height", "input_total", "output_total", fee.alias("fee"), "vsize",
                    (fee.cast("double") / F.col("vsize")).alias("fee_rate")))


def fee_rate_percentiles(fees: DataFrame) -> DataFrame:
    """Per height: how many transactions have a known fee, and percentiles of their fee rates, interpolated linearly."""
    marks = (10, 25, 50, 75, 90)
    per_height = fees.groupBy("height").agg(
        F.count("fee_rate").alias("known_fee_txs"), F.percentile("fee_rate", F.array(*(F.lit(m / 100) for m in marks))).alias("_p"))
    return per_height.select("height", "known_fee_txs", *(F.col("_p")[i].alias(f"p{m}") for i, m in enumerate(marks)))


def immature_coinbase_spends(ledger: DataFrame, spends: DataFrame, confirmations: int = 100) -> DataFrame:
    """Inputs that spend a ledger coinbase output fewer than ``confirmations`` blocks after it was mined."""
    mined = ledger.where(F.col("tx_index") == 0).select(
        F.col("tx_hash").alias("coinbase_tx_hash"), F.col("height").alias("coinbase_height"), F.size("outputs").alias("_outputs"))
    age = F.col("height") - F.col("coinbase_height")
    return (spends.join(mined, (F.col("prev_tx_hash") == F.col("coinbase_tx_hash")) & (F.col("prev_output_index") < F.col("_outputs")))
            .where(age < confirmations)
            .select("tx_hash", F.col("input_index").cast("int").alias("input_index"), "height", "coinbase_tx_hash", "coinbase_height",
                    age.alias("confirmations")))


def block_fee_summary(ledger: DataFrame, fees: DataFrame) -> DataFrame:
    """Per height (the block whose hash sorts first): counts, coinbase value and fee statistics."""
    chosen = (ledger.groupBy("height").agg(F.min("block_hash").alias("block_hash")))
    txs = ledger.join(chosen, ["height", "block_hash"]).select(
        "height", "tx_hash", "tx_index", output_total().alias("_value"))
    per_block = txs.groupBy("height").agg(
        F.count(F.lit(1)).cast("int").alias("tx_count"),
        F.sum(F.when(F.col("tx_index") == 0, F.col("_value"))).cast("long").alias("coinbase_value"))
    fee_stats = (txs.select("tx_hash").join(fees.select("tx_hash", "height", "fee", "fee_rate"), "tx_hash")
                 .groupBy("height")
                 .agg(F.count(F.lit(1)).cast("int").alias("known_fee_txs"),
                      F.sum("fee").cast("long").alias("fee_total"),
                      F.median("fee_rate").alias("median_fee_rate")))
    return (per_block.join(fee_stats, "height", "left")
            .select("height", "tx_count", "coinbase_value",
                    F.coalesce("known_fee_txs", F.lit(0)).alias("known_fee_txs"),
                    F.coalesce("fee_total", F.lit(0).cast("long")).alias("fee_total"),
                    "median_fee_rate"))


def rbf_signaling_share(ledger: DataFrame) -> DataFrame:
    """Per height: non-coinbase transactions and how many signal replaceability."""
    signals = F.exists("inputs", lambda i: i["sequence"] < F.lit(SEQUENCE_FINAL))
    non_cb = F.col("tx_index") != 0
    per = ledger.groupBy("height").agg(
        F.sum(non_cb.cast("int")).cast("int").alias("transactions"),
        F.sum((non_cb & signals).cast("int")).cast("int").alias("signaling"))
    return per.withColumn("share", F.when(F.col("transactions") > 0,
                                          F.col("signaling") / F.col("transactions")))


def segwit_share_by_block(ledger: DataFrame) -> DataFrame:
    """Per height: transactions, SegWit transactions, witness bytes and the SegWit share."""
    per = ledger.groupBy("height").agg(
        F.count(F.lit(1)).cast("int").alias("transactions"),
        F.sum(F.col("is_segwit").cast("int")).cast("int").alias("segwit_transactions"),
        F.sum(F.col("total_size") - F.col("stripped_size")).cast("long").alias("witness_bytes"))
    return per.withColumn("segwit_share", F.col("segwit_transactions") / F.col("transactions"))


def script_type_mix(ledger_outs: DataFrame) -> DataFrame:
    """Per UTC day and script template: number of outputs and their value."""
    return (ledger_outs.select(utc_day().alias("day"), script_type("script").alias("script_type"), "output_value")
            .groupBy("day", "script_type")
            .agg(F.count(F.lit(1)).alias("outputs"), F.sum("output_value").cast("long").alias("value")))


def daily_ledger_volume(ledger: DataFrame, ledger_outs: DataFrame) -> DataFrame:
    """Per UTC day: blocks, transactions, value of all outputs and distinct paid labels."""
    per_day = (ledger.select(utc_day().alias("day"), "height", output_total().alias("_value"))
               .groupBy("day")
               .agg(F.countDistinct("height").alias("blocks"), F.count(F.lit(1)).alias("transactions"),
                    F.sum("_value").cast("long").alias("output_value")))
    payees = (ledger_outs.where(F.col("output_value") > 0)
              .select(utc_day().alias("day"), "output_address")
              .groupBy("day").agg(F.countDistinct("output_address").alias("payees")))
    return (per_day.join(payees, "day", "left")
            .select("day", "blocks", "transactions", "output_value",
                    F.coalesce("payees", F.lit(0).cast("long")).alias("payees")))


def coinbase_rewards(ledger: DataFrame) -> DataFrame:
    """Per ledger coinbase: reward, first paid label and the pool tag between '/' bytes."""
    cb = ledger.where(F.col("tx_index") == 0)
    first_paid = F.filter("outputs", lambda o: o["value"] > 0)
    script = F.get("inputs", F.lit(0))["script_sig"]
    pairs = F.regexp_extract_all(F.hex(script), F.lit("(..)"), 1)
    first = F.array_position(pairs, "2F")
    last = F.size(pairs) - F.array_position(F.reverse(pairs), "2F") + 1
    raw_tag = F.substring(script, first.cast("int"), (last - first + 1).cast("int"))
    # Read as ASCII; a byte above 0x7f becomes the replacement character U+FFFD.
    ascii_tag = F.regexp_replace(F.decode(raw_tag, "ISO-8859-1"), "[\\x{80}-\\x{FF}]", "\ufffd")
    tag = F.when((first > 0) & (last > first), ascii_tag)
    return cb.select(
        "height", "block_time", output_total().alias("reward"),
        scan_address(F.get(first_paid, F.lit(0))["script"]).alias("payout_address"),
        tag.alias("tag"))


def op_return_payloads(ledger_outs: DataFrame) -> DataFrame:
    """Outputs whose script starts with OP_RETURN (0x6a), with the bytes after it."""
    payload = F.expr("substring(script, 2)")
    return (ledger_outs.where(F.substring("script", 1, 1) == F.lit(b"\x6a"))
            .select("tx_hash", "output_index", "output_value", "height",
                    F.lower(F.hex(payload)).alias("payload"), F.length(payload).alias("payload_length")))


def double_spend_check(ledger_ins: DataFrame) -> DataFrame:
    """Outpoints spent by two or more distinct ledger transactions.

    Distinct (outpoint, spender) pairs are formed first, with partial
    aggregation; only outpoints with at least two spenders are collected.
    """
    pairs = (ledger_ins.where(F.col("prev_tx_hash") != F.lit("0" * 64))
             .select("prev_tx_hash", "prev_output_index", "tx_hash").distinct())
    return (pairs.groupBy("prev_tx_hash", "prev_output_index")
            .agg(F.count(F.lit(1)).alias("spenders"), F.array_sort(F.collect_list("tx_hash")).alias("spender_hashes"))
            .where(F.col("spenders") >= 2))


def utxo_balances(utxos: DataFrame) -> DataFrame:
    """Balance and unspent-output count per non-null address."""
    return (utxos.where(F.col("output_address").isNotNull())
            .groupBy(F.col("output_address").alias("address"))
            .agg(F.sum("output_value").cast("long").alias("balance"), F.count(F.lit(1)).alias("utxo_count")))


def daily_balances(history: DataFrame, inputs: DataFrame) -> DataFrame:
    """Balance of each address at the end of every day on which it received or spent.

    ``history`` has one row per outpoint with ``block_time``, null for outputs
    made before the ledger begins; those are part of every balance until spent.
    An output spent on the day it was made, or on an earlier one by the clocks
    of its blocks, is in no balance.  Rows are added up per address and day
    before the running sum, so a busy address costs one row per day.
    """
    spent = (inputs.groupBy(F.col("prev_tx_hash").alias("tx_hash"), F.col("prev_output_index").alias("output_index"))
             .agg(F.min(utc_day("time")).alias("spent_day")))
    coins = (history.where((F.col("output_value") > 0) & F.col("output_address").isNotNull())
             .select("tx_hash", F.col("output_index").cast("long").alias("output_index"), "output_value",
                     F.col("output_address").alias("address"), utc_day("block_time").alias("made_day"))
             .join(spent, ["tx_hash", "output_index"], "left"))
    value, none = F.col("output_value"), F.lit(0).cast("long")
    held = F.when(F.col("spent_day") <= F.col("made_day"), none).otherwise(value)
    made = F.struct(F.col("made_day").alias("day"), value.alias("received"), none.alias("spent"), held.alias("change"))
    gone = F.struct(F.col("spent_day").alias("day"), none.alias("received"), value.alias("spent"),
                    (-held).alias("change"))
    events = F.when(F.col("spent_day").isNull(), F.array(made)).otherwise(F.array(made, gone))
    days = (coins.select("address", F.inline(events)).groupBy("address", "day")
            .agg(F.sum("received").alias("received"), F.sum("spent").alias("spent"), F.sum("change").alias("change")))
    # The null day, which sorts first, holds the outputs made before the ledger begins.
    so_far = Window.partitionBy("address").orderBy(F.col("day").asc_nulls_first())
    return (days.withColumn("balance", F.sum("change").over(so_far)).where(F.col("day").isNotNull())
            .select("address", "day", "received", "spent", "balance"))


#: Lowest age in days of each band.
AGE_BANDS = (0, 1, 7, 30, 90, 180, 365, 730)


def unspent_age_bands(history: DataFrame, inputs: DataFrame, days: DataFrame, bands: tuple[int, ...] = AGE_BANDS) -> DataFrame:
    """Per day of ``days`` and band of ages: the outputs that were unspent at its end, and their value.

    ``history`` has one row per outpoint with ``source`` and ``created``, the
    time it was made: null for outputs of unknown age, which are band -1.
    Outputs of the earlier export exist on every day.  An output enters and
    leaves a band on certain days only; these steps are added up per day, and
    running sums over the days give what each band holds.  No output is
    repeated for every day on which it lies still.
    """
    ever, never = (F.lit(d).cast("date") for d in ("0001-01-01", "9999-12-31"))
    spent = (inputs.groupBy(F.col("prev_tx_hash").alias("tx_hash"), F.col("prev_output_index").alias("output_index"))
             .agg(F.min(utc_day("time")).alias("gone")))
    made = utc_day("created")
    coins = (history.where(F.col("output_value") > 0)
             .select("tx_hash", F.col("output_index").cast("long").alias("output_index"), "output_value", made.alias("made"),
                     F.when(F.col("source") == "block", made).otherwise(ever).alias("start"))
             .join(spent, ["tx_hash", "output_index"], "left").withColumn("gone", F.coalesce("gone", never)))
    unknown = F.struct(F.lit(-1).alias("age_from"), F.col("start").alias("enter"), F.col("gone").alias("leave"))
    known = [F.struct(F.lit(low).alias("age_from"), F.greatest("start", F.date_add("made", low) if low else ever).alias("enter"),
                      F.least("gone", F.date_add("made", high) if high else never).alias("leave"))
             for low, high in zip(bands, (*bands[1:], None))]
    stays = coins.select("output_value", F.inline(F.when(F.col("made").isNull(), F.array(unknown)).otherwise(F.array(*known))))
    stays = stays.where(F.col("enter") < F.col("leave"))
    one, value = F.lit(1).cast("long"), F.col("output_value")
    steps = stays.select("age_from", F.inline(F.array(
        F.struct(F.col("enter").alias("day"), one.alias("outputs"), value.alias("value")),
        F.struct(F.col("leave").alias("day"), (-one).alias("outputs"), (-value).alias("value")))))
    asked = days.select("day").distinct().crossJoin(days.sparkSession.createDataFrame([(b,) for b in (-1, *bands)], "age_from int"))
    # One row per band and day from here on.
    changes = (steps.withColumn("asked", F.lit(False))
               .unionByName(asked.select("age_from", "day", F.lit(0).cast("long").alias("outputs"), F.lit(0).cast("long").alias("value"),
                                         F.lit(True).alias("asked")))
               .groupBy("age_from", "day").agg(F.sum("outputs").alias("outputs"), F.sum("value").alias("value"), F.max("asked").alias("asked")))
    so_far = Window.partitionBy("age_from").orderBy("day")
    held = changes.select("day", "age_from", "asked", F.sum("outputs").over(so_far).alias("outputs"), F.sum("value").over(so_far).alias("value"))
    return held.where(F.col("asked") & (F.col("outputs") > 0)).select("day", "age_from", "outputs", "value")


def address_activity(ledger_outs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per address: value received and spent, counts, and first and last block time seen."""
    received = ledger_outs.select(F.col("output_address").alias("address"),
                                  F.col("output_value").alias("_recv"), F.lit(1).alias("_receipts"),
                                  F.lit(0).cast("long").alias("_sent"), F.lit(0).alias("_spends"),
                                  F.col("block_time").alias("_t"))
    sent = (resolved.where(F.col("input_value").isNotNull())
            .select(F.col("input_address").alias("address"), F.lit(0).cast("long").alias("_recv"),
                    F.lit(0).alias("_receipts"), F.col("input_value").alias("_sent"), F.lit(1).alias("_spends"),
                    F.col("time").alias("_t")))
    return (received.unionByName(sent).where(F.col("address").isNotNull())
            .groupBy("address")
            .agg(F.sum("_recv").cast("long").alias("received"), F.sum("_receipts").cast("long").alias("receipts"),
                 F.sum("_sent").cast("long").alias("sent"), F.sum("_spends").cast("long").alias("spends"),
                 F.min("_t").alias("first_seen"), F.max("_t").alias("last_seen")))


def coin_days_destroyed(resolved: DataFrame, created: DataFrame) -> DataFrame:
    """Per spending transaction: value times age of the coins it spends, in coin-days.

    ``created`` maps an outpoint ``(tx_hash, output_index)`` to the time its
    output was created.  Only inputs with a known value and creation time count.
    """
    c = created.select(F.col("tx_hash").alias("_c_tx"), F.col("output_index").cast("long").alias("_c_idx"),
                       "created")
    aged = (resolved.where(F.col("input_value").isNotNull())
            .join(c, (F.col("prev_tx_hash") == F.col("_c_tx")) & (F.col("prev_output_index") == F.col("_c_idx")))
            .where(F.col("created").isNotNull()))
    age_seconds = F.timestamp_diff("SECOND", F.col("created"), F.col("time"))
    days = F.col("input_value").cast("double") / 1e8 * age_seconds.cast("double") / 86400.0
    return (aged.groupBy("tx_hash")
            .agg(F.min("time").alias("time"), F.count(F.lit(1)).cast("int").alias("aged_inputs"),
                 F.sum(days).alias("coin_days")))
