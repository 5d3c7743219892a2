"""Flat tables derived from decoded blocks, all without a shuffle.

``txs`` below is the nested transaction table of :func:`transactions`: one row
per transaction with its inputs and outputs as arrays.  Flattening uses
``posexplode``, so positions come from the arrays themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satlake.functions.addresses import scan_address, scan_payload, script_type, template_address
from satlake.functions.times import seconds_to_timestamp
from satlake.operators.blocks import valid_blocks


def transactions(decoded: DataFrame, time_mode: str = "utc") -> DataFrame:
    """One nested row per transaction of every valid line, repeats of a line kept.

    Columns: height, block_time_seconds, tx_index, tx_hash, version, is_segwit,
    lock_time, inputs, outputs, plus the sizes, the block's hash, its time as a
    timestamp and the line number for callers that need them.
    """
    return (valid_blocks(decoded)
            .select("line_no", "height", "block_hash", F.col("time_seconds").alias("block_time_seconds"),
                    F.posexplode("txs").alias("tx_index", "tx"))
            .select("height", "block_time_seconds", "tx_index", "tx.tx_hash", "tx.version", "tx.is_segwit",
                    "tx.lock_time", "tx.inputs", "tx.outputs", "tx.total_size", "tx.stripped_size",
                    "block_hash", "line_no",
                    seconds_to_timestamp("block_time_seconds", time_mode).alias("block_time")))


NESTED_TX_COLUMNS = ["height", "block_time_seconds", "tx_index", "tx_hash", "version", "is_segwit",
                     "lock_time", "inputs", "outputs"]


def decode_transactions(decoded: DataFrame, time_mode: str = "utc") -> DataFrame:
    """Nested transaction rows with inputs, outputs and witnesses, in the documented column order."""
    return transactions(decoded, time_mode).select(*NESTED_TX_COLUMNS)


def transaction_ids(txs: DataFrame) -> DataFrame:
    """``(height, tx_index, tx_hash)`` of every transaction."""
    return txs.select("height", "tx_index", "tx_hash")


def _inputs(txs: DataFrame, *extra: str) -> DataFrame:
    return (txs.select("tx_hash", *extra, F.posexplode("inputs").alias("input_index", "i")))


def _outputs(txs: DataFrame, *extra: str) -> DataFrame:
    return (txs.select("tx_hash", *extra, F.posexplode("outputs").alias("output_index", "o")))


def input_refs(txs: DataFrame) -> DataFrame:
    """One row per input, coinbase included: the outpoint it spends and the block time."""
    return _inputs(txs, "block_time").select(
        "tx_hash", "input_index", "i.prev_tx_hash", "i.prev_output_index", F.col("block_time").alias("time"))


def outputs(txs: DataFrame, address_mode: str = "scan", extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per output, zero values included, with its address label.

    ``address_mode="scan"`` gives the label of the original export format
    (see :func:`satlake.functions.addresses.scan_address`); it is never null.
    ``"template"`` gives the correct Base58 address of p2pkh, p2sh and p2pk
    scripts and null otherwise.
    """
    flat = _outputs(txs, *extra)
    if address_mode == "scan":
        address = scan_address("o.script")
    elif address_mode == "template":
        address = template_address("o.script", script_type("o.script"))
    else:
        raise ValueError(f"unknown address_mode {address_mode!r}")
    return flat.select("tx_hash", "output_index", F.col("o.value").alias("output_value"),
                       address.alias("output_address"), *extra)


def input_scripts(txs: DataFrame) -> DataFrame:
    """One row per input with its unlocking script and sequence number."""
    return _inputs(txs).select("tx_hash", "input_index", F.length("i.script_sig").alias("script_length"),
                               F.col("i.script_sig").alias("script_sig"), F.col("i.sequence").alias("sequence"))


def output_scripts(txs: DataFrame) -> DataFrame:
    """One row per output with its value and locking script."""
    return _outputs(txs).select("tx_hash", "output_index", F.col("o.value").alias("value"),
                                F.length("o.script").alias("script_length"), F.col("o.script").alias("script"))


def witness_items(txs: DataFrame, *extra: str) -> DataFrame:
    """One row per witness item of SegWit transactions (inputs with no items give none)."""
    return (txs.where("is_segwit")
            .select("tx_hash", *extra, F.posexplode("inputs.witness").alias("input_index", "w"))
            .select("tx_hash", "input_index", *extra, F.posexplode("w").alias("item_index", "item"))
            .select("tx_hash", "input_index", "item_index", F.length("item").alias("item_length"), "item",
                    *extra))


def transaction_summary(txs: DataFrame) -> DataFrame:
    """The transactions table: output total, block time and declared input and output counts."""
    return txs.select(
        "tx_hash",
        F.aggregate("outputs", F.lit(0).cast("long"), lambda acc, o: acc + o["value"]).alias("tx_value"),
        F.col("block_time").alias("time"),
        F.size("inputs").alias("num_inputs"),
        F.size("outputs").alias("num_outputs"),
    )


def transaction_sizes(txs: DataFrame) -> DataFrame:
    """Serialized size, size without witness data, weight and virtual size per transaction."""
    weight = F.col("stripped_size") * 3 + F.col("total_size")
    return txs.select("tx_hash", "total_size", "stripped_size", weight.alias("weight"),
                      ((weight + 3) / 4).cast("long").cast("int").alias("vsize"), "is_segwit")


def script_addresses_scan(txs: DataFrame) -> DataFrame:
    """Every output's scan payload and the version-0 address built from it."""
    return _outputs(txs).select("tx_hash", "output_index", scan_payload("o.script").alias("payload"),
                                scan_address("o.script").alias("address"))


def script_addresses_template(txs: DataFrame) -> DataFrame:
    """Every output's script template and its correct Base58 address where one exists."""
    typed = _outputs(txs).select("tx_hash", "output_index", "o.script", script_type("o.script").alias("script_type"))
    return typed.select("tx_hash", "output_index", "script_type",
                        template_address("script", "script_type").alias("address"))


def _hex(c):
    return F.lower(F.hex(c))


def block_documents(decoded: DataFrame) -> DataFrame:
    """One JSON document per valid line: header, hash and the full transaction list.

    Scripts and witness items are lower-case hex; the document is built from
    the block's own row, so there is no grouping or join.
    """
    def input_doc(i):
        return F.struct(
            F.struct(i["prev_tx_hash"].alias("hash"), i["prev_output_index"].alias("index")).alias("prev_out"),
            F.length(i["script_sig"]).alias("script_len"), _hex(i["script_sig"]).alias("sig_script"),
            i["sequence"].alias("sequence"), F.transform(i["witness"], _hex).alias("witness"))

    def output_doc(o):
        return F.struct(o["value"].alias("value"), F.length(o["script"]).alias("pk_script_len"),
                        _hex(o["script"]).alias("pk_script"))

    def tx_doc(t):
        return F.struct(
            t["tx_hash"].alias("hash"), t["version"].alias("version"), t["is_segwit"].alias("flag"),
            F.size(t["inputs"]).alias("tx_in_cnt"), F.size(t["outputs"]).alias("tx_out_cnt"),
            t["lock_time"].alias("lock_time"),
            F.transform(t["inputs"], input_doc).alias("inputs"),
            F.transform(t["outputs"], output_doc).alias("outputs"))

    doc = F.struct(
        F.col("block_hash").alias("hash"),
        F.struct(F.col("version").alias("version"), F.col("prev_hash").alias("prev_block"),
                 F.col("merkle_root").alias("merkle_root"), F.col("time_seconds").alias("timestamp"),
                 F.col("bits").alias("bits"), F.col("nonce").alias("nonce")).alias("blockheader"),
        F.col("tx_count").alias("tx_cnt"),
        F.transform("txs", tx_doc).alias("transactions"),
    )
    return valid_blocks(decoded).select("height", F.to_json(doc).alias("document"))
