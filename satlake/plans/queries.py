"""Named queries over a data folder holding the ledger's Parquet tables.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds
``block_lines.parquet`` (the raw block file, one ``line`` per block),
``prior_outputs.parquet`` and ``prior_inputs.parquet`` (an earlier export of
outputs and resolved inputs), ``watch_addresses.parquet`` and
``watch_keys.parquet``; ``tip_lines.parquet`` is a later download near the
chain's tip, in which blocks compete.  Each returns a DataFrame; jobs that also write tables
put them in a new folder under the session's checkpoint folder.

"Valid lines" are the lines of the block file that decode; "the ledger" is the
transactions of the valid lines counted once per hash, at their lowest height.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satlake.functions import addresses as A
from satlake.functions.times import day_text, iso_text, seconds_to_timestamp
from satlake.operators import analytics, blocks, chain, flows, graph, ledger, owners, spends, tables, taint
from satlake.session import scratch_path, small_arrow_batches
from satlake.sources import exports, raw_blocks
from satlake.sources.block_archive import BlockArchive
from satlake.sources.outpoint_store import OutpointStore

# ---------------------------------------------------------------- inputs


def block_file(data_dir: str) -> str:
    return f"{data_dir}/block_lines.parquet"


def tip_file(data_dir: str) -> str:
    return f"{data_dir}/tip_lines.parquet"


def _decoded(spark: SparkSession, data_dir: str, detail: bool = False, **kw) -> DataFrame:
    return blocks.decoded_block_file(spark, block_file(data_dir), detail=detail, **kw)


def _txs(spark: SparkSession, data_dir: str, detail: bool = False, **kw) -> DataFrame:
    return tables.transactions(_decoded(spark, data_dir, detail, **kw))


PRIOR_OUTPUTS_SCHEMA = exports.TABLE_SCHEMAS["outputs"]
PRIOR_INPUTS_SCHEMA = exports.TABLE_SCHEMAS["inputs"]


def prior_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier outputs export with its declared column types."""
    df = spark.read.parquet(f"{data_dir}/prior_outputs.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRIOR_OUTPUTS_SCHEMA.fields])


def prior_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier resolved-inputs export with its declared column types."""
    df = spark.read.parquet(f"{data_dir}/prior_inputs.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRIOR_INPUTS_SCHEMA.fields])


# ---------------------------------------------------------------- raw lines and blocks


def read_raw_blocks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed block lines as typed ``(height, raw)`` rows."""
    return raw_blocks.read_raw_blocks(spark, block_file(data_dir))


def block_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line that cannot be decoded, with its 1-based position and reason."""
    return blocks.quarantine(_decoded(spark, data_dir))


def block_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.block_headers(_decoded(spark, data_dir))


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.decode_transactions(_decoded(spark, data_dir, detail=True))


def transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.transaction_ids(_txs(spark, data_dir))


def input_refs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.input_refs(_txs(spark, data_dir))


def outputs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.outputs(_txs(spark, data_dir))


def input_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.input_scripts(_txs(spark, data_dir, detail=True, witness=False))


def output_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.output_scripts(_txs(spark, data_dir))


def witness_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.witness_items(_txs(spark, data_dir, detail=False, witness=True))


def block_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per valid line, the block as one JSON document; written as JSON lines when ``path`` is given."""
    docs = tables.block_documents(_decoded(spark, data_dir, detail=True))
    if path:
        docs.select("document").write.mode("overwrite").text(path)
    return docs


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.transaction_summary(_txs(spark, data_dir))


def _block_times(spark: SparkSession, data_dir: str, time_mode: str) -> DataFrame:
    valid = blocks.valid_blocks(_decoded(spark, data_dir))
    ts = seconds_to_timestamp("time_seconds", time_mode)
    return (valid.select("height", "time_seconds", ts.alias("block_time"))
            .select("height", "time_seconds", "block_time", iso_text("block_time").alias("iso_text"),
                    day_text("block_time").alias("day_text")))


def block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _block_times(spark, data_dir, "utc")


def block_times_doubled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _block_times(spark, data_dir, "doubled")


def script_addresses_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.script_addresses_scan(_txs(spark, data_dir))


def script_addresses_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.script_addresses_template(_txs(spark, data_dir))


def hash160_to_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 20-byte hashes of p2pkh, p2sh and p2wpkh scripts with both Base58 forms."""
    outs = tables.output_scripts(_txs(spark, data_dir))
    hashes = (outs.select(A.template_hash("script", A.script_type("script")).alias("h"))
              .where(F.col("h").isNotNull()).distinct())
    return hashes.select(F.lower(F.hex("h")).alias("hash160"),
                         A.base58check("h", A.VERSION_P2PKH).alias("address_v0"),
                         A.base58check("h", A.VERSION_P2SH).alias("address_v5"))


def merkle_root_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.merkle_root_check(_decoded(spark, data_dir))


def duplicate_block_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.duplicate_block_lines(_decoded(spark, data_dir))


def blocks_in_range(spark: SparkSession, data_dir: str, start: int | None = None, n: int = 5000) -> DataFrame:
    return blocks.blocks_in_range(read_raw_blocks_query(spark, data_dir), start, n)


def first_blocks(spark: SparkSession, data_dir: str, n: int = 790_000) -> DataFrame:
    return blocks.first_blocks(read_raw_blocks_query(spark, data_dir), n)


def recent_blocks(spark: SparkSession, data_dir: str, n: int = 5000, block_count: int | None = None) -> DataFrame:
    return blocks.recent_blocks(read_raw_blocks_query(spark, data_dir), n, block_count)


def export_outputs_csv(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Write the outputs table as headerless CSV and return the written lines."""
    dst = dst or scratch_path(spark, "outputs-csv")
    exports.export_csv(tables.outputs(_txs(spark, data_dir)), "outputs", dst)
    return spark.read.text(dst).withColumnRenamed("value", "line")


# ---------------------------------------------------------------- the decode and flow jobs


def block_archive(spark: SparkSession, data_dir: str, start: int | None = None, n: int | None = None,
                  dst: str | None = None) -> DataFrame:
    """Two downloads merged into one archive, and the blocks of a height range read from it (all by default)."""
    archive = BlockArchive(spark, dst or scratch_path(spark, "block-archive"))
    for download in (block_file(data_dir), tip_file(data_dir)):
        archive.add(download)
    return archive.read(start, n).select(
        "block_hash", "height", "prev_hash", seconds_to_timestamp("time_seconds").alias("block_time"), "tx_count",
        F.length("raw").cast("long").alias("block_bytes"), F.sha2("raw", 256).alias("content_sha256"))


# ---------------------------------------------------------------- exported tables


def nonzero_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.nonzero_outputs(prior_outputs(spark, data_dir))


def input_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.input_totals(prior_inputs(spark, data_dir))


def transaction_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.transaction_sides(prior_inputs(spark, data_dir), prior_outputs(spark, data_dir))


def overspend_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported transactions whose outputs exceed their inputs (repeated rows counted once)."""
    ins = prior_inputs(spark, data_dir).distinct().groupBy("tx_hash").agg(
        F.sum("input_value").cast("long").alias("input_total"))
    outs = prior_outputs(spark, data_dir).distinct().groupBy("tx_hash").agg(
        F.sum("output_value").cast("long").alias("output_total"))
    return (ins.join(outs, "tx_hash").where(F.col("output_total") > F.col("input_total"))
            .withColumn("excess", F.col("output_total") - F.col("input_total")))


# ---------------------------------------------------------------- ledger with history


def coinbase_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block of the ledger: what its miner earned, where that went and the pool's tag."""
    txs = _txs(spark, data_dir, detail=True, witness=False)
    # Only the arrays of coinbase transactions move when copies are ranked.
    first = {c: F.when(F.col("tx_index") == 0, F.col(c)) for c in ("inputs", "outputs")}
    return analytics.coinbase_rewards(ledger.ledger_transactions(
        txs.select("tx_hash", *ledger.COPY_ORDER, "block_time", *(c.alias(name) for name, c in first.items()))))


def transaction_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    txs = _txs(spark, data_dir).select("tx_hash", *ledger.COPY_ORDER, "is_segwit", "total_size", "stripped_size")
    return tables.transaction_sizes(ledger.ledger_transactions(txs))


def segwit_share_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    txs = _txs(spark, data_dir).select("tx_hash", *ledger.COPY_ORDER, "is_segwit", "total_size", "stripped_size")
    return analytics.segwit_share_by_block(ledger.ledger_transactions(txs))


def oversized_witness_items(spark: SparkSession, data_dir: str, min_bytes: int = 10_000) -> DataFrame:
    """Witness items of at least ``min_bytes`` (embedded files and the like), with their first 16 bytes."""
    txs = _txs(spark, data_dir, witness=True)
    # Items are reduced to what is returned before copies are ranked, so that no witness data moves.
    large = F.filter(F.flatten(F.transform("inputs", lambda i, n: F.transform(i["witness"], lambda item, k: F.struct(
        n.alias("input_index"), k.alias("item_index"), F.length(item).alias("item_length"),
        F.lower(F.hex(F.substring(item, 1, 16))).alias("head"))))), lambda item: item["item_length"] >= min_bytes)
    led = ledger.ledger_transactions(txs.select("tx_hash", *ledger.COPY_ORDER, "block_time", large.alias("large")))
    return (led.select("tx_hash", "height", "block_time", F.explode("large").alias("item"))
            .select("tx_hash", "item.input_index", "item.item_index", "item.item_length", "height", "block_time", "item.head"))


# ---------------------------------------------------------------- keys, addresses and watch lists


def pubkeys_to_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = spark.read.parquet(f"{data_dir}/watch_keys.parquet")
    h = A.hash160("public_key")
    return keys.select("key_id", h.alias("_h")).select(
        "key_id", F.lower(F.hex("_h")).alias("hash160"), A.base58check("_h", A.VERSION_P2PKH).alias("address"))


# ---------------------------------------------------------------- graph jobs




# ---------------------------------------------------------------- streams and incremental merges
#
# The stream queries read the block file as a file stream (each Parquet file
# that lands in the source is a micro-batch) and keep their state and
# checkpoint in a new folder under the session's checkpoint folder.


def _stream_source(data_dir: str) -> str:
    # A file stream source takes a folder or a glob; this glob matches the one file.
    return f"{data_dir}/block_lines[.]parquet"


def stream_payment_flows(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    from satlake.streaming import flow_stream

    return flow_stream.stream_payment_flows(spark, _stream_source(data_dir), prior_outputs(spark, data_dir),
                                            work_dir or scratch_path(spark, "stream-flows"))


def stream_main_chain(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Follow the tip as a stream; transactions of blocks that turn stale are withdrawn."""
    from satlake.streaming import chain_stream

    return chain_stream.stream_main_chain(spark, f"{data_dir}/tip_lines[.]parquet",
                                          work_dir or scratch_path(spark, "stream-main-chain"))


# ---------------------------------------------------------------- learned and heuristic analyses


#: The named queries (helpers that are not queries are left out).
__all__ = [name for name, obj in list(globals().items())
           if callable(obj) and not name.startswith("_") and getattr(obj, "__module__", "") == __name__
           and name not in ("block_file", "tip_file", "prior_outputs", "prior_inputs")]
