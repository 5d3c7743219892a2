"""The ledger: transactions counted once, inputs resolved against history, unspent outputs.

Resolution is an equi-join on the outpoint ``(tx_hash, output_index)``.  The
history side is first reduced to one row per outpoint with a grouped
aggregate; the join then reuses that partitioning, so only the inputs move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from satlake.operators import tables
from satlake.session import stage

COINBASE_PREV_HASH = "0" * 64

#: Order that picks a transaction's copy: lowest height, then the block hash that sorts first, lowest position and line.
COPY_ORDER = ["height", "block_hash", "tx_index", "line_no"]

#: Copies to leave out that are sent to every executor at most (about 50 bytes each).
BROADCAST_COPIES = 1_000_000

#: Words of 64 bits in the filter of spent outpoints at most (about 100 MB in every executor).
FILTER_WORDS = 1 << 22


def _copy_number():
    return F.row_number().over(Window.partitionBy("tx_hash").orderBy(*COPY_ORDER))


def ledger_transactions(txs: DataFrame) -> DataFrame:
    """Each ``tx_hash`` once: the copy that comes first in :data:`COPY_ORDER`.

    Whole rows are shuffled by ``tx_hash``.  This suits rows that carry few
    columns; for nested transactions see :func:`ledger_of_written`.
    """
    return txs.withColumn("_copy", _copy_number()).where(F.col("_copy") == 1).drop("_copy")


def ledger_of_written(txs: DataFrame) -> DataFrame:
    """Each ``tx_hash`` once, as :func:`ledger_transactions`, without moving the transactions.

    ``txs`` is read from a written table, where ``line_no`` and ``tx_index``
    name a copy.  Only these, the hash and what ranks copies are shuffled.  The
    copies that lose, few unless most of the file is repeated, are written down and
    left out wherever ``txs`` is read.  Up to :data:`BROADCAST_COPIES` of them go
    to every executor; with more, Spark chooses how to join.
    """
    lost = stage(txs.select("tx_hash", *COPY_ORDER).withColumn("_copy", _copy_number()).where(F.col("_copy") > 1)
                 .select("line_no", "tx_index"), "repeated-transactions")
    few = lost.limit(BROADCAST_COPIES + 1).count() <= BROADCAST_COPIES
    return txs.join(F.broadcast(lost) if few else lost, ["line_no", "tx_index"], "left_anti")


def resolve_inputs(refs: DataFrame, outs: DataFrame, how: str = "inner") -> DataFrame:
    """Join input references to the outputs they spend, keeping bag semantics.

    ``refs`` has ``tx_hash, input_index, prev_tx_hash, prev_output_index, time``
    and ``outs`` has ``tx_hash, output_index, output_value, output_address``.
    Every matching pair is a row, so repeated rows on either side multiply,
    as in the original two-file export.  ``how="left"`` keeps inputs with no
    match (coinbase inputs and spends of outputs outside the data) with nulls.
    """
    o = outs.select(F.col("tx_hash").alias("_o_tx"), F.col("output_index").cast("long").alias("_o_idx"),
                    "output_value", "output_address")
    joined = refs.join(o, (refs.prev_tx_hash == o._o_tx) & (refs.prev_output_index == o._o_idx), how)
    return joined.select("tx_hash", "input_index", F.col("output_value").alias("input_value"),
                         F.col("output_address").alias("input_address"), "time")


def output_history(ledger_outputs: DataFrame, prior_outputs: DataFrame | None = None,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per outpoint: ledger outputs, then earlier-export outputs not in the ledger.

    Repeated export rows count once.  If an outpoint is in both, the ledger's
    row wins (``source`` tells which).  ``extra`` names further columns of the
    ledger outputs to keep; they are null for outputs of the earlier export.
    """
    hist = ledger_outputs.select("tx_hash", "output_index", "output_value", "output_address",
                                 F.lit("block").alias("source"), *extra)
    if prior_outputs is not None:
        prior = prior_outputs.select("tx_hash", F.col("output_index").cast("int"),
                                     F.col("output_value").cast("long"), "output_address",
                                     F.lit("prior").alias("source"))
        hist = hist.unionByName(prior, allowMissingColumns=True)
    # 'block' < 'prior', so min_by keeps the ledger's row; partial aggregation
    # collapses repeated export rows before the shuffle.
    return (hist.groupBy("tx_hash", "output_index")
            .agg(F.min_by(F.struct("output_value", "output_address", "source", *extra),
                          F.col("source")).alias("h"))
            .select("tx_hash", "output_index", "h.*"))


def with_possible_match(rows: DataFrame, key: Column, others: DataFrame, other_key: Column, name: str = "_match",
                        max_words: int = FILTER_WORDS) -> DataFrame:
    """``rows`` with a flag ``name``: true wherever ``others`` has the same key, and for a few more rows.

    Keys are given as 64-bit hashes.  Every key of ``others``, which is read
    twice, sets two bits in one of many 64-bit words (a blocked Bloom filter).
    The words go to all executors, so rows are told apart where they are read,
    without a shuffle.  With more keys than ``max_words`` can tell apart, every
    row gets the flag.
    """
    keys = others.count()
    if keys > 16 * max_words:
        return rows.withColumn(name, F.lit(True))
    words = 1 << min(max_words.bit_length() - 1, (keys // 4).bit_length())
    word = F.expr(f"_h & {words - 1}L")
    bits = F.expr("shiftleft(1L, int(_h >> 40 & 63)) | shiftleft(1L, int(_h >> 50 & 63))")
    filled = (others.select(other_key.alias("_h")).select(word.alias("_word"), bits.alias("_bits"))
              .groupBy("_word").agg(F.bit_or("_bits").alias("_set")))
    match = F.coalesce(F.col("_set").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    # At most ``max_words`` rows of two numbers.
    return (rows.withColumn("_h", key).withColumn("_word", word).withColumn("_bits", bits)
            .join(F.broadcast(filled), "_word", "left").select(*rows.columns, match.alias(name)))


def possibly_spent(outs: DataFrame, inputs: DataFrame, max_words: int = FILTER_WORDS) -> DataFrame:
    """Rows of ``outs`` that some row of ``inputs`` may spend: all that one does, and a few more.

    The others are dropped where they are read and never shuffled (see :func:`with_possible_match`).
    """
    made = F.xxhash64("tx_hash", F.col("output_index").cast("long"))
    spent = F.xxhash64("prev_tx_hash", F.col("prev_output_index").cast("long"))
    return with_possible_match(outs, made, inputs, spent, "_match", max_words).where("_match").drop("_match")


def resolve_spends(inputs: DataFrame, ledger_outputs: DataFrame, prior_outputs: DataFrame) -> DataFrame:
    """:func:`resolve_with_history` for inputs that spend a small part of a long history, which is cut down first.

    ``inputs`` is read twice, so it should come from a written table.
    """
    history = output_history(possibly_spent(ledger_outputs, inputs), possibly_spent(prior_outputs, inputs))
    return resolve_with_history(inputs, history)


def resolve_stored(inputs: DataFrame, ledger_outputs: DataFrame, stored: DataFrame) -> DataFrame:
    """:func:`resolve_with_history` with a stored history that stays where it is.

    ``stored`` is read from a :class:`satlake.sources.outpoint_store.OutpointStore`;
    ``ledger_outputs`` has one row for each outpoint and wins over it.
    """
    own = resolve_with_history(inputs, ledger_outputs.withColumn("source", F.lit("block")))
    old = stored.select(F.col("tx_hash").alias("_s_tx"), F.col("output_index").alias("_s_idx"), F.col("output_value").alias("_value"),
                        F.col("output_address").alias("_address"))
    both = own.join(old, (F.col("prev_tx_hash") == F.col("_s_tx")) & (F.col("prev_output_index") == F.col("_s_idx")), "left")
    known = F.col("source").isNotNull()
    return both.select(*inputs.columns, F.coalesce("input_value", "_value").alias("input_value"),
                       F.when(known, F.col("input_address")).otherwise(F.col("_address")).alias("input_address"),
                       F.when(known, F.col("source")).when(F.col("_s_tx").isNotNull(), "prior").alias("source"))


def ledger_inputs(ledger: DataFrame, *extra: str) -> DataFrame:
    """One row per input of the ledger, coinbase included."""
    return (ledger.select("tx_hash", "height", F.col("block_time").alias("time"), *extra,
                          F.posexplode("inputs").alias("input_index", "i"))
            .select("tx_hash", "input_index", F.col("i.prev_tx_hash").alias("prev_tx_hash"),
                    F.col("i.prev_output_index").alias("prev_output_index"), "time", "height", *extra))


def ledger_outputs(ledger: DataFrame, address_mode: str = "scan") -> DataFrame:
    """One row per output of the ledger with its label, height and block time."""
    return tables.outputs(ledger, address_mode, extra=("height", "block_time"))


def ledger_output_scripts(ledger: DataFrame) -> DataFrame:
    """One row per ledger output with its locking script, height and block time."""
    return (ledger.select("tx_hash", "height", "block_time", F.posexplode("outputs").alias("output_index", "o"))
            .select("tx_hash", "output_index", F.col("o.value").alias("output_value"),
                    F.col("o.script").alias("script"), "height", "block_time"))


def ledger_output_rows(ledger: DataFrame) -> DataFrame:
    """Ledger outputs with script, scan label, the transaction's position, height and block time."""
    from satlake.functions.addresses import scan_address

    return (ledger.select("tx_hash", "tx_index", "height", "block_time",
                          F.posexplode("outputs").alias("output_index", "o"))
            .select("tx_hash", "tx_index", "output_index", F.col("o.value").alias("output_value"),
                    F.col("o.script").alias("script"), scan_address("o.script").alias("output_address"),
                    "height", "block_time"))


def output_creation_times(ledger: DataFrame, prior_outputs: DataFrame, prior_inputs: DataFrame) -> DataFrame:
    """When each history output was created: ``(tx_hash, output_index, created)``.

    A ledger output was created at its block's time.  An earlier-export output
    is dated by the earliest time of its transaction in the inputs export
    (coinbase transactions have no input rows there and stay undated).  As in
    :func:`output_history`, the ledger wins when an outpoint is in both.
    """
    block = ledger.select("tx_hash", F.col("block_time").alias("created"),
                          F.posexplode("outputs").alias("output_index", "o")).select(
        "tx_hash", "output_index", "created", F.lit("block").alias("source"))
    first_seen = prior_inputs.groupBy("tx_hash").agg(F.min("time").alias("created"))
    prior = (prior_outputs.select("tx_hash", F.col("output_index").cast("int").alias("output_index"))
             .join(first_seen, "tx_hash", "left")
             .select("tx_hash", "output_index", "created", F.lit("prior").alias("source")))
    return (block.unionByName(prior).groupBy("tx_hash", "output_index")
            .agg(F.min_by(F.col("created"), F.col("source")).alias("created")))


def _index_as_in(history: DataFrame) -> Column:
    """The spent output's index in the type that ``history`` has; null, which matches nothing, if it does not fit.

    A cast of the history's own column would hide from Spark that its rows
    already lie where the join needs them, and all of them would move again.
    """
    return F.col("prev_output_index").try_cast(history.schema["output_index"].dataType)


def resolve_with_history(inputs: DataFrame, history: DataFrame) -> DataFrame:
    """Left-join ledger inputs to a one-row-per-outpoint history.

    Unmatched inputs keep nulls in ``input_value``, ``input_address`` and
    ``source``.  Hash text is compared exactly.
    """
    h = history.select(F.col("tx_hash").alias("_h_tx"), F.col("output_index").alias("_h_idx"),
                       F.col("output_value").alias("input_value"), F.col("output_address").alias("input_address"),
                       "source")
    joined = inputs.join(h, (inputs.prev_tx_hash == h._h_tx) & (_index_as_in(history) == h._h_idx), "left")
    return joined.drop("_h_tx", "_h_idx")


def unspent_outputs(history: DataFrame, inputs: DataFrame) -> DataFrame:
    """History outputs with value > 0 that no input spends (a left anti join)."""
    spent = inputs.select(F.col("prev_tx_hash").alias("_s_tx"), _index_as_in(history).alias("_s_idx"))
    live = history.where(F.col("output_value") > 0)
    cond = (live.tx_hash == spent._s_tx) & (live.output_index == spent._s_idx)
    return (live.join(spent, cond, "left_anti")
            .select("tx_hash", "output_index", "output_value", "output_address", "source"))


def is_coinbase_input(prev_tx_hash="prev_tx_hash"):
    """True for an input whose previous hash is all zeros."""
    c = F.col(prev_tx_hash) if isinstance(prev_tx_hash, str) else prev_tx_hash
    return c == F.lit(COINBASE_PREV_HASH)
