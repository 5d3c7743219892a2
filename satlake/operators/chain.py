"""The main chain among competing blocks: what it holds, what fell out of it, and whether its blocks are sound.

Blocks form trees: each points to its parent by hash.  A tree's main chain
leads from its first block to its highest one; all other blocks are stale.
Only block headers take part in the search, and its number of steps grows with
the logarithm of the chain's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from satlake.operators.blocks import valid_blocks, with_previous
from satlake.operators.ledger import is_coinbase_input
from satlake.session import scratch_path, stage


def distinct_blocks(decoded: DataFrame) -> DataFrame:
    """Each valid block once, at the lowest height written: ``(block_hash, prev_hash, height, line_no)``."""
    return (valid_blocks(decoded).groupBy("block_hash")
            .agg(F.min("prev_hash").alias("prev_hash"), F.min(F.struct("height", "line_no")).alias("b"))
            .select("block_hash", "prev_hash", "b.height", "b.line_no"))


def _by_shuffle(table: DataFrame) -> DataFrame:
    """Join ``table`` by a shuffle.

    The search joins a table of all blocks many times.  Each of these would
    pass through the driver whole if Spark found it small enough to broadcast.
    """
    return table.hint("merge")


def _ancestor_tables(blocks: DataFrame) -> list[DataFrame]:
    """Tables ``(block_hash, ancestor)``: 1, 2, 4, ... generations back, stopping at a tree's first block.

    In the last table every ancestor is the first block of its tree.
    """
    present = _by_shuffle(blocks.select(F.col("block_hash").alias("ancestor")))
    parents = (blocks.join(present, blocks.prev_hash == present.ancestor, "left")
               .select("block_hash", F.coalesce("ancestor", "block_hash").alias("ancestor")))
    found = [stage(parents, "chain-ancestors")]
    while True:
        near = found[-1]
        far = _by_shuffle(near.select(F.col("block_hash").alias("ancestor"), F.col("ancestor").alias("_far")))
        path = scratch_path(blocks.sparkSession, "chain-ancestors")
        moved = Observation()
        (near.join(far, "ancestor").observe(moved, F.count_if(F.col("_far") != F.col("ancestor")).alias("n"))
         .select("block_hash", F.col("_far").alias("ancestor")).write.parquet(path))
        if not moved.get["n"]:
            return found
        found.append(blocks.sparkSession.read.parquet(path))


def main_chain(blocks: DataFrame) -> DataFrame:
    """Blocks of every tree's main chain: ``(block_hash)``.

    ``blocks`` has one row per block with ``block_hash, prev_hash, height``; a
    block whose parent is absent starts a tree.  Of equally high blocks, the
    one whose hash sorts first is the tip.
    """
    ancestors = _ancestor_tables(blocks)
    chain = (blocks.join(_by_shuffle(ancestors[-1]), "block_hash").groupBy("ancestor")
             .agg(F.min(F.struct(-F.col("height"), "block_hash")).alias("tip"))
             .select("tip.block_hash"))
    # Every distance from the tip is a sum of distinct powers of two, so one pass from far to near reaches all.
    for table in reversed(ancestors):
        chain = (chain.join(_by_shuffle(table), "block_hash")
                 .select(F.explode(F.array("block_hash", "ancestor")).alias("block_hash")).distinct())
    return chain


def with_main_flag(blocks: DataFrame) -> DataFrame:
    """Add ``is_main``: whether the block is on its tree's main chain."""
    return (blocks.join(_by_shuffle(main_chain(blocks).withColumn("_main", F.lit(True))), "block_hash", "left")
            .withColumn("is_main", F.col("_main").isNotNull()).drop("_main"))


def transaction_status(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per transaction: the block that holds it, whether that is a main block, and how many stale blocks do.

    ``txs`` has ``tx_hash, block_hash, tx_value`` (repeats do no harm) and
    ``blocks`` has ``block_hash, height, is_main``.  Main blocks win over stale
    ones, then the lowest height, then the hash that sorts first.
    """
    stale = ~F.col("is_main")
    return (txs.join(blocks.select("block_hash", "height", "is_main"), "block_hash").groupBy("tx_hash")
            .agg(F.min(F.struct(stale.alias("stale"), "height", "block_hash")).alias("b"),
                 F.count_distinct(F.when(stale, F.col("block_hash"))).alias("stale_blocks"),
                 F.max("tx_value").alias("tx_value"))
            .select("tx_hash", (~F.col("b.stale")).alias("on_main"), "b.height", "b.block_hash", "stale_blocks",
                    "tx_value"))


def refetch_ranges(decoded: DataFrame) -> DataFrame:
    """Runs of heights to download again: ``(start, num)``.

    A height is listed when no valid line has it and it lies between two
    valid heights or on a broken line.  Gaps are measured, never filled in, so
    a gap of any width costs one row.
    """
    valid = valid_blocks(decoded).select("height").distinct()
    gaps = (with_previous(valid, "height", []).where(F.col("height") - F.col("prev_height") > 1)
            .select((F.col("prev_height") + 1).alias("start"),
                    (F.col("height") - F.col("prev_height") - 1).alias("num")))
    bounds = valid.agg(F.min("height").alias("_low"), F.max("height").alias("_high"))
    # ``bounds`` is a single row.
    beyond = (decoded.where(F.col("error").isNotNull() & (F.col("height") >= 0)).select("height").distinct()
              .crossJoin(F.broadcast(bounds))
              .where(F.col("_low").isNull() | (F.col("height") < F.col("_low")) | (F.col("height") > F.col("_high")))
              .select("height"))
    # A run ends where the gap before the next run begins; the last one ends at the highest height.
    starts = (with_previous(beyond, "height", [])
              .where(F.col("prev_height").isNull() | (F.col("height") - F.col("prev_height") > 1))
              .select((-F.col("height")).alias("_down"), F.col("prev_height").alias("end")))
    runs = (with_previous(starts, "_down", ["end"])
            .crossJoin(F.broadcast(beyond.agg(F.max("height").alias("_last"))))
            .select((-F.col("_down")).alias("start"),
                    (F.coalesce("prev_end", "_last") + F.col("_down") + 1).alias("num")))
    return gaps.unionByName(runs)


#: Heights between two changes of the difficulty, and the height from which a coinbase must begin with its own.
RETARGET_HEIGHTS, HEIGHT_IN_COINBASE = 2016, 227_931
#: Blocks before one whose median time it must exceed.
MEDIAN_BLOCKS = 11
_TARGET_DIGITS = 2 * (3 + 255)


def _target() -> Column:
    """The highest hash that ``bits`` allows, in hex: three bytes shifted by as many bytes as its first one says, less three."""
    digits = F.lpad(F.lower(F.hex("bits")), 8, "0")
    exponent = F.shiftright("bits", 24).cast("int")
    whole = F.concat(F.substring(digits, F.lit(3), F.least(F.lit(6), 2 * exponent)), F.repeat(F.lit("0"), F.greatest(F.lit(0), 2 * (exponent - 3))))
    return F.lpad(whole, _TARGET_DIGITS, "0")


def _earlier_times(blocks: DataFrame, count: int) -> DataFrame:
    """``(block_hash, times)``: header times of up to ``count`` blocks that lead to each one, the parent's first.

    Lists of 1, 2, 4 ... times are joined up, so a few joins are enough.
    """
    present = blocks.select(F.col("block_hash").alias("prev_hash"), "time_seconds")
    near = blocks.select("block_hash", "prev_hash").join(present, "prev_hash").select(
        "block_hash", F.col("prev_hash").alias("ancestor"), F.array("time_seconds").alias("times"))
    result, length = None, 1
    near = stage(near, "earlier-times")

    def joined(first: DataFrame, second: DataFrame) -> DataFrame:
        further = second.select(F.col("block_hash").alias("ancestor"), F.col("ancestor").alias("_far"), F.col("times").alias("_more"))
        return first.join(further, "ancestor").select("block_hash", F.col("_far").alias("ancestor"), F.concat("times", "_more").alias("times"))

    while True:
        if count & length:
            result = near if result is None else joined(result, near)
        length *= 2
        if length > count:
            return result.select("block_hash", "times")
        near = stage(joined(near, near), "earlier-times")


def block_checks(lines: DataFrame) -> DataFrame:
    """One row per block: does it show enough work, hold what its header says, and fit its parent?

    ``lines`` has one row per valid line, read from a written table:
    ``block_hash, prev_hash, height, time_seconds, bits, merkle_ok`` and
    ``coinbase_script``.  A block is at the lowest height written for it.
    Checks that need an absent block are null.
    """
    lowest = F.min("height").over(Window.partitionBy("block_hash"))
    digits = F.lpad(F.lower(F.hex("height")), 6, "0")
    # The height as a script pushes it: a length of three and the bytes from the lowest to the highest.
    pushed = F.concat(F.lit("03"), F.substring(digits, 5, 2), F.substring(digits, 3, 2), F.substring(digits, 1, 2))
    says_height = F.coalesce((F.lower(F.hex(F.substring("coinbase_script", 1, 4))) == pushed) & (F.col("height") < 1 << 24), F.lit(False))
    found = stage(lines.withColumn("height", lowest).groupBy("block_hash", "height").agg(
        F.min("prev_hash").alias("prev_hash"), F.min("time_seconds").alias("time_seconds"), F.min("bits").alias("bits"),
        F.max(F.coalesce("merkle_ok", F.lit(False))).alias("merkle_ok"),
        F.max(F.when(F.col("height") >= HEIGHT_IN_COINBASE, says_height)).alias("height_ok")), "checked-blocks")
    parents = found.select(F.col("block_hash").alias("prev_hash"), F.col("height").alias("_height"), F.col("bits").alias("_bits"))
    middle = F.array_sort("times")[MEDIAN_BLOCKS // 2]
    medians = _earlier_times(found, MEDIAN_BLOCKS).select("block_hash", middle.alias("_median"))
    return found.join(parents, "prev_hash", "left").join(medians, "block_hash", "left").select(
        "block_hash", "height", (F.lpad("block_hash", _TARGET_DIGITS, "0") <= _target()).alias("work_ok"), "merkle_ok", "height_ok",
        (F.col("height") == F.col("_height") + 1).alias("link_ok"),
        F.when(F.pmod("height", F.lit(RETARGET_HEIGHTS)) != 0, F.col("bits") == F.col("_bits")).alias("bits_ok"),
        (F.col("time_seconds") > F.col("_median")).alias("time_ok"))


def fallen_transactions(txs: DataFrame, status: DataFrame) -> DataFrame:
    """Transactions that no main block holds: ``(tx_hash, void, replaced_by)``.

    ``txs`` has one row per transaction with ``inputs`` and ``outputs``, read
    from a written table; ``status`` has ``tx_hash, on_main``.  A coinbase is
    void, and so is a transaction that spends what a main one spends, or an output of a
    void one.  ``replaced_by`` is the main transaction that spends the same
    output, the one whose hash sorts first.
    """
    spark = txs.sparkSession
    spends = stage(txs.join(status.select("tx_hash", "on_main"), "tx_hash").select(
        "tx_hash", "on_main", F.explode("inputs").alias("i")).select("tx_hash", "on_main", "i.prev_tx_hash", "i.prev_output_index"), "spends")
    fallen, coinbase = spends.where(~F.col("on_main")).drop("on_main"), is_coinbase_input()
    taken = spends.where("on_main").select(F.col("tx_hash").alias("_by"), "prev_tx_hash", "prev_output_index")
    rivals = (fallen.where(~coinbase).join(taken, ["prev_tx_hash", "prev_output_index"]).groupBy("tx_hash")
              .agg(F.min("_by").alias("replaced_by")))
    rivals = stage(rivals, "replaced-transactions")
    sizes = txs.select(F.col("tx_hash").alias("prev_tx_hash"), F.size("outputs").alias("_outputs"))
    links = stage(fallen.join(sizes, "prev_tx_hash").where(F.col("prev_output_index") < F.col("_outputs"))
                  .select("tx_hash", "prev_tx_hash").distinct(), "fallen-spends")
    void = stage(fallen.where(coinbase).select("tx_hash").union(rivals.select("tx_hash")).distinct(), "void-transactions")
    newest = void
    while True:
        path, rows = scratch_path(spark, "void-transactions"), Observation()
        (links.join(newest.select(F.col("tx_hash").alias("prev_tx_hash")), "prev_tx_hash").select("tx_hash").distinct()
         .join(void, "tx_hash", "left_anti").observe(rows, F.count(F.lit(1)).alias("n")).write.parquet(path))
        if not rows.get["n"]:
            break
        newest = spark.read.parquet(path)
        void = void.union(newest)
    return (status.where(~F.col("on_main")).select("tx_hash").join(void.withColumn("_void", F.lit(True)), "tx_hash", "left")
            .join(rivals, "tx_hash", "left").select("tx_hash", F.col("_void").isNotNull().alias("void"), "replaced_by"))
