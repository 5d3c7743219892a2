"""Block-level operators: decoding the file, quarantine, headers and height filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from satlake.functions.times import seconds_to_timestamp
from satlake.operators.decode import decode_blocks
from satlake.session import ship_package
from satlake.sources.raw_blocks import parse_block_lines, read_block_lines, write_in_order


def decoded_block_file(spark: SparkSession, path: str, fmt: str = "parquet", detail: bool = True,
                       keep_raw: bool = False, witness: bool | None = None) -> DataFrame:
    """Scan and decode a raw block file in one pass.

    One row per non-blank line (see ``DECODED_BLOCK_SCHEMA``); ``error`` holds
    the quarantine reason of a line that cannot be decoded.
    """
    return decode_blocks(parse_block_lines(read_block_lines(spark, path, fmt)), detail, keep_raw, witness)


def valid_blocks(decoded: DataFrame) -> DataFrame:
    """Decoded lines without a failure; each occurrence of a repeated line stays."""
    return decoded.where(F.col("error").isNull())


def quarantine(decoded: DataFrame) -> DataFrame:
    """Lines that cannot be decoded: ``(line_no, height, reason)``.

    Reasons, first failure wins: ``no_hex``, ``bad_height``, ``odd_length``,
    ``bad_hex``, ``truncated``, and ``bad_value`` for an amount of 2^63 or more,
    which no value column can hold.  Bytes after the last transaction are not a
    failure, and blank lines are not rows.
    """
    return decoded.where(F.col("error").isNotNull()).select(
        "line_no", "height", F.col("error").alias("reason"))


def block_headers(decoded: DataFrame, time_mode: str = "utc") -> DataFrame:
    """One row per valid line with its header fields, transaction count and hash."""
    return valid_blocks(decoded).select(
        "height", "block_hash", "version", "prev_hash", "merkle_root", "time_seconds",
        seconds_to_timestamp("time_seconds", time_mode).alias("block_time"),
        "bits", "nonce", "tx_count",
    )


def blocks_in_range(blocks: DataFrame, start: int | None = None, n: int = 5000) -> DataFrame:
    """Rows with ``start <= height < start + n``; ``start`` defaults to the smallest height.

    The default start is a one-row aggregate joined back, so no value passes
    through the driver and the filter still runs on every partition.
    """
    if n <= 0:
        return blocks.limit(0)
    if start is not None:
        return blocks.where((F.col("height") >= F.lit(start)) & (F.col("height") < F.lit(start) + F.lit(n)))
    bounds = blocks.agg(F.min("height").alias("_lo"))
    return (blocks.crossJoin(F.broadcast(bounds))
            .where((F.col("height") >= F.col("_lo")) & (F.col("height") < F.col("_lo") + F.lit(n)))
            .drop("_lo"))


def first_blocks(blocks: DataFrame, n: int = 790_000) -> DataFrame:
    """Rows with ``0 <= height < n``, whatever heights are present."""
    return blocks.where((F.col("height") >= 0) & (F.col("height") < F.lit(n)))


def recent_blocks(blocks: DataFrame, n: int = 5000, block_count: int | None = None) -> DataFrame:
    """Rows with ``block_count - n <= height < block_count``.

    ``block_count`` defaults to the highest height present plus one, computed
    as a one-row aggregate and broadcast to the filter.  Missing heights are not
    made up, so fewer than ``n`` distinct heights may come back.
    """
    if block_count is not None:
        return blocks.where((F.col("height") >= F.lit(block_count - n)) & (F.col("height") < F.lit(block_count)))
    bounds = blocks.agg((F.max("height") + 1).alias("_count"))
    return (blocks.crossJoin(F.broadcast(bounds))
            .where((F.col("height") >= F.col("_count") - F.lit(n)) & (F.col("height") < F.col("_count")))
            .drop("_count"))


def duplicate_block_lines(decoded: DataFrame) -> DataFrame:
    """Heights on two or more valid lines, with the number of distinct blocks among them.

    Copies that differ only in hex case or junk after the block have the same
    block hash and so are one variant.
    """
    return (valid_blocks(decoded).groupBy("height")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("block_hash").alias("variants"))
            .where(F.col("copies") >= 2)
            .select("height", "copies", "variants", (F.col("variants") == 1).alias("identical")))


def one_block_per_height(decoded: DataFrame) -> DataFrame:
    """For each height, the valid block whose hash sorts first (header columns only)."""
    heads = valid_blocks(decoded).select("height", "block_hash", "time_seconds", "tx_count")
    return (heads.groupBy("height")
            .agg(F.min_by(F.struct("block_hash", "time_seconds", "tx_count"), F.col("block_hash")).alias("b"))
            .select("height", "b.*"))


def with_previous(rows: DataFrame, order_col: str, value_cols: list[str], bucket_width: int = 4096) -> DataFrame:
    """Add ``prev_<col>`` for the row with the next lower ``order_col`` value.

    ``order_col`` must be unique.  Rows are split into buckets of
    ``bucket_width`` consecutive values, the lag is taken inside each bucket in
    parallel, and each bucket's first row takes the last row of the nearest
    lower non-empty bucket from a table with one row per bucket.  No step sees
    all rows in one task.
    """
    keyed = rows.withColumn("_bucket", F.floor(F.col(order_col) / bucket_width))
    cols = [order_col] + value_cols
    w = Window.partitionBy("_bucket").orderBy(order_col)
    lagged = keyed.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols])
    last = keyed.groupBy("_bucket").agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_last"))
    carried = last.select("_bucket", F.lag("_last").over(Window.orderBy("_bucket")).alias("_carry"))
    # One row per bucket of heights: small next to the rows themselves.
    out = lagged.join(F.broadcast(carried), "_bucket", "left")
    return out.select(
        *[c for c in rows.columns],
        *[F.coalesce(F.col(f"prev_{c}"), F.col(f"_carry.{c}")).alias(f"prev_{c}") for c in cols],
    )


def block_time_anomalies(decoded: DataFrame) -> DataFrame:
    """Per height, the time gap to the next lower height present and whether time ran backwards.

    One block per height (hash sorting first); line order does not matter.
    """
    blocks = with_previous(one_block_per_height(decoded).select("height", "time_seconds"),
                           "height", ["time_seconds"])
    return (blocks.where(F.col("prev_height").isNotNull())
            .select("height", "prev_height",
                    (F.col("time_seconds") - F.col("prev_time_seconds")).alias("time_gap_seconds"))
            .withColumn("backwards", F.col("time_gap_seconds") < 0))


def _merkle_root_series(hashes):
    import pandas as pd

    from satlake.functions.wire import merkle_root

    def root(arr):
        if arr is None:
            return None
        r = merkle_root([bytes.fromhex(h)[::-1] for h in arr])
        return None if r is None else r[::-1].hex()

    return pd.Series([root(a) for a in hashes])


_merkle_root_udf = F.pandas_udf(_merkle_root_series, T.StringType())


def merkle_root_matches():
    """Whether the transactions of a decoded line give its Merkle root; null without transactions."""
    return F.col("merkle_root") == _merkle_root_udf(F.col("txs.tx_hash"))


def merkle_root_check(decoded: DataFrame) -> DataFrame:
    """Recompute each valid line's Merkle root from its transaction hashes.

    The transaction hashes of one block are already in that block's row, so
    the root is computed per row with no shuffle.
    """
    ship_package(decoded.sparkSession)
    return (valid_blocks(decoded)
            .select("height", F.col("merkle_root").alias("header_root"),
                    _merkle_root_udf(F.col("txs.tx_hash")).alias("computed_root"))
            .withColumn("matches", F.col("header_root") == F.col("computed_root")))


def clean_block_lines(decoded: DataFrame, start: int | None = None, n: int = 5000) -> DataFrame:
    """One clean ``<height> <hex>`` line per distinct height in ``[start, start + n)``.

    ``decoded`` must come from ``decode_blocks(..., keep_raw=True)``.  The hex
    runs from the header through the last lock time, so junk after the block is
    dropped; among differing valid blocks of one height the one whose hex sorts
    first is kept.  ``start`` defaults to the smallest valid height.
    """
    valid = blocks_in_range(valid_blocks(decoded).select("height", "block_raw"), start, n)
    lines = valid.select("height", F.lower(F.hex("block_raw")).alias("hex"))
    return (lines.groupBy("height").agg(F.min("hex").alias("hex"))
            .select("height", F.concat_ws(" ", F.col("height").cast("string"), F.col("hex")).alias("line")))


def write_clean_block_file(lines: DataFrame, path: str) -> None:
    """Write ``(height, line)`` rows as one text file ascending by height, replacing ``path``."""
    write_in_order(lines, "height", path)
