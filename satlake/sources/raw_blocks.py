"""The raw block file: one ``<height> <hex>`` text line per block.

Lines are read from Parquet (a ``line`` column) or plain text.  Each line gets
its 1-based position, a parsed height and, when it is well-formed text, its
bytes; malformed lines keep a reason so they can be quarantined rather than
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from satlake.session import checkpoint_root

#: Reasons a line is set aside, in the order they are checked.
LINE_REASONS = ("no_hex", "bad_height", "odd_length", "bad_hex", "truncated")


def read_block_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw block file as ``(line_no, line)`` with 1-based positions.

    A line's position is its index inside its piece of the input plus the
    number of lines in all pieces that come before it (by file path, then byte
    offset), so it never depends on how pieces are grouped into tasks.  For
    Parquet a piece is a file and the index is the reader's row index; for text
    a piece is a file split and the index comes from the split's consecutive
    row ids.  Lines of Parquet files are counted from the files' footers, so the
    lines themselves are read once; text has to be read to be counted.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path).select(
            "line",
            F.col("_metadata.file_path").alias("_file"),
            F.lit(0).cast("long").alias("_start"),
            F.col("_metadata.row_index").alias("_row"),
        )
        if len(df.inputFiles()) <= 1:
            return df.select((F.col("_row") + 1).alias("line_no"), "line")
    elif fmt == "text":
        raw = spark.read.text(path).select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_mono"),
        )
        firsts = raw.groupBy("_file", "_start").agg(F.min("_mono").alias("_first"))
        df = (raw.join(F.broadcast(firsts), ["_file", "_start"])
              .select("line", "_file", "_start", (F.col("_mono") - F.col("_first")).alias("_row")))
    else:
        raise ValueError(f"unknown format {fmt!r}")
    counts = df.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per file or split.  Joined any other way, all lines would be shuffled to meet it.
    return (df.join(F.broadcast(offsets), ["_file", "_start"])
            .select((F.col("_off") + F.col("_row") + 1).alias("line_no"), "line"))


def parse_block_lines(lines: DataFrame) -> DataFrame:
    """Split numbered lines into ``(line_no, height, reason, raw)``.

    Blank and whitespace-only lines are dropped.  ``reason`` is the first
    failed text check (``no_hex``, ``bad_height``, ``odd_length``,
    ``bad_hex``) and ``raw`` holds the bytes only when every check passes.
    Upper- and lower-case hex are alike.
    """
    sp = F.instr("line", " ")
    head = F.when(sp > 0, F.expr("substring(line, 1, instr(line, ' ') - 1)")).otherwise(F.col("line"))
    hexpart = F.when(sp > 0, F.expr("substring(line, instr(line, ' ') + 1)")).otherwise(F.lit(""))
    parsed = (lines
              .where(~F.col("line").rlike(r"^\s*$"))
              .select("line_no", head.alias("_head"), hexpart.alias("_hex"))
              .select("line_no", "_hex",
                      F.when(F.col("_head").rlike(r"^[+-]?[0-9]+$"),
                             F.expr("try_cast(_head as bigint)")).alias("height"))
              .withColumn("_raw", F.expr("unhex(_hex)")))
    reason = (F.when(F.col("_hex") == "", "no_hex")
              .when(F.col("height").isNull(), "bad_height")
              .when(F.length("_hex") % 2 == 1, "odd_length")
              .when(F.col("_raw").isNull(), "bad_hex"))
    return parsed.select("line_no", "height", reason.alias("reason"),
                         F.when(reason.isNull(), F.col("_raw")).alias("raw"))


def read_raw_blocks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Well-formed block lines as ``(height, raw)``, repeats kept.

    Lines failing a text check are left out here; see
    :func:`satlake.operators.blocks.quarantine` for the set-aside rows.  Lines
    whose bytes are too short for their block are still returned.  Positions
    are not needed here, so input in many files is scanned once.
    """
    if fmt not in ("parquet", "text"):
        raise ValueError(f"unknown format {fmt!r}")
    line = F.col("line" if fmt == "parquet" else "value").alias("line")
    lines = spark.read.format(fmt).load(path).select(F.lit(None).cast("long").alias("line_no"), line)
    parsed = parse_block_lines(lines)
    return parsed.where(F.col("reason").isNull()).select("height", "raw")


def write_in_order(lines: DataFrame, order: str, path: str) -> None:
    """Write the column ``line`` as one text file, ascending by ``order``, replacing ``path``.

    All tasks take part in the sort.  Its result is checkpointed range by
    range; a single task then only copies the ranges to the file, one after the other.
    """
    checkpoint_root(lines.sparkSession)
    ordered = lines.orderBy(order).select("line").checkpoint()
    ordered.coalesce(1).write.mode("overwrite").text(path)


def write_raw_blocks(blocks: DataFrame, path: str) -> None:
    """Write ``(height, raw)`` rows as one ``<height> <hex>`` text file, ascending by height, replacing ``path``."""
    line = F.concat_ws(" ", F.col("height").cast("string"), F.lower(F.hex("raw")))
    write_in_order(blocks.select("height", line.alias("line")), "height", path)
