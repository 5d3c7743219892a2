"""Exact positions in a global order, without bringing all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from satlake.llm.text import stage

#: ``monotonically_increasing_id`` keeps the partition above this bit and the row in it below.
_ROW_BITS = 33


def numbered(rows: DataFrame, order: list[str | Column], within: str) -> DataFrame:
    """Add ``position`` (from 0, in ``order`` among the rows of one ``within``) and ``size`` (the rows of it).

    The rows are sorted over all tasks and written with their place in the
    task.  A table with one row for each task and value of ``within`` then says
    where each task's rows begin.  Rows with a null ``within`` are one group.
    """
    placed = stage(rows.orderBy(F.col(within), *order).withColumn("_at", F.monotonically_increasing_id()), "in-order")
    piece = F.shiftright("_at", _ROW_BITS)
    counts = placed.groupBy(F.col(within).alias("_within"), piece.alias("_piece")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("_within")
    before = group.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = counts.select("_within", "_piece", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(group).alias("size"))
    same = F.col(within).eqNullSafe(F.col("_within")) & (piece == F.col("_piece"))
    return placed.join(pieces, same).withColumn("position", F.col("_at") + F.col("_shift")).select(
        *rows.columns, "position", "size")
