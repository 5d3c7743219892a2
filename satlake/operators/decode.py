"""Decode raw block bytes into one nested row per block line.

This is the only step that must leave the JVM: the wire format is a chain of
variable-length fields.  It runs as ``mapInArrow`` so blocks travel in Arrow
batches, and it is a narrow step, so the block is the unit of parallelism and
no data is shuffled.  Everything downstream (flattening, joins, aggregates) is
built-in DataFrame work on the nested result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from satlake.session import ship_package

INPUT_TYPE = T.StructType([
    T.StructField("prev_tx_hash", T.StringType()),
    T.StructField("prev_output_index", T.LongType()),
    T.StructField("script_sig", T.BinaryType()),
    T.StructField("sequence", T.LongType()),
    T.StructField("witness", T.ArrayType(T.BinaryType())),
])

OUTPUT_TYPE = T.StructType([
    T.StructField("value", T.LongType()),
    T.StructField("script", T.BinaryType()),
])

TX_TYPE = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("is_segwit", T.BooleanType()),
    T.StructField("lock_time", T.LongType()),
    T.StructField("total_size", T.IntegerType()),
    T.StructField("stripped_size", T.IntegerType()),
    T.StructField("inputs", T.ArrayType(INPUT_TYPE)),
    T.StructField("outputs", T.ArrayType(OUTPUT_TYPE)),
])

#: One row per block line: header fields, a failure reason and the transactions.
DECODED_BLOCK_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("height", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("prev_hash", T.StringType()),
    T.StructField("merkle_root", T.StringType()),
    T.StructField("time_seconds", T.LongType()),
    T.StructField("bits", T.LongType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("tx_count", T.IntegerType()),
    T.StructField("block_length", T.IntegerType()),
    T.StructField("txs", T.ArrayType(TX_TYPE)),
])

# Flush an output batch after this many raw bytes: decoded fields take many times that as Python objects.
_FLUSH_BYTES = 4 * 1024 * 1024


def _to_record_batch(line_no, height, errors, cols, kept=None):
    import pyarrow as pa

    def arr(values, typ):
        return pa.array(values, type=typ)

    witness = pa.ListArray.from_arrays(arr(cols.wit_offsets, pa.int32()), arr(cols.witness_items, pa.binary()))
    inputs = pa.ListArray.from_arrays(
        arr(cols.in_offsets, pa.int32()),
        pa.StructArray.from_arrays(
            [arr(cols.prev_tx_hash, pa.string()), arr(cols.prev_output_index, pa.int64()),
             arr(cols.script_sig, pa.binary()), arr(cols.sequence, pa.int64()), witness],
            names=["prev_tx_hash", "prev_output_index", "script_sig", "sequence", "witness"]),
    )
    outputs = pa.ListArray.from_arrays(
        arr(cols.out_offsets, pa.int32()),
        pa.StructArray.from_arrays([arr(cols.value, pa.int64()), arr(cols.script, pa.binary())],
                                   names=["value", "script"]),
    )
    txs = pa.ListArray.from_arrays(
        arr(cols.tx_offsets, pa.int32()),
        pa.StructArray.from_arrays(
            [arr(cols.tx_hash, pa.string()), arr(cols.tx_version, pa.int64()), arr(cols.is_segwit, pa.bool_()),
             arr(cols.lock_time, pa.int64()), arr(cols.total_size, pa.int32()), arr(cols.stripped_size, pa.int32()),
             inputs, outputs],
            names=["tx_hash", "version", "is_segwit", "lock_time", "total_size", "stripped_size",
                   "inputs", "outputs"]),
    )
    headers = cols.header

    def field(i, typ):
        return pa.array([h[i] if h is not None else None for h in headers], type=typ)

    arrays = [arr(line_no, pa.int64()), arr(height, pa.int64()), arr(errors, pa.string()),
              field(0, pa.string()), field(1, pa.int64()), field(2, pa.string()), field(3, pa.string()),
              field(4, pa.int64()), field(5, pa.int64()), field(6, pa.int64()), field(7, pa.int32()),
              field(8, pa.int32()), txs]
    names = [f.name for f in DECODED_BLOCK_SCHEMA.fields]
    if kept is not None:
        arrays.append(arr(kept, pa.binary()))
        names.append("block_raw")
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _decoder(detail: bool, keep_raw: bool = False, witness: bool | None = None):
    def decode(batches):
        from satlake.functions.wire import BlockColumns

        for batch in batches:
            line_nos = batch.column("line_no").to_pylist()
            heights = batch.column("height").to_pylist()
            reasons = batch.column("reason").to_pylist()
            raws = batch.column("raw")
            cols, lines, hs, errors, pending = BlockColumns(detail, witness), [], [], [], 0
            kept = [] if keep_raw else None
            for i in range(batch.num_rows):
                raw = raws[i].as_py()
                lines.append(line_nos[i])
                hs.append(heights[i])
                if reasons[i] is not None or raw is None:
                    cols.add_failed()
                    errors.append(reasons[i] or "truncated")
                    if keep_raw:
                        kept.append(None)
                else:
                    error = cols.add_block(raw)
                    errors.append(error)
                    pending += len(raw)
                    if keep_raw:
                        kept.append(None if error else raw[:cols.header[-1][-1]])
                if pending >= _FLUSH_BYTES:
                    yield _to_record_batch(lines, hs, errors, cols, kept)
                    cols, lines, hs, errors, pending = BlockColumns(detail, witness), [], [], [], 0
                    kept = [] if keep_raw else None
            if lines:
                yield _to_record_batch(lines, hs, errors, cols, kept)

    return decode


def decode_blocks(blocks: DataFrame, detail: bool = True, keep_raw: bool = False,
                  witness: bool | None = None) -> DataFrame:
    """Decode ``(line_no, height, [reason,] raw)`` rows into :data:`DECODED_BLOCK_SCHEMA` rows.

    ``error`` is null for a block that decodes, the given ``reason`` for a line
    that already failed a text check, and ``'truncated'`` when a field or a
    length runs past the end of the bytes.  Passing failed lines through here
    lets one scan of the file yield both the blocks and the quarantine.

    ``detail=False`` leaves unlocking scripts and witness items empty, which
    saves moving them through Arrow when only values, outpoints and locking
    scripts are needed.

    When the input has fewer partitions than the cluster has cores, it is spread
    by a hash of the line number first; decoding is CPU-bound and a small file is
    often a single split.
    """
    spark = blocks.sparkSession
    ship_package(spark)
    cols = blocks.select(
        F.col("line_no").cast("long").alias("line_no"),
        F.col("height").cast("long").alias("height"),
        (F.col("reason") if "reason" in blocks.columns else F.lit(None)).cast("string").alias("reason"),
        F.col("raw"),
    )
    cores = spark.sparkContext.defaultParallelism
    if cols.rdd.getNumPartitions() < cores:
        cols = cols.repartition(cores, "line_no")
    schema = DECODED_BLOCK_SCHEMA
    if keep_raw:
        schema = T.StructType(schema.fields + [T.StructField("block_raw", T.BinaryType())])
    return cols.mapInArrow(_decoder(detail, keep_raw, witness), schema)
