"""Headerless CSV exports of the five ledger tables.

The layout is the original export format: fields joined by commas, no header,
no quoting, integers in plain decimal, hashes as lower-case hex, times as
``yyyy-MM-ddTHH:mm:ss`` and a null as an empty field.  Lines are built with
``concat_ws`` and written as text so the bytes are exactly that layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from satlake.functions.times import iso_text
from satlake.session import scratch_path

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

#: Column layout of each exported table, in file order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "transactions": T.StructType([
        T.StructField("tx_hash", T.StringType()), T.StructField("tx_value", T.LongType()),
        T.StructField("time", T.TimestampNTZType()), T.StructField("num_inputs", T.IntegerType()),
        T.StructField("num_outputs", T.IntegerType())]),
    "outputs": T.StructType([
        T.StructField("tx_hash", T.StringType()), T.StructField("output_index", T.IntegerType()),
        T.StructField("output_value", T.LongType()), T.StructField("output_address", T.StringType())]),
    "input_refs": T.StructType([
        T.StructField("tx_hash", T.StringType()), T.StructField("input_index", T.IntegerType()),
        T.StructField("prev_tx_hash", T.StringType()), T.StructField("prev_output_index", T.LongType()),
        T.StructField("time", T.TimestampNTZType())]),
    "inputs": T.StructType([
        T.StructField("tx_hash", T.StringType()), T.StructField("input_index", T.IntegerType()),
        T.StructField("input_value", T.LongType()), T.StructField("input_address", T.StringType()),
        T.StructField("time", T.TimestampNTZType())]),
    "flows": T.StructType([
        T.StructField("payer_address", T.StringType()), T.StructField("payee_address", T.StringType()),
        T.StructField("value", T.DoubleType()), T.StructField("tx_hash", T.StringType()),
        T.StructField("time", T.TimestampNTZType())]),
}


def _field_text(name: str, dtype: T.DataType):
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        text = iso_text(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_lines(df: DataFrame, table: str) -> DataFrame:
    """The export lines of ``df`` in ``table``'s layout, as a ``value`` column."""
    schema = TABLE_SCHEMAS[table]
    return df.select(F.concat_ws(",", *[_field_text(f.name, f.dataType) for f in schema.fields]).alias("value"))


def export_csv(df: DataFrame, table: str, path: str) -> None:
    """Write ``df`` as headerless, unquoted CSV part files, replacing ``path``."""
    csv_lines(df, table).write.mode("overwrite").text(path)


def read_export_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Typed read of an exported table; a malformed line fails the whole read.

    A wrong field count, an unparsable number or an unparsable time raises
    (``FAILFAST``) instead of being skipped, whichever columns are used later.
    Empty fields read as null.
    """
    rows = (spark.read.schema(TABLE_SCHEMAS[table])
            .option("mode", "FAILFAST")
            .option("header", "false")
            .option("enforceSchema", "true")
            .option("timestampNTZFormat", TIME_FORMAT)
            .option("quote", "\u0000")
            .csv(path))
    # Always true, but it needs every field, so no field goes unread (and unchecked) in a count or a narrow select.
    return rows.where(F.length(F.concat_ws("", *(F.col(c).cast("string") for c in rows.columns))) >= 0)


def read_inputs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed read of a resolved-inputs export."""
    return read_export_csv(spark, "inputs", path)


def read_outputs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed read of an outputs export."""
    return read_export_csv(spark, "outputs", path)


def _bucket_keys(spark: SparkSession, n: int) -> DataFrame:
    """``(target, key)`` with ``pmod(hash(key), n) = target`` for every target in ``[0, n)``.

    Hash partitioning into ``n`` partitions sends each key to its own target,
    so every target partition is non-empty exactly when it gets a row.  The
    search runs as a Spark job over ``20 n`` candidate keys; the result has
    ``n`` rows, the requested file count.
    """
    span = 20 * n
    while True:
        cand = spark.range(0, span).select(F.col("id").alias("key"),
                                           F.pmod(F.hash(F.col("id")), F.lit(n)).alias("target"))
        keys = cand.groupBy("target").agg(F.min("key").alias("key"))
        if keys.count() == n:
            return keys
        span *= 4


def dense_index(df: DataFrame) -> DataFrame:
    """Write ``df`` under the checkpoint folder and return it with ``_idx``, a dense 0-based row index.

    A row is known by the written file it is in and its position there, so its
    number does not depend on how later jobs pack rows into tasks.  The offsets
    are a running sum over a table with one row per file.
    """
    path = scratch_path(df.sparkSession, "numbered-rows")
    df.write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
               .select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return rows.join(offsets, "_file").withColumn("_idx", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")


def spread_evenly(df: DataFrame, files: int) -> DataFrame:
    """Repartition ``df`` into exactly ``files`` partitions, none empty unless rows are fewer.

    Row ``i`` of a dense index goes to partition ``i mod files`` through a
    hash key chosen per partition (see :func:`_bucket_keys`).
    """
    keys = _bucket_keys(df.sparkSession, files)
    indexed = dense_index(df).withColumn("target", F.pmod(F.col("_idx"), F.lit(files)))
    # ``keys`` has ``files`` rows, the number of files asked for.
    return (indexed.join(F.broadcast(keys), "target")
            .repartition(files, "key")
            .drop("target", "key", "_idx"))


def compact_csv(spark: SparkSession, src: str, dst: str, files: int = 1) -> DataFrame:
    """Merge the text part files under ``src`` into exactly ``files`` files at ``dst``.

    Lines that are empty or consist only of spaces are dropped; no other line
    changes.  ``src`` is only read; ``dst`` is replaced.  Returns the merged
    lines as read back from ``dst``.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    kept = spark.read.text(src).where(~F.col("value").rlike("^ *$"))
    spread_evenly(kept, files).write.mode("overwrite").text(dst)
    return spark.read.text(dst).withColumnRenamed("value", "line")
